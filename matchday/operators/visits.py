"""Which matches each fan attended, as bits: any set of matches becomes a question of one ``AND``.

Every match of the catalogue has a place; a fan's visits are 64-bit words with a bit for each
place. Once the index is stored, "who missed all matches in October" or "who came to either derby"
needs neither scans nor resolution again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.rates import pct


def _zero() -> Column:
    return F.lit(0).cast("long")


def match_bits(products: DataFrame) -> DataFrame:
    """``product_id, word, bit`` for every match, in the order of their ids. As short as the catalogue."""
    matches = products.filter(F.col("product_type") == "Match").select("product_id").distinct()
    placed = matches.withColumn("_place", F.row_number().over(Window.orderBy("product_id")) - 1)
    return placed.select("product_id", F.expr("CAST(_place DIV 64 AS INT)").alias("word"), F.expr("shiftleft(1L, _place % 64)").alias("bit"))


def visit_index(bits: DataFrame, holders: DataFrame, scans: DataFrame, attendance: DataFrame) -> DataFrame:
    """``fan_id, word, holder, ticket_visits, own_visits``: one row per fan and word that has a bit.

    ``ticket_visits`` are the matches at which one of the fan's season tickets was scanned, whoever
    carried it; ``own_visits`` are those that the fan attended by the resolved ``attendance``.
    Season-ticket ``holders`` always have word 0, even if they never came. Visits of nobody known, or to
    products that are no matches, have no place.
    """
    scanned = scans.filter(F.col("ticket_identifier").isNotNull()).join(bits, "product_id")
    by_barcode = scanned.groupBy("ticket_identifier", "word").agg(F.bit_or("bit").alias("ticket_visits"))
    known = holders.filter(F.col("fan_id").isNotNull())
    by_ticket = known.select("fan_id", "ticket_identifier").join(by_barcode, "ticket_identifier").select("fan_id", "word", F.lit(True).alias("holder"), "ticket_visits", _zero().alias("own_visits"))
    in_person = attendance.filter(F.col("fan_id").isNotNull()).join(bits, "product_id").select("fan_id", "word", F.lit(False).alias("holder"), _zero().alias("ticket_visits"), F.col("bit").alias("own_visits"))
    registered = known.select("fan_id", F.lit(0).alias("word"), F.lit(True).alias("holder"), _zero().alias("ticket_visits"), _zero().alias("own_visits"))
    merged = registered.unionByName(by_ticket).unionByName(in_person).groupBy("fan_id", "word")
    return merged.agg(F.bool_or("holder").alias("holder"), F.bit_or("ticket_visits").alias("ticket_visits"), F.bit_or("own_visits").alias("own_visits"))


def _masks(bits: DataFrame, sets: DataFrame) -> DataFrame:
    """``match_set, word, mask, matches``; a set without any known match has one row with an empty mask."""
    named = sets.select("match_set", "product_id").distinct().join(bits, "product_id", "left")
    return named.groupBy("match_set", F.coalesce("word", F.lit(0)).alias("word")).agg(F.coalesce(F.bit_or("bit"), _zero()).alias("mask"), F.count("bit").alias("matches"))


def visits_in_sets(index: DataFrame, bits: DataFrame, sets: DataFrame) -> DataFrame:
    """``match_set, fan_id, holder, ticket_fixtures, fixtures_attended`` for all who came to a set's matches.

    ``sets`` has ``match_set, product_id``; a match may be in many sets. Fans whose two counts are
    zero have no row.
    """
    hits = index.join(F.broadcast(_masks(bits, sets)), "word")  # no longer than the sets, which name catalogue rows
    counted = hits.select("match_set", "fan_id", "holder", *[F.bit_count(F.col(c).bitwiseAND(F.col("mask"))).alias(c) for c in ("ticket_visits", "own_visits")])
    came = counted.filter((F.col("ticket_visits") > 0) | (F.col("own_visits") > 0))
    return came.groupBy("match_set", "fan_id").agg(
        F.bool_or("holder").alias("holder"), F.sum("ticket_visits").alias("ticket_fixtures"), F.sum("own_visits").alias("fixtures_attended")
    )


def segment_impact_by_set(index: DataFrame, bits: DataFrame, sets: DataFrame) -> DataFrame:
    """Lapsed holders for every set of matches: those whom tickets show absent, and those who really were.

    Columns: ``match_set, matches, naive_segment_size, resolved_segment_size, missed_by_naive,
    pct_of_true_segment_missed``. Holders who came are counted and taken from all holders, so the
    absent ones, mostly the larger part, are never listed. Without holders all sizes are NULL.
    """
    visits = visits_in_sets(index.filter("holder"), bits, sets)
    counts = ("matches", "_holders", "_by_ticket", "_in_person", "_missed")

    def rows(df: DataFrame, name, **values) -> DataFrame:
        return df.select(name.alias("match_set"), *[values.get(c, _zero()).cast("long").alias(c) for c in counts])

    ticket, person = F.col("ticket_fixtures") > 0, F.col("fixtures_attended") > 0
    came = visits.groupBy("match_set").agg(F.count_if(ticket).alias("t"), F.count_if(person).alias("p"), F.count_if(ticket & ~person).alias("m"))
    everyone = index.filter("holder AND word = 0").agg(F.count(F.lit(1)).alias("n"))
    stacked = (
        rows(_masks(bits, sets), F.col("match_set"), matches=F.col("matches"))
        .unionByName(rows(came, F.col("match_set"), _by_ticket=F.col("t"), _in_person=F.col("p"), _missed=F.col("m")))
        .withColumn("_set", F.lit(True))
        .unionByName(rows(everyone, F.lit(None).cast("string"), _holders=F.col("n")).withColumn("_set", F.lit(False)))
    )
    # One row per set and one for all holders: few enough for one window.
    summed = stacked.groupBy("_set", "match_set").agg(*[F.sum(c).alias(c) for c in counts])
    summed = summed.withColumn("_all", F.sum("_holders").over(Window.partitionBy())).filter("_set")
    some = F.col("_all") > 0
    out = summed.select(
        "match_set",
        "matches",
        F.when(some, F.col("_all") - F.col("_by_ticket")).alias("naive_segment_size"),
        F.when(some, F.col("_all") - F.col("_in_person")).alias("resolved_segment_size"),
        F.when(some, F.col("_missed")).alias("missed_by_naive"),
    )
    return out.select("*", pct(F.col("missed_by_naive"), F.col("resolved_segment_size"), 1).alias("pct_of_true_segment_missed"))


def calendar_sets(products: DataFrame) -> DataFrame:
    """``match_set, product_id``: each match in its month (``2025-09``) and under its day of the week (``Sat``)."""
    at = F.to_date(F.substring("product_date", 1, 10))
    matches = products.filter((F.col("product_type") == "Match") & at.isNotNull())
    return matches.select(F.explode(F.array(F.date_format(at, "yyyy-MM"), F.date_format(at, "EEE"))).alias("match_set"), "product_id").distinct()
