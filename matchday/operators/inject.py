"""Defect injection on existing tables, and round trips that score cleaning at scale.

A cleaning job is only as good as the defects it is tested against. These operators plant the
defects seen in ticketing exports into any existing table at known rates, and the round trips
measure how much a cleaning step restores. Every draw is a hash of a salt and the row key
(:mod:`matchday.functions.draws`), so the planted rows do not depend on partitioning, row order
or reruns.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.datetimes import encode_timestamp, with_clean_datetime
from matchday.functions.draws import draw_hash, draw_unit
from matchday.functions.labels import canonical_category
from matchday.functions.sqltext import clean_cte_sql, hash_sql
from matchday.session import cut_lineage

#: Category weights of the planted true category, in this order.
CATEGORY_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("Adult", 0.68),
    ("Youth", 0.14),
    ("Senior", 0.11),
    ("Invitation", 0.07),
)

#: Surface spellings planted for each category (English, Dutch, French; case and trailing spaces).
LABEL_VARIANTS: dict[str, tuple[str, ...]] = {
    "Adult": ("Adult", "adult", "ADULT", "Volwassene", "Volwassene ", "Adulte"),
    "Youth": ("Youth", "Jeugd", "youth", "Jeune"),
    "Senior": ("Senior", "Senior ", "Senioren"),
    "Invitation": ("Invitation", "Uitnodiging", "INVITATION", "Invitation "),
}

#: Number of encodings of :func:`matchday.functions.datetimes.encode_timestamp`.
ENCODINGS = 7


def _threshold(rate: float) -> int:
    return int(round(rate * 10000))


def inject_nulls(df: DataFrame, column: str, key: str, rate: float, salt: str) -> DataFrame:
    """Blank ``column`` where ``draw_unit(salt, key) < rate * 10000``; every other value unchanged."""
    dtype = df.schema[column].dataType
    blanked = F.when(draw_unit(salt, key) < _threshold(rate), F.lit(None).cast(dtype)).otherwise(F.col(column))
    return df.withColumn(column, blanked)


def scramble_timestamps(df: DataFrame, ts_col: str, key: str, out_col: str = "encoded") -> DataFrame:
    """Add ``out_col``: ``ts_col`` encoded by ``pmod(key, 7)`` into one of the seven encodings."""
    return df.withColumn(out_col, encode_timestamp(ts_col, F.pmod(F.col(key), F.lit(ENCODINGS))))


def inject_label_variants(
    df: DataFrame,
    key: str = "ticket_line_id",
    variants: dict[str, tuple[str, ...]] | None = None,
    weights: tuple[tuple[str, float], ...] = CATEGORY_WEIGHTS,
) -> DataFrame:
    """``key``, a weighted true ``category_canonical`` and one of its spellings as ``category_label``.

    The category comes from ``draw_unit('cat', key)`` against cumulative weights; the spelling
    is item ``draw_hash('spell', key) mod n`` of the category's ``n`` variants.
    """
    variants = LABEL_VARIANTS if variants is None else variants
    u = draw_unit("cat", key)
    chain = None
    cum = 0
    for i, (category, weight) in enumerate(weights):
        cum += _threshold(weight)
        if i == len(weights) - 1:
            chain = chain.otherwise(F.lit(category)) if chain is not None else F.lit(category)
        else:
            cond = u < cum
            chain = F.when(cond, F.lit(category)) if chain is None else chain.when(cond, F.lit(category))
    spell = draw_hash("spell", key)
    label = None
    for category, names in variants.items():
        pick = F.element_at(F.array(*[F.lit(v) for v in names]), (F.pmod(spell, F.lit(len(names))) + 1).cast("int"))
        cond = F.col("category_canonical") == category
        label = F.when(cond, pick) if label is None else label.when(cond, pick)
    return df.select(key, chain.alias("category_canonical")).select(key, "category_canonical", label.alias("category_label"))


def dense_index(df: DataFrame, col: str, index_col: str = "_idx") -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 0..N-1 by ascending ``col``, without one-partition windows.

    A range shuffle sorts the values across partitions; each row gets its position inside its
    partition from ``monotonically_increasing_id`` and the partition's offset from a table with
    one row per partition. The sorted ids are written to the checkpoint folder first, so both
    uses see the same partitions. Returns the indexed frame and N.
    """
    sorted_ids = df.select(col).orderBy(col).withColumn("_mid", F.monotonically_increasing_id())
    sorted_ids = cut_lineage(sorted_ids.withColumn("_part", F.shiftright("_mid", 33)))
    counts = sorted_ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias(
            "_off"
        ),
    )
    total = sorted_ids.count()
    indexed = sorted_ids.join(F.broadcast(offsets), "_part", "inner").select(
        col, (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_part"), 33)).alias(index_col)
    )
    return indexed, total


def _catalogue_ids(products: DataFrame, product_type: str) -> DataFrame:
    return products.filter(F.col("product_type") == product_type).select("product_id")


def sample_transfers(
    lines: DataFrame, products: DataFrame, fans: DataFrame, rate: float = 0.11, salt: str = "move", to_salt: str = "to"
) -> DataFrame:
    """Whole-ticket transfers of single-match tickets at ``rate``, each to a drawn recipient.

    A ``Match`` line is chosen when ``draw_unit(salt, id) < rate * 10000``; its recipient is fan
    number ``draw_hash(to_salt, id) mod N`` by ascending ``fan_id``. Self-transfers are dropped.
    """
    fan_index, n = dense_index(fans, "fan_id")
    if n == 0:
        return lines.limit(0).select(
            "ticket_line_id",
            F.lit(None).cast("long").alias("product_id"),
            F.col("purchaser_fan_id").alias("from_fan_id"),
            F.lit(None).cast("long").alias("to_fan_id"),
        )
    chosen = (
        lines.join(_catalogue_ids(products, "Match"), "product_id", "left_semi")
        .filter(draw_unit(salt, "ticket_line_id") < _threshold(rate))
        .select("ticket_line_id", "purchaser_fan_id", F.pmod(draw_hash(to_salt, "ticket_line_id"), F.lit(n)).alias("_idx"))
    )
    out = chosen.join(fan_index, "_idx", "inner").select(
        "ticket_line_id",
        F.lit(None).cast("long").alias("product_id"),
        F.col("purchaser_fan_id").alias("from_fan_id"),
        F.col("fan_id").alias("to_fan_id"),
    )
    return out.filter(F.col("from_fan_id").isNull() | (F.col("to_fan_id") != F.col("from_fan_id")))


#: Buckets of the 32-bit draw used to find each match's selection boundary (draw >> 16).
_DRAW_BUCKET_SHIFT = 16


def sample_seat_shares(
    lines: DataFrame,
    products: DataFrame,
    fans: DataFrame,
    rate: float = 0.05,
    salt: str = "lend",
    to_salt: str = "to",
) -> DataFrame:
    """Lend exactly ``floor(rate * S)`` of the ``S`` season seats for each match.

    For each match the seats with the smallest ``draw_hash(salt, line:match)`` are chosen, ties
    by smaller line id; the recipient is fan number ``draw_hash(to_salt, line:match) mod N``.

    The (seat, match) pairs come from exploding the list of matches (a catalogue dimension)
    onto each seat. The exact top ``k`` per match is found without ranking a whole match in one
    task: a histogram of the draws over 65,536 buckets per match (a map-side partial count)
    gives the bucket where the running count reaches ``k``. Drawing again costs less than storing
    every pair, so only pairs up to that bucket are kept, about as many as are lent. Those below it
    are chosen, and those inside it are ranked to take the remainder.
    """
    season = lines.join(_catalogue_ids(products, "SeasonTicket"), "product_id", "left_semi").select(
        "ticket_line_id", "purchaser_fan_id"
    )
    s = season.count()
    k = int(Fraction(str(rate)) * s)
    match_ids = [r["product_id"] for r in _catalogue_ids(products, "Match").distinct().collect()]
    if k == 0 or not match_ids:
        return season.limit(0).select(
            "ticket_line_id",
            F.lit(None).cast("long").alias("product_id"),
            F.col("purchaser_fan_id").alias("from_fan_id"),
            F.lit(None).cast("long").alias("to_fan_id"),
        )
    pairs = season.select(
        "ticket_line_id", "purchaser_fan_id", F.explode(F.array(*[F.lit(int(m)).cast("long") for m in match_ids])).alias("product_id")
    ).withColumn("_h", draw_hash(salt, "ticket_line_id", "product_id"))
    pairs = pairs.withColumn("_bucket", F.shiftright("_h", _DRAW_BUCKET_SHIFT))
    histogram = pairs.groupBy("product_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("product_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundary = (
        histogram.withColumn("_cum", F.sum("_n").over(running))
        .filter(F.col("_cum") >= k)
        .groupBy("product_id")
        .agg(F.min(F.struct("_bucket", (F.col("_cum") - F.col("_n")).alias("_before"))).alias("_b"))
        .select("product_id", F.col("_b._bucket").alias("_edge"), (F.lit(k) - F.col("_b._before")).alias("_take"))
    )
    # One row per match: the boundary table is bounded by the catalogue.
    placed = cut_lineage(pairs.join(F.broadcast(boundary), "product_id", "inner").filter(F.col("_bucket") <= F.col("_edge")))
    below = placed.filter(F.col("_bucket") < F.col("_edge"))
    edge = placed.filter(F.col("_bucket") == F.col("_edge"))
    order = Window.partitionBy("product_id").orderBy("_h", "ticket_line_id")
    edge = edge.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= F.col("_take")).drop("_rank")
    chosen = below.unionByName(edge)
    fan_index, n = dense_index(fans, "fan_id")
    chosen = chosen.select(
        "ticket_line_id",
        "product_id",
        "purchaser_fan_id",
        F.pmod(draw_hash(to_salt, "ticket_line_id", "product_id"), F.lit(max(n, 1))).alias("_idx"),
    )
    return chosen.join(fan_index, "_idx", "inner").select(
        "ticket_line_id",
        "product_id",
        F.col("purchaser_fan_id").alias("from_fan_id"),
        F.col("fan_id").alias("to_fan_id"),
    )


def restored_datetimes(scans: DataFrame) -> DataFrame:
    """Clean the ``encoded`` times of ``scans`` again and count those that equal ``scanned_at_clean``.

    ``scans`` has the columns that ``scramble_timestamps`` gives. Per mode (``scan_id mod 7``): rows, exact returns, returns to the minute, and NULLs.
    """
    # Rows without a clean time are counted out inside the aggregation rather than filtered
    # first: a filter on the cleaned column would be pushed below the cleaning projection and
    # inline the whole cascade into the predicate.
    back = with_clean_datetime(scans, "encoded", "b")
    t, b = F.col("scanned_at_clean"), F.col("b")
    minute = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second(t))
    flags = back.select(
        F.pmod(F.col("scan_id"), F.lit(ENCODINGS)).cast("int").alias("mode"),
        t.isNotNull().cast("int").alias("_row"),
        (b == t).cast("int").alias("_exact"),
        ((b != t) & (b == minute)).cast("int").alias("_minute"),
        (t.isNotNull() & b.isNull()).cast("int").alias("_null"),
    )
    counted = flags.groupBy("mode").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in (("_row", "rows"), ("_exact", "exact"), ("_minute", "to_minute"), ("_null", "nulled"))]
    )
    return counted.filter(F.col("rows") > 0)


def restored_labels(lines: DataFrame) -> DataFrame:
    """Map each ``category_label`` and count, per true category, the lines mapped to it."""
    return lines.groupBy("category_canonical").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(canonical_category("category_label") == F.col("category_canonical")).alias("restored"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# injection queries return; tests compare the operators with it.

PLANTED_MISSING_IDENTIFIERS_SQL = f"""
SELECT scan_id, product_id,
       CASE WHEN {hash_sql("'ident:' || CAST(scan_id AS VARCHAR)")} % 10000 < 620 THEN NULL ELSE ticket_identifier END AS ticket_identifier,
       scanned_at, gate
FROM access_scan
"""


def _encoded_sql(ts: str, key: str) -> str:
    t = f"strftime({ts}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN {ts} IS NULL THEN NULL ELSE CASE (({key} % 7) + 7) % 7
      WHEN 0 THEN {t}
      WHEN 1 THEN strftime({ts}, '%Y-%m-%d') || chr(160) || strftime({ts}, '%H:%M:%S')
      WHEN 2 THEN strftime({ts}, '%Y-%m-%dT%H:%M:%SZ')
      WHEN 3 THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S') || '+02:00'
      WHEN 4 THEN strftime({ts}, '%d/%m/%Y %H:%M:%S')
      WHEN 5 THEN strftime({ts}, '%Y-%m-%d %H:%M')
      ELSE '0000-00-00 00:00:00' END END"""


_CLEAN_SCANS = f"""
src AS (SELECT row_number() OVER () AS _rid, * FROM access_scan), {clean_cte_sql("src", "scanned_at")},
clean AS (SELECT s._rid, s.scan_id, c_best.ts AS scanned_at_clean FROM src s LEFT JOIN c_best USING (_rid))"""

SCRAMBLED_SCAN_TIMES_SQL = f"""
WITH {_CLEAN_SCANS}
SELECT scan_id, scanned_at_clean, {_encoded_sql("scanned_at_clean", "scan_id")} AS encoded FROM clean
"""

_CATEGORY_DRAW = hash_sql("'cat:' || CAST(ticket_line_id AS VARCHAR)") + " % 10000"
_SPELL_DRAW = hash_sql("'spell:' || CAST(ticket_line_id AS VARCHAR)")

PLANTED_LABEL_VARIANTS_SQL = f"""
WITH c AS (
  SELECT ticket_line_id,
         CASE WHEN {_CATEGORY_DRAW} < 6800 THEN 'Adult' WHEN {_CATEGORY_DRAW} < 8200 THEN 'Youth'
              WHEN {_CATEGORY_DRAW} < 9300 THEN 'Senior' ELSE 'Invitation' END AS category_canonical,
         {_SPELL_DRAW} AS h
  FROM ticket_line
)
SELECT ticket_line_id, category_canonical,
       CASE category_canonical
         WHEN 'Adult' THEN ['Adult', 'adult', 'ADULT', 'Volwassene', 'Volwassene ', 'Adulte'][h % 6 + 1]
         WHEN 'Youth' THEN ['Youth', 'Jeugd', 'youth', 'Jeune'][h % 4 + 1]
         WHEN 'Senior' THEN ['Senior', 'Senior ', 'Senioren'][h % 3 + 1]
         ELSE ['Invitation', 'Uitnodiging', 'INVITATION', 'Invitation '][h % 4 + 1] END AS category_label
FROM c
"""

_FAN_NUMBERS = "fans AS (SELECT fan_id, row_number() OVER (ORDER BY fan_id) - 1 AS k, COUNT(*) OVER () AS n FROM fan)"

SAMPLED_TRANSFERS_SQL = f"""
WITH {_FAN_NUMBERS},
chosen AS (
  SELECT l.ticket_line_id, l.purchaser_fan_id, {hash_sql("'to:' || CAST(l.ticket_line_id AS VARCHAR)")} AS h
  FROM ticket_line l JOIN product_catalogue p ON p.product_id = l.product_id
  WHERE p.product_type = 'Match' AND {hash_sql("'move:' || CAST(l.ticket_line_id AS VARCHAR)")} % 10000 < 1100
)
SELECT c.ticket_line_id, CAST(NULL AS BIGINT) AS product_id, c.purchaser_fan_id AS from_fan_id, f.fan_id AS to_fan_id
FROM chosen c JOIN fans f ON f.k = c.h % f.n
WHERE c.purchaser_fan_id IS NULL OR f.fan_id <> c.purchaser_fan_id
"""

SAMPLED_SEAT_SHARES_SQL = f"""
WITH {_FAN_NUMBERS},
season AS (
  SELECT l.ticket_line_id, l.purchaser_fan_id FROM ticket_line l JOIN product_catalogue p ON p.product_id = l.product_id
  WHERE p.product_type = 'SeasonTicket'
),
k AS (SELECT CAST(floor(COUNT(*) / 20) AS BIGINT) AS k FROM season),
pairs AS (
  SELECT s.ticket_line_id, s.purchaser_fan_id, m.product_id,
         {hash_sql("'lend:' || CAST(s.ticket_line_id AS VARCHAR) || ':' || CAST(m.product_id AS VARCHAR)")} AS h,
         {hash_sql("'to:' || CAST(s.ticket_line_id AS VARCHAR) || ':' || CAST(m.product_id AS VARCHAR)")} AS h_to
  FROM season s CROSS JOIN (SELECT product_id FROM product_catalogue WHERE product_type = 'Match') m
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY h, ticket_line_id) AS r FROM pairs)
SELECT r.ticket_line_id, r.product_id, r.purchaser_fan_id AS from_fan_id, f.fan_id AS to_fan_id
FROM ranked r JOIN fans f ON f.k = r.h_to % f.n
WHERE r.r <= (SELECT k FROM k)
"""
