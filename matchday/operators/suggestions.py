"""Proposals for what exact matching leaves over. They change no mapping and no attendance; people decide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.labels import CATEGORY_SYNONYMS, UNMAPPED, canonical_category, label_key
from matchday.functions.sqltext import category_sql, label_key_sql


def unmapped_label_suggestions(lines: DataFrame, synonyms: dict[str, tuple[str, ...]] | None = None, most: int = 2) -> DataFrame:
    """For each label that no synonym covers, the category of the closest spelling: ``label, lines, distance, category``.

    ``distance`` counts the characters to insert, delete or replace, and is NULL beyond ``most``.
    ``category`` is NULL, too, if equally close spellings disagree. Lines are added up by label first,
    so each distinct label is compared once with the list of spellings.
    """
    synonyms = CATEGORY_SYNONYMS if synonyms is None else synonyms
    unmapped = lines.filter(canonical_category("category_label", synonyms) == UNMAPPED).select(label_key("category_label").alias("label"))
    labels = unmapped.filter("label != ''").groupBy("label").agg(F.count(F.lit(1)).alias("lines"))
    known = [F.struct(F.levenshtein("label", F.lit(s), most).alias("distance"), F.lit(category).alias("category")) for category, keys in synonyms.items() for s in keys]
    near = labels.select("label", "lines", F.filter(F.array(*known), lambda k: k["distance"] >= 0).alias("_near"))
    closest = near.withColumn("distance", F.array_min(F.transform("_near", lambda k: k["distance"])))
    categories = F.array_distinct(F.transform(F.filter("_near", lambda k: k["distance"] == F.col("distance")), lambda k: k["category"]))
    return closest.select("label", "lines", "distance", F.when(F.size(categories) == 1, F.get(categories, F.lit(0))).alias("category"))


def orphan_barcode_candidates(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """For each scanned barcode that no ticket has, the tickets it may have been meant for.

    Returns ``ticket_identifier, scans, difference, candidates, ticket_line_id``. Outer spaces are
    ignored; then a ticket's barcode must be equal (``difference`` 0) or, if none is, differ in one
    character (1). The ticket is named only if it is the single candidate.

    An orphan is read again with each of its characters replaced in turn by every character that
    tickets of its length have, and each of these readings is looked up among the barcodes of the
    tickets. So only the orphans, which are few, are multiplied, and each ticket is dealt out once.
    """
    named = lines.filter("ticket_identifier IS NOT NULL")
    seen = scans.filter("ticket_identifier IS NOT NULL").groupBy("ticket_identifier").agg(F.count_distinct("scan_id").alias("scans"))
    # Stored barcodes are far smaller than in memory, and readings outnumber their orphans: sizes estimated from files
    # would have them broadcast when they don't fit. Hence the merge joins.
    known = named.select("ticket_identifier").distinct().hint("merge")
    orphans = seen.join(known, "ticket_identifier", "left_anti").withColumn("_text", F.trim("ticket_identifier", F.lit(" ")))
    texts = named.select("ticket_line_id", F.trim("ticket_identifier", F.lit(" ")).alias("_line_text")).filter("_line_text != ''")
    # Tickets by barcode first: a barcode on very many lines is then compared once.
    tickets = texts.groupBy("_line_text").agg(F.count(F.lit(1)).alias("_lines"), F.min("ticket_line_id").alias("_line"))

    # Barcodes have few lengths, at most as many as the longest has characters.
    letters = texts.select(F.char_length("_line_text").alias("_length"), F.explode(F.array_distinct(F.split("_line_text", ""))).alias("_letter")).filter("_letter != ''")
    alphabets = letters.distinct().groupBy("_length").agg(F.collect_list("_letter").alias("_letters"))
    places = orphans.join(F.broadcast(alphabets), F.char_length("_text") == F.col("_length")).select("ticket_identifier", "_text", "_letters", F.explode(F.sequence(F.lit(1), "_length")).alias("_place"))
    replaced = places.select("ticket_identifier", "_text", "_place", F.explode("_letters").alias("_letter")).withColumn("_difference", F.expr("int(substr(_text, _place, 1) != _letter)"))
    # With its own first character in place, the text is read as it is, once.
    readings = replaced.filter("_difference = 1 OR _place = 1").select("ticket_identifier", "_difference", F.expr("concat(left(_text, _place - 1), _letter, substr(_text, _place + 1))").alias("_line_text"))
    found = readings.hint("merge").join(tickets, "_line_text").groupBy("ticket_identifier", "_difference").agg(F.sum("_lines").alias("_candidates"), F.min("_line").alias("_line"))
    best = found.groupBy("ticket_identifier").agg(F.min(F.struct("_difference", "_candidates", "_line")).alias("_best"))
    return orphans.join(best, "ticket_identifier", "left").select(
        "ticket_identifier",
        "scans",
        F.col("_best._difference").alias("difference"),
        F.coalesce("_best._candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("_best._candidates") == 1, F.col("_best._line")).alias("ticket_line_id"),
    )


# Reference SQL (DuckDB, tables registered as views under their names): all pairs are compared. DuckDB
# counts bytes, so characters beyond ASCII stand as one question mark each.

_SPELLINGS_SQL = ", ".join(f"('{s}', '{category}')" for category, keys in CATEGORY_SYNONYMS.items() for s in keys)

UNMAPPED_LABEL_SUGGESTIONS_SQL = f"""
WITH labels AS (
  SELECT {label_key_sql("category_label")} AS label, COUNT(*) AS lines FROM ticket_line
  WHERE {category_sql("category_label")} = 'Unmapped' GROUP BY 1 HAVING label <> ''
),
near AS (
  SELECT label, category, d, min(d) OVER (PARTITION BY label) AS least
  FROM (SELECT label, s.category, levenshtein(regexp_replace(label, '[^ -~]', '?', 'g'), s.spelling) AS d FROM labels, (VALUES {_SPELLINGS_SQL}) s(spelling, category))
)
SELECT l.label, l.lines, CAST(CASE WHEN any_value(least) <= 2 THEN any_value(least) END AS INT) AS distance,
  CASE WHEN any_value(least) <= 2 AND COUNT(DISTINCT category) = 1 THEN any_value(category) END AS category
FROM labels l JOIN near n ON n.label = l.label AND n.d = n.least GROUP BY 1, 2
"""

ORPHAN_BARCODE_CANDIDATES_SQL = """
WITH orphans AS (
  SELECT ticket_identifier, COUNT(DISTINCT scan_id) AS scans, trim(ticket_identifier, ' ') AS t FROM access_scan
  WHERE ticket_identifier IS NOT NULL AND ticket_identifier NOT IN (SELECT ticket_identifier FROM ticket_line WHERE ticket_identifier IS NOT NULL) GROUP BY 1
),
tickets AS (SELECT ticket_line_id, trim(ticket_identifier, ' ') AS u FROM ticket_line WHERE ticket_identifier IS NOT NULL),
pairs AS (SELECT o.ticket_identifier, l.ticket_line_id, hamming(o.t, l.u) AS d FROM orphans o JOIN tickets l ON length(o.t) = length(l.u) AND o.t <> '' AND hamming(o.t, l.u) <= 1),
best AS (SELECT *, min(d) OVER (PARTITION BY ticket_identifier) AS least FROM pairs)
SELECT o.ticket_identifier, o.scans, CAST(any_value(b.least) AS INT) AS difference, COUNT(b.ticket_line_id) AS candidates,
  CASE WHEN COUNT(b.ticket_line_id) = 1 THEN any_value(b.ticket_line_id) END AS ticket_line_id
FROM orphans o LEFT JOIN best b ON b.ticket_identifier = o.ticket_identifier AND b.d = b.least GROUP BY 1, 2
"""
