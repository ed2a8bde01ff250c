"""Who held a ticket at the moment it was scanned.

Plain resolution ignores when a hand-over was recorded. Here scans and hand-overs of each ticket are
merged in order of time, and every scan looks back to the latest hand-over before it, so a transfer
recorded after a match doesn't rewrite who attended. One shuffle by ticket serves both kinds of
hand-over, and the work grows with rows times their sorting, however long a ticket's chain is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.datetimes import with_clean_datetime
from matchday.functions.sqltext import clean_cte_sql
from matchday.operators.resolution import NULL_SPREAD, RESOLUTIONS, hot_barcodes, link_scans

#: Order within a ticket: hand-overs without a time come first, scans without one last.
_UNTIMED_CHANGE, _TIMED, _UNTIMED_SCAN = 0, 1, 2


def _latest(fan: Column, *keys: str) -> Column:
    """The last known ``fan`` up to the current row; at equal times hand-overs precede scans, and the greater fan id decides."""
    order = Window.partitionBy(*keys).orderBy("_turn", "_at", "_is_scan", "_to")
    return F.last(fan, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def holders_at_entry(scans: DataFrame, lines: DataFrame, transfers: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each distinct scan and ticket line with the person who held the ticket then.

    The latest seat share for the scan's match decides, else the latest whole-ticket transfer, else
    the purchaser. A hand-over counts unless it is known to be later than the scan; one without a
    recipient never does. Scans that link to nothing stay, with the outcomes of plain resolution.

    A barcode on more than ``hot_rows`` scans is dealt over several lanes, each of which gets all the
    hand-overs of its tickets; so no task receives all scans of one ticket.
    """
    hot = F.broadcast(hot_barcodes(scans, "ticket_identifier", hot_rows))
    linked = with_clean_datetime(link_scans(scans, lines, hot_rows, also=("scanned_at",)), "scanned_at", "_at")
    # NULL-free lanes: unlinked scans meet no hand-over and are spread over many lanes of the NULL ticket.
    lanes = F.when(F.col("ticket_line_id").isNull(), F.lit(NULL_SPREAD)).otherwise(F.coalesce("_buckets", F.lit(1)))
    asked = linked.join(hot, F.col("ticket_identifier") == F.col("_hot_id"), "left").select(
        "scan_id",
        "ticket_line_id",
        "product_id",
        "purchaser_fan_id",
        F.col("ticket_identifier").isNull().alias("_no_identifier"),
        F.pmod(F.xxhash64("scan_id"), lanes).alias("_lane"),
        F.when(F.col("_at").isNull(), _UNTIMED_SCAN).otherwise(_TIMED).alias("_turn"),
        "_at",
        F.lit(True).alias("_is_scan"),
    )
    split = lines.join(hot, F.col("ticket_identifier") == F.col("_hot_id")).select("ticket_line_id", "_buckets").distinct()
    moves = with_clean_datetime(transfers.filter("ticket_line_id IS NOT NULL AND to_fan_id IS NOT NULL"), "transferred_at", "_at")
    changes = moves.join(split, "ticket_line_id", "left").select(
        "ticket_line_id",
        "product_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_buckets", F.lit(1)) - 1)).alias("_lane"),
        F.when(F.col("_at").isNull(), _UNTIMED_CHANGE).otherwise(_TIMED).alias("_turn"),
        "_at",
        F.lit(False).alias("_is_scan"),
        F.col("to_fan_id").alias("_to"),
    )
    merged = asked.unionByName(changes, allowMissingColumns=True)
    # By ticket first: the narrower window then finds its rows where they are.
    merged = merged.withColumn("_whole", _latest(F.when(F.col("product_id").isNull(), F.col("_to")), "ticket_line_id", "_lane"))
    merged = merged.withColumn("_share", _latest(F.when(F.col("product_id").isNotNull(), F.col("_to")), "ticket_line_id", "_lane", "product_id"))
    outcome = (
        F.when(F.col("_no_identifier"), RESOLUTIONS[0])
        .when(F.col("ticket_line_id").isNull(), RESOLUTIONS[1])
        .when(F.col("_share").isNotNull(), RESOLUTIONS[2])
        .when(F.col("_whole").isNotNull(), RESOLUTIONS[3])
        .otherwise(RESOLUTIONS[4])
    )
    held = merged.filter("_is_scan").select(
        "scan_id", "ticket_line_id", "product_id", "purchaser_fan_id", F.coalesce("_share", "_whole", "purchaser_fan_id").alias("attendee_fan_id"), outcome.alias("resolution")
    )
    return held.dropDuplicates(["scan_id", "ticket_line_id"])


#: Reference SQL (DuckDB, tables registered as views under their names): every link is compared with
#: every hand-over of its ticket.
HOLDERS_AT_ENTRY_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS _rid, * FROM access_scan), {clean_cte_sql("s", "scanned_at", "a")},
m AS (SELECT row_number() OVER () AS _rid, * FROM ticket_transfer WHERE to_fan_id IS NOT NULL), {clean_cte_sql("m", "transferred_at", "b")},
links AS (
  SELECT DISTINCT s.scan_id, l.ticket_line_id, s.product_id, l.purchaser_fan_id, s.ticket_identifier, a_best.ts AS scanned
  FROM s LEFT JOIN ticket_line l USING (ticket_identifier) LEFT JOIN a_best USING (_rid)
),
moves AS (SELECT m.*, COALESCE(b_best.ts, TIMESTAMP '0001-01-01') AS moved FROM m LEFT JOIN b_best USING (_rid)),
held AS (
  SELECT k.*,
    (SELECT arg_max(to_fan_id, (moved, to_fan_id)) FROM moves m WHERE m.ticket_line_id = k.ticket_line_id AND m.product_id = k.product_id AND (scanned IS NULL OR moved <= scanned)) AS share,
    (SELECT arg_max(to_fan_id, (moved, to_fan_id)) FROM moves m WHERE m.ticket_line_id = k.ticket_line_id AND m.product_id IS NULL AND (scanned IS NULL OR moved <= scanned)) AS whole
  FROM links k
)
SELECT scan_id, ticket_line_id, product_id, purchaser_fan_id, COALESCE(share, whole, purchaser_fan_id) AS attendee_fan_id,
  CASE WHEN ticket_identifier IS NULL THEN 'unattributable_no_identifier' WHEN ticket_line_id IS NULL THEN 'unattributable_orphan_identifier'
       WHEN share IS NOT NULL THEN 'resolved_seat_share' WHEN whole IS NOT NULL THEN 'resolved_transfer' ELSE 'resolved_purchaser' END AS resolution
FROM held
"""
