"""Scan resolution: who actually came through the turnstile.

A scan carries only a barcode. It is linked to ticket lines by identifier; a one-fixture seat
share of that ticket for the scan's fixture beats a whole-ticket transfer, which beats the
purchaser. A scan that cannot be linked is kept and labelled, never dropped or guessed.
Transfers have no key and barcodes are not unique, so duplicates fan a scan out into several
rows; that is kept and exposed by :func:`scan_fanout`.

Plan shape. The scan table is the largest input, so it is shuffled exactly once: the ticket
side is first assembled into *entitlement rows* keyed by identifier (line, purchaser, whole
transfer recipient, and either one seat share or none), and scans meet them in a single left
join on the identifier with a residual condition that picks the share for the scan's fixture,
or the share-less row when the ticket has no share for it. Scans without an identifier (about
6% of them) would all hash to one shuffle partition; a salt spreads them over many, and they
match nothing by construction. A hot non-NULL identifier is left to adaptive execution, which
splits skewed partitions of the streamed side of a left outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.datetimes import with_clean_datetime

#: Number of shuffle keys the NULL-identifier scans are spread over: enough that even a few
#: percent of a very large scan table splits into partitions of ordinary size.
NULL_SPREAD = 8192

#: Rows per barcode above which the barcode's entitlement rows are split across buckets.
HOT_KEY_ROWS = 100_000

RESOLUTIONS = (
    "unattributable_no_identifier",
    "unattributable_orphan_identifier",
    "resolved_seat_share",
    "resolved_transfer",
    "resolved_purchaser",
)


def _spread(key: Column, row_id: Column) -> Column:
    """Secondary join key: 0 for rows with a key, a hash bucket for rows without one."""
    return F.when(key.isNull(), F.pmod(F.xxhash64(row_id), F.lit(NULL_SPREAD))).otherwise(F.lit(0).cast("long"))


def _zero(key: Column) -> Column:
    """The secondary join key of the ticket side: always 0, written so that the optimizer cannot
    fold it into a filter, which would drop it from the shuffle keys and send every scan without
    an identifier to one partition."""
    return F.pmod(F.xxhash64(key), F.lit(1))


def _salted_scans(scans: DataFrame, scan_cols: list[str], hot: DataFrame) -> DataFrame:
    """Scans with their join salt: one spread bucket if cold, one copy per bucket if hot."""
    marked = scans.select(*scan_cols).join(F.broadcast(hot), F.col("ticket_identifier") == F.col("_hot_id"), "left")
    salts = F.when(F.col("_hot_id").isNull(), F.array(_spread(F.col("ticket_identifier"), F.col("scan_id")))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1)
    )
    return marked.select(*scan_cols, "_hot_id", F.explode(salts).alias("_salt"))


def _salted_side(df: DataFrame, key: str, hot: DataFrame, salt_name: str) -> DataFrame:
    """Ticket-side rows with their join salt: the line's bucket for hot barcodes, else 0."""
    return df.join(F.broadcast(hot), F.col(key) == F.col("_hot_id"), "left").select(
        *df.columns,
        F.when(F.col("_hot_id").isNotNull(), F.pmod(F.xxhash64("ticket_line_id"), F.col("_buckets")))
        .otherwise(_zero(F.col(key)))
        .alias(salt_name),
    )


def link_scans(scans: DataFrame, lines: DataFrame, hot_rows: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Each scan with every ticket line of exactly its identifier; unmatched scans kept with NULLs.

    ``also`` names further scan columns to keep.

    Barcodes held by more than ``hot_rows`` lines are split across buckets as in
    :func:`resolve_scans`.
    """
    cols = ["scan_id", "product_id", "ticket_identifier", "gate", *also]
    hot = hot_barcodes(lines, "ticket_identifier", hot_rows)
    lk = lines.filter(F.col("ticket_identifier").isNotNull()).select(
        F.col("ticket_identifier").alias("_lid"), "ticket_line_id", "purchaser_fan_id"
    )
    lk = _salted_side(lk, "_lid", hot, "_lsalt")
    c = F.col
    joined = _salted_scans(scans, cols, hot).join(lk, (c("ticket_identifier") == c("_lid")) & (c("_salt") == c("_lsalt")), "left")
    joined = joined.filter(c("_hot_id").isNull() | c("_lid").isNotNull())
    return joined.select(*cols, "ticket_line_id", "purchaser_fan_id")


def entitlements(lines: DataFrame, transfers: DataFrame, with_times: bool = False) -> DataFrame:
    """Entitlement rows keyed by identifier, one per (line, whole transfer or none, share or none).

    Columns: ``_eid`` (identifier), ``ticket_line_id``, ``purchaser_fan_id``, ``whole_fan_id``,
    ``share_product_id``, ``share_fan_id``, ``shared_products`` (the fixtures the ticket has any
    share for) and ``_hit``; with ``with_times`` also the raw ``whole_at`` and ``share_at``.
    Every join here is on ``ticket_line_id`` over the ticket side only, so they share one
    partitioning and the scans are not involved.
    """
    tr = transfers.filter(F.col("ticket_line_id").isNotNull())
    whole_cols = [F.col("to_fan_id").alias("whole_fan_id")]
    share_cols = [F.col("product_id").alias("share_product_id"), F.col("to_fan_id").alias("share_fan_id")]
    if with_times:
        whole_cols.append(F.col("transferred_at").alias("whole_at"))
        share_cols.append(F.col("transferred_at").alias("share_at"))
    wholes = tr.filter(F.col("product_id").isNull()).select("ticket_line_id", *whole_cols)
    shares = tr.filter(F.col("product_id").isNotNull()).select("ticket_line_id", *share_cols)
    # At most one entry per fixture, so the set is bounded by the number of matches.
    shared = shares.groupBy("ticket_line_id").agg(F.collect_set("share_product_id").alias("shared_products"))
    # Every ticket with shares gets its share rows plus one share-less row that carries the set
    # (only that row is tested against it); a ticket without shares gets its share-less row
    # from the outer join below. One pass over each input.
    marker_cols = [F.lit(None).cast("long").alias("share_product_id"), F.lit(None).cast("long").alias("share_fan_id")]
    if with_times:
        marker_cols.append(F.lit(None).cast("string").alias("share_at"))
    share_side = shared.select("ticket_line_id", "shared_products", *marker_cols).unionByName(
        shares.select("*", F.lit(None).cast("array<bigint>").alias("shared_products"))
    )
    return (
        lines.filter(F.col("ticket_identifier").isNotNull())
        .select(F.col("ticket_identifier").alias("_eid"), "ticket_line_id", "purchaser_fan_id")
        .join(wholes, "ticket_line_id", "left")
        .join(share_side, "ticket_line_id", "left")
        .withColumn("_hit", F.lit(True))
    )


def hot_barcodes(df: DataFrame, key: str, hot_rows: int | None = None) -> DataFrame:
    """Barcodes held by more than ``hot_rows`` rows of ``df``, with the bucket count to split them.

    ``(_hot_id, _buckets)`` with ``_buckets = ceil(rows / hot_rows)``. At most
    ``rows / hot_rows`` barcodes qualify, which bounds the table that is broadcast.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > hot_rows)
        .select(F.col(key).alias("_hot_id"), F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("long").alias("_buckets"))
    )


def _attach(
    scans: DataFrame, lines: DataFrame, transfers: DataFrame, scan_cols: list[str], with_times: bool = False, hot_rows: int | None = None
) -> DataFrame:
    # Hot barcodes are counted on the ticket lines: a cheap aggregation of one table, instead of
    # a second build of the entitlement rows.
    hot = hot_barcodes(lines, "ticket_identifier", hot_rows)
    return _attach_to(scans, entitlements(lines, transfers, with_times), scan_cols, hot)


def _entitled_at_fixture() -> Column:
    """Whether an entitlement row is the one for the scan's fixture: its share, or the share-less row if it has none."""
    c = F.col
    shared = F.coalesce(F.array_contains(c("shared_products"), c("product_id")), F.lit(False))
    return (c("share_product_id") == c("product_id")) | (c("share_product_id").isNull() & ~shared)


def _attach_to(scans: DataFrame, ent: DataFrame, scan_cols: list[str], hot: DataFrame) -> DataFrame:
    """Left-join scans to entitlement rows on the barcode, choosing the share for the fixture.

    Barcodes listed in ``hot`` (see :func:`hot_barcodes`) are split: their entitlement rows are
    spread over the barcode's buckets by ticket line, and each of their scans is copied once
    per bucket, so no task receives all rows of one barcode. Such a barcode has rows for at
    least one line, and every line of it matches a scan through its share or share-less rows,
    so dropping the copies that found nothing loses no scan and adds none. Scans without a
    barcode keep their spread salt.
    """
    s = _salted_scans(scans, scan_cols, hot)
    e = _salted_side(ent, "_eid", hot, "_esalt")
    # Column names on the two sides are distinct, so plain names are unambiguous even where the
    # hot-barcode table is derived from the entitlement rows themselves.
    c = F.col
    cond = (
        (c("ticket_identifier") == c("_eid"))
        & (c("_salt") == c("_esalt"))
        & _entitled_at_fixture()
    )
    # A copy of a hot scan meets only the lines in its bucket; copies in buckets without any of
    # its lines find nothing and are dropped, the scan itself always matches in some bucket.
    return s.join(e, cond, "left").filter(c("_hot_id").isNull() | c("_hit").isNotNull())


def resolve_with(scans: DataFrame, ent: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """:func:`resolve_scans` against entitlement rows built (or stored) beforehand.

    ``hot`` lists the barcodes to split, from :func:`hot_barcodes`; without it they are counted on
    the entitlement rows.
    """
    cols = ["scan_id", "product_id", "ticket_identifier", "gate"]
    return _resolved_columns(_attach_to(scans, ent, cols, hot_barcodes(ent, "_eid") if hot is None else hot))


def attach_overrides(scans: DataFrame, lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Linked scans with the seat-share and whole-transfer recipients of their ticket.

    Each linked row pairs with every share of its ticket for the scan's fixture and,
    independently, with every whole-ticket transfer of its ticket; a side without a match
    gives NULL. Transfer times and senders are ignored.
    """
    j = _attach(scans, lines, transfers, ["scan_id", "product_id", "ticket_identifier", "gate"])
    return j.select(
        "scan_id", "product_id", "ticket_identifier", "gate", "ticket_line_id", "purchaser_fan_id", "share_fan_id", "whole_fan_id"
    )


def _resolution(ident: Column, hit: Column) -> Column:
    return (
        F.when(ident.isNull(), F.lit(RESOLUTIONS[0]))
        .when(hit.isNull(), F.lit(RESOLUTIONS[1]))
        .when(F.col("share_fan_id").isNotNull(), F.lit(RESOLUTIONS[2]))
        .when(F.col("whole_fan_id").isNotNull(), F.lit(RESOLUTIONS[3]))
        .otherwise(F.lit(RESOLUTIONS[4]))
    )


def resolve_scans(scans: DataFrame, lines: DataFrame, transfers: DataFrame, hot_rows: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Every scan resolved to its attendee, with one of five outcomes.

    ``attendee_fan_id`` is the first non-NULL of share recipient, whole-transfer recipient and
    purchaser. Line status, unknown products, the ticket's own fixture and transfer times are
    all ignored, as at the turnstile. ``also`` names further scan columns to keep.
    """
    cols = ["scan_id", "product_id", "ticket_identifier", "gate", *also]
    return _resolved_columns(_attach(scans, lines, transfers, cols, hot_rows=hot_rows), also)


def _resolved_columns(j: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    return j.select(
        "scan_id",
        "product_id",
        "gate",
        "ticket_identifier",
        "ticket_line_id",
        "purchaser_fan_id",
        F.coalesce("share_fan_id", "whole_fan_id", "purchaser_fan_id").alias("attendee_fan_id"),
        _resolution(F.col("ticket_identifier"), F.col("_hit")).alias("resolution"),
        *also,
    )


def keyed_for_storage(scans: DataFrame, ent: DataFrame, hot_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Scans and entitlement rows with a second key, ``_salt``, so that both can be stored by barcode and salt.

    The scans of a barcode with more than ``hot_rows`` of them are dealt over several salts, and each
    salt gets a copy of the barcode's entitlement rows. Scans without a barcode are spread as well.
    """
    cols = ["scan_id", "product_id", "ticket_identifier", "gate"]
    hot = hot_barcodes(scans, "ticket_identifier", hot_rows)
    on = F.col("ticket_identifier") == F.col("_hot_id")
    places = F.when(F.col("ticket_identifier").isNull(), F.lit(NULL_SPREAD)).otherwise(F.coalesce("_buckets", F.lit(1)))
    salted = scans.select(*cols).join(F.broadcast(hot), on, "left").select(*cols, F.pmod(F.xxhash64("scan_id"), places).alias("_salt"))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_buckets", F.lit(1)) - 1))
    copied = ent.join(F.broadcast(hot), F.col("_eid") == F.col("_hot_id"), "left").select(*ent.columns, salts.alias("_esalt"))
    return salted, copied


def resolve_stored(scans: DataFrame, ent: DataFrame) -> DataFrame:
    """:func:`resolve_scans` from the two tables of :func:`keyed_for_storage`."""
    same_key = (F.col("ticket_identifier") == F.col("_eid")) & (F.col("_salt") == F.col("_esalt"))
    return _resolved_columns(scans.join(ent, same_key & _entitled_at_fixture(), "left"))


def resolution_breakdown(resolved: DataFrame) -> DataFrame:
    """Resolved rows per outcome, largest first."""
    return resolved.groupBy("resolution").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("resolution"))


def resolution_by_fixture(resolved: DataFrame) -> DataFrame:
    """Resolved rows per fixture and outcome: a fixture whose profile departs from the others
    (a feed that lost barcodes, a block of lent seats) stands out before it skews a segment."""
    return resolved.groupBy("product_id", "resolution").agg(F.count(F.lit(1)).alias("n"))


def fan_fixture_attendance(resolved: DataFrame) -> DataFrame:
    """Distinct (fan, fixture) pairs of resolved scans with a known attendee."""
    return (
        resolved.filter(F.col("resolution").startswith("resolved") & F.col("attendee_fan_id").isNotNull())
        .select(F.col("attendee_fan_id").alias("fan_id"), "product_id")
        .distinct()
    )


def attendance_support(resolved: DataFrame) -> DataFrame:
    """The pairs of :func:`fan_fixture_attendance` with the number of distinct ``tickets`` that show each."""
    known = resolved.filter(F.col("resolution").startswith("resolved") & F.col("attendee_fan_id").isNotNull())
    tickets = known.select(F.col("attendee_fan_id").alias("fan_id"), "product_id", "ticket_line_id").distinct()
    return tickets.groupBy("fan_id", "product_id").agg(F.count(F.lit(1)).alias("tickets"))


def support_change(scans: DataFrame, lines: DataFrame, known: DataFrame, late: DataFrame) -> DataFrame:
    """By how many tickets each pair's support changes when ``late`` transfers join the ``known`` ones.

    A ticket's transfers decide only who used that ticket, so no other tickets are looked at.
    """
    touched = lines.join(late.select("ticket_line_id").distinct(), "ticket_line_id", "left_semi").select(lines.columns)
    scans = scans.join(touched.select("ticket_identifier").distinct(), "ticket_identifier", "left_semi").select(scans.columns)
    now = attendance_support(resolve_scans(scans, touched, known.unionByName(late)))
    then = attendance_support(resolve_scans(scans, touched, known)).withColumn("tickets", -F.col("tickets"))
    return now.unionByName(then).groupBy("fan_id", "product_id").agg(F.sum("tickets").alias("tickets"))


def merged_support(support: DataFrame, change: DataFrame) -> DataFrame:
    """Every pair's number of tickets ``before`` and ``after`` a change."""
    old = support.select("fan_id", "product_id", F.col("tickets").alias("before"), F.col("tickets").alias("after"))
    new = change.select("fan_id", "product_id", F.lit(0).cast("long").alias("before"), F.col("tickets").alias("after"))
    return old.unionByName(new).groupBy("fan_id", "product_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def fan_attendance_counts(attendance: DataFrame) -> DataFrame:
    """Distinct fixtures per fan; the pairs are already distinct, so a non-NULL count suffices."""
    return attendance.groupBy("fan_id").agg(F.count("product_id").alias("fixtures_attended"))


def attendance_by_ticket_source(resolved: DataFrame) -> DataFrame:
    """Per attending fan: distinct fixtures attended on their own tickets and on others'.

    A fan who only ever comes in on lent seats or transferred tickets has no purchase in the
    ticketing system; resolution is what makes them visible. NULL fixtures are not counted.
    """
    attended = resolved.filter(F.col("resolution").startswith("resolved") & F.col("attendee_fan_id").isNotNull())
    own = F.coalesce(F.col("attendee_fan_id") == F.col("purchaser_fan_id"), F.lit(False))
    return attended.groupBy(F.col("attendee_fan_id").alias("fan_id")).agg(
        F.count_distinct(F.when(own, F.col("product_id"))).alias("own_ticket_fixtures"),
        F.count_distinct(F.when(~own, F.col("product_id"))).alias("others_ticket_fixtures"),
    )


def scan_fanout(scans: DataFrame, resolved: DataFrame) -> DataFrame:
    """Scans that resolution turns into more rows than were delivered.

    Both sides are aggregated by ``scan_id`` first, so the join meets one row per scan on each
    side and reuses the aggregation's partitioning.
    """
    delivered = scans.groupBy("scan_id").agg(F.count(F.lit(1)).alias("scan_rows"))
    produced = resolved.groupBy("scan_id").agg(F.count(F.lit(1)).alias("resolved_rows"))
    return delivered.join(produced, "scan_id", "inner").filter(F.col("resolved_rows") > F.col("scan_rows"))


def share_transfer_conflicts(transfers: DataFrame) -> DataFrame:
    """Tickets with both a one-fixture share and a whole-ticket transfer."""
    return (
        transfers.filter(F.col("ticket_line_id").isNotNull())
        .groupBy("ticket_line_id")
        .agg(
            F.count_distinct("product_id").alias("shared_fixtures"),
            F.count_if(F.col("product_id").isNull()).alias("whole_transfers"),
        )
        .filter((F.col("shared_fixtures") > 0) & (F.col("whole_transfers") > 0))
    )


def reentry_scans(scans: DataFrame) -> DataFrame:
    """Barcodes with two or more distinct scans at one fixture; redelivered copies count once."""
    return (
        scans.filter(F.col("ticket_identifier").isNotNull())
        .groupBy("ticket_identifier", "product_id")
        .agg(F.count_distinct("scan_id").alias("scans"))
        .filter(F.col("scans") >= 2)
    )


def fixture_attendance_summary(products: DataFrame, scans: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per match: scans, scans no query can attribute, and distinct fans attributed.

    Both resolved measures come from one aggregation of the resolved rows per fixture, so the
    resolution runs once; each measure is aggregated before it meets the (small) match list.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id")
    delivered = scans.groupBy("product_id").agg(F.count(F.lit(1)).alias("scans"))
    attributed = F.when(F.col("resolution").startswith("resolved"), F.col("attendee_fan_id"))
    measured = resolved.groupBy("product_id").agg(
        F.count_if(F.col("resolution").startswith("unattributable")).alias("unattributable_scans"),
        F.count_distinct(attributed).alias("attributed_fans"),
    )
    out = matches.join(delivered, "product_id", "left").join(measured, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("scans", F.lit(0)).cast("long").alias("scans"),
        F.coalesce("unattributable_scans", F.lit(0)).cast("long").alias("unattributable_scans"),
        F.coalesce("attributed_fans", F.lit(0)).cast("long").alias("attributed_fans"),
    )


def fixture_reach_approx(products: DataFrame, resolved: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct attributed fans per match (HyperLogLog), 0 where none attended.

    The sketch ignores repeats, so it reads the resolved rows directly: the fan-per-fixture
    de-duplication, a shuffle of its own, is not needed for an estimate of the same set.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id")
    attributed = resolved.filter(F.col("resolution").startswith("resolved") & F.col("attendee_fan_id").isNotNull())
    reach = attributed.groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("attendee_fan_id", sketch_bits)).alias("_reach"))
    return matches.join(reach, "product_id", "left").select(
        "product_id", F.coalesce("_reach", F.lit(0)).cast("double").alias("attributed_fans")
    )


def late_transfer_resolutions(scans: DataFrame, lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """How often the deciding transfer was recorded after the scan it decides.

    Rows resolved by a seat share are decided by that share, rows resolved by a whole transfer
    by that transfer. Both times are cleaned by the payment-date rules; ``unknown`` counts rows
    where either time does not clean.
    """
    j = _attach(scans, lines, transfers, ["scan_id", "product_id", "ticket_identifier", "gate", "scanned_at"], with_times=True)
    res = _resolution(F.col("ticket_identifier"), F.col("_hit"))
    decided = j.select(res.alias("resolution"), "scanned_at", "share_at", "whole_at").filter(
        F.col("resolution").isin(RESOLUTIONS[2], RESOLUTIONS[3])
    )
    decided = decided.select(
        "resolution",
        "scanned_at",
        F.when(F.col("resolution") == RESOLUTIONS[2], F.col("share_at")).otherwise(F.col("whole_at")).alias("_deciding_at"),
    )
    decided = with_clean_datetime(decided, "scanned_at", "_scan_t")
    decided = with_clean_datetime(decided, "_deciding_at", "_transfer_t")
    return decided.groupBy("resolution").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_transfer_t") > F.col("_scan_t")).alias("after_scan"),
        F.count_if(F.col("_transfer_t").isNull() | F.col("_scan_t").isNull()).alias("unknown"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating what two of the
# queries return; tests compare the operators with it.


SHARE_TRANSFER_CONFLICTS_SQL = """
SELECT ticket_line_id, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS shared_fixtures,
       CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS whole_transfers
FROM ticket_transfer WHERE ticket_line_id IS NOT NULL GROUP BY ticket_line_id
HAVING COUNT(product_id) > 0 AND COUNT(*) FILTER (WHERE product_id IS NULL) > 0
"""

REENTRY_SCANS_SQL = """
SELECT ticket_identifier, product_id, CAST(COUNT(DISTINCT scan_id) AS BIGINT) AS scans
FROM access_scan WHERE ticket_identifier IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT scan_id) >= 2
"""
