"""The cleaned and resolved layer, the reports built on it, and the jobs that write them.

The layer has four tables: clean payments, clean ticket lines, resolved scans and the
fan-per-fixture attendance grain. Jobs that write the layer read each written table back
before building on it, so later steps start from stored data instead of recomputing the joins,
and a lost executor replays from the table, not from the raw exports.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import audit, cleaning, people, resolution, sales, segments, visits
from matchday.sources.estate import Estate, load_estate, write_estate, write_tables

#: Names under which :func:`register_layer_views` publishes the layer for SQL.
VIEW_NAMES = ("v_transaction_clean", "v_ticket_line_clean", "v_scan_resolved", "v_fan_fixture_attendance")
#: Table names of the written layer, in write order.
LAYER_TABLES = ("transaction_clean", "ticket_line_clean", "scan_resolved", "fan_fixture_attendance")


#: Columns of the full report.
REPORT_SCHEMA = "section string, check_name string, dimension string, metric string, value double"


@dataclass(frozen=True)
class Layer:
    """The four layer tables as DataFrames (lazy, or read back from storage)."""

    transaction_clean: DataFrame
    ticket_line_clean: DataFrame
    scan_resolved: DataFrame
    fan_fixture_attendance: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LAYER_TABLES}


def build_layer(estate: Estate) -> Layer:
    """The layer as lazy DataFrames over the raw estate."""
    resolved = resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer)
    return Layer(
        transaction_clean=cleaning.clean_transactions(estate.ticket_payment),
        ticket_line_clean=cleaning.clean_ticket_lines(estate.ticket_line, estate.product_catalogue),
        scan_resolved=resolved,
        fan_fixture_attendance=resolution.fan_fixture_attendance(resolved),
    )


def write_layer(estate: Estate, path: str) -> Layer:
    """Write the four layer tables under ``path`` (each replaced), and return them read back.

    The attendance grain is derived from the written resolved scans, so the resolution joins
    run once.
    """
    spark = estate.access_scan.sparkSession
    root = path.rstrip("/")
    lazy = build_layer(estate)
    written = write_tables(
        {"transaction_clean": lazy.transaction_clean, "ticket_line_clean": lazy.ticket_line_clean, "scan_resolved": lazy.scan_resolved},
        root,
    )
    resolved = spark.read.parquet(written["scan_resolved"])
    written.update(write_tables({"fan_fixture_attendance": resolution.fan_fixture_attendance(resolved)}, root))
    return Layer(*(spark.read.parquet(written[name]) for name in LAYER_TABLES))


def write_by_barcode(estate: Estate, path: str, buckets: int = 64, hot_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store scans and ticket entitlements under ``path``, both bucketed and sorted by barcode; returns both.

    Resolving from them (:func:`matchday.operators.resolution.resolve_stored`) moves no row between
    tasks, however often it is done. Each table has ``buckets`` files: choose as many as make a file of
    scans a few hundred megabytes. The tables are in the session's catalogue, named after ``path``.
    """
    spark = estate.access_scan.sparkSession
    ent = resolution.entitlements(estate.ticket_line, estate.ticket_transfer)
    keyed = resolution.keyed_for_storage(estate.access_scan, ent, hot_rows)
    mark, out = hashlib.sha1(path.encode()).hexdigest()[:12], []
    for name, df, keys in zip(("scans", "entitlements"), keyed, (("ticket_identifier", "_salt"), ("_eid", "_esalt")), strict=True):
        table = f"{name}_by_barcode_{mark}"
        writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.mode("overwrite").option("path", f"{path.rstrip('/')}/{name}").saveAsTable(table)
        out.append(spark.table(table))
    return out[0], out[1]


def layer_row_counts(layer: Layer) -> DataFrame:
    """One row per layer table: ``layer`` and ``rows``."""
    parts = [df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows")) for name, df in layer.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolved_layer_build(estate: Estate, path: str) -> DataFrame:
    """Build and write the layer under ``path``; one row per written table with its row count."""
    return layer_row_counts(write_layer(estate, path))


def register_layer_views(spark: SparkSession, layer: Layer) -> DataFrame:
    """Publish the layer as temporary views for ad-hoc SQL; one row per view with its row count."""
    for view, df in zip(VIEW_NAMES, layer.tables().values()):
        df.createOrReplaceTempView(view)
    parts = [spark.sql(f"SELECT '{view}' AS view_name, COUNT(*) AS rows FROM {view}") for view in VIEW_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_summary_report(layer: Layer) -> DataFrame:
    """Scans per resolution outcome and the payment-date reconciliation, as one long table."""
    outcomes = resolution.resolution_breakdown(layer.scan_resolved).select(
        F.lit("resolution").alias("check_name"),
        F.col("resolution").alias("dimension"),
        F.lit("scans").alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    coverage = cleaning.timestamp_parse_coverage(layer.transaction_clean)
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("total", "parsed", "zero_dates", "unparsed")]
    dates = coverage.select(F.explode(F.array(*cells)).alias("c")).select(
        F.lit("payment_dates").alias("check_name"), F.lit(None).cast("string").alias("dimension"), "c.metric", "c.value"
    )
    return outcomes.unionByName(dates)


@dataclass(frozen=True)
class Segments:
    """Segment frames for one window over one layer."""

    window: DataFrame
    holders: DataFrame
    naive: DataFrame
    resolved: DataFrame
    compared: DataFrame


def build_segments(products: DataFrame, scans: DataFrame, clean_lines: DataFrame, attendance: DataFrame, n: int = segments.WINDOW_SIZE) -> Segments:
    """Window, holders, both attendance counts and the per-holder comparison."""
    window = segments.recent_fixtures(products, n)
    holders = segments.holder_tickets(clean_lines)
    naive = segments.naive_attendance(holders, scans, window)
    resolved = segments.resolved_attendance(holders, attendance, window)
    return Segments(window, holders, naive, resolved, segments.compare_segments(naive, resolved))


def segment_impact_report(products: DataFrame, scans: DataFrame, clean_lines: DataFrame, attendance: DataFrame, n: int = segments.WINDOW_SIZE) -> DataFrame:
    """The flagship row: segment impact and unattributable scans over the same window."""
    seg = build_segments(products, scans, clean_lines, attendance, n)
    return segments.segment_impact_report(
        segments.segment_impact(seg.compared), segments.unattributable_in_window(scans, seg.window)
    )


def write_visit_index(products: DataFrame, scans: DataFrame, clean_lines: DataFrame, attendance: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the index of visits and its matches' bits under ``path``; returns both read back.

    Bits are numbered by the catalogue as it is now, so the two are replaced together.
    """
    spark = products.sparkSession
    bits = visits.match_bits(products)
    index = visits.visit_index(bits, segments.holder_tickets(clean_lines), scans, attendance)
    written = write_tables({"match_bits": bits, "visit_index": index}, path)
    return spark.read.parquet(written["visit_index"]), spark.read.parquet(written["match_bits"])


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report table (replacing the previous one) and return it read back."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def defect_audit_report(estate: Estate, path: str) -> DataFrame:
    """Write the long-form defect audit of the raw tables to ``path``; returns it read back."""
    return write_report(audit.audit_report(estate), path)


def renewal_campaign_export(compared: DataFrame, path: str) -> DataFrame:
    """Write the renewal campaign list to ``path``, replacing the previous list."""
    return write_report(segments.renewal_campaign(compared), path)


def full_estate_rebuild(spark: SparkSession, source_root: str, out_root: str) -> DataFrame:
    """The whole season run: reload, audit, build the layer, report segment impact.

    The report and the layer of an earlier run are emptied first, so that a run that stops on the
    way never leaves them beside a newer estate. Then come the typed estate, the layer and the
    report, each computed on the freshly written tables; a restart begins again.
    """
    root = out_root.rstrip("/")
    source = load_estate(spark, source_root)
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("overwrite").parquet(f"{root}/report")
    write_tables({name: df.limit(0) for name, df in build_layer(source).tables().items()}, f"{root}/layer")
    write_estate(source, f"{root}/estate")
    estate = load_estate(spark, f"{root}/estate", suffix="")
    layer = write_layer(estate, f"{root}/layer")
    audit_rows = audit.audit_report(estate).select(F.lit("audit").alias("section"), "*")
    layer_rows = layer_summary_report(layer).select(F.lit("layer").alias("section"), "*")
    flagship = segment_impact_report(estate.product_catalogue, estate.access_scan, layer.ticket_line_clean, layer.fan_fixture_attendance)
    metrics = [c for c in flagship.columns]
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    segment_rows = flagship.select(F.explode(F.array(*cells)).alias("c")).select(
        F.lit("segment").alias("section"),
        F.lit("segment_impact_report").alias("check_name"),
        F.lit(None).cast("string").alias("dimension"),
        "c.metric",
        "c.value",
    )
    report = audit_rows.unionByName(layer_rows).unionByName(segment_rows)
    return write_report(report, f"{root}/report")


def fan_record_build(estate: Estate, path: str) -> DataFrame:
    """Write one record per person to ``path/person``, replacing the previous ones; returns it read back.

    ``path/fan_person`` maps every fan id to its ``person_id``. Both rest on facts about each fan id
    that are stored first, so the raw tables are read and resolved once.
    """
    spark, root = estate.fan.sparkSession, path.rstrip("/")
    resolved = resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer)
    attendance = write_report(resolution.fan_fixture_attendance(resolved), f"{root}/attendance")
    holders = segments.holder_tickets(cleaning.clean_ticket_lines(estate.ticket_line, estate.product_catalogue))
    facts = people.fan_facts(estate.fan, estate.ticket_line, holders, attendance, estate.cashless_transaction)
    facts = write_report(people.same_person(write_report(facts, f"{root}/fan_facts")), f"{root}/fan_person_facts")
    write_tables({"fan_person": facts.select("fan_id", "person_id"), "person": people.person_records(facts, estate.product_catalogue, attendance)}, root)
    return spark.read.parquet(f"{root}/person")


def write_attendance(scans: DataFrame, lines: DataFrame, transfers: DataFrame, path: str) -> DataFrame:
    """Write who attended what to ``path/attendance``, with the number of tickets that show it."""
    return write_report(resolution.attendance_support(resolution.resolve_scans(scans, lines, transfers)), f"{path.rstrip('/')}/attendance")


def correct_attendance(scans: DataFrame, lines: DataFrame, known: DataFrame, late: DataFrame, path: str) -> DataFrame:
    """Bring the attendance under ``path`` up to date with ``late`` transfers; returns the visits added or removed.

    ``known`` are the transfers that the written attendance rests on. Only scans of tickets that
    ``late`` speaks of are resolved again. The corrections are written to ``path/corrections``,
    replacing the previous ones. Transfers that are known already change nothing.
    """
    root = path.rstrip("/")
    before = scans.sparkSession.read.parquet(f"{root}/attendance")
    merged = write_report(resolution.merged_support(before, resolution.support_change(scans, lines, known, late)), f"{root}/merged")
    changed = merged.filter((F.col("before") > 0) != (F.col("after") > 0))
    change = F.when(F.col("after") > 0, "added").otherwise("removed").alias("change")
    corrections = write_report(changed.select("fan_id", "product_id", change), f"{root}/corrections")
    write_report(merged.filter("after > 0").select("fan_id", "product_id", F.col("after").alias("tickets")), f"{root}/attendance")
    return corrections


def person_value_scores(estate: Estate, path: str) -> DataFrame:
    """Every person's recency, frequency and spend scores, on person records written under ``path``."""
    persons, root = fan_record_build(estate, path), path.rstrip("/")
    facts, attendance = (persons.sparkSession.read.parquet(f"{root}/{t}") for t in ("fan_person", "attendance"))
    return people.person_values(persons, facts, estate.product_catalogue, attendance)


def person_timeline_build(estate: Estate, path: str) -> DataFrame:
    """Write each person's history to ``path``, replacing the previous one; returns it read back."""
    resolved = resolution.resolve_scans(estate.access_scan, estate.ticket_line, estate.ticket_transfer, also=("scanned_at",))
    history = people.timeline(estate.fan, estate.ticket_line, estate.ticket_payment, estate.ticket_transfer, resolved, estate.cashless_transaction)
    return write_report(history, path)


def payment_reconciliation_run(payments: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write every basket's reconciliation to ``path/baskets``, and those that don't agree to ``path/to_check``."""
    root = path.rstrip("/")
    baskets = write_report(sales.payment_reconciliation(payments, lines), f"{root}/baskets")
    write_report(baskets.filter("outcome != 'agrees'"), f"{root}/to_check")
    return baskets


def fan_erasure_run(estate: Estate, requested: DataFrame, path: str) -> DataFrame:
    """Write the tables that name fans to ``path`` without the ``requested`` ones; one row per table with what changed.

    A request also covers the fan ids that share its email. The written tables are searched for
    covered ids before anything is reported.
    """
    spark = estate.fan.sparkSession
    covered = write_report(people.with_shared_emails(estate.fan, requested), f"{path.rstrip('/')}/covered")
    tables = ["fan", "ticket_line", "ticket_transfer", "cashless_transaction"]
    copies = people.erased(*(getattr(estate, t) for t in tables), covered)
    written = write_tables({name: copy.drop("changed") for name, copy in copies.items()}, path)
    left = people.erased(*(spark.read.parquet(written[t]) for t in tables), covered)
    report = None
    for name in tables:
        before, after = getattr(estate, name).count(), copies[name].agg(F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("changed")).first()
        if left[name].count() != after["rows"] or not left[name].filter("changed").isEmpty():
            raise RuntimeError(f"covered fans are left in {written[name]}")
        row = spark.range(1).select(F.lit(name).alias("table_name"), *[F.lit(n).cast("long").alias(c) for c, n in (("rows", before), ("removed", before - after["rows"]), ("changed", after["changed"]))])
        report = row if report is None else report.unionByName(row)
    return report
