"""Structured Streaming versions of scan resolution, attendance, linking and the missing-reference audits.

The access-control, ticketing and cashless feeds arrive as files. Each job reads its feed as a file
stream, keeps its progress and state in a checkpoint folder, and writes to a sink that makes every
micro-batch exactly-once: the Parquet file sink (append) for rows, an idempotent overwrite of the
running totals for audits. Run with an ``availableNow`` trigger the job consumes what has arrived and
stops; rerun with the same checkpoint it resumes where it stopped, without losing or repeating rows.
If its earlier input has changed since, it starts over in a new checkpoint and output folder.

Where ticket lines and transfers are read whole, they are turned once per run into stored
entitlement rows; stream-static left joins keep every scan, so the streamed result equals the
batch resolution of the same rows whatever the batch sizes or arrival order. The attendance stream's
state grows with the barcodes and pairs seen; on a large cluster, keep it in the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchday.functions.rates import pct
from matchday.operators import audit, resolution
from matchday.sources.estate import load_table, stream_table, table_path

_ARRIVED = "is_scan boolean, ticket_identifier string, scan_id long, product_id long, ticket_line_id long, purchaser_fan_id long"
_LINK = "scan_id long, ticket_line_id long, product_id long, purchaser_fan_id long"
_LINK_COLUMNS = ("scan_id", "ticket_line_id", "product_id", "purchaser_fan_id")
_TOTALS = StructType([StructField("total", LongType(), True), StructField("flagged", LongType(), True)])


def _run(writer) -> None:
    """Consume everything that has arrived, then stop; raise what the query raised."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_rows(df: DataFrame, out_path: str, checkpoint: str) -> None:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint)
    _run(writer)


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def _files(spark: SparkSession, root: str, tables: tuple[str, ...], suffix: str) -> DataFrame:
    """``path, timestamp`` of every file of ``tables`` as it is now; no file is opened."""
    found = spark.createDataFrame([], "path string, timestamp long")
    for name in tables:
        files = spark.read.format("binaryFile").load(table_path(root, name, suffix))
        found = found.union(files.select(_plain_path(F.col("path")).alias("path"), F.unix_millis("modificationTime").alias("timestamp")))
    return found


def _plain_path(path: Column) -> Column:
    """A path with one slash after its scheme, however many it was written with."""
    return F.regexp_replace(path, "^([A-Za-z0-9]+:)/+", "$1/")


def _unchanged(spark: SparkSession, root: str, suffix: str, checkpoint: str, streamed: tuple[str, ...], whole: tuple[str, ...]) -> bool:
    """Whether all that the run has read so far is still as it was.

    Files that it consumed as a stream must still be there. Tables that it reads whole must not have
    changed at all.
    """
    if _exists(spark, f"{checkpoint}/sources"):
        log = spark.read.option("recursiveFileLookup", "true").text(f"{checkpoint}/sources")
        seen = log.select(F.from_json("value", "path string, timestamp long").alias("f")).select("f.*").where("path IS NOT NULL")
        # The log escapes paths as URLs do, but leaves plus signs.
        seen = seen.withColumn("path", _plain_path(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))))
        if not seen.join(_files(spark, root, streamed, suffix), ["path", "timestamp"], "left_anti").isEmpty():
            return False
    if whole and _exists(spark, f"{checkpoint}_tables"):
        then, now = spark.read.parquet(f"{checkpoint}_tables"), _files(spark, root, whole, suffix)
        return then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty()
    return True


def _resume(
    spark: SparkSession, root: str, suffix: str, out_path: str, checkpoint: str, streamed: tuple[str, ...], whole: tuple[str, ...] = (), stateful: bool = True
) -> tuple[str, str]:
    """Output and checkpoint folders of the run to go on with.

    A stream reads each file once, by name. New files of the ``streamed`` tables continue the last
    run. If a file that it has consumed was replaced or removed, or a table that it reads ``whole``
    has changed, its output is out of date, and a new run starts over. So it does if the last run
    kept rows in a state store and this one, not ``stateful``, couldn't read them.
    """
    run = 0
    while _exists(spark, f"{checkpoint.rstrip('/')}/{run + 1}"):
        run += 1
    last = f"{checkpoint.rstrip('/')}/{run}"
    if not _unchanged(spark, root, suffix, last, streamed, whole) or (not stateful and _exists(spark, f"{last}/state")):
        run += 1
    return f"{out_path.rstrip('/')}/{run}", f"{checkpoint.rstrip('/')}/{run}"


_TICKET_SIDE = ("ticket_line", "ticket_transfer")


def _entitlement_snapshot(spark: SparkSession, root: str, checkpoint: str, suffix: str) -> tuple[DataFrame, DataFrame]:
    """The ticket-side entitlement rows, built once per run and stored beside its checkpoint.

    Every micro-batch joins its scans to the stored rows instead of recomputing the ticket and
    transfer joins, and so does a resumed run. The barcodes that must be split are counted once,
    too, and stored beside them. The list of the tables' files is written last: with it, the
    snapshot is complete.
    """
    path, done = f"{checkpoint}_entitlements", f"{checkpoint}_tables"
    ent = resolution.entitlements(*(load_table(spark, root, t, suffix) for t in _TICKET_SIDE))
    if not _exists(spark, done):
        files = spark.createDataFrame(_files(spark, root, _TICKET_SIDE, suffix).collect(), "path string, timestamp long")
        ent.write.mode("overwrite").parquet(path)
        resolution.hot_barcodes(spark.read.schema(ent.schema).parquet(path), "_eid").write.mode("overwrite").parquet(f"{path}_hot")
        files.write.mode("overwrite").parquet(done)
    return spark.read.schema(ent.schema).parquet(path), spark.read.parquet(f"{path}_hot")


def scan_resolution_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, suffix: str = ".parquet"
) -> DataFrame:
    """Resolve scans as the feed delivers them, appending resolved rows to ``out_path``."""
    out_path, checkpoint = _resume(spark, root, suffix, out_path, checkpoint, ("access_scan",), _TICKET_SIDE)
    scans = stream_table(spark, root, "access_scan", suffix, max_files_per_trigger)
    resolved = resolution.resolve_with(scans, *_entitlement_snapshot(spark, root, checkpoint, suffix))
    _append_rows(resolved, out_path, checkpoint)
    return spark.read.schema(resolved.schema).parquet(out_path)


def fixture_attendance_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, suffix: str = ".parquet"
) -> DataFrame:
    """Maintain the fan-per-fixture grain as scans arrive; each pair is appended once.

    Two sets are kept as the stream's state: the barcodes seen at each fixture, so that only a
    barcode's first scan there meets its tickets, and the pairs appended so far. So a batch reads no
    earlier output, and its cost depends on its own scans alone.
    """
    out_path, checkpoint = _resume(spark, root, suffix, out_path, checkpoint, ("access_scan",), _TICKET_SIDE)
    scans = stream_table(spark, root, "access_scan", suffix, max_files_per_trigger).filter("ticket_identifier IS NOT NULL")
    first = scans.dropDuplicates(["ticket_identifier", "product_id"])
    pairs = resolution.fan_fixture_attendance(resolution.resolve_with(first, *_entitlement_snapshot(spark, root, checkpoint, suffix)))
    _append_rows(pairs, out_path, checkpoint)
    return spark.read.schema(pairs.schema).parquet(out_path)


def late_ticket_link_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, suffix: str = ".parquet"
) -> DataFrame:
    """Link scans to their tickets while both feeds still arrive; each link is appended once.

    Scans and ticket lines wait for each other in files beside the checkpoint, for as long as it
    takes. A scan whose ticket hasn't come is not in the result yet. Each batch stores what it
    brings, then joins its scans to all tickets so far and its tickets to the earlier scans. These
    are plain joins of stored tables: they spill to disk, and a busy barcode is split over tasks. A
    batch reads the columns that link from all that has arrived, so take few large batches rather
    than many small ones. A batch that is repeated after a failure replaces its own files.
    """
    out_path, checkpoint = _resume(spark, root, suffix, out_path, checkpoint, ("access_scan", "ticket_line"), stateful=False)
    scans = stream_table(spark, root, "access_scan", suffix, max_files_per_trigger).select(F.lit(True).alias("is_scan"), "ticket_identifier", "scan_id", "product_id")
    lines = stream_table(spark, root, "ticket_line", suffix, max_files_per_trigger).select(F.lit(False).alias("is_scan"), "ticket_identifier", "ticket_line_id", "purchaser_fan_id")
    both = scans.unionByName(lines, allowMissingColumns=True).filter("ticket_identifier IS NOT NULL")
    arrived = f"{checkpoint}_arrived"

    def link(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")
        rows = spark.read.schema(f"{_ARRIVED}, batch long").parquet(arrived)
        scans = rows.filter("is_scan").select("ticket_identifier", "scan_id", "product_id", "batch")
        lines = rows.filter("NOT is_scan").select("ticket_identifier", "ticket_line_id", "purchaser_fan_id", "batch")
        is_new = F.col("batch") == batch_id
        found = scans.filter(is_new).drop("batch").join(lines.drop("batch"), "ticket_identifier")
        if batch_id > 0:
            found = found.unionByName(scans.filter(~is_new).drop("batch").join(lines.filter(is_new).drop("batch"), "ticket_identifier"))
        links = found.select(*_LINK_COLUMNS).dropDuplicates(["scan_id", "ticket_line_id"])
        if batch_id > 0:
            known = spark.read.schema(f"{_LINK}, batch long").parquet(out_path).filter(F.col("batch") < batch_id).alias("known")
            links = links.alias("new").join(known, F.expr("new.scan_id <=> known.scan_id AND new.ticket_line_id <=> known.ticket_line_id"), "left_anti")
        links.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    _run(both.writeStream.foreachBatch(link).option("checkpointLocation", checkpoint))
    if not _exists(spark, out_path):  # nothing has arrived yet
        return spark.createDataFrame([], _LINK)
    return spark.read.schema(_LINK).parquet(out_path).select(*_LINK_COLUMNS)


def _running_share(stream: DataFrame, flag, out_path: str, checkpoint: str) -> DataFrame:
    totals = stream.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(flag, 1).otherwise(0)).cast("long").alias("flagged"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    _run(writer)
    spark = stream.sparkSession
    if not _exists(spark, out_path):  # nothing has arrived yet
        return spark.createDataFrame([(0, None)], _TOTALS)
    return spark.read.schema(_TOTALS).parquet(out_path)


def missing_identifier_audit_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, suffix: str = ".parquet"
) -> DataFrame:
    """Keep the missing-identifier audit current while scans arrive."""
    out_path, checkpoint = _resume(spark, root, suffix, out_path, checkpoint, ("access_scan",))
    scans = stream_table(spark, root, "access_scan", suffix, max_files_per_trigger)
    t = _running_share(scans, F.col("ticket_identifier").isNull(), out_path, checkpoint)
    return t.select(
        F.col("total").alias("total_scans"),
        F.when(F.col("total") > 0, F.col("flagged")).alias("unattributable"),
        pct(F.col("flagged"), F.col("total"), 2).alias("pct"),
    )


def cashless_audit_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None, suffix: str = ".parquet"
) -> DataFrame:
    """Keep the cashless missing-order-reference audit current while payment rows arrive."""
    out_path, checkpoint = _resume(spark, root, suffix, out_path, checkpoint, ("cashless_transaction",))
    rows = stream_table(spark, root, "cashless_transaction", suffix, max_files_per_trigger)
    t = _running_share(rows, F.col("order_reference").isNull(), out_path, checkpoint)
    return t.select(
        F.col("total").alias("total_rows"),
        F.when(F.col("total") > 0, F.col("flagged")).alias("unattributable"),
        pct(F.col("flagged"), F.col("total"), 2).alias("pct"),
    )


# Reference SQL (DuckDB, tables registered as views under their names): once the feed is fully
# consumed, each stream's result equals the batch query over the whole table.

LATE_TICKET_LINKS_SQL = """
SELECT DISTINCT s.scan_id, l.ticket_line_id, s.product_id, l.purchaser_fan_id FROM access_scan s JOIN ticket_line l USING (ticket_identifier)
"""
MISSING_IDENTIFIER_STREAM_SQL = audit.MISSING_IDENTIFIER_SHARE_SQL
CASHLESS_AUDIT_STREAM_SQL = audit.MISSING_ORDER_REF_SHARE_SQL
