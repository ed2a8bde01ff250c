"""Removal of lines that many documents share, with an index that takes documents in batches.

The index holds each line's hash with the number of documents it was found in, in runs sorted by
hash. A new batch first drops, by an anti-join with the runs, the lines that are already known to
be common; what remains is written as a run of its own. When a level has gathered a few runs,
they are merged into one run of the next level, so a line takes part in only a few merges
however long the index is in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import shared_folder

RUNS_PER_LEVEL = 3


def line_key(line: bytes) -> bytes:
    """128 bits that stand for a line without outer white space and ASCII case; none if nothing is left."""
    line = line.strip().lower()
    return xxhash.xxh3_128_digest(line) if line else b""


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, line``: the keys of each row's lines, once each; blank lines have none."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(batch.column(1)):
                own = {line_key(x) for x in text.as_buffer().to_pybytes().split(b"\n")} if text.is_valid else set()
                own.discard(b"")
                at += [i] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, pa.binary())], ["doc_id", "line"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, line binary")


class LineIndex:
    """In how many documents each line was found, over all batches added so far.

    The runs are Parquet folders under ``folder``, which all executors must reach.
    """

    def __init__(self, spark: SparkSession, folder: str, common: int):
        self.spark, self.folder, self.common = spark, folder, common
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame) -> str:
        path = f"{self.folder}/{uuid4().hex}"
        counts.sortWithinPartitions("line").write.parquet(path)
        return path

    def _read(self, runs: list[str]) -> DataFrame:
        parts = [self.spark.read.schema("line binary, docs long").parquet(r) for r in runs]
        return reduce(DataFrame.union, parts, self.spark.createDataFrame([], "line binary, docs long"))

    def add(self, keys: DataFrame) -> None:
        """Take in the lines of further documents (one row for each document and line)."""
        new = keys.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        known = self._read([r for level in self.levels for r in level]).where(F.col("docs") >= self.common)
        self.levels[0].append(self._write(new.join(known, "line", "left_anti")))
        for at, level in enumerate(self.levels):
            if len(level) >= RUNS_PER_LEVEL:
                merged = self._write(self._read(level).groupBy("line").agg(F.sum("docs").alias("docs")))
                if at + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[at + 1].append(merged)
                self.levels[at] = []

    def common_lines(self) -> DataFrame:
        """The keys of lines that enough documents have."""
        counts = self._read([r for level in self.levels for r in level]).groupBy("line").agg(F.sum("docs").alias("docs"))
        return counts.where(F.col("docs") >= self.common).select("line")


def without_common_lines(docs: DataFrame, common: int = 10, batches: int = 4) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row: its text without the lines that ``common`` rows have.

    Such lines go from every document, the first one included. Blank lines always stay. An empty or
    NULL text is one empty line. The rows are indexed in ``batches`` parts, as deliveries would be.
    """
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/lines-{uuid4().hex}"
    batch = F.pmod(F.xxhash64("doc_id", F.lit("batch")), F.lit(batches))
    line_keys(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    keys = spark.read.schema("doc_id long, line binary, batch int").parquet(f"{folder}/keys")
    index = LineIndex(spark, f"{folder}/runs", common)
    for i in range(batches):
        index.add(keys.where(F.col("batch") == i))
    # Stored, so that the join may split a line that a large share of the documents has.
    index.common_lines().write.parquet(f"{folder}/common")
    drop = keys.join(spark.read.schema("line binary").parquet(f"{folder}/common"), "line").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("drop"))

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts, dropped, kept = [], [], []
            for text, drop in zip(part.column(1), part.column(2), strict=True):
                lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]
                gone = set(drop.as_py() or ())
                rest = [x for x in lines if line_key(x) not in gone] if gone else lines
                counts.append(len(lines))
                dropped.append(len(lines) - len(rest))
                kept.append(b"\n".join(rest))
            columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "kept"])

    whole = docs.select(F.col("doc_id").cast("long"), "text")
    joined = whole.join(drop, whole["doc_id"].eqNullSafe(drop["id"]), "left").select("doc_id", "text", "drop")
    return joined.mapInArrow(keep, "doc_id long, n_lines long, n_dropped long, kept string")
