"""Uniformly shuffled shards by a two-pass external shuffle.

The first pass scatters the rows over buckets that fit in a task's memory, by a seeded hash of
their id and text; the second shuffles every bucket by Fisher-Yates. Read one after another, the buckets
are one random order of all rows, which is dealt to the shards in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 16 << 20


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``docs`` with two more columns: ``shard`` (from 0) and ``slot``, the place in it, without gaps.

    Shard sizes differ by one row at most. The order depends on the rows and the seed alone, so a
    lost task is made again as it was. Only rows that share both ``doc_id`` and text are sure to meet in
    one bucket. Input columns called ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets))
    rows = np.zeros(buckets + 1, np.int64)  # one number for each 16 MB of text
    for r in docs.groupBy(bucket.alias("bucket")).count().collect():
        rows[r["bucket"] + 1] = r["count"]
    before = np.cumsum(rows)
    key = next(f"bucket{i}" for i in range(len(docs.columns) + 1) if f"bucket{i}" not in docs.columns)

    def shuffle(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        number = group[0].as_py()
        table = table.drop_columns([key])
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "text")])
        table = table.take(np.random.default_rng([seed, number]).permutation(table.num_rows))
        place = before[number] + np.arange(table.num_rows)
        return table.append_column("shard", pa.array((place % shards).astype(np.int32))).append_column("slot", pa.array(place // shards))

    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return docs.withColumn(key, bucket).groupBy(key).applyInArrow(shuffle, schema)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, which must not exist yet; ``slot`` keeps the order."""
    sharded.write.partitionBy("shard").parquet(path)
