"""Exact nearest vectors by inner product, one term at a time.

Candidates and queries meet in blocks of bounded size. Within a block every dimension has a
posting list of the candidates that are not zero there; a query adds its weighted postings into
one dense array of scores, from which a partition selects the best. The blocks' winners are then
merged. No candidate is skipped, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_AT_ONCE = 16_384
QUERIES_AT_ONCE = 2_048


def _rows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a list column that are not zero: row, position and value."""
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(values)
    return row[used], position[used], values[used]


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    row, term, weight = _rows(candidates["vector"])
    order = np.argsort(term, kind="stable")
    row, weight = row[order], weight[order]
    borders = np.searchsorted(term[order], np.arange(int(term.max(initial=-1)) + 2))
    of, q_term, q_weight = _rows(queries["vector"])
    known = q_term < len(borders) - 1
    of, q_term, q_weight = of[known], q_term[known], q_weight[known]
    first = np.searchsorted(of, np.arange(queries.num_rows + 1))
    found = []
    for i, query in enumerate(queries["vec_id"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for j in range(first[i], first[i + 1]):
            postings = slice(borders[q_term[j]], borders[q_term[j] + 1])
            scores[row[postings]] += q_weight[j] * weight[postings]
        low, high = np.searchsorted(ids, [query, query + 1])
        others = np.concatenate([np.arange(low), np.arange(high, len(ids))])
        scores = scores[others]
        if len(others) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above = np.flatnonzero(scores > least)
            best = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
        else:
            best = np.arange(len(others))
        found.append((np.full(len(best), query), ids[others[best]], scores[best]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of highest inner product for each query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers. Ties go to the smaller
    ``vec_id``; a query never finds rows of its own ``vec_id``. Vectors may differ in length:
    what is missing counts as zero. Rows whose vector is NULL or holds a NULL, or that have no
    ``vec_id``, take no part. Rows that repeat a query's ``vec_id`` give that query's results once.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    columns = (F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector"))
    queries = queries.where(whole).select(*columns).dropDuplicates(["vec_id"])
    candidates = candidates.where(whole).select(*columns)
    q_blocks = queries.count() // QUERIES_AT_ONCE + 1
    c_blocks = candidates.count() // CANDIDATES_AT_ONCE + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)
        return rows.select("*", own_block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(queries, "q_block", q_blocks, "c_block", c_blocks).groupBy("q_block", "c_block")
    right = dealt(candidates, "c_block", c_blocks, "q_block", q_blocks).groupBy("q_block", "c_block")
    best = left.cogroup(right).applyInArrow(lambda q, c: _best(q, c, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
