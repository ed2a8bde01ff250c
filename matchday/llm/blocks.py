"""Documents in blocks of bounded size, and questions that all blocks ask of one distributed index.

Some operators need, for every n-gram of every document, what the whole corpus knows about it. A
block asks about each of its distinct n-grams once. The questions are dealt over index parts by
their hash, every part answers in the order it was asked, and the answers go back to the block.
So a frequent n-gram costs one question a block, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import cut_lineage

BLOCK_BYTES = 8 << 20


def _first_ids(sizes: DataFrame, most: int) -> np.ndarray:
    """The first id of every block but the first, from ``doc_id, bytes, part`` with parts in the order of ids."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("bytes").alias("all")).select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("at", F.coalesce(F.sum("bytes").over(inside), F.lit(0))).join(F.broadcast(parts), "part")
    firsts = placed.groupBy(F.call_function("div", F.col("before") + F.col("at"), F.lit(most)).alias("block")).agg(F.min("doc_id").alias("first"))
    return np.sort(firsts.select("first").toArrow()["first"].to_numpy())[1:]


def in_blocks(rows: DataFrame, block_bytes: int | None = None) -> tuple[DataFrame, int]:
    """``rows`` with a ``block`` number that rises with ``doc_id``, and the number of blocks.

    A block holds up to ``block_bytes`` of text, eight megabytes unless told otherwise, and the rest of
    the document that reaches this size. Rows without a ``doc_id`` have the last blocks to themselves,
    dealt by a hash of their text. The driver and each task know one id per block: a
    millionth of the text.
    """
    most, unnamed = block_bytes or BLOCK_BYTES, F.isnull("doc_id")
    sizes = rows.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("bytes"))
    sizes = cut_lineage(sizes.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    starts = _first_ids(sizes.where(~unnamed), most)
    blocks, more = len(starts) + 1, (sizes.where(unnamed).agg(F.sum("bytes")).first()[0] or 0) // most + 1

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right").astype(np.int32))

    of_text = (blocks + F.pmod(F.xxhash64("text"), F.lit(more))).cast("int")
    return rows.withColumn("block", F.when(unnamed, of_text).otherwise(block("doc_id"))), blocks + more


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on; small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The index part of each 64-bit key; parts share out the range of keys evenly, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def questions(block: int, parts: int, keys: np.ndarray, **facts: np.ndarray) -> pa.Table:
    """A block's sorted, distinct keys with a fact or more about each, cut by index part."""
    part = part_of(keys, parts)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(first[1:], len(keys))

    def cut(values: np.ndarray) -> pa.Array:
        return pa.array([packed(values[a:b]) for a, b in zip(first, ends, strict=False)], pa.binary())

    steps = np.diff(keys, prepend=np.uint64(0))  # smaller numbers than the keys
    steps[first] = keys[first]
    columns = {"part": pa.array(part[first]), "block": pa.array([block] * len(first), pa.int32()), "keys": cut(steps)}
    return pa.table(columns | {name: cut(values) for name, values in facts.items()})


def answered(asked: DataFrame, answer: Callable[..., Iterator[np.ndarray]], answers: dict[str, type], **facts: type) -> DataFrame:
    """Let every index part answer all questions put to it.

    ``answer`` gets the keys of all blocks end to end, in the order of the blocks, then the facts,
    and returns one array for each name in ``answers``, in the same order. The fact ``block`` need not
    be sent: it is the number of the block that asks.
    """

    def of(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        borders = np.cumsum([0, *map(len, keys)])
        asking = np.repeat(table["block"].to_numpy(), np.diff(borders))
        known = [asking if n == "block" else np.concatenate([unpacked(x, k) for x in table[n].to_pylist()]) for n, k in facts.items()]
        found = answer(np.concatenate(keys), *known)
        columns = {n: pa.array([packed(v[a:b].astype(k)) for a, b in zip(borders, borders[1:], strict=False)], pa.binary()) for (n, k), v in zip(answers.items(), found, strict=True)}
        return pa.table({"part": table["part"], "block": table["block"]} | columns)

    return asked.groupBy("part").applyInArrow(of, "part int, block int, " + ", ".join(f"{n} binary" for n in answers))


def read_answers(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """A block's answers, in the order of its keys."""
    return np.concatenate([np.zeros(0, kind), *[unpacked(x, kind) for x in table.sort_by("part")[name].to_pylist()]])
