"""Mixing sources to target weights, by fixed-length blocks of words.

Each source's documents follow one another in a fixed random order and are cut into blocks of
equal length, shorter ones where the source is small. The mix has as many slots for a source as its target asks for. Slots are spread over
the output shards at random, so that each shard's counts follow a multinomial draw, and a
pseudorandom permutation of the source's block numbers says which block a slot gets: every block
once before any comes again. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import random
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a block, at most; a source has at least as many blocks as ``LEAST_BLOCKS``, if it has the words.
BLOCK = 128
LEAST_BLOCKS = 1000
#: Most times that any block is taken.
MOST_REPEATS = 3
#: Weights by source, in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Documents whose order is settled in one window.
_LANE_ROWS = 2_000
_SLOTS_AT_ONCE = 50_000


def targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """How many words to take from each source.

    All sizes together are shared out by weight. No source gives more than ``most`` times its
    size; what it can't give goes to the others by weight, again and again.
    """
    out, open_ = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if i in full else share * weights[i]
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def step_through(blocks: int, draw: random.Random) -> int:
    """A random step that meets all ``blocks`` numbers in turn; any of them times the step fits into 63 bits."""
    most = min(1 << 27, (1 << 62) // blocks)
    return next(a for a in iter(lambda: draw.randrange(1, most), 0) if gcd(a, blocks) == 1)


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table written out in the plan itself."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(r, names, kinds, strict=True)]) for r in rows]
    empty = F.array().cast("array<struct<" + ",".join(f"{n}:{t}" for n, t in zip(names, kinds, strict=True)) + ">>")
    return spark.range(1).select(F.inline(F.array(*structs) if structs else empty))


def word_count(text) -> F.Column:
    """Words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Mix:
    """A mix of ``docs`` (columns ``doc_id``, ``text``, ``source``), settled when it is made.

    Sources are the values of ``source``, NULL among them as the last. There is one row for each
    in the driver, so they must be names, not free text. Rows without words belong to their source
    but have nothing to take. Input columns other than the three are ignored.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = 8, seed: int = 0):
        spark = docs.sparkSession
        sized = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
        totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
        totals.sort(key=lambda r: (r.source is None, r.source or ""))
        sizes = [r["size"] for r in totals]
        wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
        draw, rows, passes = random.Random(seed), [], []
        for no, (r, size, target) in enumerate(zip(totals, sizes, wanted, strict=True)):
            length = min(BLOCK, max(1, size // LEAST_BLOCKS))
            rows.append((no, r.source, size, target, r["docs"] // _LANE_ROWS + 1, length))
            blocks = -(-size // length)
            whole = min(MOST_REPEATS, int(target // size)) if size else 0
            counts = [blocks] * whole + [min(blocks, round((target - whole * size) / length))] * (size > 0 and whole < MOST_REPEATS)
            for turn, slots in enumerate(counts):
                passes.append((no, turn, slots, blocks, step_through(blocks, draw), draw.randrange(blocks)))
        self.shards, self.seed = shards, seed
        self.sources = _table(spark, rows, "source_no int, name string, source_size long, target double, lanes long, length long")
        self._passes = _table(spark, passes, "source_no int, turn int, slots long, blocks long, step long, shift long")
        self._sized = sized

    def positions(self) -> DataFrame:
        """Each row with the place of its first word in its source.

        Columns: ``doc_id, source, text_hash, size, source_no, source_size, target, length, start``; ``length`` is that of the source's blocks.
        """
        named = self._sized.join(F.broadcast(self.sources), F.col("source").eqNullSafe(F.col("name")))
        named = named.withColumn("lane", F.pmod(F.xxhash64(F.lit(self.seed), "doc_id", "size"), F.col("lanes")))
        lanes = named.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source_no").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
        lanes = lanes.select("source_no", "lane", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("lane_start"))
        inside = Window.partitionBy("source_no", "lane").orderBy(F.xxhash64("doc_id", F.lit(self.seed)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
        placed = named.withColumn("in_lane", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(lanes, ["source_no", "lane"])
        return placed.select("doc_id", "source", "text_hash", "size", "source_no", "source_size", "target", "length", (F.col("lane_start") + F.col("in_lane")).alias("start"))

    def slots(self) -> DataFrame:
        """The mix itself: ``shard, source_no, turn, block``, a row for every block taken."""
        parts = self._passes.where("slots > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_SLOTS_AT_ONCE}"))))
        parts = parts.repartition("source_no", "turn", "part")
        first = F.col("part") * _SLOTS_AT_ONCE
        each = parts.withColumn("slot", F.explode(F.sequence(first, F.least(first + _SLOTS_AT_ONCE, F.col("slots")) - 1)))
        return each.select(
            F.pmod(F.xxhash64(F.lit(self.seed), "source_no", "turn", "slot"), F.lit(self.shards)).cast("int").alias("shard"),
            "source_no",
            "turn",
            F.pmod(F.col("slot") * F.col("step") + F.col("shift"), F.col("blocks")).alias("block"),
        )

    def _times(self) -> DataFrame:
        """How often each block is taken: as many rows as the mix has blocks, which the plan can't tell."""
        return self.slots().groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times")).hint("merge")

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` for every row: how many of its words the mix takes.

        Repeats count each time. ``taken`` is at most three times ``size``.
        """
        times = self._times()
        docs = self.positions()
        end = F.col("start") + F.col("size")
        pieces = docs.withColumn("block", F.explode(F.sequence(F.expr("start div length"), F.expr("(start + greatest(size, 1) - 1) div length"))))
        words = F.least(end, (F.col("block") + 1) * F.col("length")) - F.greatest(F.col("start"), F.col("block") * F.col("length"))
        joined = pieces.withColumn("words", words).join(times, ["source_no", "block"], "left")
        by_doc = joined.groupBy("source_no", "start", "doc_id", "size", "source_size", "target", F.when(F.col("size") == 0, F.monotonically_increasing_id()).alias("empty"))
        return by_doc.agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")).select("doc_id", "size", "source_size", "target", "taken")

    def repeats(self) -> DataFrame:
        """``doc_id, source, text_hash, rows, times``: how often the mix takes the blocks where documents begin, if at all.

        For a mix of whole documents. Rows alike in id, source and text are counted together:
        ``times`` is the sum over all ``rows`` of them.
        """
        times = self._times()
        docs = self.positions().withColumn("block", F.expr("start div length"))
        alike = docs.join(times, ["source_no", "block"], "left").groupBy("doc_id", "source", "text_hash")
        return alike.agg(F.count(F.lit(1)).alias("rows"), F.sum("times").alias("times")).where("times > 0")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``docs`` mixed as whole documents: each row as many times as the mix takes it, all columns as they are.

    Rows alike in id, source and text share out their times evenly; who gets one of the rest is drawn.
    """
    times = Mix(docs, weights, seed=seed).repeats().toDF("of_id", "of_source", "of_text", "alike", "times")
    same = docs["doc_id"].eqNullSafe(times["of_id"]) & docs["source"].eqNullSafe(times["of_source"]) & (F.xxhash64(docs["text"]) == times["of_text"])
    copies = F.floor(F.col("times") / F.col("alike") + F.rand(seed)).cast("int")
    joined = docs.join(times, same).select(*[docs[c] for c in docs.columns], copies.alias("copies made"))
    return joined.withColumn("copy no", F.explode(F.array_repeat(F.lit(0), F.col("copies made")))).drop("copies made", "copy no")
