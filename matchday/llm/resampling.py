"""Importance resampling: draw the documents that read most like a target.

Runs of words are features, hashed into buckets. A bucket's gain says how much more frequent its
features are in the target than in the corpus; a document's weight is the mean gain of its features.
Gumbel noise on the weights turns the highest scores into a draw without replacement in which
documents count by their weight.

Both passes over the texts intern each batch's n-grams in an open-addressed table, so that a
frequent one is hashed to its bucket once. The passes shuffle no text: the first returns counts per
bucket, and the second a row of numbers for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchday.session import cut_lineage

#: Bytes that belong to words, capitals as small letters; all others become spaces.
_WORD_BYTES = bytes(c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c > 127 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for c in range(256))
_BYTES_AT_ONCE = 1 << 20


class GramTable:
    """The distinct n-grams of a batch, by open addressing over their XXH64 keys.

    ``slots`` holds the slot of each occurrence. ``buckets`` and ``counts`` are indexed by slot. Two
    n-grams share a slot only if their bytes are equal, whatever their keys.
    """

    def __init__(self, grams: list[bytes], n_buckets: int):
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        size = 1 << (2 * len(grams)).bit_length()
        texts, holder = np.empty(len(grams), object), np.full(size, -1)
        texts[:] = grams
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            at = self.slots[waiting]
            free = holder[at] < 0
            holder[at[free]] = waiting[free]
            held = holder[at]
            same = keys[held] == keys[waiting]
            same[same] = texts[held[same]] == texts[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(holder >= 0)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[used] = [crc32(g) % n_buckets for g in texts[holder[used]]]
        self.counts = np.bincount(self.slots, minlength=size)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte of it at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """All runs of one to ``longest`` words in pieces of bounded size: text index of each, the runs, and words per text."""
    grams, sizes, words = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    room = _BYTES_AT_ONCE
    for i, text in enumerate(texts):
        before: list[bytes] = []
        for new in _words((text.as_py() or "").encode().translate(_WORD_BYTES)):
            run = before + new
            for n in range(1, longest + 1):
                first = max(0, len(before) - n + 1)
                found = run[first:] if n == 1 else [b" ".join(run[j : j + n]) for j in range(first, len(run) - n + 1)]
                grams += found
                sizes[i] += len(found)
            words[i] += len(new)
            before = run[max(0, len(run) - longest + 1) :] if longest > 1 else []
            room -= sum(map(len, new)) + 8
            if room < 0:
                yield np.repeat(np.arange(len(texts)), sizes), grams, words
                grams, sizes, words, room = [], np.zeros_like(sizes), np.zeros_like(words), _BYTES_AT_ONCE
    yield np.repeat(np.arange(len(texts)), sizes), grams, words


def bucket_counts(docs: DataFrame, longest: int, n_buckets: int) -> list[int]:
    """How many features of all ``docs`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, grams, _ in _features(batch["text"], longest):
                table = GramTable(grams, n_buckets)
                np.add.at(total, table.buckets, table.counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = [0] * n_buckets
    for bucket, n in docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    whole, wanted = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus, target, strict=True)], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for rows, grams, words in _features(batch["text"], longest):
                table = GramTable(grams, len(gain))
                n_words += words
                n_features += np.bincount(rows, minlength=batch.num_rows)
                np.add.at(total, rows, gain[table.buckets][table.slots])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": total // np.maximum(n_features, 1), "noise": batch["noise"]}
            )

    # Documents without an id draw by their text, so that they don't all get the same noise.
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.md5(F.coalesce("text", F.lit(""))))), 256)
    chance = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    noisy = docs.select("doc_id", "text", F.floor(-1000 * F.log(-F.log(chance))).alias("noise"))
    rows = noisy.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long, noise long")
    return rows.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, n_buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, by likeness to ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts the
    drawn ones from 1 and is NULL for the others. A word is a run of ASCII letters and digits and of
    all characters beyond ASCII. A NULL or empty text has no features and weighs 0. Ties go to the
    smaller ``doc_id``, and rows that agree in both are drawn in any order. An empty target or corpus
    is fine, and so are further columns.

    Ranks need no sort of all documents: scores are whole numbers within about 100,000 of 0, so one
    count for each tells where its documents start.
    """
    gain = gains(bucket_counts(docs, longest, n_buckets), bucket_counts(target, longest, n_buckets))
    scored = cut_lineage(weighted(docs, gain, longest, seed))
    eligible = scored.where(F.col("n_words") >= min_words)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = eligible.groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_higher"))
    n_drawn = eligible.count() * percent // 100
    lowest = starts.where(F.col("_higher") < n_drawn).agg(F.min("score")).first()[0]
    near = F.lit(False) if lowest is None else (F.col("n_words") >= min_words) & (F.col("score") >= lowest)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))) + F.col("_higher")
    ranked = scored.where(near).join(F.broadcast(starts), "score").withColumn("rank", place)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = ranked.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
