"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter.

A fingerprint has 64 bits; bit ``i`` is set if more than half of the document's word shingles
have it set in their XXH64. Two fingerprints are linked if at most ``max_bits`` bits differ.

To find the links, the 64 bits are cut into a ring of ``max_bits + 1`` segments. If two
fingerprints differ in at most ``max_bits`` bits, then from some segment on, *every* chain of
consecutive segments keeps within its proportional share of those bits: no difference in the
first segment, one at most in the first two, and so on. The first two segments make the key that
brings candidates together; longer chains thin them out before the whole distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import connected_components
from matchday.session import cut_lineage

#: Groups of more fingerprints than this are searched outwards from one to the next, which
#: reports at most one link for each; smaller groups are compared pair by pair.
PAIRWISE_GROUP = 16


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """The eight bytes of a text's SimHash; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist(), strict=True)])
    hashes = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i : i + 65_536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65_536))
    return np.packbits(2 * counts > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, text_hash, bits`` (the fingerprint as a signed long) for every row of ``docs``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (b"" if not t.is_valid else t.as_buffer().to_pybytes() for t in batch.column(2))
            bits = np.frombuffer(b"".join([fingerprint(t, shingle_words) for t in texts]), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits)], ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(of, "doc_id long, text_hash long, bits long")


class Ring:
    """The segments of the 64 bits, their chains, and how many bits may differ in each chain."""

    def __init__(self, max_bits: int):
        cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
        self.segments = [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]
        n = len(self.segments)
        masks = [((1 << width) - 1) << low for low, width in self.segments]
        self.chains = np.array([[sum(masks[(i + k) % n] for k in range(size)) for size in range(1, n + 1)] for i in range(n)], np.uint64)
        self.budgets = [size * max_bits // n for size in range(1, n + 1)]

    def keys(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys with the fingerprints they belong to.

        Two fingerprints share a key from segment ``i`` if that segment is equal in both and the
        next one differs in at most one bit: of two that differ in a bit, the one without it also
        goes under the key with it.
        """
        for i, (low, width) in enumerate(self.segments):
            next_low, next_width = self.segments[(i + 1) % len(self.segments)]
            first = (bits >> np.uint64(low)) & np.uint64((1 << width) - 1)
            second = (bits >> np.uint64(next_low)) & np.uint64((1 << next_width) - 1)
            key = ((first << np.uint64(next_width) | second) * np.uint64(len(self.segments))) + np.uint64(i)
            yield key, bits
            for bit in range(next_width):
                unset = (second >> np.uint64(bit)) & np.uint64(1) == 0
                yield key[unset] + np.uint64((1 << bit) * len(self.segments)), bits[unset]

    def linked(self, start: np.ndarray | int, differing: np.ndarray) -> np.ndarray:
        """Which differences keep within the budget of every chain from ``start`` on, the whole ring last."""
        alive = np.arange(len(differing))
        for size, budget in enumerate(self.budgets):
            chain = self.chains[start, size] if np.isscalar(start) else self.chains[start[alive], size]
            alive = alive[np.bitwise_count(differing[alive] & chain) <= budget]
        return alive


def links(bits: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints of ``bits`` that connect all near ones.

    Every pair within ``max_bits`` is joined by a link or by a path of links.
    """
    ring = Ring(max_bits)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, of in ring.keys(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(of.view(np.int64))], ["key", "bits"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if batch.num_rows:
                key = np.concatenate([key, batch.column(0).to_numpy()])
                bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
                last = np.searchsorted(key, key[-1])  # the last group may go on in the next batch
                yield from found(key[:last], bits[:last])
                key, bits = key[last:], bits[last:]
        yield from found(key, bits)

    def found(key: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs = list(_pairs_by_key(ring, key, bits))
        if pairs:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = bits.mapInArrow(keyed, "key long, bits long").repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(search, "a long, b long")


def _pairs_by_key(ring: Ring, key: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    borders = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    sizes = np.diff(borders)
    for group in np.flatnonzero(sizes > PAIRWISE_GROUP):
        at = borders[group]
        yield from _outward(ring, int(key[at] % len(ring.segments)), bits[at : borders[group + 1]])
    small = np.repeat((sizes > 1) & (sizes <= PAIRWISE_GROUP), sizes)
    key, bits = key[small], bits[small]
    for apart in range(1, min(PAIRWISE_GROUP, len(key))):
        same = np.flatnonzero(key[apart:] == key[:-apart])
        if not len(same):
            break
        near = same[ring.linked(key[same] % len(ring.segments), bits[same] ^ bits[same + apart])]
        if len(near):
            yield bits[near], bits[near + apart]


def _outward(ring: Ring, start: int, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a large group: each fingerprint takes all near ones that none has taken before."""
    left = np.unique(bits)
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                near = ring.linked(start, left ^ one)
                if len(near):
                    yield np.full(len(near), one), left[near]
                    reached.append(left[near])
                    left = np.delete(left, near)


def with_component(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (one row for each value of ``bits``) with ``component``, one of the fingerprints linked to it."""
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must be from 0 to 15")
    if max_bits == 0:
        return distinct.withColumn("component", F.col("bits"))
    places = connected_components(links(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    return distinct.join(places, "bits", "left").withColumn("component", F.coalesce("component", "bits"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``: its fingerprint and its group.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    Documents without words have fingerprint zero and are linked like any others. Copies of a
    fingerprint meet once, as one node, however many there are. A row without a ``doc_id``
    belongs to its group but never names it; a group of only such rows has no name.
    """
    by_doc = cut_lineage(fingerprints(docs, shingle_words))
    placed = with_component(by_doc.groupBy("bits").agg(F.min("doc_id").alias("first_id")), max_bits)
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(names, "component").select("bits", "component_id")
    return by_doc.join(groups, "bits").select("doc_id", "bits", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    All columns stay as they are. Rows that share a ``doc_id`` are judged by their own texts, so
    different texts under one id both stay. A row without a ``doc_id`` stays only for a group that
    has no other.
    """
    by_doc = cut_lineage(fingerprints(docs, shingle_words))
    order = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("first id"), F.col("text_hash").alias("first text"))
    placed = with_component(by_doc.groupBy("bits").agg(F.min(order).alias("first")), max_bits)
    first = placed.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    same = docs["doc_id"].cast("long").eqNullSafe(first["first id"]) & (F.xxhash64(docs["text"]) == first["first text"])
    return docs.join(first, same).dropDuplicates(["first id", "first text"]).select(docs.columns)
