"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

A byte-level BPE (A) and a piece model (B) encode each text. Their tokens' byte ranges overlap in
links, and the bytes at which both end a token cut the tokens into groups. How often each pair of ids
is linked in the whole corpus tells which A tokens stand for a B token best, for instance to start one
vocabulary's embeddings from the other's.

The distinct pairs get a minimal perfect hash. Tasks add their counts to dense vectors indexed by it,
and these are summed in a tree. A second pass aligns the texts again and looks each link up. Texts are
encoded once: their ids are stored in the shared folder, since encoding costs far more than aligning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchday.llm.tokens import mix
from matchday.session import shared_folder

#: Pairs whose counts a task holds at a time, about 14 bytes each; more take further passes over the stored ids.
PAIRS_AT_ONCE = 1 << 23
#: Vectors that one task adds up.
FAN_IN = 16
_CHUNK = 1 << 16
_TOKENS_AT_ONCE = 1 << 20
#: Characters of a text that the fast encoder takes; its pattern fails on longer runs of white space.
_FAST_LENGTH = 1 << 19
#: Where byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level BPE from a ``tokenizers`` file, whose ids must rise in the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made) or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE with ids in the order of its merges")
        # Bytes that don't print stand as the characters from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.texts = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.texts[i] = bytes(byte_of[c] for c in token)
        self.lengths = np.array(list(map(len, self.texts)), np.int64)
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(self.texts) if t}, special_tokens={})
        self._any = Tokenizer.from_file(path)
        self._any.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if len(text) < _FAST_LENGTH:
            return self._fast.encode_ordinary(text)
        return self._any.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A piece model, which puts a space before every text."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.texts = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths = np.array(list(map(len, self.texts)), np.int64)

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@dataclass(frozen=True)
class Pair:
    """Paths of the two tokenizers' files, which every worker loads once."""

    bytes_path: str
    pieces_path: str

    @cached_property
    def a(self) -> ByteTokens:
        return _loaded(ByteTokens, self.bytes_path)

    @cached_property
    def b(self) -> PieceTokens:
        return _loaded(PieceTokens, self.pieces_path)

    def __reduce__(self):
        return Pair, (self.bytes_path, self.pieces_path)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both; none for a text that either of them doesn't give back."""
        whole = f" {text}".encode()
        if text:
            a, b = self.a.encode(f" {text}"), self.b.encode(text)
            if all(b"".join(map(t.texts.__getitem__, ids)) == whole for t, ids in ((self.a, a), (self.b, b))):
                return a, b
        return [], []


_loaded = lru_cache(maxsize=4)(lambda kind, path: kind(path))


def encoded(docs: DataFrame, pair: Pair) -> DataFrame:
    """``doc_id, row, a, b``: the ids of every text as 32-bit numbers end to end, stored in the shared folder."""
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                both = [[np.array(ids, np.uint32).tobytes() for ids in pair.encode(t.as_py())] for t in part["text"]]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **{n: pa.array([x[i] for x in both], pa.binary()) for i, n in enumerate("ab")}})

    path = f"{shared_folder(docs.sparkSession)}/tokens-{uuid4().hex}"
    rows = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, a binary, b binary")
    rows.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class Aligned:
    """The links and groups of some encoded texts, end to end."""

    def __init__(self, pair: Pair, a: pa.Array, b: pa.Array):
        def joined(column: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            raw = [x.as_py() for x in column]
            ids = np.frombuffer(b"".join(raw), np.uint32).astype(np.int64)
            return ids, np.cumsum(lengths[ids]), np.cumsum([0, *(len(x) // 4 for x in raw)])

        self.a, ends_a, self.first_a = joined(a, pair.a.lengths)
        self.b, ends_b, self.first_b = joined(b, pair.b.lengths)
        marks = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)  # each end closes one link
        ends_in_a, ends_in_b = marks[ends] & 1 > 0, marks[ends] & 2 > 0
        self.both = ends_in_a & ends_in_b
        link_a, link_b = np.cumsum(ends_in_a) - ends_in_a, np.cumsum(ends_in_b) - ends_in_b
        self.links = self.a[link_a] * len(pair.b.texts) + self.b[link_b]
        self.first_link = np.searchsorted(link_a, self.first_a)
        group = np.cumsum(self.both) - self.both
        self.group_a, self.group_b = group[ends_in_a], group[ends_in_b]
        self.closes_a, self.closes_b = self.both[ends_in_a], self.both[ends_in_b]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's links."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.first_link])

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; the empty text where there are none."""
        sizes_a, sizes_b = (np.bincount(g, minlength=np.count_nonzero(self.both)) for g in (self.group_a, self.group_b))
        ids, after = np.empty((2, len(self.a) + len(self.b)), np.int64)
        place_a = np.arange(len(self.a)) + (np.cumsum(sizes_b) - sizes_b)[self.group_a]
        place_b = np.arange(len(self.b)) + np.cumsum(sizes_a)[self.group_b]
        ids[place_a], ids[place_b] = self.a, self.b
        after[place_a] = np.where(self.closes_a, ord("|"), ord(","))
        after[place_b] = np.where(self.closes_b, ord(";"), ord(","))
        digits, lengths = _decimals(int(ids.max(initial=0)).bit_length())
        letters, length = digits[ids], lengths[ids]
        letters[np.arange(len(ids)), length] = after
        text = letters[np.arange(letters.shape[1]) <= length[:, None]].tobytes()
        ends = np.append(0, np.cumsum(length + 1))[self.first_a + self.first_b]
        return [sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=4)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of so many bits, with room for one more character, and their number."""
    numbers = np.array([str(i) for i in range(1 << bits)], "S")
    width = numbers.itemsize
    digits = np.zeros((len(numbers), width + 1), np.uint8)
    digits[:, :width] = numbers.view(np.uint8).reshape(-1, width)
    return digits, (digits > 0).sum(1)


def _aligned(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Encoded texts in pieces of about a million tokens, aligned."""
    for batch in batches:
        sizes = np.array([len(x.as_py()) // 4 for x in batch["a"]], np.int64)
        piece = np.cumsum(sizes) // _TOKENS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            yield part, Aligned(pair, part["a"], part["b"])


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, which also knows its keys.

    On each level a key that has a hash value to itself keeps it as its bit; the others go to the next
    level. A key's number is the count of bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        words, self._sizes, left = [], [], keys.astype(np.uint64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = self._at(left, len(self._sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self._sizes.append(size)
            left = left[~alone[at]]
        self._words = np.concatenate([np.zeros(0, np.uint64), *words])
        ones = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(ones) - ones
        self.keys = np.empty(len(keys), np.uint64)
        self.keys[self._numbers(keys.astype(np.uint64))] = keys

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, waiting, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self._sizes):
            at = offset + self._at(keys[waiting], level, size)
            word, bit = self._words[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) > 0
            below = word[own] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            found[waiting[own]] = self._before[at[own] >> 6] + np.bitwise_count(below)
            waiting, offset = waiting[~own], offset + size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that were not hashed."""
        keys = keys.astype(np.uint64)
        found = self._numbers(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def _pair_tables(tokens: DataFrame, pair: Pair) -> DataFrame:
    """``keys, counts``: each task's distinct pairs and how often it found them linked, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, new = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, at = np.unique(np.concatenate([keys, *[k for k, _ in new]]), return_inverse=True)
            total = np.zeros(len(every), np.int64)
            np.add.at(total, at, np.concatenate([counts, *[n for _, n in new]]))
            return every, total

        for _, texts in _aligned(batches, pair):
            new.append(np.unique(texts.links, return_counts=True))
            if sum(len(k) for k, _ in new) > max(len(keys), _TOKENS_AT_ONCE):
                (keys, counts), new = merged(), []
        keys, counts = merged()
        for at in range(0, len(keys), _CHUNK):
            yield pa.RecordBatch.from_pydict({n: pa.array([v[at : at + _CHUNK].tobytes()], pa.binary()) for n, v in (("keys", keys), ("counts", counts))})

    path = f"{shared_folder(tokens.sparkSession)}/pairs-{uuid4().hex}"
    tokens.select("a", "b").mapInArrow(count, "keys binary, counts binary").write.parquet(path)
    return tokens.sparkSession.read.parquet(path)


def _tree_sum(tables: DataFrame, index: PerfectHash) -> np.ndarray:
    """The counts of all tables by the index's numbers: a dense vector for each task, added up ``FAN_IN`` at a time."""

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.keys), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                number = index.find(np.frombuffer(row["keys"], np.int64))
                total[number[number >= 0]] += np.frombuffer(row["counts"], np.int64)[number >= 0]
        for at in range(0, len(total), _CHUNK):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([at // _CHUNK], pa.int32()), "counts": pa.array([total[at : at + _CHUNK].tobytes()], pa.binary())})

    def added(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v, np.int64) for v in group["counts"].to_pylist()], axis=0)
        return pa.table({"chunk": group["chunk"][:1], "lane": group["lane"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    lanes = tables.rdd.getNumPartitions()
    vectors = tables.mapInArrow(dense, "chunk int, counts binary").withColumn("lane", F.spark_partition_id())
    while lanes > 1:
        lanes = -(-lanes // FAN_IN)
        lane = F.least(F.floor(F.col("lane") / FAN_IN), F.lit(lanes - 1)).cast("int")
        vectors = vectors.withColumn("lane", lane).groupBy("chunk", "lane").applyInArrow(added, "chunk int, lane int, counts binary")
    chunks = {r.chunk: np.frombuffer(r.counts, np.int64) for r in vectors.collect()}
    return np.concatenate([np.zeros(0, np.int64), *[chunks[i] for i in sorted(chunks)]])


class PairCounts:
    """How often each pair of ids is linked in the whole corpus, in parts that fit into a task."""

    def __init__(self, tokens: DataFrame, pair: Pair):
        self._spark, self._pair = tokens.sparkSession, pair
        tables = _pair_tables(tokens, pair)

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys in batch["keys"]:
                    yield pa.RecordBatch.from_pydict({"key": np.frombuffer(keys.as_py(), np.int64)})

        path = f"{shared_folder(self._spark)}/distinct-{uuid4().hex}"
        tables.select("keys").mapInArrow(listed, "key long").distinct().write.parquet(path)
        distinct = self._spark.read.parquet(path)
        parts = distinct.count() // PAIRS_AT_ONCE + 1
        self.best = np.zeros(len(pair.b.texts), np.int64)
        self.parts = []
        for part in range(parts):
            index = PerfectHash(distinct.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toArrow()["key"].to_numpy())
            counts = _tree_sum(tables, index)
            np.maximum.at(self.best, (index.keys % np.uint64(len(self.best))).astype(np.int64), counts)
            self.parts.append(self._spark.sparkContext.broadcast((index, counts)))

    def table(self) -> DataFrame:
        """``a_id, b_id, links`` of every pair that is linked anywhere."""
        found = self._spark.createDataFrame([], "a_id long, b_id long, links long")
        for part in self.parts:
            index, counts = part.value
            a, b = np.divmod(index.keys.astype(np.int64), len(self.best))
            found = found.union(self._spark.createDataFrame(pa.table({"a_id": a, "b_id": b, "links": counts})))
        return found


def aligned_documents(tokens: DataFrame, pair: Pair, counts: PairCounts) -> DataFrame:
    """Per document: its tokens, groups and links, and how its links stand in the whole corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. ``n_best`` counts
    the links whose pair is the most frequent of its B id, ties included; ``count_sum`` adds up the
    links' pair counts. A text that is NULL, empty or not given back by a tokenizer has no tokens.
    Rows that repeat a ``doc_id`` stay apart.
    """
    id_type, best = tokens.schema["doc_id"].dataType.simpleString(), counts.best
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"doc_id {id_type}, row long, {', '.join(f'{c} long' for c in columns)}, groups_sha256 string"

    def looked_up(part) -> DataFrame:
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, links = part.value
            for batch, texts in _aligned(batches, pair):
                number = index.find(texts.links)
                n = np.where(number >= 0, np.append(links, 0)[number], 0)  # 0: counted in another part
                is_best = (number >= 0) & (n == best[texts.links % len(best)])
                groups = texts.per_text(texts.both)
                values = [np.diff(texts.first_a), np.diff(texts.first_b), groups, np.diff(texts.first_link), texts.per_text(is_best), texts.per_text(n)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "row": batch["row"], **dict(zip(columns, values, strict=True)), "groups_sha256": texts.group_digests()})

        return tokens.select("doc_id", "row", "a", "b").mapInArrow(look_up, schema)

    found = looked_up(counts.parts[0])
    if len(counts.parts) > 1:
        for part in counts.parts[1:]:
            found = found.union(looked_up(part))
        same = [F.first(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
        found = found.groupBy("row").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.select("doc_id", *columns, "groups_sha256")


def align(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """:func:`aligned_documents` of all ``docs``, with pair counts from the same documents."""
    pair = Pair(bytes_path, pieces_path)
    tokens = encoded(docs, pair)
    return aligned_documents(tokens, pair, PairCounts(tokens, pair))
