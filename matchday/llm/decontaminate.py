"""Benchmark passages in training documents, found by latent semantic retrieval.

The benchmark's items are weighted by TF-IDF, with word frequencies counted over the items, so that
no number of copies in the documents changes what a word weighs. A randomised singular value
decomposition turns them into short latent vectors. Every
document is read in passages of 32 words that overlap by half, and longer items are cut into
passages of that length, too. Where the latent vector of a document's passage points the way of an
item's and holds enough of its weight, the two are candidates. A candidate counts if the longest
common subsequence of words covers enough of the whole item, and enough of the item's answer is
there too, so reworded passages are found and passages on the same subject are left alone.

Case and ASCII punctuation don't matter. Where the benchmark has no ``answer`` column, the last
quarter of an item's words stands for its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tokens import Words, text_bytes, whole_texts, words_of

#: Words are hashed to so many features, which bounds all that is sent to the executors.
FEATURE_BITS = 18
HALF_PASSAGE = 16
#: Words from one passage of a long item to the next: few, so that one of them nearly meets the document's.
ITEM_STEP = 8
#: A passage's vector counts as at least this share of the item's passage, so that one word in
#: common doesn't make a candidate.
LEAST_LENGTH = 0.6
#: Items compared in one pass over the documents.
ITEMS_AT_ONCE = 4096
_BYTES_AT_ONCE = 1 << 19
#: Pairs of a document's and an item's passage whose cosines are held in memory together.
_COSINES_AT_ONCE = 1 << 21
#: Marks that tell an item's words from others before words are compared exactly.
WORD_MARKS = 4096
_PAIRS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class Limits:
    """What makes a passage a copy of an item."""

    cosine: float = 0.5
    common_words: float = 0.6
    answer_words: float = 0.5


@dataclass(frozen=True)
class LatentSpace:
    """Latent vectors of features; ``row`` has each feature's place in ``vectors`` (0: not in the benchmark)."""

    row: np.ndarray
    vectors: np.ndarray

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Latent vectors of the passages of all texts that hold weighted words, and the first word of each."""
        sizes = np.diff(words.first)
        halves = -(-sizes // HALF_PASSAGE)
        text = np.repeat(np.arange(len(sizes)), halves)
        starts = words.first[text] + HALF_PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves))
        rows = self.row[_features(words.hashes)]
        known = np.flatnonzero(rows)
        half = np.searchsorted(starts, known, "right") - 1
        begins = np.flatnonzero(np.diff(half, prepend=-1))
        sums = np.zeros((len(starts) + 1, self.vectors.shape[1]), np.float32)
        if len(known):
            sums[half[begins]] = np.add.reduceat(self.vectors[rows[known]], begins)
        goes_on = np.append(text[1:] == text[:-1], False)
        filled = np.zeros(len(starts) + 1, bool)
        filled[half] = True
        at = np.flatnonzero(filled[:-1] | (filled[1:] & goes_on)) if len(starts) else np.zeros(0, np.int64)
        return sums[at] + sums[at + 1] * goes_on[at, None], starts[at]


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _parts(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of a column, some whole texts at a time, each with the index of its first text."""
    for at, to in whole_texts(text_bytes(texts)[1], _BYTES_AT_ONCE):
        yield at, words_of(texts[at:to], plain=True)


def latent_space(items: DataFrame, dimensions: int = 64, rounds: int = 3) -> LatentSpace:
    """Decompose the TF-IDF matrix of ``items`` (column ``text``) without gathering its rows.

    Randomised range finding: each round multiplies a thin random matrix by the TF-IDF matrix and
    its transpose in one pass over the items, of which every task returns its share of the sum.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(0), plain=True)
            once = np.unique(words.text_of() << FEATURE_BITS | _features(words.hashes))
            found, texts = np.unique(once & ((1 << FEATURE_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts)], ["feature", "items"])

    counts = items.select("text").mapInArrow(features, "feature long, items long").groupBy("feature").agg(F.sum("items").alias("items"))
    used = sorted((r["feature"], r["items"]) for r in counts.collect())
    row = np.zeros(1 << FEATURE_BITS, np.int32)
    row[[feature for feature, _ in used]] = np.arange(1, len(used) + 1)
    texts = items.count()
    # above zero even for a word that all items have
    weights = np.array([0, *[np.log1p(texts / n) for _, n in used]], np.float32)
    wide = min(dimensions + 8, max(1, len(used)))

    def product(thin: np.ndarray) -> np.ndarray:
        def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(thin)
            for batch in batches:
                words = words_of(batch.column(0), plain=True)
                for a, b in zip(words.first, words.first[1:], strict=False):
                    terms, counts = np.unique(row[_features(words.hashes[a:b])], return_counts=True)
                    tfidf = counts * weights[terms]
                    tfidf /= max(np.linalg.norm(tfidf), 1e-6)
                    total[terms] += np.outer(tfidf, tfidf @ thin[terms])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        shares = items.select("text").mapInArrow(share, "total binary").toLocalIterator()
        return sum((np.frombuffer(s.total, thin.dtype).reshape(thin.shape) for s in shares), np.zeros_like(thin))

    thin = np.linalg.qr(np.random.default_rng(11).normal(size=(len(used) + 1, wide)))[0]
    for _ in range(rounds):
        thin = np.linalg.qr(product(thin))[0]
    values, turn = np.linalg.eigh(thin.T @ product(thin))
    vectors = thin @ turn[:, np.argsort(-values)[:dimensions]]
    return LatentSpace(row, (vectors * weights[:, None]).astype(np.float32))


@dataclass(frozen=True)
class Item:
    """One benchmark item: where each of its words stands (as bits), its length and its answer."""

    item_id: int
    places: dict[int, int]
    size: int
    answer: Counter

    def common(self, words: list[int], least: float) -> float:
        """Length of the longest common subsequence with ``words``, as a share of the item; 0 if too few are its words for ``least``."""
        places = self.places
        shared = [places[w] for w in words if w in places]
        if len(shared) < least * self.size:
            return 0.0
        row = every = (1 << self.size) - 1
        for place in shared:
            hit = row & place
            row = ((row + hit) | (row - hit)) & every
        return (self.size - row.bit_count()) / self.size

    def answered(self, words: list[int]) -> float:
        """The share of the answer's words that are among ``words``."""
        return (self.answer & Counter(words)).total() / max(1, self.answer.total())


def _item(item_id: int, words: list[int], answer: list[int]) -> Item:
    places: dict[int, int] = {}
    for i, w in enumerate(words):
        places[w] = places.get(w, 0) | 1 << i
    return Item(item_id, places, len(words), Counter(answer or words[-(-3 * len(words) // 4) :] or words))


def _item_passages(size: int) -> list[slice]:
    """Where the passages of an item of ``size`` words lie; the last one ends with the item."""
    last = max(0, size - 2 * HALF_PASSAGE)
    return [slice(at, at + 2 * HALF_PASSAGE) for at in [*range(0, last, ITEM_STEP), last]]


Finder = Callable[[pa.Array], Iterator[tuple[int, int, float, float, float]]]


def finders(items: DataFrame, limits: Limits = Limits()) -> Iterator[Finder]:
    """Functions that find the copied items in a column of texts; each knows up to 4,096 items.

    A function yields ``text index, item id, cosine, common share, answer share``.
    """
    items = items.select(F.col("item_id").cast("long"), "text", F.col("answer") if "answer" in items.columns else F.lit(None).cast("string").alias("answer"))
    space = latent_space(items)
    rows = items.toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        words = words_of(pa.array([r.text for r in block], pa.string()), plain=True)
        answers = words_of(pa.array([r.answer for r in block], pa.string()), plain=True)
        known = [(_item(r.item_id, words.of(i).tolist(), answers.of(i).tolist()), i) for i, r in enumerate(block) if words.first[i] < words.first[i + 1]]
        if known:
            cuts = [(no, words.of(i)[cut]) for no, (x, i) in enumerate(known) for cut in _item_passages(x.size)]
            sums = np.array([space.vectors[space.row[_features(cut)]].sum(0) for _, cut in cuts])
            yield _finder(space, [x for x, _ in known], np.array([no for no, _ in cuts]), sums, limits)


def _finder(space: LatentSpace, items: list[Item], item_of: np.ndarray, vectors: np.ndarray, limits: Limits) -> Finder:
    """``vectors`` are those of the items' passages, and ``item_of`` tells whose each one is."""
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-3)
    directions = (vectors / lengths[:, None]).T
    sizes = np.array([x.size for x in items])
    # Which words each item has, by the last bits of their place in the latent space.
    has = np.zeros((len(items), WORD_MARKS), bool)
    for no, item in enumerate(items):
        has[no, space.row[_features(np.array(list(item.places), np.uint64))] % WORD_MARKS] = True

    def may_match(words: Words, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether enough words between ``low`` and ``high`` may be the item's; words that share a mark only add to them."""
        rows = space.row[_features(words.hashes)]
        known = np.flatnonzero(rows)
        marks = rows[known] % WORD_MARKS
        low, high = np.searchsorted(known, low), np.searchsorted(known, high)
        enough = high - low >= limits.common_words * sizes[item]
        for at in range(0, len(item), _PAIRS_AT_ONCE):
            pairs = at + np.flatnonzero(enough[at : at + _PAIRS_AT_ONCE])
            if not len(pairs):
                continue
            n = (high - low)[pairs]
            ends = np.cumsum(n)
            places = np.arange(ends[-1]) + np.repeat(low[pairs] - (ends - n), n)
            shared = np.diff(np.cumsum(has[np.repeat(item[pairs], n), marks[places]])[ends - 1], prepend=0)
            enough[pairs] = shared >= limits.common_words * sizes[item[pairs]]
        return enough

    def alike(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, the items' passages that they point the way of, and the cosines."""
        step, found = max(1, _COSINES_AT_ONCE // len(lengths)), []
        for first in range(0, max(1, len(passages)), step):
            some = passages[first : first + step]
            cosines = some @ directions
            cosines /= np.maximum(np.linalg.norm(some, axis=1)[:, None], LEAST_LENGTH * lengths)
            at, cut = np.nonzero(cosines >= limits.cosine)
            found.append((first + at, cut, cosines[at, cut]))
        at, cut, cosines = (np.concatenate(x) for x in zip(*found, strict=True))
        return at, cut, cosines

    def find(texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        for first_text, words in _parts(texts):
            passages, starts = space.passages(words)
            at, cut, cosines = alike(passages)
            item = item_of[cut]
            text = np.searchsorted(words.first, starts[at], "right") - 1
            # the item may begin before the passage and end after it
            low = np.maximum(words.first[text], starts[at] - np.maximum(0, sizes[item] - HALF_PASSAGE))
            high = np.minimum(words.first[text + 1], starts[at] + np.maximum(2 * HALF_PASSAGE, HALF_PASSAGE + sizes[item]))
            likely = np.flatnonzero(may_match(words, item, low, high))
            done, tried = set(), set()
            for i in likely[np.argsort(-cosines[likely], kind="stable")].tolist():
                pair = (int(text[i]), int(item[i]))
                if pair in done or (place := (int(at[i]), pair[1])) in tried:
                    continue
                tried.add(place)
                one, near = items[pair[1]], words.hashes[low[i] : high[i]].tolist()
                if (common := one.common(near, limits.common_words)) >= limits.common_words and (answered := one.answered(near)) >= limits.answer_words:
                    done.add(pair)
                    yield first_text + pair[0], one.item_id, float(cosines[i]), common, answered

    return find


def contaminated(docs: DataFrame, items: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """A row for every benchmark item found in a document; clean documents have none.

    Columns: ``doc_id, item_id, cosine, common_share, answer_share``. Items need ``item_id`` and
    ``text``; items without words are never found, and neither is anything in empty texts.
    """
    schema = "doc_id long, item_id long, cosine double, common_share double, answer_share double"

    def search(find: Finder):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := list(find(batch.column(1))):
                    at, *rest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, rest)], ["doc_id", "item_id", "cosine", "common_share", "answer_share"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, schema)

    out = docs.sparkSession.createDataFrame([], schema)
    for find in finders(items, limits):
        out = out.union(search(find))
    return out


def without_contaminated(docs: DataFrame, items: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns stay as they are."""

    def keep(find: Finder, at: int):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in find(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        return of

    out = docs
    for find in finders(items, limits):
        out = out.mapInArrow(keep(find, docs.columns.index("text")), docs.schema)
    return out
