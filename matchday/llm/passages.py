"""Removal of passages that an earlier document (or the same one, earlier) already has.

Documents are parsed, in the order of their ids, relative to all text before them, in the manner
of relative Lempel-Ziv factoring. The reference is indexed block by block by the hashes of its
word windows, and the index tells the first block that has a window. A factor starts at the first
window that some block has, and greedily takes in further words as long as the same block has the
window that they complete; then the next factor starts. Factors have at least a window's length.
Windows across the border of two factors are looked up like any others, so nothing is missed where
one copied passage runs into the next.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.blocks import answered, in_blocks, questions, read_answers
from matchday.llm.tokens import window_hashes, words_of


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _first_block(keys: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray]:
    """For each key, one more than the number of the first block that has it; 0 where that is the asking one."""
    order = np.argsort(keys, kind="stable")  # blocks stay in order
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    source = np.empty(len(keys), np.int32)
    source[order] = np.repeat(blocks[order[first]] + 1, np.diff(np.append(first, len(keys))))
    source[order[first]] = 0
    return (source,)


def factors(starts: np.ndarray, source: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of all factors, from the windows' first words and the block that each is copied from (0: none)."""
    copied = np.flatnonzero(source)
    goes_on = (np.diff(starts[copied]) == 1) & (np.diff(source[copied]) == 0)
    border = np.concatenate([[True], ~goes_on, [True]])[: len(copied) + 1]
    return starts[copied[border[:-1]]], starts[copied[border[1:]]] + window


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, n_factors, kept`` for every row: its text without passages seen earlier.

    A word goes if it is in ``window`` consecutive words that also start earlier: in a document with
    a smaller ``doc_id``, or earlier in its own. The first copy stays. What counts is the input, not
    what is left of it. ``kept`` has the remaining words with single spaces between them. Rows that
    share a ``doc_id`` follow one another by their text; rows without one come last, in an order that
    depends on their texts alone.
    """
    rows, parts = in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def ask(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, _ = window_hashes(words_of(_in_order(table)["text"]), window)
        return questions(group[0].as_py(), parts, np.unique(keys))

    def cut(own: pa.Table, told: pa.Table) -> pa.Table:
        own = _in_order(own)
        words = words_of(own["text"])
        keys, starts = window_hashes(words, window)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        source = read_answers(told, "source", np.int32)[which]
        source[(source == 0) & (np.arange(len(keys)) != first[which])] = parts + 1  # copied within the block
        begin, end = factors(starts, source, window)
        size = len(words.hashes) + 1
        gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        parsed = np.diff(np.searchsorted(begin, words.first))
        kept = []
        for i, text in enumerate(own["text"]):
            split = text.as_buffer().to_pybytes().split() if text.is_valid else []
            kept.append(b" ".join(compress(split, ~gone[words.first[i] : words.first[i + 1]]) if removed[i] else split))
        columns = [own["doc_id"], pa.array(np.diff(words.first)), pa.array(removed), pa.array(parsed), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "n_factors", "kept"])

    asked = rows.groupBy("block").applyInArrow(ask, "part int, block int, keys binary")
    told = answered(asked, _first_block, {"source": np.int32}, block=np.int32)
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, n_factors long, kept string")
