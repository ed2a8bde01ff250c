"""How well documents fit a target domain, by the cross-entropy difference of two language models.

One bigram model learns from the target's documents, the other from all the rest. They are
matched: both share one vocabulary, every word of the corpus, whose overall frequencies both fall
back on; both are smoothed alike; and the counts of the larger side are scaled down to the size of
the smaller, as a sample of that size would have them on average. A document's own words are taken
out of the counts before it is scored, so having been in a model's training text gains it nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.blocks import answered, in_blocks, questions, read_answers
from matchday.llm.tokens import Words, window_hashes, words_of

#: Counts of words and pairs take more memory than the texts: smaller blocks than usual.
BLOCK_BYTES = 6 << 20

#: Weight of a word's frequency against its count after the word before, in words.
PAIR_PRIOR = 4.0
#: Weight of the whole corpus against one side's counts, in words.
WORD_PRIOR = 1000.0


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words' keys, then all pairs' keys; and where each pair starts. Key 0 stands for all words."""
    pairs, starts = window_hashes(words, 2)
    return np.concatenate([words.hashes, pairs]), starts


def _total_counts(keys: np.ndarray, target: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, target)[which], np.bincount(which, rest)[which]


def corpus_counts(asked: DataFrame) -> DataFrame:
    """The blocks' counts summed over the corpus, whose words can be more than 32 bits count."""
    return answered(asked, _total_counts, {"target": np.uint64, "rest": np.uint64}, target=np.uint32, rest=np.uint32)


def _texts_and_marks(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and which of them the target has."""
    marked = table["marked"].to_numpy()
    ids = table["doc_id"].filter(pa.array(marked))
    docs = table.filter(pa.array(~marked)).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs, np.isin(docs["doc_id"].fill_null(-1).to_numpy(), ids.drop_null().to_numpy()) & docs["doc_id"].is_valid().to_numpy()


def domain_fit(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, rest_loss, difference`` for every row of ``docs``.

    ``target`` has the ``doc_id`` of each document of the target domain. Losses are in nats per word;
    the lower the difference (target less rest), the better a document fits the target. Texts
    without words have NULL losses. With an empty target, or nothing beside it, both models know
    the same and all differences are about zero.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(False).alias("marked"))
    marks = target.select(F.col("doc_id").cast("long"), F.lit(None).cast("string"), F.lit(True)).where("doc_id IS NOT NULL")
    rows, parts = in_blocks(texts.union(marks), BLOCK_BYTES)

    def ask(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, in_target = _texts_and_marks(table)
        words = words_of(own["text"])
        grams, starts = _grams(words)
        of_target = in_target[words.text_of()]
        keys, which = np.unique(np.append(grams, np.uint64(0)), return_inverse=True)
        side = np.concatenate([of_target, of_target[starts], [False]])
        counts = np.bincount(which, minlength=len(keys))
        from_target = np.bincount(which, side, minlength=len(keys))
        counts[0], from_target[0] = len(of_target), of_target.sum()
        return questions(group[0].as_py(), parts, keys, target=from_target.astype(np.uint32), rest=(counts - from_target).astype(np.uint32))

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        own, in_target = _texts_and_marks(table)
        words = words_of(own["text"])
        grams, starts = _grams(words)
        text, n = words.text_of(), len(words.hashes)
        _, which = np.unique(np.append(grams, np.uint64(0)), return_inverse=True)
        which = which[:-1]
        of = np.concatenate([text, text[starts]])
        _, same, times = np.unique(of * (which.max(initial=0) + 1) + which, return_inverse=True, return_counts=True)
        mine = times[same]
        sides = [read_answers(told, name, np.uint64) for name in ("target", "rest")]
        sizes = [float(s[0]) if len(s) else 0.0 for s in sides]
        overall = (sides[0][which[:n]].astype(float) + sides[1][which[:n]]) / max(1.0, sum(sizes))
        losses = []
        for counts, size, trained in zip(sides, sizes, (in_target, ~in_target), strict=True):
            scale = min(1.0, min(sizes) / size) if size else 0.0
            known = scale * (counts[which] - mine * trained[of])
            left = scale * (size - np.diff(words.first) * trained)[text]
            chance = (known[:n] + WORD_PRIOR * overall) / (left + WORD_PRIOR)
            chance[starts + 1] = (known[n:] + PAIR_PRIOR * chance[starts + 1]) / (known[starts] + PAIR_PRIOR)
            losses.append(np.bincount(text, -np.log(chance), minlength=own.num_rows))
        n_words = np.diff(words.first)
        per_word = [pa.array(loss / np.maximum(n_words, 1), mask=n_words == 0) for loss in losses]
        difference = pa.array((losses[0] - losses[1]) / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([own["doc_id"], pa.array(n_words), *per_word, difference], ["doc_id", "n_words", "target_loss", "rest_loss", "difference"])

    asked = rows.groupBy("block").applyInArrow(ask, "part int, block int, keys binary, target binary, rest binary")
    told = corpus_counts(asked)
    schema = "doc_id long, n_words long, target_loss double, rest_loss double, difference double"
    return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, schema)
