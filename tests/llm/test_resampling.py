"""Importance resampling against the same draw in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import resampling
from tests.llm.conftest import odd_rows, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text, longest):
    own = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(own), [" ".join(own[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(own) - n + 1)]


def _plain_draw(docs, target, percent, longest, n_buckets, min_words):
    """``{(doc_id, text): (n_features, weight, score)}`` and the drawn documents in order."""
    corpus, wanted = (Counter(crc32(f) % n_buckets for _, t in side for f in _features(t, longest)[1]) for side in (docs, target))
    whole, all_wanted = corpus.total() + n_buckets, wanted.total() + n_buckets
    found, eligible = {}, []
    for doc_id, text in docs:
        n_words, own = _features(text, longest)
        buckets = [crc32(f) % n_buckets for f in own]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * all_wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        name = hashlib.md5((text or "").encode()).hexdigest() if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        found[doc_id, text] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        if n_words >= min_words:
            eligible.append((-found[doc_id, text][2], doc_id is None, doc_id, text))
    return found, sorted(eligible, key=lambda r: r[:3])[: len(eligible) * percent // 100]


@pytest.mark.parametrize(("longest", "percent", "n_buckets"), [(1, 10, 10_000), (3, 60, 50)])
def test_same_draw_as_plain_python(spark, odd_docs, monkeypatch, longest, percent, n_buckets):
    monkeypatch.setattr(resampling, "_BYTES_AT_ONCE", 700)  # long texts then come in many pieces
    docs = [r[:2] for r in odd_rows()]
    target = [(1, words(4, 30).upper()), (2, None), (3, words(60, 80))]
    found, drawn = _plain_draw(docs, target, percent, longest, n_buckets, 20)
    rows = resampling.resample(odd_docs, spark.createDataFrame(target, "item_id long, text string"), percent, longest, n_buckets).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == Counter((i, *found[i, t]) for i, t in docs)
    ranks = sorted((r["rank"], -r.score, r.doc_id is None, r.doc_id) for r in rows if r["rank"])
    assert ranks == [(n + 1, *r[:3]) for n, r in enumerate(drawn)]


def test_empty_tables(spark, odd_docs, no_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs).count() == len(odd_rows())
    assert resampling.resample(odd_docs.where("length(text) < 9"), no_docs, 100).where("rank IS NOT NULL").isEmpty()


def test_equal_keys_do_not_merge_grams(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"ab", b"cd", b"ab", b"abc", b"ef", b"cd", b""]
    table = resampling.GramTable(grams, 1000)
    assert len(set(table.slots)) == 5 and (table.slots[[0, 1]] == table.slots[[2, 5]]).all()
    assert table.counts[table.slots].tolist() == [2, 2, 2, 1, 1, 2, 1]
    assert table.buckets[table.slots].tolist() == [crc32(g) % 1000 for g in grams]
    assert np.sum(resampling.GramTable([], 10).counts) == 0


def test_documents_like_the_target_are_drawn(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.lit(words(3, 60))).otherwise(F.lit(words(4, 60))).alias("text"))
    found = resampling.resample(docs, spark.createDataFrame([(words(3, 60),)], "text string")).where("rank IS NOT NULL")
    assert found.count() == 200 and found.where("doc_id % 10 = 0").count() > 60  # a fair draw takes about 20
