"""Corpus jobs on whole folders, with every column of their digests worked out in plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import jobs, quality, secrets
from tests.llm.conftest import odd_rows, words

KINDS = {
    "assign": (re.compile("((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def test_secret_spans_equal_plain_searches(spark, scratch_dir):
    # Made-up credentials.
    texts = [r[1] for r in odd_rows()] + [
        "é🙂 PassWord = \"abcdefghijklm\" token: x secret:'0123456789abcdef0123", "AKIA" * 9, "api_key=api-key=apikey=0123456789ab", "token=" * 5000, "secret: abcdefghijkl\n" * 3000, "ſecret=aaaaaaaaaaaaaaaa",
    ]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in jobs.secret_spans(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = {k: [m.span() for m in pattern.finditer(text or "") if len(m[group]) >= least] for k, (pattern, group, least) in KINDS.items()}
        said = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted((a, n, k, b) for n, k in enumerate(KINDS) for a, b in spans[k]))
        assert tuple(found[i]) == (i, *map(len, spans.values()), hashlib.sha256(said.encode()).hexdigest(), said)


def test_no_documents_hold_no_secrets(spark, no_docs):
    assert secrets.find_secrets(no_docs).count() == 0


@pytest.mark.parametrize("sizes", [[0], [1], [63], [64], [65], [0, 1, 64, 129, 5000]])
def test_running_sums(spark, sizes):
    rows = [(i, np.random.default_rng(i).integers(0, 99, n).tolist()) for i, n in enumerate(sizes)]
    found = spark.createDataFrame(rows, "i int, n array<int>").select("i", secrets.running_sums(F.col("n")).alias("sums")).collect()
    assert {r.i: r.sums for r in found} == {i: np.cumsum(n).tolist() for i, n in rows}


def test_quality_learns_from_long_texts_alone(spark):
    # Good texts are of words, poor ones of digits; all are longer than what training takes of one.
    good = [(i, " ".join([words(i, 300)] * 8), 1) for i in range(16)]
    poor = [(i, " ".join(str(7**j % 10**6) for j in range(i, i + 900)), 0) for i in range(16, 32)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    texts, labels = quality.training_rows(rows.drop("quality"), rows.drop("text"), 100, max_bytes=2000)
    assert len(texts) == 32 and {len(t) for t in texts} == {2000}
    network = quality.train(texts, labels, steps=80)
    scores = {r.doc_id: r.score for r in quality.score_quality(rows, network).collect()}
    assert min(scores[i] for i in range(16)) > 0.5 > max(scores[i] for i in range(16, 32))
