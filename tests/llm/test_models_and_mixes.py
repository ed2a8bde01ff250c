"""Learned and numeric operators: held-out accuracy, gradients, exact search, mixes and the pipeline."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import decontaminate, jobs, mixing, quality, tokens, topk
from tests.conftest import data_dir
from tests.llm.conftest import odd_rows, words


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_AT_ONCE", 60)
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 7)
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-2, 3, 6).tolist() for i in range(200)} | {200: [0] * 6, 201: []}
    table = spark.createDataFrame([*vectors.items(), (202, None), (203, [1, None]), (None, [9] * 6)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table.where("vec_id % 10 = 0"), table, 5).collect()}
    expected = {}
    for q in range(0, 201, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert found == expected
    assert topk.top_k(table.limit(0), table).count() == topk.top_k(table, table.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, odd_docs):
    root = str(data_dir() / "sf0.01")
    scored = jobs.text_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    network = quality.ByteNetwork()
    assert quality.score_quality(odd_docs, network).where("score >= 0 AND score <= 1").count() == len(odd_rows())
    long = np.frombuffer(words(1, 60_000).encode(), np.uint8)
    assert len(quality.split_parts([long])[2]) > 1 and len(network.scores([long, long[:0]])) == 2


def test_quality_gradients():
    network, texts = quality.ByteNetwork(3, 4, 2), [np.frombuffer(words(i, 60).encode(), np.uint8) for i in range(3)]
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    network.weights["filter_bias"] += 0.1  # at zero, padding sits on the bend of the response
    good = np.array([1, 0, 1])

    def loss():
        score = network.scores(texts)
        return -np.mean(np.log(np.where(good == 1, score, 1 - score)))

    for name, slope in network.gradients(texts, good).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = loss()
        network.weights[name][at] += 1e-5
        assert (loss() - before) / 1e-5 == pytest.approx(slope[at], rel=0.02, abs=1e-4)
        network.weights[name][at] -= 1e-5


def test_mix(odd_docs, no_docs):
    found = mixing.Mix(odd_docs).taken().collect()
    assert len(found) == len(odd_rows())
    assert sum(r["size"] for r in found) == pytest.approx(sum({r.source_size: r.source_size for r in found}.values()))
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert mixing.Mix(no_docs).taken().count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.groupBy("doc_id", "text").count().where("count > 6").isEmpty()


def test_targets():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_mix_near_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 90).cast("int")).alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    by_source = mixing.Mix(docs).taken().groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(by_source) == 3 and all(abs(r.taken - r.target) < 0.02 * r.target for r in by_source)


@pytest.mark.parametrize("sizes", [[40, 9000, 300], [1, 2, 3], [700, 700, 700]])
def test_small_sources_meet_their_targets(spark, sizes):
    docs = [(i * 100 + n, "w " * (size // 5 + (n < size % 5)), str(i)) for i, size in enumerate(sizes) for n in range(5)]
    taken = mixing.Mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).taken()
    by_source = taken.groupBy("target", "source_size", F.floor(F.col("doc_id") / 100)).agg(F.sum("taken").alias("taken")).collect()
    assert len(by_source) == 3 and all(abs(r.taken - r.target) <= max(1, 0.02 * r.target) for r in by_source)


@pytest.mark.parametrize("blocks", [1, 2, 360, 10**11, 10**15])
def test_steps_meet_every_block_and_stay_in_range(blocks):
    steps = {mixing.step_through(blocks, random.Random(i)) for i in range(20)}
    assert all(step * (blocks + 1) < 2**63 for step in steps)
    if blocks < 1000:
        assert all(len({slot * step % blocks for slot in range(blocks)}) == blocks for step in steps)


def test_mixed_documents_near_targets_without_ids(spark):
    text = F.when(F.col("id") % 2 == 0, F.repeat(F.lit("w "), 10)).otherwise(F.concat(F.repeat(F.lit("w "), 9), F.col("id").cast("string")))
    docs = spark.range(6000).select(F.when(F.col("id") % 5 == 0, 7).cast("long").alias("doc_id"), text.alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    found = {r.source: r["count"] for r in mixing.mixed_documents(docs).groupBy("source").count().collect()}
    assert [found.get(s, 0) for s in "012"] == pytest.approx(mixing.targets([2000] * 3, [5, 2, 1]), rel=0.1)


def test_benchmark_items_are_found(spark, odd_docs, no_docs):
    items = [(i, words(100 + i, 40).replace("a", "tra").replace("b", "lo")) for i in range(30)] + [(99, ""), (98, None)]
    own = [w.split() for _, w in items[:30]]
    reworded = [[w if j % 8 else "other" for j, w in enumerate(x)] for x in own]
    docs = [(i, f"{words(i, 50)} {items[i][1]} {words(i + 50, 9)}") for i in range(10)]
    docs += [(i, f"{words(i, 77)}\n{' '.join(reworded[i]).upper()}! {words(i + 50, 99)}") for i in range(10, 20)]
    docs += [(i, words(i, 300)) for i in range(20, 60)] + [(60, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}
    assert {r.doc_id for r in decontaminate.without_contaminated(docs, items).collect()} == set(range(20, 61))
    assert decontaminate.contaminated(no_docs, items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0
    assert decontaminate.without_contaminated(odd_docs, items).count() == len(odd_rows())


@pytest.mark.parametrize(("n_docs", "every"), [(90, 3), (1, 1), (4, 1), (10, 2)])
def test_reworded_items_are_found_however_many_copies_there_are(spark, n_docs, every):
    items = [(i, words(100 + i, 40).replace("a", "tra").replace("b", "lo")) for i in range(5)]
    reworded = " ".join(w if j % 8 else "other" for j, w in enumerate(items[2][1].split()))
    docs = [(i, f"{words(i, 50)} {words(i + 200, 40) if i % every else reworded} {words(i + 50, 9)}") for i in range(n_docs)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 2) for i in range(0, n_docs, every)}


def test_long_items_are_found(spark):
    items = [(i, words(300 + i, 250).replace("a", "tra").replace("b", "lo")) for i in range(12)]
    reworded = [" ".join(w if i < 6 or j % 3 else "other" for j, w in enumerate(text.split())) for i, text in items]
    docs = [(i, f"{words(i, 41 + i)} {text} {words(i + 50, 70)}") for i, text in enumerate(reworded)] + [(i, words(i, 400)) for i in range(12, 40)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(12)}


def test_memory_is_bounded_however_many_texts_come_at_once(spark):
    items = spark.createDataFrame([(i, words(100 + i, 40)) for i in range(60)], "item_id long, text string")
    find, network = next(decontaminate.finders(items)), quality.ByteNetwork()
    texts = pa.array([words(i, 600) for i in range(500)] * 8)
    tokens.words_of(texts[:500])  # makes the tables that stay

    def peak_mb(work):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        return peak

    assert peak_mb(lambda: list(find(texts))) < 1.3 * peak_mb(lambda: list(find(texts[:500])))
    assert peak_mb(lambda: quality._scores(network, texts)) < 40
    assert peak_mb(lambda: tokens.words_of(texts)) < 3 * tokens.words_of(texts).hashes.nbytes / 1e6


def test_pipeline(spark):
    root = str(data_dir() / "odd")
    done = corpus_pipeline.run(spark, root)
    assert done.columns == [*corpus_pipeline.COLUMNS, "shard", "slot"]
    source = spark.read.parquet(f"{root}/documents.parquet")
    assert 300 < done.count() < 2 * source.count()
    assert done.join(source, ["doc_id", "text"], "left_anti").where("text IS NOT NULL").isEmpty()
