"""Text quality by a byte-level convolutional network, trained and applied in numpy.

The network reads the bytes of the whole text. Learned filters look at overlapping chunks of 12
bytes (a new one every 6), their mean responses over overlapping stretches of 192 bytes feed a
second layer of filters, and the strongest response of each of those anywhere in the text goes
into one logistic unit. Nothing but the text is an input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tokens import text_bytes, whole_texts

STEP = 6
HALF = 16 * STEP
#: Texts longer than this are read in parts that overlap by one stretch; their responses are pooled.
PART = 1024 * HALF
#: Bytes of text that are scored at once; the network's responses take some hundred times as much memory.
_BATCH_BYTES = 1 << 18


def split_parts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts out in zero-padded halves of a stretch.

    Returns the bytes, the first half of every part, and the text of every part.
    """
    parts, owner = [], []
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - 2 * HALF), PART - 2 * HALF):
            parts.append(text[at : at + PART])
            owner.append(i)
    halves = np.array([max(1, -(-len(p) // HALF)) for p in parts])
    first = np.concatenate([[0], np.cumsum(halves)])
    data = np.zeros(first[-1] * HALF, np.uint8)
    for p, at in zip(parts, first * HALF, strict=False):
        data[at : at + len(p)] = p
    return data, first, np.array(owner)


class ByteNetwork:
    """Weights of the network, with its forward pass and its training step."""

    def __init__(self, filters: int = 24, detectors: int = 24, embedding: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.weights = {
            "bytes": draw.normal(0, 1, (256, embedding)).astype(np.float32),
            "filters": normal(STEP * embedding, 2 * filters),
            "filter_bias": np.zeros(filters, np.float32),
            "detectors": 4 * normal(filters, detectors),
            "detector_bias": np.zeros(detectors, np.float32),
            "output": normal(detectors),
            "output_bias": np.zeros(1, np.float32),
        }
        self.weights["bytes"][0] = 0

    def _responses(self, data: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        n = len(w["filter_bias"])
        seen = w["bytes"][data].reshape(len(data) // STEP, -1)
        both = seen @ w["filters"]
        chunks = both[:, :n] + w["filter_bias"]
        chunks[:-1] += both[1:, n:]
        last = first[1:-1] * (HALF // STEP)
        chunks[last - 1] -= both[last, n:]  # a chunk doesn't reach into the next part
        np.maximum(chunks, 0, out=chunks)
        halves = chunks.reshape(-1, HALF // STEP, n).mean(1)
        following = np.arange(1, len(halves) + 1)
        following[first[1:] - 1] -= 1
        stretches = (halves + halves[following]) / 2
        return {"seen": seen, "chunks": chunks, "following": following, "stretches": stretches, "found": stretches @ w["detectors"] + w["detector_bias"]}

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of good quality for each text."""
        data, first, owner = split_parts(texts)
        found = np.maximum.reduceat(self._responses(data, first)["found"], first[:-1])
        pooled = np.maximum.reduceat(found, np.flatnonzero(np.diff(owner, prepend=-1)))
        logit = np.maximum(pooled, 0) @ self.weights["output"] + self.weights["output_bias"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -500, 500)))

    def gradients(self, texts: list[np.ndarray], good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a few texts of one part each."""
        w = self.weights
        data, first, _ = split_parts(texts)
        r = self._responses(data, first)
        peak = np.array([a + r["found"][a:b].argmax(0) for a, b in zip(first, first[1:], strict=False)])
        pooled = np.maximum(np.take_along_axis(r["found"], peak, 0), 0)
        score = 1 / (1 + np.exp(-(pooled @ w["output"] + w["output_bias"])))
        out = ((score - good) / len(texts)).astype(np.float32)
        at_peak = out[:, None] * w["output"] * (pooled > 0)
        found = np.zeros_like(r["found"])
        np.add.at(found, (peak, np.arange(found.shape[1])), at_peak)
        stretches = found @ w["detectors"].T / 2
        halves = stretches.copy()
        np.add.at(halves, r["following"], stretches)
        chunks = np.repeat(halves / (HALF // STEP), HALF // STEP, 0) * (r["chunks"] > 0)
        both = np.zeros((len(chunks), 2 * chunks.shape[1]), np.float32)
        both[:, : chunks.shape[1]] = chunks
        both[1:, chunks.shape[1] :] = chunks[:-1]
        both[first[1:-1] * (HALF // STEP), chunks.shape[1] :] = 0
        seen = (both @ w["filters"].T).reshape(len(data), -1)
        of_bytes = np.stack([np.bincount(data, seen[:, k], 256) for k in range(seen.shape[1])], 1)
        of_bytes[0] = 0
        return {
            "bytes": of_bytes,
            "filters": r["seen"].T @ both,
            "filter_bias": chunks.sum(0),
            "detectors": r["stretches"].T @ found,
            "detector_bias": found.sum(0),
            "output": out @ pooled,
            "output_bias": out.sum(keepdims=True),
        }


def train(texts: list[bytes], good: list[int], steps: int = 500, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network with Adam; every batch holds as many good as poor texts."""
    network, draw = ByteNetwork(seed=seed), np.random.default_rng(seed)
    good = np.array(good)
    kinds = [k for k in (np.flatnonzero(good == 1), np.flatnonzero(good != 1)) if len(k)]
    if len(kinds) < 2:  # nothing to tell apart: every text gets the one label seen, or 1 without any
        network.weights["output"][:] = 0
        network.weights["output_bias"][:] = 5 if not len(good) or good[0] == 1 else -5
        return network
    arrays = [np.frombuffer(t, np.uint8)[:PART] for t in texts]
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(k, batch // 2) for k in kinds])
        speed = rate * min(1.0, 2 * (1 - (step - 1) / steps)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for k, g in network.gradients([arrays[i] for i in rows], good[rows]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            network.weights[k] -= (speed * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return network


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int = PART) -> tuple[list[bytes], list[int]]:
    """Up to ``max_rows`` labelled texts, half of them of each quality if there are as many.

    ``labels`` has ``doc_id`` and ``quality``. Rows are picked by a hash of their id. Of a text of over
    ``max_bytes`` characters, a part of that length is taken from anywhere in it.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    order = (F.xxhash64("doc_id"), "doc_id")
    picked = known.where("quality = 0").orderBy(*order).limit(max_rows // 2).union(known.where("quality = 1").orderBy(*order).limit(max_rows // 2))
    spare = F.greatest(F.char_length("text") - max_bytes, F.lit(0))
    part = F.substring("text", (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int"), F.lit(max_bytes))
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(picked), "doc_id").limit(2 * max_rows).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text, r.quality))
    return [r.text.encode()[:max_bytes] for r in rows], [r.quality for r in rows]


def _scores(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    data, borders = text_bytes(texts)
    scores = [np.zeros(0)]
    for at, to in whole_texts(borders, _BATCH_BYTES):
        scores.append(network.scores([data[a:b] for a, b in zip(borders[at:to], borders[at + 1 : to + 1], strict=True)]))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability, from 0 to 1, that its text is good.

    Empty and NULL texts get the score of a text without any bytes.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(network, batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, score double")


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    at = docs.columns.index("text")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(network, batch.column(at)) >= least))

    return docs.mapInArrow(of, docs.schema)
