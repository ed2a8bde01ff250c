"""Tokenizer alignment against a plain version that compares byte ranges token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchday.llm import alignment
from tests.llm.conftest import odd_rows

PATHS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plain():
    """Ids and byte texts of both tokenizers, by other means than the operator's."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [c for c in range(256) if c not in printable]
    byte_of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(others)}

    def tokens(text):
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in ids_a], [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return tokens


def _ranges(tokens):
    at, out = 0, []
    for i, text in tokens:
        out.append((i, at, at + len(text)))
        at += len(text)
    return out


def _plain_alignment(texts, tokens):
    """The expected row of each text."""
    rows, links = [], []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        a, b = _ranges(a), _ranges(b)
        borders = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)) for start, end in zip([0, *borders], borders, strict=False)]
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        rows.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*r[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), r[4]) for r, own in zip(rows, links, strict=True)], counts


TEXTS = ["Tokenization isn't trivial.", "  two  spaces\n\n\ttab ", "é ü 日本語 🙂 İ", "a▁b", "<|endoftext|> <s> </s> <0x41>", "\x00\x7f\xa0\xad", "x" * 200, " " * 90 + "x", "12345678901234567890", "ﬁ ｆ é"]


@pytest.mark.parametrize("at_once", [None, 40])
def test_same_alignment_as_byte_by_byte(spark, plain, monkeypatch, at_once):
    docs = [(i, t[:900] if t else t) for i, t in enumerate([*TEXTS, *(r[1] for r in odd_rows())])]
    docs += [docs[0], (None, TEXTS[0])]
    if at_once:  # several parts of pairs, small pieces and a tree of several levels
        for name, value in (("PAIRS_AT_ONCE", 150), ("_TOKENS_AT_ONCE", at_once), ("_CHUNK", 16), ("FAN_IN", 2)):
            monkeypatch.setattr(alignment, name, value)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, row string, a int").repartition(5)
    rows, counts = _plain_alignment([t for _, t in docs], plain)
    assert Counter(map(tuple, alignment.align(table, *PATHS).collect())) == Counter((i, *r) for (i, _), r in zip(docs, rows, strict=True))
    pair = alignment.Pair(*PATHS)
    found = alignment.PairCounts(alignment.encoded(table, pair), pair)
    assert len(found.parts) > 1 or not at_once
    assert {(r.a_id, r.b_id): r.links for r in found.table().collect()} == counts


def test_empty_tables(spark, no_docs):
    assert alignment.align(no_docs, *PATHS).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align(nothing, *PATHS).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]


def test_very_long_texts_are_encoded():
    pair = alignment.Pair(*PATHS)
    for text in (" " * 1_200_000 + "x", "ab " * 200_000):
        assert all(map(len, pair.encode(text)))
    text = "ab c" * 50
    assert pair.a._any.encode(text, add_special_tokens=False).ids == pair.a._fast.encode_ordinary(text)


@given(st.sets(st.integers(0, 2**63 - 1), max_size=300))
def test_perfect_hash_numbers_its_keys_and_no_others(keys):
    keys = np.array(sorted(keys), np.int64)
    index = alignment.PerfectHash(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert (index.keys[index.find(keys)].astype(np.int64) == keys).all()
    others = np.setdiff1d(keys + 1, keys)
    assert (index.find(others) == -1).all()
