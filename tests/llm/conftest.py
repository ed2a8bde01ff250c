"""Small tables of made-up documents with all that is odd: NULLs, blanks, copies, repeated ids, long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, score int, shard string, block int, rank int"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 4))) for _ in range(n))


def odd_rows() -> list[tuple]:
    passage = words(1, 45)
    texts = [None, "", " \t\n", "one", "One two", words(2, 19), words(3, 20), passage, f"{words(4, 30)}\n{passage} {words(5, 3)}"]
    texts += [passage, passage + " " + passage, "repeated line\n" * 3 + "  REPEATED line \t\n" + words(6, 8), words(7, 6000), words(8, 60), words(8, 59)]
    texts += [f"repeated line\r\n{words(i, 12)}\n\n" for i in range(20, 32)]
    rows = [(i * 7 % 101, t, f"s{i % 4}" if i % 5 else None, 1, "x", 2, 3) for i, t in enumerate(texts)]
    return [*rows, rows[7], (rows[3][0], words(9, 25), "s1", 1, "x", 2, 3), (None, passage, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
