"""Small made-up documents with the odd rows that real tables hold."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the river runs past old mill stones where quiet herons stand and wait for silver fish at dawn".split()


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang): copies, near copies, passages that repeat, nulls, empty and very long texts."""
    long, base = sentence(1, 30_000), sentence(2, 120)
    near = [base.replace(base.split()[i], f"changed{i}") for i in (10, 60, 110)]
    shared = sentence(3, 40)
    texts = [
        None, "", " \t\n", "a", "One two three", base, base.upper(), *near, long, long + " end", "é" * 300, "x" * 500,
        *(f"{sentence(100 + i, 30)}\n{shared}\n{sentence(200 + i, 30)}" for i in range(6)), "\U0001f600 ☃ 12 — 34",
    ]
    return [(i * 3, text, None if i % 5 == 0 else "en") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """Those rows with extra columns whose names clash with ones that the operators use themselves."""
    schema = "doc_id long, text string, lang string, row int, key string, TEXT string"
    return spark.createDataFrame([(*r, 1, "k", "other") for r in odd_rows], schema).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
