"""Rows made up for the corpus operators: ordinary texts and odd ones."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 200), prose(2, 70)
    edited = base.split(" ")
    edited[50] = "other"
    return [
        (1, base), (2, base), (3, " ".join(edited)), (4, prose(3, 120) + " " + passage),
        (5, passage + "\n" + prose(4, 90)), (6, "é" * 150 + " x"), (7, "ü " + "é" * 150),
        (8, None), (9, ""), (10, " \n\t "), (11, "one"), (12, "One"), (13, "a b"), (14, "z" * 400),
        (15, passage + " " + passage), (16, prose(5, 30_000)), (None, base), (17, prose(6, 80)), (17, prose(6, 80)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those operators add."""
    rows = [(i, t, "s", 1, "p") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, version string, doc long, places string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
