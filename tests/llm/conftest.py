"""Small made-up documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "the river ran under old stone bridges while people sold bread fish and warm wool near every door of town".split()


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of n words, with punctuation and line ends."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, empty, NULL, accented, unbroken and long ones."""
    rng = random.Random(4)
    base = [prose(rng, rng.randrange(1, 300)) for _ in range(40)]
    near = [t.replace(" people ", " folk ", 1) for t in base[:10]]
    shared = prose(rng, 60)
    return [
        *base, *near, *base[5:9], *(prose(rng, 30) + " " + shared + " " + prose(rng, 30) for _ in range(6)),
        None, None, "", "", " ", "...", "a", "Ünïcödé ñandú 日本語 😀", "x" * 3000, "ab" * 400, "12 34-56 'tis <|endoftext|> A\x1cB c", prose(rng, 9000),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, a repeated id, and columns whose names the operators use inside."""
    rows = [(i if i else 1, t, f"s{i % 5}" if i % 7 else None, "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, row long").repartition(3, "row")


@pytest.fixture(scope="session")
def unique(spark, texts):
    """The texts in ascending order of unique ids."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
