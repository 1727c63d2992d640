"""Phrase mining against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cbcflow.llm import phrases
from cbcflow.llm.phrases import mine_phrases

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def strongest(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    """The expected table, by the definition."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        found = []
        for phrase, a in count.items():
            longer = max((c for p, c in count.items() if len(p) == 3 and c >= least and phrase in (p[:2], p[1:])), default=0)
            if len(phrase) == 1 or a < least or (len(phrase) == 2 and 100 * longer >= 50 * a):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    """Invented texts of few words, some phrases very common, with odd rows."""
    rng = random.Random(3)
    vocabulary = ["Old", "bridge", "of", "the", "Ärger", "日本", "-", "a|b", "x\x1cy", " "]
    made = [
        (rng.choice(["en", "en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t", ", ", "\n", "  ", "."]) for _ in range(rng.randrange(90))))
        for _ in range(150)
    ]
    return [*made, ("en", "of the " * 900), ("en", "of the bridge"), ("en", None), (None, ""), ("fr", "..;"), *[("de", "Guten Tag Welt")] * 12]


@pytest.mark.parametrize("block", [1 << 23, 50])
def test_phrases_equal_a_plain_count(spark, texts, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rows = [(lang, text, "x", 1) for lang, text in texts]
    table = spark.createDataFrame(rows, "lang string, text string, phrase string, n long").repartition(4)
    found = sorted(tuple(r) for r in mine_phrases(table, least=10, most=15).collect())
    assert found == strongest(texts, 10, 15)
    assert ("de", "guten tag welt", 12) in {(r[0], r[2], r[3]) for r in found}


def test_counts_beyond_64_bits_are_exact(spark):
    a, l, r = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert row.select(phrases._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (l * r)


def test_no_texts_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []
