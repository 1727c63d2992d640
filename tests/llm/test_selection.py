"""Contamination, language identification, source mixture and the whole pipeline."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cbcflow.llm import contamination as c
from cbcflow.llm.language import identify_languages, ngram_counts
from cbcflow.llm.mixture import fit_budget, mix_sources, share_targets
from cbcflow.llm.storage import read_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [4_000_000, 50])
def test_contamination_equals_window_search(spark, docs, unique, texts, block, monkeypatch):
    monkeypatch.setattr(c, "AUTOMATON_CHARS", block)  # with the second, many automata
    items = [(1, texts[3]), (2, texts[4]), (2, texts[3]), (3, "Ünïcödé, ÑANDÚ"), (3, "ünïcödé"), (4, None), (5, " .. "), (None, texts[6])]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = [(i, words(t)[k : k + 13]) for i, t in items for k in range(max(1, len(words(t)) - 12)) if words(t)]
    for r in c.contaminated_documents(unique, table).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for item, w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k : k + len(w)] == w:
                    hit |= set(range(k, k + len(w)))
                    found |= {str(item)} - {"None"}
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(found))
        assert sum(len(words(texts[r.doc_id][s.start : s.end])) for s in r.spans) == len(hit)
    assert c.contaminated_documents(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_languages_of_held_out_documents(spark, sf001, docs, texts):
    table = read_documents(spark, sf001)
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(table.where(held), learn_from=table.where(~held))
    rows = found.join(table, "doc_id").where("lang IS NOT NULL AND text RLIKE '[a-z]'").select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 < r.score <= 1 for r in rows)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.lang_pred, r.score) for r in identify_languages(unlabelled, unlabelled).collect()} == {("und", 0.0)}
    labelled = identify_languages(docs.withColumn("lang", F.lit("en")), docs.withColumn("lang", F.lit("en"))).collect()
    assert len(labelled) == len(texts) and {r.lang_pred for r in labelled} == {"en", "und"}


def test_only_letters_make_a_language():
    for text in ("😀", "😀 🎉🎉 12!", "", " .\n"):
        assert ngram_counts(text.encode()) is None
    assert ngram_counts("𐐷😀".encode()).sum() == ngram_counts("𐐷".encode()).sum() == 4  # one letter beyond U+FFFF: itself, two pairs, one triple


def test_shares_stop_at_their_limits():
    assert share_targets([100, 10, 100], [5, 2, 1], 230, 2).tolist() == [175, 20, 35]
    assert share_targets([10, 0, 100], [5, 2, 1], 165, 2).tolist() == [20, 0, 145]


def test_budget_fit_is_as_near_as_any_choice():
    rng = random.Random(8)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 60), 4)))
        counts = np.array([rng.randrange(4) for _ in lengths])
        sizes = np.repeat(lengths, counts).tolist()
        budget = rng.randrange(sum(sizes) + 20)
        best = min(abs(budget - sum(x)) for n in range(len(sizes) + 1) for x in combinations(sizes, n))
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert abs(budget - int((taken * lengths).sum())) <= best + (best > 0) * lengths.max()
        assert best or int((taken * lengths).sum()) == budget


def test_mixture_meets_targets_and_agrees_with_itself(docs, texts):
    first, again = (sorted(map(tuple, mix_sources(d).collect()), key=str) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == len(texts)
    rows = mix_sources(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert mix_sources(docs.limit(0)).count() == 0


def test_dropped_near_duplicates_take_no_other_text_of_their_id(spark, tmp_path):
    one, two = ([f"{c}{i}" for i in range(100)] for c in "ab")  # invented words
    kept = [(1, " ".join(one)), (3, " ".join(two)), (None, "a text without an id"), (5, "a text whose id repeats"), (None, None)]
    dropped = [(None, " ".join(one[1:])), (5, " ".join(two[1:]))]
    docs = spark.createDataFrame(kept + dropped, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(kept, key=str)


def test_pipeline_stages_hand_on_documents(spark, sf0001):
    docs = read_documents(spark, sf0001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        kept.write.parquet(path := os.path.join(corpus_pipeline.new_run_dir(spark, "kept"), "docs"))
        docs = spark.read.parquet(path)
        assert docs.count() > 0
    assert corpus_pipeline.write_tokens(spark, docs, sf0001).count() == docs.count()
