"""Duplicate, near-duplicate and repeated text against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from cbcflow.llm import near_dedup as near
from cbcflow.llm.components import connected_components
from cbcflow.llm.exact_dedup import chunk_dictionary, exact_duplicates
from cbcflow.llm.repeated_lines import LEAST_BYTES, remove_repeated_lines
from cbcflow.llm.repeated_text import LENGTH, remove_repeated_text
from cbcflow.llm.spans import FOLD
from cbcflow.llm.suffixes import HashedText, repeated_before, sort_suffixes


def test_exact_duplicates_are_groups_of_equal_texts(docs, unique, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for r in exact_duplicates(unique).collect():
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_duplicates(docs).count() == len(texts)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_that_share_an_identifier_are_told_apart(spark):
    rows = spark.createDataFrame([(1, b"a"), (1, b"b"), (1, b"a"), (2, b"c")], "short long, digest binary")
    found = {(r.short, bytes(r.digest)): (r.version, r.uses) for r in chunk_dictionary(rows).collect()}
    assert found == {(1, b"a"): (1, 2), (1, b"b"): (2, 1), (2, b"c"): (1, 1)}


def test_near_duplicates_equal_all_pairs(docs, unique, texts):
    shingles = [near.labelled_shingles(w) for w in near.word_hashes([(t or "").encode() for t in texts])]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near.aligned_similarity(shingles[i], shingles[j]) >= near.SIMILAR:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near.near_duplicates(unique).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_size == group.count(r.class_id) for r in rows)
    assert near.near_duplicates(docs).count() == len(texts)
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs_of_drifting_copies(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]  # invented words
    texts = []
    for _ in range(1000):
        words = list(base)
        for at in rng.sample(range(300), rng.randrange(7)):
            words[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    shingles = [near.labelled_shingles(w) for w in near.word_hashes([t.encode() for t in texts])]
    group, left = [None] * len(texts), set(range(len(texts)))
    while left:
        reached = [min(left)]
        left.remove(first := reached[0])
        for i in reached:
            group[i] = first
            close = [j for j in left if near.aligned_similarity(shingles[i], shingles[j]) >= near.SIMILAR]
            left.difference_update(close)
            reached += close
    rows = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))


def test_documents_that_share_only_a_passage_lose_no_link(spark):
    # Invented words: 120 texts share a passage, and every text but the first has one near copy.
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"t{t}w{i}" for i in range(120)) for t in range(120)]
    texts += [t.rsplit(" ", 3)[0] for t in texts[1:]]
    rows = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i if i < 120 else i - 119 for i in range(239)}


def test_crowded_keys_make_no_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(8)
    texts = []
    for _ in range(200):  # invented words; no two texts are similar, but most share keys
        words = [f"w{i}" for i in range(300)]
        for at in rng.sample(range(300), 12):
            words[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    texts += [t.rsplit(" ", 2)[0] for t in texts[:20]]
    made, pairs = [], near._pairs

    def counted(keys, last):
        made.append(pairs(keys, last).count())
        return pairs(keys, last)

    monkeypatch.setattr(near, "_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: i % 200 for i in range(220)}
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == want
    assert sum(made) < 10 * len(texts)
    # Too many for one task, and no round that divides them: two blocks meet in each task.
    monkeypatch.setattr(near, "BLOCK", 50)
    monkeypatch.setattr(near, "ROUNDS", 0)
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == want


def test_similar_texts_share_an_own_shingle():
    rng = np.random.default_rng(5)
    for _ in range(300):
        base = rng.choice(np.arange(1, 400, dtype=np.uint64), 100, replace=False)
        a, b, centre = (np.unique(np.append(base[rng.random(100) > lost], rng.integers(1, 400, 8).astype(np.uint64))) for lost in (0.05, 0.05, rng.random()))
        together = len(np.intersect1d(a, b))
        if together >= near.SIMILAR * (len(a) + len(b) - together):
            shortest = min(len(a), len(b))
            assert np.intersect1d(near.own_shingles(a, centre, shortest), near.own_shingles(b, centre, shortest)).size


def test_texts_of_rows_that_share_an_id_are_fetched_once(spark, monkeypatch):
    fetched, stored = [], near.stored

    def counted(df, label):
        out = stored(df, label)
        if label == "candidate-texts":
            fetched.append(out.count())
        return out

    monkeypatch.setattr(near, "stored", counted)
    words = [f"w{i}" for i in range(100)]  # invented words
    rows = [(None, " ".join(words))] * 5 + [(None, " ".join(words[1:]))] * 5 + [(None, "another text"), (3, " ".join(words[2:]))]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert fetched == [3]
    assert sorted(r.class_size for r in found) == [1] + [11] * 11


def test_alignment_counts_matches_in_order():
    a = near.labelled_shingles(np.arange(1, 105, dtype=np.uint64))
    assert near.aligned_similarity(a, a) == 1
    assert near.aligned_similarity(a, a[10:]) == 90 / 100
    assert near.aligned_similarity(a, np.concatenate((a[50:], a[:50]))) < 0.5
    assert near.longest_increasing(np.array([3, 1, 2, 5, 4])) == 3


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def removed_by_force(texts: list[str]) -> list[bytes]:
    seen, out = set(), []
    for text in map(str.encode, texts):
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - LENGTH + 1):
            if text[p : p + LENGTH] in seen:
                gone[p : p + LENGTH] = True
            seen.add(text[p : p + LENGTH])
        out.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return out


def test_repeated_text_equals_all_windows(docs, unique, texts):
    want = removed_by_force([t or "" for t in texts])
    for crowd in (20_000, 1):  # with the second, anchors are divided by window
        rows = remove_repeated_text(unique, crowd=crowd).collect()
        assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))
        assert all(r.n_bytes - sum(x.end - x.start for x in r.removed) == len(r.kept) for r in rows)
    ordered = sorted(((i or 1, t or "") for i, t in enumerate(texts)), key=lambda x: (x[0], x[1].encode()))
    rows = remove_repeated_text(docs).collect()  # ids repeat here
    assert sorted(bytes(r.kept) for r in rows) == sorted(removed_by_force([t for _, t in ordered]))
    assert remove_repeated_text(docs.limit(0)).count() == 0


def test_suffix_sort_equals_sorted():
    rng = random.Random(3)
    for _ in range(40):
        text = bytes(rng.choice(b"ab") for _ in range(300))
        starts = np.array([rng.randrange(290) for _ in range(rng.randrange(1, 150))])
        groups = np.sort([rng.randrange(rng.choice([1, 5, 40])) for _ in starts])
        hashed = HashedText(np.frombuffer(text, np.uint8))
        want = sorted(range(len(starts)), key=lambda i: (groups[i], text[starts[i] : starts[i] + 6], i))
        assert sort_suffixes(hashed, starts, groups, 6).tolist() == want
        keys = [(g, text[s : s + 6]) for g, s in zip(groups, starts, strict=True)]
        assert repeated_before(hashed, starts, groups, 6).tolist() == [k in keys[:i] for i, k in enumerate(keys)]


def test_repeated_lines_keep_the_first(docs, unique, texts):
    seen, want = set(), []
    for text in texts:
        kept, run, blank = "", "", ""
        for piece in re.sub(r"((?:[.,;:!?]+[ \t\r]|[\n、。！，？])\s*)", "\\1\0", text or "").split("\0"):
            piece = blank + piece
            key = " ".join(piece.encode().translate(FOLD).decode().split())
            blank = "" if key else piece
            if key in seen:
                run += piece
            elif key:
                kept += (run if len(run.encode()) < LEAST_BYTES else "") + piece
                run = ""
                seen.add(key)
        want.append(kept + (run if len(run.encode()) < LEAST_BYTES else "") + blank)
    assert {r.doc_id: r.kept for r in remove_repeated_lines(unique).collect()} == dict(enumerate(want))
    assert remove_repeated_lines(docs).count() == len(texts)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_inside_lines_are_removed(spark):
    # Invented words: a passage stands in the middle of different lines, once in full-width punctuation without blanks.
    passage = " ".join(f"word{i} and more{i}, then last{i}." for i in range(10)) + " "
    wide = "".join(f"{chr(0x4E00 + i) * 9}，" for i in range(12))
    texts = [f"One begins. {passage}One ends.", f"Two starts so. {passage}Two is over.", f"甲。{wide}乙", f"丙。{wide}丁",
             "A short line that is said twice.\nThree", "A short line that is said twice.\nFour"]
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in rows} == {**dict(enumerate(texts)), 1: "Two starts so. Two is over.", 3: "丙。丁"}
    assert {r.doc_id: r.n_removed for r in rows if r.n_removed} == {1: len(passage), 3: len(wide.encode())}
