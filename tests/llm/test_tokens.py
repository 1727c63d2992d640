"""Token counts and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import re
import zlib
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cbcflow.llm.spans import SpanMemo, prefix_hashes, span_hashes
from cbcflow.llm.storage import release_memory
from cbcflow.llm.token_counts import longest_prefix_within, token_counts
from cbcflow.llm.token_files import read_token_checksums, read_token_ids, write_token_files
from cbcflow.sources.workspace import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_prefix_has_the_library_count(docs, unique, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rows = token_counts(unique).withColumn("fits", longest_prefix_within(F.col("prefix_tokens"), 7)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        if len(text) < 900:
            counts = [len(model.encode(text[:i])) for i in range(1, len(text) + 1)]
            assert r.prefix_tokens == counts
            assert r.fits == max((i for i, n in enumerate(counts, 1) if n <= 7), default=0)
    assert token_counts(docs).count() == len(texts)
    assert token_counts(docs.limit(0)).count() == 0


def test_token_files_hold_the_library_ids(spark, docs, unique, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    ids = [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    path = new_run_dir(spark, "token-files")
    write_token_files(unique, path)
    start = np.cumsum([0, *map(len, ids)])
    want = [(i, start[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]
    assert sorted(map(tuple, read_token_checksums(spark, path).collect())) == want
    some = {r.id: (r.start, r.tokens) for r in read_token_ids(spark, path, [3, 41]).collect()}
    assert some == {i: (start[i], ids[i]) for i in (3, 41)}


def test_token_files_of_repeated_ids_and_of_nothing(spark, docs, texts):
    for given, n in ((docs, len(texts)), (docs.limit(0), 0)):
        path = new_run_dir(spark, "token-files")
        write_token_files(given, path)
        assert read_token_checksums(spark, path).count() == n


def test_words_that_share_a_polynomial_hash_are_told_apart():
    # Made-up words: a Thue-Morse pattern and its mirror agree in every polynomial hash modulo 2^64.
    pattern = [i.bit_count() % 2 for i in range(2048)]
    words = [bytes(97 + (b ^ flip) for b in pattern) for flip in (0, 1)]
    buf = np.frombuffer(b"".join(words), np.uint8)
    starts, ends = np.array([0, 2048]), np.array([2048, 4096])
    assert len(set(span_hashes(prefix_hashes(buf), starts, ends).tolist())) == 1
    memo = SpanMemo(lambda spans: [np.array([s[0]], np.int32) for s in spans])
    for _ in range(2):
        first, size = memo.find(buf, starts, ends)
        assert memo.values[first].tolist() == [97, 98] and size.tolist() == [1, 1]


def test_freed_memory_is_given_back():
    def held() -> int:
        return int(re.search(r"Anonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text()).group(1)) >> 10

    blocks = [bytes([i % 251 + 1]) * 5000 for i in range(30_000)]
    kept, full = blocks[::1000], held()  # a few blocks that stay keep the allocator from shrinking by itself
    del blocks
    release_memory()
    assert len(kept) == 30
    assert full - held() > 100
