"""Exact SentencePiece token counts at every prefix of a text.

In byte-pair encoding, the encoding of a prefix is the encoding of a shorter
prefix plus one last token, and that token is the one piece ending there that
the merges leave standing beside the token before it. So a dynamic programme
over prefixes needs only the last token and the count at each of them:
count[i] = count[i - length of the last token] + 1. No piece holds a space
after another character, so the programme runs once per distinct word (with
the spaces before it) and counts add up along the text.

With the counts at hand, truncation and budget questions are look-ups.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.spans import SpanMemo, groups_by_size, take_runs
from cbcflow.llm.storage import bound_batches

_SPACE = "▁"  # how pieces write a space


class PrefixCounter:
    """Token counts at all character prefixes, for one SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        m = self.model
        ids = (i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i)))
        self.pieces = {m.id_to_piece(i): i for i in ids}
        if any(_SPACE in p.lstrip(_SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that span words; counts would not add up")
        # Lengths of the pieces that end in given three characters, longest first; shorter ones are always tried.
        ends: dict[str, set[int]] = {}
        for p in self.pieces:
            if len(p) > 2:
                ends.setdefault(p[-3:], set()).add(len(p))
        self.ends = {tail: (*sorted(sizes, reverse=True), 2, 1) for tail, sizes in ends.items()}
        # A character without a piece never merges, so it shields what follows from the dummy space in front.
        self.shield = next(c for c in map(chr, range(1, 0x2FFFF)) if c not in self.pieces and not c.isspace() and c.isprintable() or c == "\n" and c not in self.pieces)
        self.shielded = len(m.encode(self.shield))
        self.stands: dict[tuple[str, str], bool] = {}
        self.memo = SpanMemo(self._count_units)

    def _stands_after(self, before: str, piece: str) -> bool:
        """Whether encoding the two pieces' text gives back these two pieces."""
        key = before, piece
        if (known := self.stands.get(key)) is None:
            want = [self.pieces[p] for p in key if p]
            known = self.model.encode(self.shield + before + piece)[self.shielded :] == want
            if len(self.stands) > 2_000_000:
                self.stands.clear()
            self.stands[key] = known
        return known

    def _count_units(self, units: list[bytes]) -> list[np.ndarray]:
        """Counts at each prefix of each unit (spaces, then other characters).

        Units are taken in alphabetical order, so that one word's programme
        continues from the prefix it shares with the word before it.
        """
        texts = [u.decode("utf-8", "replace").replace(" ", _SPACE) for u in units]
        whole = self.model.encode([t[1:] for t in texts], num_threads=1)
        out: list = [None] * len(texts)
        pieces, stands, ends, old = self.pieces, self.stands, self.ends, ""
        count, last = [0], [""]
        for k in sorted(range(len(texts)), key=texts.__getitem__):
            text, i = texts[k], 0
            for a, b in zip(text, old):
                if a != b:
                    break
                i += 1
            del count[i + 1 :], last[i + 1 :]
            while i < len(text):
                i += 1
                for size in ends.get(text[i - 3 : i], (2, 1)) if i > 2 else (2, 1):
                    j = i - size
                    piece = text[j:i]
                    if j >= 0 and piece in pieces:
                        fits = stands.get((last[j], piece))
                        if fits or fits is None and self._stands_after(last[j], piece):
                            count.append(count[j] + 1)
                            last.append(piece)
                            break
                else:  # a character without a piece, spelt in bytes; nothing merges across it
                    count.append(count[i - 1] + len(text[i - 1].encode("utf-8", "replace")))
                    last.append("")
            old = text
            if len(text) > 1 and count[-1] != len(whole[k]):
                raise AssertionError(f"prefix counts disagree with the library on {text[:80]!r}")
            out[k] = np.array(count[1:], np.int32)
        return out

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at prefixes of 1, 2, ... characters of all texts in a row, and each text's length."""
        sizes = np.zeros(len(texts), np.int64)
        full = [i for i, t in enumerate(texts) if t]
        if not full:
            return np.empty(0, np.int32), sizes
        # The library puts a space before each text; here it also parts the texts.
        parts = [b" " + texts[i].replace(_SPACE.encode(), b" ") for i in full]
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        begin = np.cumsum(length) - length
        buf = np.frombuffer(b"".join(parts), np.uint8)
        space = buf == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[begin] = True
        starts = np.flatnonzero(opens)
        first, size = self.memo.find(buf, starts, np.append(starts[1:], len(buf)))
        unit = np.searchsorted(starts, begin)  # the first unit of each text
        total = np.cumsum(self.memo.values[first + size - 1], dtype=np.int64)
        before = np.concatenate(([0], total[:-1]))
        before -= np.repeat(before[unit], np.diff(np.append(unit, len(starts))))
        values = take_runs(self.memo.values, first, size) + np.repeat(before, size)
        chars = np.add.reduceat(size, unit)
        keep = np.ones(len(values), bool)
        keep[np.cumsum(chars) - chars] = False  # the space that was put in front
        sizes[full] = chars - 1
        return values[keep].astype(np.int32), sizes


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def prefix_counts(text: Column, model_file: str) -> Column:
    """array<int>: the token count of the first 1, 2, ... characters of `text`; NULL counts as empty."""

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        values, sizes = [], []
        for a, b in groups_by_size(raw, 2 << 20):
            v, s = _counter(model_file).counts(raw[a:b])
            values.append(v)
            sizes.append(s)
        ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes or [[0]])[: len(raw)]))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values or [np.empty(0, np.int32)]), pa.int32()))

    return counted(text)


def tokens_in_all(counts: Column) -> Column:
    """Tokens of the whole text, from its prefix counts."""
    return F.when(F.size(counts) > 0, F.element_at(counts, -1)).otherwise(0).cast("long")


def longest_prefix_within(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most `budget` tokens."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_counts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, n_tokens, prefix_tokens.

    `prefix_tokens` holds the exact count at every prefix, as the library
    encodes that prefix, without begin or end tokens; special strings inside
    texts are plain text. NULL and empty texts have no bytes and no tokens.
    Repeated rows and ids stay apart; other columns are not read. The model is
    read from `model_file` by every Python worker; by default it is
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    bound_batches(docs.sparkSession)
    counted = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        prefix_counts(F.col(text_col), model_file).alias("prefix_tokens"),
    )
    return counted.select(id_col, "n_bytes", tokens_in_all(F.col("prefix_tokens")).alias("n_tokens"), "prefix_tokens")
