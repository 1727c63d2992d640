"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to words and cut into windows
of consecutive words. All windows form one automaton, which reads each
document once, whatever the number of items. Normalising changes bytes in
place, so every match maps back to offsets in the original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.spans import FOLD, runs
from cbcflow.llm.storage import bound_batches

#: Words in a window; a shorter item is one window.
WINDOW = 13
#: One automaton holds this many characters of windows at most (about 40 bytes of memory each).
AUTOMATON_CHARS = 4_000_000


def normal_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(FOLD).split()


def item_windows(text: bytes, size: int = WINDOW) -> set[bytes]:
    """Windows of `size` consecutive words, each with a space at either end."""
    words = normal_words(text)
    if not words:
        return set()
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))}


_REPORT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


@lru_cache(maxsize=2)
def _automaton(windows: tuple[tuple[bytes, tuple], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for window, items in windows:
        found.add_word(window.decode("latin-1"), (window.count(b" ") - 1, items))
    found.make_automaton()
    return found


def _blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> list[tuple]:
    """The distinct windows with their items, in blocks that each fit one automaton."""
    owners: dict[bytes, set] = {}
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        for window in item_windows(text.encode("utf-8", "replace"), size):
            owners.setdefault(window, set()).add(item)
    blocks, held = [[]], 0
    for window in sorted(owners):
        if held > AUTOMATON_CHARS:
            blocks.append([])
            held = 0
        blocks[-1].append((window, tuple(sorted(i for i in owners[window] if i is not None))))
        held += len(window)
    return [tuple(b) for b in blocks if b]


def _matches(words: list[bytes], automaton: ahocorasick.Automaton) -> list[tuple[int, int, tuple]]:
    """(position of the last character, number of words, items) of every window that occurs."""
    plain = (b" " + b" ".join(words) + b" ").decode("latin-1")
    return [(end, *value) for end, value in automaton.iter(plain)]


def _report(text: bytes, words: list[bytes], found: list[tuple[int, int, tuple]]) -> dict:
    """Words hit, items found, and the runs of hit words as character offsets in the original text."""
    if not found:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    # A match ends on the space behind its last word.
    behind = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(behind, [m[0] for m in found]) + 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last, -1)
    np.add.at(change, last - [m[1] for m in found], 1)
    hit = np.cumsum(change)[:-1] > 0
    begins, stops = runs(np.frombuffer(text.translate(FOLD), np.uint8) != 32)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return {
        "n_words": len(words), "n_hit": int(hit.sum()), "items": sorted({i for m in found for i in m[2]}),
        "spans": [{"start": int(chars[begins[a]]), "end": int(chars[stops[b - 1]])} for a, b in zip(*runs(hit), strict=True)],
    }


def contamination(text: Column, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text",
                  size: int = WINDOW) -> Column:
    """struct(n_words, n_hit, items, spans) of a text against a table of benchmark items.

    The benchmark passes through the driver, is broadcast in blocks of
    AUTOMATON_CHARS and is searched block by block, so a task holds two
    automata at most.
    """
    spark = items.sparkSession
    bound_batches(spark)
    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(items, item_id_col, item_text_col, size)]

    @F.arrow_udf("struct<n_words long, n_hit long, items array<string>, spans array<struct<start int, end int>>>")
    def scanned(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        words = [normal_words(t) for t in raw]
        found: list[list] = [[] for _ in raw]
        for block in blocks:
            automaton = _automaton(block.value)
            for matches, w in zip(found, words, strict=True):
                matches += _matches(w, automaton)
        return pa.array([_report(*x) for x in zip(raw, words, found, strict=True)], _REPORT)

    return scanned(text)


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per input row: id, n_words, n_hit, items, spans.

    A word is hit if it lies in an occurrence of any window of an item; `items`
    lists the items with windows that occur, as strings in code-point order,
    and `spans` the runs of hit words as [start, end) offsets in characters of
    the original text. NULL and texts without words have no words and no hits;
    items without words match nothing, items that repeat an id count once, and
    an item without an id hits words but is not listed. Repeated rows stay
    apart; other columns are not read.
    """
    report = contamination(F.col(text_col), items, item_id_col, item_text_col, size)
    return docs.select(F.col(id_col), report.alias("report")).select(id_col, "report.*")


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """At least one word in `one_in` is hit."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
