"""Removing text that repeats earlier text, by a distributed suffix sort.

A window of LENGTH bytes is repeated if the same bytes start earlier, in a
document of smaller id or further up in the same one. To sort only suffixes
that can match, each window names an anchor: the least hash among its GRAM-byte
substrings. Equal windows have equal anchors at equal distance, so windows are
compared only under one anchor. Neighbouring windows with one anchor form a
span, and the steps are:

1. Texts are cut into spans. Spans that agree over their whole length, by hash,
   are one suffix in the sort; all but the first are repeated in full.
2. An anchor whose spans all agree is done. The others' first spans are fetched
   as text and their windows sorted as suffixes (see `suffixes`), with equal
   neighbours compared byte by byte. Anchors with very many spans are divided
   by window first.
3. Repeated runs return to their documents, which are read once more.

Every step removes repeats inside its own batch before it shuffles, so text
that a third of all documents share arrives once per batch and not per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cbcflow.llm.spans import groups_by_size, prefix_hashes, runs, span_hashes
from cbcflow.llm.storage import bound_batches, stored
from cbcflow.llm.suffixes import HashedText, repeated_before

#: Bytes in a window and in an anchor.
LENGTH, GRAM = 100, 24
#: Texts are hashed in pieces of so many bytes; longer texts are read in overlapping pieces.
PIECE = 1 << 20
#: An anchor with more differing spans than this is divided by window.
CROWD = 20_000
#: Windows sorted together in one task.
SORTED_TOGETHER = 400_000

# A span's place is one number: its start, its number of windows and its anchor's distance from the start.
_WINDOWS, _DISTANCE = 7, 8


def _packed(start: np.ndarray, windows: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return (start << _WINDOWS | windows) << _DISTANCE | distance


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> (_WINDOWS + _DISTANCE), place >> _DISTANCE & (1 << _WINDOWS) - 1, place & (1 << _DISTANCE) - 1


def text_spans(buf: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of joined texts: start, number of windows, distance of the anchor, anchor hash, span hash.

    `ends` are the ends of the texts in `buf`; no span crosses one. At most
    PIECE bytes plus one text are given, so positions fit 22 bits.
    """
    if len(buf) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    prefix = prefix_hashes(buf)
    at = np.arange(len(buf) - GRAM + 1)
    grams = span_hashes(prefix, at, at + GRAM)
    # The least of each window, the leftmost of equals: positions fill the low bits.
    least, reach, wide = (grams & ~np.uint64(0x3FFFFF)) | at.astype(np.uint64), 1, LENGTH - GRAM + 1
    while reach < wide:
        step = min(reach, wide - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0x3FFFFF)).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(ends, start, side="right")
    whole = start + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    start, anchor, text = start[whole], anchor[whole], text[whole]
    if not len(start):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(text) != 0))))
    windows = np.diff(np.append(opens, len(start)))
    start, anchor = start[opens], anchor[opens]
    return start, windows, anchor - start, grams[anchor], span_hashes(prefix, start, start + windows + LENGTH - 1)


def _pieces(keys: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of about PIECE bytes: buffer, ends, keys, and each part's offset in its text."""
    parts = [(k, o, t[o : o + PIECE + LENGTH - 1]) for k, t in zip(keys, texts, strict=True)
             for o in range(0, max(1, len(t) - LENGTH + 1), PIECE)]
    for a, b in groups_by_size([p[2] for p in parts], PIECE + LENGTH):
        key, offset, some = zip(*parts[a:b], strict=True)
        yield np.frombuffer(b"".join(some), np.uint8), np.cumsum([len(s) for s in some]), np.array(key, np.int64), np.array(offset, np.int64)


_SPANS = "route long, anchor long, span long, key long, place long, repeated boolean"


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of whole texts; those that agree with an earlier one of the batch are marked repeated."""
    for batch in batches:
        found = []
        for buf, ends, keys, offsets in _pieces(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            start, windows, distance, anchor, span = text_spans(buf, ends)
            text = np.searchsorted(ends, start, side="right")
            begin = np.concatenate(([0], ends[:-1]))
            place = _packed(start - begin[text] + offsets[text], windows, distance)
            found.append((anchor.view(np.int64), span.view(np.int64), keys[text], place))
        if not found:
            continue
        anchor, span, key, place = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((place, key, span))
        anchor, span, key, place = anchor[order], span[order], key[order], place[order]
        again = np.concatenate(([False], span[1:] == span[:-1]))[: len(span)]
        # Spans known to be repeated need no comparison and go anywhere, in runs as long as possible.
        done_key, done_start, done_end = _joined(key[again], *_bounds(place[again]))
        none = np.zeros(len(done_key), np.int64)
        yield _batch(_SPANS, anchor[~again], anchor[~again], span[~again], key[~again], place[~again], np.zeros((~again).sum(), bool))
        yield _batch(_SPANS, done_key * 31 + done_start, none, none, done_key, done_start << 32 | (done_end - done_start), np.ones(len(done_key), bool))


def _bounds(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, windows, _ = _unpacked(place)
    return start, start + windows + LENGTH - 1


def _joined(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching runs of a text become one; spans of one text have increasing ends."""
    order = np.lexsort((start, key))
    key, start, end = key[order], start[order], end[order]
    opens = np.concatenate(([True], (key[1:] != key[:-1]) | (start[1:] > end[:-1])))[: len(key)]
    first = np.flatnonzero(opens)
    return key[first], start[first], end[np.append(first[1:], len(key))[: len(first)] - 1]


def _batch(layout: str, *columns: np.ndarray) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in layout.split(", ")), strict=True)
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


_MATCHED = "key long, place long, anchor long, repeated boolean"


def _match_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From spans sorted by anchor, span and place: runs repeated in full, and spans that have to be sorted.

    Rows stream through; only the last span of a batch waits for the next one.
    """
    last_anchor = last_span = None  # of the span before
    waiting = None  # the first span of an anchor, until a second one is seen
    for batch in batches:
        anchor, span, key, place, done = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
        if done.any():
            yield _batch(_MATCHED, key[done], place[done], np.zeros(done.sum(), np.int64), np.ones(done.sum(), bool))
            anchor, span, key, place = anchor[~done], span[~done], key[~done], place[~done]
        if not len(anchor):
            continue
        before_anchor = np.concatenate(([anchor[0] if last_anchor is None else last_anchor], anchor[:-1]))
        before_span = np.concatenate(([~span[0] if last_span is None else last_span], span[:-1]))
        first_ever = last_anchor is None
        last_anchor, last_span = anchor[-1], span[-1]
        again = (anchor == before_anchor) & (span == before_span)
        start, end = _bounds(place[again])
        key_, start, end = _joined(key[again], start, end)
        yield _batch(_MATCHED, key_, start << 32 | (end - start), np.zeros(len(key_), np.int64), np.ones(len(key_), bool))
        same = (anchor == before_anchor)[~again]
        if first_ever and len(same):
            same[0] = False
        anchor, key, place = anchor[~again], key[~again], place[~again]
        if not len(anchor):
            continue
        followed = np.append(same[1:], False)
        rival = same | followed
        if waiting is not None and same[0]:
            yield _batch(_MATCHED, waiting[1], waiting[2], waiting[0], np.zeros(1, bool))
        waiting = None if rival[-1] else (anchor[-1:], key[-1:], place[-1:])
        yield _batch(_MATCHED, key[rival], place[rival], anchor[rival], np.zeros(rival.sum(), bool))


_TEXTS = "route long, key long, place long, bytes binary"


def _fetch_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans (place, anchor, crowded) of each text out of it; crowded ones window by window."""
    for batch in batches:
        route, keys, places, cuts = [], [], [], []
        for key, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            for s in spans:
                start, windows, distance = (int(x) for x in _unpacked(np.int64(s["place"])))
                if not s["crowded"]:
                    route.append(s["anchor"])
                    keys.append(key)
                    places.append(s["place"])
                    cuts.append(text[start : start + windows + LENGTH - 1])
                    continue
                for at in range(start, start + windows):
                    cut = text[at : at + LENGTH]
                    route.append(int.from_bytes(hashlib.blake2b(cut, digest_size=8).digest(), "little", signed=True))
                    keys.append(key)
                    places.append((at << _WINDOWS | 1) << _DISTANCE | distance - (at - start))
                    cuts.append(cut)
        yield _batch(_TEXTS, route, keys, places, cuts)


_REPEATED = "key long, place long"


def _sort_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of spans that share an anchor, and return the runs repeated before.

    Rows come sorted by anchor, key and place. An anchor's spans are held
    together; they are CROWD at most, or equal windows.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        route = batch.column(0).to_numpy()
        cut = int(np.searchsorted(route, route[-1])) if len(route) else 0
        if size + len(route) > SORTED_TOGETHER // 40 and (cut or held and held[-1].column(0)[-1].as_py() != route[0]):
            held.append(batch.slice(0, cut))
            yield _repeated_runs(held)
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += len(batch)
    if size:
        yield _repeated_runs(held)


def _repeated_runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    route, key, place = (table.column(i).to_numpy() for i in range(3))
    texts = table.column(3).to_pylist()
    found: list[tuple[np.ndarray, ...]] = []
    _, group = np.unique(route, return_inverse=True)
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    first = 0
    while first < len(group):  # whole anchors, about SORTED_TOGETHER windows at a time
        end = max(int(edges[np.searchsorted(edges, first + SORTED_TOGETHER // 40, side="right") - 1]), int(edges[np.searchsorted(edges, first, side="right")]))
        part = slice(first, end)
        start, windows, distance = _unpacked(place[part])
        size = np.fromiter(map(len, texts[part]), np.int64, end - first)
        origin = np.repeat(np.cumsum(size) - size, windows)
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        # Windows match only at the same distance from their anchor.
        kind = np.repeat(group[part], windows) << _DISTANCE | np.repeat(distance, windows) - step
        order = np.argsort(kind, kind="stable")
        again = np.zeros(len(kind), bool)
        again[order] = repeated_before(HashedText(np.frombuffer(b"".join(texts[part]), np.uint8)), (origin + step)[order], kind[order], LENGTH)
        if again.any():
            at = (np.repeat(start, windows) + step)[again]
            found.append(_joined(np.repeat(key[part], windows)[again], at, at + LENGTH))
        first = end
    if not found:
        return _batch(_REPEATED, [], [])
    key, start, end = map(np.concatenate, zip(*found, strict=True))
    return _batch(_REPEATED, key, start << 32 | (end - start))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Column]:
    """(key, text) with unique integer keys in the order of ids, and the column that gives the id back.

    Ids serve as they are if they are whole numbers without a repeat; else
    texts are sorted by id and numbered, with equal ids in the order of texts.
    """
    kind = docs.schema[id_col].dataType
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if whole and given.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return given.where("id IS NOT NULL").select(F.col("id").cast("long").alias("key"), "text"), F.col("key").cast(kind)
    ordered = given.repartitionByRange("id", "text").sortWithinPartitions("id", "text")
    numbered = stored(ordered.select(F.monotonically_increasing_id().alias("key"), "id", "text"), "numbered-texts")
    return numbered.where("key IS NOT NULL"), F.col("id")


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per input row: id, n_bytes, removed (runs of [start, end) bytes), kept (the remaining bytes).

    A byte is removed if it lies in LENGTH bytes that also start earlier, in
    the input as it was. NULL counts as the empty text; texts shorter than
    LENGTH lose nothing. Ids order the documents; of rows that repeat an id,
    the one with the smaller text comes first, and a NULL id before all
    others. Remaining bytes may cut a character, so they are returned as
    binary. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts, given_id = _keyed(docs, id_col, text_col)
    spans = (
        texts.select("key", "text").mapInArrow(_find_spans, _SPANS)
        .repartition("route").sortWithinPartitions("anchor", "span", "key", "place")
    )
    matched = stored(spans.mapInArrow(_match_spans, _MATCHED), "matched-spans")
    rivals = matched.where("NOT repeated")
    crowds = rivals.groupBy("anchor").count().where(F.col("count") > crowd).select(F.col("anchor").alias("crowd"))
    asked = (
        rivals.join(crowds, F.col("anchor") == F.col("crowd"), "left")
        .groupBy("key").agg(F.collect_list(F.struct("place", "anchor", F.col("crowd").isNotNull().alias("crowded"))).alias("spans"))
    )
    compared = (
        texts.join(asked, "key").select("key", "text", "spans").mapInArrow(_fetch_spans, _TEXTS)
        .repartition("route").sortWithinPartitions("route", "key", "place").mapInArrow(_sort_spans, _REPEATED)
    )
    repeated = matched.where("repeated").select("key", "place").union(compared)
    by_text = repeated.groupBy("key").agg(F.collect_list("place").alias("runs"))
    # Both joins of the texts are on their key, so Spark shuffles the texts once.
    cut = F.arrow_udf(_cut_runs, "struct<removed array<struct<start long, end long>>, kept binary>")
    return (
        texts.join(by_text, "key", "left")
        .select(given_id.alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("cut"))
        .select(id_col, "n_bytes", "cut.removed", "cut.kept")
    )


def _cut_runs(texts: pa.Array, places: pa.Array) -> pa.Array:
    removed, kept = [], []
    for text, place in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist(), strict=True):
        if not place:
            removed.append([])
            kept.append(text)
            continue
        place = np.array(place, np.int64)
        change = np.zeros(len(text) + 1, np.int32)
        np.add.at(change, place >> 32, 1)
        np.add.at(change, (place >> 32) + (place & 0xFFFFFFFF), -1)
        gone = np.cumsum(change)[:-1] > 0
        removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(gone)), strict=True)])
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])
