"""Token-id files: every document compressed by itself against one shared dictionary.

Short texts hold too few ids to compress well alone, so a zstandard dictionary
is trained once on serialised id arrays and every document is compressed with
it as a frame of its own. Frames are packed into blocks with an index of their
offsets and the hash of the dictionary they need; one document is read by
fetching one block and decompressing one frame. Blocks are rows of Parquet
files, which gives them Spark's commit protocol (a lost task leaves no half
file), any store Spark can write, and skipping by the ids a block spans.

Layout of a folder: `dictionary` holds one row (hash, content, width of an id
in bytes); `blocks` holds the blocks, in id order within and across files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cbcflow.llm.spans import SpanMemo, groups_by_size, runs, take_runs
from cbcflow.llm.storage import bound_batches, release_memory, stored

#: A block is closed when its frames reach this size.
BLOCK_BYTES = 1 << 20
#: The dictionary is trained on about this many documents and has at most this many bytes.
DICTIONARY_DOCS, DICTIONARY_BYTES = 2_000, 64 << 10
#: Words of Latin letters, with punctuation behind them, which the tokenizer always parts alike.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|()\-]*)")
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class WordEncoder:
    """Encodes texts word by word with a word-end BPE tokenizer that drops white space.

    White space always parts tokens there, so a text's ids are its words' ids
    in a row and each distinct word is encoded once. Plain words go straight
    to the tokenizer's model, all others through its whole pipeline.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Byte-level models see each byte as a printable character: itself, or the next one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.chars = {b: 256 + i for i, b in enumerate(hidden)}
        self.marks: dict[str, list[int]] = {"": []}
        self.memo = SpanMemo(self._encode_words, most=400_000)

    def _model_ids(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.chars))]

    def _encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        out: list = [None] * len(words)
        others = []
        for k, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            if plain := _PLAIN.fullmatch(text):
                letters, mark = plain.groups()
                if (end := self.marks.get(mark)) is None:
                    end = self._model_ids(mark)
                    if len(mark) < 8:
                        self.marks[mark] = end
                out[k] = np.array(self._model_ids(letters.lower()) + end, np.int32)
            else:
                others.append((k, text))
        for (k, _), e in zip(others, self.tokenizer.encode_batch_fast([t for _, t in others], add_special_tokens=False), strict=True):
            out[k] = np.array(e.ids, np.int32)
        return out

    def encode(self, texts: list[bytes], end_id: int | None = None) -> list[np.ndarray]:
        """The ids of each text, followed by `end_id` if one is given."""
        length = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        buf = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        starts, ends = runs(~_BLANK[buf])
        first, size = self.memo.find(buf, starts, ends)
        ids = take_runs(self.memo.values, first, size)
        word = np.searchsorted(starts, np.cumsum(length))
        cuts = np.concatenate(([0], np.cumsum(size)))[word]
        tail = [] if end_id is None else [end_id]
        return [np.append(part, tail).astype(f"<u{self.width}") for part in np.split(ids, cuts[:-1])] if texts else []


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _encoded(texts: pa.Array, tokenizer_file: str, end_id: int | None) -> Iterator[np.ndarray]:
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    for a, b in groups_by_size(raw, 2 << 20):
        yield from _encoder(tokenizer_file).encode(raw[a:b], end_id)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for the samples; too few of them serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, samples)) // 8)), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(spark: SparkSession, path: str) -> tuple[bytes, str, int]:
    row = spark.read.parquet(os.path.join(path, "dictionary")).first()
    return bytes(row["content"]), row["hash"], row["width"]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int | None = 2,
                      id_col: str = "doc_id", text_col: str = "text", sample_docs: int = DICTIONARY_DOCS) -> None:
    """Encode whole texts and write them, in ascending id order, under `path`.

    NULL counts as the empty text, which holds the end id alone. Rows that
    repeat an id are all written, one after the other; NULL ids come first. An
    empty table gives files without blocks. Other columns are not read. The
    tokenizer is read from `tokenizer_file` by every Python worker; by default
    it is word_bpe_49k.json in the folder that TOKENIZER_DIR names. Only the
    dictionary is fitted on a sample, of about `sample_docs` documents.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bound_batches(spark)

    @F.arrow_udf("binary")
    def serialised(texts: pa.Array) -> pa.Array:
        out = pa.array([ids.tobytes() for ids in _encoded(texts, tokenizer_file, end_id)], pa.binary())
        release_memory()
        return out

    # About every k-th document by hash, cut to what a dictionary of this size can use.
    every = max(1, docs.count() // sample_docs)
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(every)) == 0).limit(2 * sample_docs)
    samples = [bytes(r[0]) for r in chosen.select(F.substring(serialised(F.col(text_col)), 1, 4096)).collect()]
    content = train_dictionary(samples)
    width = _encoder(tokenizer_file).width
    digest = spark.range(1).select(F.sha2(F.lit(bytearray(content)), 256).alias("hash"),
                                   F.lit(bytearray(content)).alias("content"), F.lit(width).alias("width"))
    digest.coalesce(1).write.parquet(os.path.join(path, "dictionary"))
    name = _dictionary(spark, path)[1]

    @F.arrow_udf("struct<n_tokens int, frame binary>")
    def compressed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3, dict_data=_shared(content), write_checksum=False)
        sizes, frames = [], []
        for ids in _encoded(texts, tokenizer_file, end_id):
            sizes.append(len(ids))
            frames.append(pack.compress(ids.tobytes()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(frames, pa.binary())], ["n_tokens", "frame"])

    id_type = docs.schema[id_col].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start = TaskContext.get().partitionId(), 0
        ids, sizes, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, frames), np.int64, len(frames))
            index = [{"id": i, "n_tokens": n, "offset": o, "bytes": b} for i, n, o, b in
                     zip(ids, sizes, (np.cumsum(lengths) - lengths).tolist(), lengths.tolist(), strict=True)]
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pydict({
                "file": [file], "start": [start], "n_tokens": [sum(sizes)], "first_id": [known[0] if known else None],
                "last_id": [known[-1] if known else None], "dictionary": [name], "index": [index], "frames": [b"".join(frames)],
            }, schema=arrow)

        for batch in batches:
            for i, n, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(i)
                sizes.append(n)
                frames.append(frame)
                held += len(frame)
                if held >= BLOCK_BYTES:
                    yield block()
                    start += sum(sizes)
                    ids, sizes, frames, held = [], [], [], 0
        if ids:
            yield block()

    layout = (f"file int, start long, n_tokens long, first_id {id_type}, last_id {id_type}, dictionary string, "
              f"index array<struct<id {id_type}, n_tokens int, offset long, bytes long>>, frames binary")
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(layout))
    # Finding the ranges reads the rows once more, so the encoded texts are written first.
    frames = stored(
        docs.select(F.col(id_col).alias("id"), compressed(F.col(text_col)).alias("c")).select("id", "c.n_tokens", "c.frame"),
        "token-frames",
    )
    (
        frames.repartitionByRange("id").sortWithinPartitions("id", "n_tokens", "frame")
        .mapInArrow(packed, layout)
        .write.parquet(os.path.join(path, "blocks"))
    )


@lru_cache(maxsize=4)
def _shared(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content)


def _frames_of(blocks: DataFrame, content: bytes, name: str, width: int, wanted: list | None, finish: str,
               out: str) -> DataFrame:
    """Decompress documents of blocks; `finish` says whether ids or their checksums are returned."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_shared(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"a block needs dictionary {row['dictionary']}, the folder has {name}")
                start, rows, frames = row["start"], [], memoryview(row["frames"])
                for doc in row["index"]:
                    if wanted is None or doc["id"] in wanted:
                        ids = np.frombuffer(unpack.decompress(frames[doc["offset"] : doc["offset"] + doc["bytes"]]), f"<u{width}")
                        last = zlib.crc32(ids.astype("<u4").tobytes()) if finish == "ids_crc32" else ids.tolist()
                        rows.append((doc["id"], start, len(ids), last))
                    start += doc["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 4, arrow, strict=True)], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(out))
    return blocks.mapInArrow(read, out)


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with `start` counted over all files before them; one row per file reaches the driver."""
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    before = np.cumsum([0] + [r["n"] for r in files]).tolist()
    offsets = spark.createDataFrame([(r["file"], b) for r, b in zip(files, before)], "file int, before long")
    return blocks.join(F.broadcast(offsets), "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: id, start, n_tokens, ids_crc32.

    `start` is the number of ids in all documents before it, and the checksum
    is that of the ids as little-endian unsigned 32-bit integers.
    """
    content, name, width = _dictionary(spark, path)
    blocks = _with_starts(spark, path)
    kind = blocks.schema["first_id"].dataType.simpleString()
    return _frames_of(blocks, content, name, width, None, "ids_crc32", f"id {kind}, start long, n_tokens long, ids_crc32 long")


def read_token_ids(spark: SparkSession, path: str, ids: list | None = None) -> DataFrame:
    """(id, start, n_tokens, tokens) of the listed documents, or of all.

    With a list, only blocks that span a listed id are read, and only the
    listed documents are decompressed.
    """
    content, name, width = _dictionary(spark, path)
    blocks = _with_starts(spark, path)
    kind = blocks.schema["first_id"].dataType.simpleString()
    if ids is not None:
        spans: Column = F.lit(False)
        for i in ids:
            spans |= (F.col("first_id") <= i) & (F.col("last_id") >= i)
        blocks = blocks.where(spans)
    return _frames_of(blocks, content, name, width, ids, "tokens", f"id {kind}, start long, n_tokens long, tokens array<int>")
