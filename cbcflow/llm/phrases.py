"""Mining collocations: phrases whose words stand together more often than alone.

Each two-word prefix keys a stripe, a counter of the words that follow it.
Stripes are built per batch, shuffled and merged element by element. A merged
stripe holds the counts of all three-word phrases of its prefix, their maximum,
and, as its total, the count of the prefix itself. The stripe of the empty
prefix is the vocabulary.

Stripes travel in bundles, so that a batch sends one row per bundle and not one
per prefix. The stripe of a prefix made of very common words is dealt out over
all bundles by the following word, and its partial totals are added up after.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.llm.spans import mixed
from cbcflow.llm.storage import bound_batches, stored

#: Ends a piece of text; no word holds it.
END = b"."
#: Lower-cases A-Z, makes each mark and line end that parts pieces an END, and a tab a blank.
FOLD_PIECES = bytes(
    END[0] if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
#: Texts are counted in blocks of so many bytes; three word numbers of a block fit into 63 bits.
BLOCK_BYTES = 8 << 20
#: A bundle holds the stripes of about so many words of text; there are more than LEAST_BUNDLES.
BUNDLE_WORDS, LEAST_BUNDLES = 1_000_000, 256
#: A word is very common if it makes up more than one in so many words; so there are at most as many.
COMMON = 512
#: Entries that a task holds before it merges them.
MERGE_ENTRIES = 4_000_000


def _word_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Words and ENDs of the texts in turn, in blocks; each starts with the last two of the one before."""
    text = END.join(t for t in texts.cast(pa.binary()).to_pylist() if t).translate(FOLD_PIECES)
    at, words = 0, []
    while at < len(text):
        cut = re.compile(rb"[ .]").search(text, at + BLOCK_BYTES)
        to = cut.start() if cut else len(text)
        words = words[-2:] + text[at:to].replace(END, b" . ").split()
        at = to
        if at == len(text):
            words += [END, END]
        yield words


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a batch of (lang, text), language by language."""
    langs = batch.column(0).dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        yield lang, batch.column(1).filter(pc.equal(langs.indices, code))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (lang, text) to (lang, word, n), counted per block."""
    for batch in batches:
        for lang, texts in _by_language(batch):
            seen = 0
            for block in _word_blocks(texts):
                counts = pc.value_counts(pa.array(block[seen:], pa.binary()))
                seen = 2
                words, n = counts.field(0), counts.field(1)
                keep = pc.not_equal(words, END)
                words, n = words.filter(keep), n.filter(keep)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), n], ["lang", "word", "n"])


def _bundles(rows: np.ndarray, values: pa.Array) -> pa.Array:
    """Values joined by line ends, one text per run of equal row numbers."""
    starts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), values), b"\n")


def _lists(rows: np.ndarray, values: np.ndarray) -> pa.Array:
    starts = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values, pa.int64()))


BUNDLE = "lang string, bundle long, prefixes binary, sizes array<long>, words binary, counts array<long>"


def _build_stripes(bundles: int, common: pa.Array):
    """Map batches of (lang, text) to bundles of stripes.

    Per row: prefixes, the number of entries of each one's stripe, and the
    entries' words and counts. Bundles from number `bundles` on hold parts of
    stripes of very common words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _by_language(batch):
                for block in _word_blocks(texts):
                    codes = pa.array(block, pa.binary()).dictionary_encode()
                    words, code = codes.dictionary, codes.indices.to_numpy().astype(np.int64)
                    size, end = len(words), pc.index(words, END).as_py()
                    inside = (code[:-2] != end) & (code[1:-1] != end)
                    grams = ((code[:-2] * size + code[1:-1]) * size + code[2:])[inside]
                    if not len(grams):
                        continue
                    grams, n = np.unique(grams, return_counts=True)
                    prefix, word = np.divmod(grams, size)
                    first, second = np.divmod(prefix, size)
                    digest = mixed(np.array([zlib.crc32(w) for w in words.to_pylist()], np.uint64))
                    often = pc.is_in(words, common).to_numpy(zero_copy_only=False)
                    split = often[first] & often[second]
                    share = digest[first] * np.uint64(3) + digest[second] + np.where(split, digest[word] * np.uint64(5), np.uint64(0))
                    row = (mixed(share) % np.uint64(bundles)).astype(np.int64) + split * bundles
                    order = np.argsort(row, kind="stable")
                    row, prefix, word, n = row[order], prefix[order], word[order], n[order]
                    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(prefix, prepend=-1) != 0))
                    first, second = np.divmod(prefix[new], size)
                    pairs = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), b" ")
                    numbers = row[np.flatnonzero(np.diff(row, prepend=-1))]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * len(numbers), pa.string()), pa.array(numbers), _bundles(row[new], pairs),
                            _lists(row[new], np.diff(np.append(new, len(row)))), _bundles(row, words.take(pa.array(word))), _lists(row, n),
                        ],
                        ["lang", "bundle", "prefixes", "sizes", "words", "counts"],
                    )

    return build


class _Merged:
    """Stripes of one bundle, merged element by element whenever enough entries have gathered."""

    def __init__(self) -> None:
        self.parts: list[tuple[pa.Array, pa.Array, np.ndarray]] = []
        self.entries = self.settled = 0

    def add(self, prefixes: pa.Array, words: pa.Array, counts: np.ndarray) -> None:
        self.parts.append((prefixes, words, counts))
        self.entries += len(counts)
        if self.entries > 2 * self.settled + MERGE_ENTRIES:
            self.merge()

    def merge(self) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Distinct prefixes; per entry the number of its prefix (rising); distinct words; per entry its word and count."""
        prefixes = pa.concat_arrays([p for p, _, _ in self.parts]).dictionary_encode()
        words = pa.concat_arrays([w for _, w, _ in self.parts]).dictionary_encode()
        key = prefixes.indices.to_numpy().astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        n = np.add.reduceat(np.concatenate([c for _, _, c in self.parts])[order], starts)
        prefix, word = np.divmod(key[starts], len(words.dictionary))
        self.parts = [(prefixes.dictionary.take(pa.array(prefix)), words.dictionary.take(pa.array(word)), n)]
        self.entries = self.settled = len(n)
        return prefixes.dictionary, prefix, words.dictionary, word, n


def _merge_stripes(bundles: int, least: int):
    """Map bundles, sorted by language and number, to phrases: (lang, phrase, n, longer).

    Phrases counted fewer than `least` times are left out, but for the partial
    totals of very common words. `longer` is the greatest count of a phrase
    that extends this one by a word.
    """

    def phrases(lang: str, bundle: int, merged: _Merged) -> pa.RecordBatch:
        prefixes, prefix, words, word, n = merged.merge()
        total = np.bincount(prefix, n, len(prefixes)).astype(np.int64)
        follows = n * ((word != words.index(END).as_py()) & (n >= least))
        longer = np.maximum.reduceat(follows, np.flatnonzero(np.diff(prefix, prepend=-1)))
        short = np.flatnonzero((total >= least) | (bundle >= bundles))
        long = np.flatnonzero(follows)
        extended = pc.binary_join_element_wise(prefixes.take(pa.array(prefix[long])), words.take(pa.array(word[long])), b" ")
        phrase = pa.concat_arrays([prefixes.take(pa.array(short)), extended]).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(np.concatenate([total[short], n[long]])),
                pa.array(np.concatenate([longer[short], np.zeros(len(long), np.int64)])),
            ],
            ["lang", "phrase", "n", "longer"],
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, merged = None, _Merged()
        for batch in batches:
            lang, bundle, prefixes, sizes, words, counts = batch.columns
            for i, key in enumerate(zip(lang.to_pylist(), bundle.to_pylist(), strict=True)):
                if key != open_key:
                    if open_key:
                        yield phrases(*open_key, merged)
                    open_key, merged = key, _Merged()
                stripes = pa.array(prefixes[i].as_py().split(b"\n"), pa.binary())
                repeated = np.repeat(np.arange(len(stripes)), sizes[i].values.to_numpy())
                merged.add(
                    stripes.take(pa.array(repeated)), pa.array(words[i].as_py().split(b"\n"), pa.binary()), counts[i].values.to_numpy()
                )
        if open_key:
            yield phrases(*open_key, merged)

    return merge


def count_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Count a table of (lang, text): all words (lang, word, n) and the phrases of two or three words that occur `least` times."""
    words = stored(
        texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    total = words.agg(F.sum("n")).head()[0] or 0
    common = [r["word"] for r in words.where(F.col("n") * COMMON > total).select("word").distinct().collect()]
    bundles = LEAST_BUNDLES + total // BUNDLE_WORDS
    parts = (
        texts.mapInArrow(_build_stripes(bundles, pa.array([w.encode() for w in common], pa.binary())), BUNDLE)
        .repartition("lang", "bundle").sortWithinPartitions("lang", "bundle")
        .mapInArrow(_merge_stripes(bundles, least), "lang string, phrase string, n long, longer long")
    )
    phrases = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("longer").alias("longer")).where(F.col("n") >= least)
    return words, stored(phrases, "phrase-counts")


def _score(whole: Column, first: Column, rest: Column) -> Column:
    """1,000,000 * whole^2 / (first * rest), rounded down, with exact whole numbers."""
    whole, first, rest = (c.cast("decimal(18,0)") for c in (whole, first, rest))
    return F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), first * rest)


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                 most: int = 2000, within_percent: int = 50) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase is two or three words in a row within a piece of text; pieces end
    at punctuation and line ends. Phrases that occur `least` times or more
    count. `a` is a phrase's count, `l` and `r` those of its two parts at the
    cut with the lowest score, a^2 / (l * r) in millionths (of equal scores the
    first cut), and `n` the number of words in the language. A phrase that
    mostly occurs inside a longer one (at least `within_percent` of the time)
    is left out. Per language the `most` highest scores are returned; ties go
    to the more frequent phrase, then to the first in byte order.

    A NULL text is empty, a NULL language is `und`. Repeated rows count each
    time. An empty table, or one without phrases, gives no rows. Other columns
    are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, phrases = count_phrases(texts, least)
    counted = phrases.select("lang", "phrase", "n").union(words.where(F.col("n") >= least))

    blanks = F.regexp_count("phrase", F.lit(" "))
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    without_first, without_last = F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.substring_index("phrase", " ", 2)
    ends = phrases.where(blanks == 2).groupBy("lang", without_first.alias("phrase")).agg(F.max("n").alias("longer_before"))
    own = phrases.join(ends, ["lang", "phrase"], "left").where(
        100 * F.greatest("longer", F.coalesce("longer_before", F.lit(0))) < within_percent * F.col("n")
    )
    cut = F.struct(F.lit(1).alias("k"), first.alias("first"), without_first.alias("rest"))
    second_cut = F.struct(F.lit(2).alias("k"), without_last.alias("first"), last.alias("rest"))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.when(blanks == 2, F.array(cut, second_cut)).otherwise(F.array(cut))).alias("cut"))
    scored = (
        cuts.select("lang", "phrase", "a", "cut.*")
        .join(counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (
        scored.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
