"""Near-duplicate documents by Order MinHash.

A document is its sequence of five-word shingles, each labelled with the
number of times it has occurred before. Every one of KEYS hash functions picks
the PICKED least labelled shingles and keeps them in text order; their
combined hash is a key that two documents share only if the same shingles
stand in the same order, which follows edit similarity and not just overlap.

Documents that share a key are compared, unless others already link them. The
documents of a crowded key meet in one task, which counts what they have in common
and aligns only those that have enough. If they are too many for that, all are
compared with the centre, the one whose keys most others share, and then divided by
what they do not share with it. Similar documents may differ in a part of their shingles
only. So if one has more than that besides the centre's shingles, the other has
one of the first of these too, and they meet again under it. Documents that share
no more than a passage have nothing else in common and part at once. Those that
consist of the centre's shingles for the most part stay together and get another
centre. What is still apart after ROUNDS rounds meets in several tasks, two
blocks in each, so no pair that shares a key is left out. Each comparison is a banded alignment of
the two shingle sequences; links are joined to groups.

Two documents of similarity 0.8 share a key with probability 0.64, so they miss
all 16 with a probability of 1e-7.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.components import connected_components
from cbcflow.llm.spans import FOLD, groups_by_size, mixed, prefix_hashes, runs, span_hashes, take_runs
from cbcflow.llm.storage import bound_batches, release_memory, stored

#: Words in a shingle, keys per document, shingles picked for a key, least similarity of a link.
SHINGLE, KEYS, PICKED, SIMILAR = 5, 16, 2, 0.8
#: A key of more documents is crowded. Rounds that divide the largest keys.
CROWD, ROUNDS = 8, 3
#: Documents of a key, and their shingles, that meet in one task.
BLOCK, BLOCK_SHINGLES = 2000, 500_000
_ABSENT = -(1 << 40)
_ODD = np.random.default_rng(7).integers(1, 1 << 63, (2, KEYS), dtype=np.uint64) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, in lower case and without punctuation."""
    out: list[np.ndarray] = []
    for a, b in groups_by_size(texts, 256 << 10):
        buf = np.frombuffer(b" ".join([*texts[a:b], b""]).translate(FOLD), np.uint8)
        starts, ends = runs(buf != 32)
        cuts = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[a:b]]))
        out += np.split(span_hashes(prefix_hashes(buf), starts, ends), cuts[:-1])
    return out


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each shingle and occurrence number; fewer than SHINGLE words are one shingle."""
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(grams)]
    order = np.argsort(grams, kind="stable")
    new = np.append(True, np.diff(grams[order]) != 0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
    seen = np.empty(len(grams), np.uint64)
    seen[order] = np.arange(len(grams)) - first
    return mixed(grams + seen * np.uint64(0xD6E8FEB86659FD93))


def order_minhash(labels: np.ndarray) -> np.ndarray:
    """KEYS hashes, each of the least PICKED labels under one hash function, in text order."""
    keys = np.empty(KEYS, np.uint64)
    for i in range(KEYS):
        values = (labels ^ _ODD[0, i]) * _ODD[1, i]
        picked = []
        for _ in range(min(PICKED, len(labels))):
            picked.append(int(values.argmin()))
            values[picked[-1]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        keys[i] = i
        for at in sorted(picked):
            keys[i : i + 1] = mixed(keys[i : i + 1] * np.uint64(0x9E3779B97F4A7C15) + labels[at])
    return keys


def longest_increasing(values: np.ndarray) -> int:
    """Length of the longest strictly increasing subsequence."""
    if len(values) < 2 or (np.diff(values) > 0).all():
        return len(values)
    tails: list[int] = []
    for v in values.tolist():
        at = bisect_left(tails, v)
        tails[at : at + 1] = [v]
    return len(tails)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Shingles that an alignment matches, as a share of all shingles of both documents.

    Labels are unique in a document, so an alignment is an increasing chain of
    matches. A pair of at least `least` similarity leaves so few shingles
    unmatched that no match lies further off the diagonal than the band.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= np.ceil((1 - least) * (len(a) + len(b)))
    i, j = i[near], j[near]
    matched = longest_increasing(j[np.argsort(i)])
    return matched / (len(a) + len(b) - matched)


def _form(words: np.ndarray) -> bytes | None:
    """A digest that texts with the same words in the same order share; None without words."""
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None


def _sketch(texts: pa.Array) -> pa.Array:
    words = word_hashes(texts.cast(pa.binary()).fill_null(b"").to_pylist())
    keys = [order_minhash(labelled_shingles(w)).view(np.int64) if len(w) else [] for w in words]
    length = [max(1, len(w) - SHINGLE + 1) for w in words]
    out = pa.StructArray.from_arrays(
        [pa.array(map(_form, words), pa.binary()), pa.array(length, pa.int32()), pa.array(keys, pa.list_(pa.int64()))], ["form", "length", "keys"])
    del words, keys, length
    release_memory()
    return out


def _sequence(texts: pa.Array) -> pa.Array:
    words = word_hashes(texts.cast(pa.binary()).fill_null(b"").to_pylist())
    return pa.array([labelled_shingles(w).tobytes() for w in words], pa.binary())


def own_shingles(labels: np.ndarray, centre: np.ndarray, shortest: int = 0, least: float = SIMILAR) -> np.ndarray:
    """The first labels, by value, that `centre` lacks: one more than a similar document may lack.

    Similar documents have `shortest` labels or more. If there are not enough,
    a zero at the end stands for the centre's own labels. So two similar
    documents have an element of this in common.
    """
    shared = least / (1 + least) * (len(labels) + max(shortest, least * len(labels)))
    most = max(0, int(len(labels) - shared + 1e-6)) + 1
    own = np.sort(np.setdiff1d(labels, centre, assume_unique=True))[:most]
    return own if len(own) == most else np.append(own, np.uint64(0))


def _compare(a: pa.Array, b: pa.Array, shortest: pa.Array) -> pa.Array:
    """Whether a and b are similar and, where a is a centre of documents of `shortest` labels or more, the own shingles of b."""
    similar, own = [], []
    for x, y, size in zip(a.to_pylist(), b.to_pylist(), shortest.to_pylist(), strict=True):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        similar.append(aligned_similarity(x, y) >= SIMILAR)
        own.append(None if size is None else own_shingles(y, x, size).view(np.int64))
    return pa.StructArray.from_arrays([pa.array(similar, pa.bool_()), pa.array(own, pa.list_(pa.int64()))], ["similar", "own"])


def links_within(sequences: list[np.ndarray], label: np.ndarray, reach: np.ndarray, part: np.ndarray, elsewhere: list[list[int]]) -> list[tuple[int, int]]:
    """Similar pairs that join all documents which similar pairs join, beyond those of equal `label`.

    If the documents are of two parts, only those of different parts are
    compared. Pairs that have an element of `elsewhere` in common are left to
    another call. No pair is aligned that has too few labels in common within
    the band of an alignment.
    """
    label, size = label.copy(), np.fromiter(map(len, sequences), np.int64, len(sequences))
    first = np.cumsum(size) - size
    _, shingles = np.unique(np.concatenate(sequences), return_inverse=True)
    at = np.arange(len(shingles)) - np.repeat(first, size)
    place = np.full(len(shingles), _ABSENT)  # of each shingle in one document
    owner = np.repeat(np.arange(len(sequences)), np.fromiter(map(len, elsewhere), np.int64, len(sequences)))
    others = np.array([k for keys in elsewhere for k in keys], np.int64)
    parted = part.min() != part.max()
    links = []
    for a in range(len(sequences) - 1):
        open_ = (label != label[a]) & (size <= reach[a]) & (size[a] <= reach)
        open_[: a + 1] = False
        if parted:
            open_ &= part != part[a]
        if len(elsewhere[a]) and open_.any():
            open_[owner[np.isin(others, elsewhere[a])]] = False
        b = np.flatnonzero(open_)
        if not len(b):
            continue
        own = shingles[first[a] : first[a] + size[a]]
        place[own] = np.arange(size[a])
        both = size[a] + size[b]
        apart = np.abs(place[take_runs(shingles, first[b], size[b])] - take_runs(at, first[b], size[b]))
        near = apart <= np.repeat(np.ceil((1 - SIMILAR) * both), size[b])
        common = np.add.reduceat(near, np.cumsum(size[b]) - size[b], dtype=np.int64)
        place[own] = _ABSENT
        for c in b[common >= SIMILAR / (1 + SIMILAR) * both - 1e-6].tolist():
            if label[c] != label[a] and aligned_similarity(sequences[a], sequences[c]) >= SIMILAR:
                links.append((a, c))
                label[label == label[c]] = label[a]
    return links


def _links_of_group(group: pa.Table) -> pa.Table:
    """links_within for the documents of a key, those first that share most keys with others."""
    group = group.sort_by([("weight", "descending"), ("node", "ascending")])
    node, label, reach, part = (group.column(c).to_numpy() for c in ("node", "label", "reach", "part"))
    key = group.column("key")[0].as_py()
    elsewhere = [[k for k in keys if k < key] for keys in group.column("homes").to_pylist()]
    sequences = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    links = np.array(links_within(sequences, label, reach, part, elsewhere), np.int64).reshape(-1, 2)
    return pa.table({"a": node[links[:, 0]], "b": node[links[:, 1]]})


def text_digest(text: Column) -> Column:
    """16 bytes that tell apart the texts of rows with the same id."""
    return F.unhex(F.md5(text))


def _reach(length: str, lacking: Column) -> Column:
    """Length of the longest document that can be similar to one of `length` labels and lacks so many of these."""
    return F.floor((F.col(length) - lacking) * ((1 + SIMILAR) / SIMILAR) - F.col(length) + 1e-6)


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """(key, node, length, reach, weight) for the keys of several nodes; the weight counts the nodes under all keys of a node."""
    keyed = nodes.select(F.explode("keys").alias("key"), "node", "length")
    shared = stored(keyed.join(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "key"), "shared-keys")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    return shared.select("key", "node", "length", _reach("length", F.lit(0)).alias("reach")).join(weights, "node")


def _open_keys(keyed: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The keys whose nodes are in different groups: each node with its label and the key's size, blocks, least length and centre."""
    if labels is None:
        marked = keyed.withColumn("label", F.col("node"))
    else:
        marked = keyed.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    size = F.count(F.lit(1))
    keys = marked.groupBy("key").agg(
        size.alias("size"), F.ceil(F.greatest(size / BLOCK, F.sum("length") / BLOCK_SHINGLES)).alias("blocks"),
        F.min("label").alias("least"), F.max("label").alias("most"),
        F.min("length").alias("shortest"), F.max(F.struct("weight", "node"))["node"].alias("centre"))
    return marked.join(keys.where("least <> most"), "key").select(
        "key", "node", "length", "reach", "weight", "label", "size", "blocks", "shortest", "centre")


def _pairs(keys: DataFrame, last: bool) -> DataFrame:
    """(a, b, shortest) to compare: all of small keys and, but at last, each node of the largest keys with the centre a."""
    one, other = (keys.where(F.col("size") <= CROWD).select("key", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "label", "length", "reach"))) for n in "ab")
    full = one.join(other, "key").where("node_a < node_b AND label_a <> label_b AND length_a <= reach_b AND length_b <= reach_a").select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.lit(None).cast("int").alias("shortest"))
    if last:
        return full.distinct()
    central = keys.where((F.col("size") > CROWD) & (F.col("blocks") > 1) & (F.col("node") != F.col("centre"))).select(
        F.col("centre").alias("a"), F.col("node").alias("b"), "shortest")
    return full.union(central).groupBy("a", "b").agg(F.min("shortest").alias("shortest"))


def _crowd_links(keys: DataFrame, texts: DataFrame, first: bool, last: bool) -> DataFrame:
    """(a, b) that join the similar nodes of crowded keys: of those that fit into one task and, at last, of all.

    A text moves once for each block that it meets, not once for each pair.
    """
    crowded = keys.where((F.col("size") > CROWD) & (F.lit(last) | (F.col("blocks") == 1)))
    # Later on, nodes may be too far apart for one key that they share and not for another.
    homes = F.collect_set("key") if first else F.array().cast("array<long>")
    texts = texts.join(crowded.groupBy("node").agg(homes.alias("homes")), "node")
    block = F.pmod(F.xxhash64("node"), "blocks")
    met = crowded.select("key", "node", "weight", "label", F.col("reach").cast("long").alias("reach"), block.alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
    met = met.join(texts, "node").select("*", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    return met.groupBy("key", "low", "high").applyInArrow(_links_of_group, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_digest: bool = False) -> DataFrame:
    """One row per input row: id, class_id, class_size, kept.

    `class_id` is the least id of the near-duplicate group, and the row with it
    is kept. Texts with the same words in the same order are one form and are
    compared once, however many copies there are. NULL texts and texts without
    words are near nothing, not even each other. Rows that repeat an id are
    rows of their own; if they share the kept id, all of them are kept. Other
    columns are not read. `with_digest` adds the `text_digest` of each row, which
    with the id tells to which rows of `docs` the answer belongs.
    """
    bound_batches(docs.sparkSession)
    sketch = F.arrow_udf(_sketch, "struct<form binary, length int, keys array<long>>")
    sequence = F.arrow_udf(_sequence, "binary")
    compare = F.arrow_udf(_compare, "struct<similar boolean, own array<long>>")
    rows = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    text_digest(F.col(text_col)).alias("digest"), sketch(F.col(text_col)).alias("s"))
        .select("row", "id", "digest", "s.form", "s.length", "s.keys"),
        "sketches",
    )
    forms = stored(rows.where("form IS NOT NULL").groupBy("form").agg(F.min("row").alias("node")), "forms")
    nodes = rows.join(forms.select("node"), F.col("row") == F.col("node")).select("node", "id", "digest", "length", "keys")
    keys = stored(_open_keys(_shared_keys(nodes), None), "candidates")
    # Texts are read a second time for candidates only, by id and digest; rows that agree in both count once.
    wanted = keys.select("node").distinct()
    wanted = nodes.select("node", F.col("id").alias("wanted"), F.col("digest").alias("of")).join(wanted, "node")
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_digest(F.col(text_col)).alias("digest"))
        .join(wanted, F.col("id").eqNullSafe(F.col("wanted")) & (F.col("digest") == F.col("of")))
        .select("node", "text").dropDuplicates(["node"]).select("node", sequence("text").alias("shingles"))
    )
    texts = stored(texts, "candidate-texts")
    one, other = (texts.select(F.col("node").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    links = labels = None
    for turn in range(ROUNDS + 1):
        pairs = _pairs(keys, last=turn == ROUNDS).join(one, "a").join(other, "b")
        compared = pairs.select("a", "b", (F.octet_length("of_b") / 8).cast("int").alias("length"), compare("of_a", "of_b", "shortest").alias("found"))
        compared = stored(compared.select("a", "b", "length", "found.*").where("similar OR own IS NOT NULL"), "compared")
        within = stored(_crowd_links(keys, texts, first=turn == 0, last=turn == ROUNDS), "crowd-links")
        new = compared.where("similar").select("a", "b").union(within)
        links = new if links is None else links.union(new)
        if labels is None or not new.isEmpty():
            labels = connected_components(links)
        # Nodes of the largest keys meet again under the shingles that its centre lacks. If one is the first that
        # two share, each lacks all that the other has before it.
        divided = compared.where("own IS NOT NULL").select("a", F.col("b").alias("node"), "length", F.posexplode("own").alias("before", "shingle"))
        if divided.isEmpty():
            break
        weights = keys.select("node", "weight").distinct()
        keyed = divided.select(F.xxhash64("a", "shingle").alias("key"), "node", "length", _reach("length", F.col("before")).alias("reach")).join(weights, "node")
        keys = stored(_open_keys(keyed, labels), "candidates")
        if keys.isEmpty():
            break
    digest = ["digest"] if with_digest else []
    # A row without words stands for itself.
    member = (
        rows.select("row", "id", "form", *digest).join(forms, "form", "left").join(labels, "node", "left")
        .select("id", *digest, F.coalesce("label", "node", "row").alias("label"))
    )
    member = stored(member, "members")
    # Written first, so that Spark may split the rows of a large class in the join.
    classes = stored(member.groupBy("label").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "classes")
    return member.join(classes, "label").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"), *digest)
