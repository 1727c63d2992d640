"""Mixing sources to target weights by subset-sum budget fitting.

A source's target is a number of words. Whole passes over the source cover as
much of it as they can; the rest is a subset-sum problem over the source's
documents, solved on the histogram of their lengths instead of on documents:
most of the budget is spread over all lengths in proportion, and a bounded
knapsack fits what remains to the word. Seeded hashes then choose which
documents of each length are taken, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.llm.storage import stored

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The knapsack fits this many words at most; the histogram's proportional part covers the rest.
KNAPSACK_WORDS = 20_000


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Split `total` by weight, stopping each share at `most` times its size.

    What a full source cannot take is shared again among the others by weight,
    until no share lies above its limit.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    limit, share, open_ = most * size, np.zeros(len(size)), np.ones(len(size), bool)
    while open_.any():
        left = max(0.0, total - share[~open_].sum())
        share[open_] = left * weight[open_] / weight[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            break
        share[over] = limit[over]
        open_ &= ~over
    return share


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to `budget`.

    `lengths` are distinct and positive. The proportional part leaves about
    `knapsack` words; a bounded-knapsack dynamic programme over the documents
    still free finds the reachable sum nearest below, or one document more if
    that lies nearer.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    words = int((lengths * counts).sum())
    if budget >= words:
        return counts.copy()
    share = max(0.0, (budget - knapsack / 2) / words)
    taken = np.floor(counts * share).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= knapsack:
            break
        more = min(int(counts[i] - taken[i]), (left - knapsack // 2) // int(lengths[i]))
        if more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    free = counts - taken
    # reach: bit w is set if w words can be filled; each step adds 1, 2, 4, ... documents of a length.
    steps, reach, full = [], 1, (1 << (left + 1)) - 1
    for i in np.argsort(lengths, kind="stable"):
        usable, part = min(int(free[i]), left // int(lengths[i])), 1
        while usable > 0:
            part = min(part, usable)
            steps.append((i, part, reach))
            reach |= (reach << (part * int(lengths[i]))) & full
            usable, part = usable - part, part * 2
        if reach >> left & 1:
            break
    sum_ = reach.bit_length() - 1
    short = left - sum_
    for i, part, before in reversed(steps):
        if not before >> sum_ & 1:
            taken[i] += part
            sum_ -= part * int(lengths[i])
    rest = np.flatnonzero((counts > taken) & (lengths < 2 * short))
    if rest.size:
        taken[rest[np.argmin(np.abs(lengths[rest] - short))]] += 1
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Passes and extra documents per length, for the histogram of one source."""
    rows = rows.sort_values("size")
    source_size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // source_size) if source_size else 0
    some = rows["size"].to_numpy() > 0
    extra = np.zeros(len(rows), np.int64)
    if some.any():
        extra[some] = fit_budget(rows["size"].to_numpy()[some], rows["n"].to_numpy()[some],
                                 round(target - passes * source_size))
    return rows.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
                seed: int = 11) -> DataFrame:
    """One row per input row: id, source, size, source_size, target, taken, repeats.

    Sources take `weights` in turn by code point, NULL (a source of its own)
    last, and share `total_share` of all words; no target passes `most` times
    its source's words. `taken` is the number of words the mixture takes from
    the row, `repeats` the number of times it is read (0 to `most`). A text
    without words, or NULL, has size 0 and is never taken. Equal rows are
    separate documents. An empty table gives an empty result.

    Only one row per source reaches the driver. A source is planned in one
    task, on its histogram of lengths, which is as long as its longest text
    at most; documents of one length are ranked inside 1,024 hash ranges.
    """
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "id", "source", "size")),
        "sized-texts",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["source_size"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                            total_share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], float(t)) for r, t in zip(totals, targets, strict=True)],
        "source string, source_size long, target double",
    )
    lengths = (
        sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
        .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .groupBy("source")
        .applyInPandas(_plan_source, "source string, size long, source_size long, target double, passes int, extra long")
    )
    # Which hash ranges of a length are taken whole, and how many documents of the next one.
    part = F.shiftrightunsigned("draw", 54).cast("int")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("source", "size")]
    ranges = (
        sized.groupBy("source", "size", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(lengths.select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                             "source_size", "target", "passes", "extra"), key[0] & key[1])
        .select(F.col("_source"), F.col("_size"), F.col("part").alias("_part"), "source_size", "target", "passes",
                (F.col("extra") - F.col("before")).alias("extra"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "id", "row"))
    repeats = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("int")
    return (
        sized.withColumn("part", part).withColumn("rank", rank)
        .join(ranges, key[0] & key[1] & (F.col("part") == F.col("_part")))
        .withColumn("repeats", F.when(F.col("size") > 0, repeats).otherwise(0))
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
    )
