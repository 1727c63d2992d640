"""Whitening embeddings: uncorrelated components of variance one.

Vectors hold whole numbers (fixed point), so counts and sums are exact at any
size. Each task adds up the products of its centred vectors; only these sums,
one number per pair of dimensions, reach the driver, which finds the leading
eigenvectors. They go back to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.eigen import leading_eigenpairs
from cbcflow.llm.storage import bound_batches, stored

#: Components whose share of the variance is below this are rounding errors, not directions.
LEAST_SHARE = 1e-12


def fixed_point(vector: Column, scale: float) -> Column:
    """The entries times `scale`, rounded down.

    NULL if the vector or an entry is NULL, NaN, infinite or beyond 2^53 when
    scaled, where doubles no longer hold whole numbers exactly.
    """
    entry = vector.cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c * scale) < 2.0**53, F.lit(False)))
    return F.when(usable, F.transform(entry, lambda c: F.floor(c * scale)))


@dataclass(frozen=True)
class Whitening:
    """What the tasks need to whiten a vector, fitted on `n` vectors with the given sums per dimension."""

    n: int
    sums: np.ndarray
    #: One column per component: its unit eigenvector.
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole and broken part of the mean are taken off one after the other."""
        whole, rest = np.divmod(self.sums, self.n)
        return (vectors - whole) - rest / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - sum)^2, exactly."""
        high = max(self.n * int(np.abs(vectors).max(initial=0)) + int(np.abs(self.sums).max(initial=0)), 1)
        exact = np.int64 if high * high * max(len(self.sums), 1) < 1 << 63 else object
        if exact is np.int64:
            return (np.square(self.n * vectors - self.sums).sum(axis=1)).tolist()
        # Mostly only the products with n are large, not their distance from the sums.
        if high < 1 << 62:
            apart = self.n * vectors - self.sums
            if int(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) < 1 << 63:
                return np.square(apart).sum(axis=1).tolist()
        apart = self.n * vectors.astype(object) - self.sums.astype(object)
        return (apart * apart).sum(axis=1).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without NULLs, all lists of one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred_covariance(vectors: DataFrame, column: str, size: int, n: int, centre) -> np.ndarray:
    """Covariance (divisor n) of a list column; `centre` takes the mean off a matrix of vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = centre(_matrix(batch.column(0)))
                total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])

    parts = vectors.select(column).mapInArrow(products, "i long, j long, product double")
    found = np.zeros((size, size))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        found[i, j] = found[j, i] = product / n
    return found


def fit_whitening(vectors: DataFrame, column: str, size: int, most: int) -> Whitening:
    """Fit at most `most` components to a column of whole-number vectors of `size` entries."""
    sums = np.zeros(size, np.int64)
    n = 0
    for at, total, n in vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count("x")).collect():
        sums[at] = total
    mean = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    covariance = centred_covariance(vectors, column, size, n, mean.centred)
    values, axes = leading_eigenpairs(covariance, most)
    total = float(np.trace(covariance))
    real = values > LEAST_SHARE * total
    return Whitening(n, sums, axes[:, real], values[real], total)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", most: int = 32) -> DataFrame:
    """One row per usable vector: id, n, deviation, whitened, explained, identity_error.

    `vector_col` holds whole numbers. `whitened` has one entry per component,
    by falling variance, and `explained` each one's share of the variance.
    `deviation` is the exact sum of (n * x - sum of all x)^2 over the
    dimensions, a decimal. `identity_error` is the largest difference between
    the covariance of all whitened vectors and the identity matrix.

    Vectors that are NULL, empty or hold a NULL are left out, and so are those
    of another length than the commonest (of equally common ones the longest).
    Repeated rows count each time. Directions without variance give no
    component: if all vectors are equal, the lists are empty. An empty table
    gives no rows. The driver holds one number per pair of dimensions.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    whole = F.col(vector_col).cast("array<long>")
    usable = stored(
        vectors.select(F.col(id_col).alias("id"), whole.alias("x"), F.size(whole).alias("size"))
        .where((F.col("size") > 0) & ~F.exists("x", lambda c: c.isNull())),
        "vectors",
    )
    sizes = usable.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).head(1)
    size = sizes[0]["size"] if sizes else 1
    same = usable.where(F.col("size") == size)
    if not sizes:
        return same.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
            F.array().cast("array<double>").alias("whitened"), F.array().cast("array<double>").alias("explained"),
            F.lit(0.0).alias("identity_error"),
        )
    model = spark.sparkContext.broadcast(fit_whitening(same, "x", size, most))
    kept = len(model.value.variances)

    def project(x: pa.Array) -> pa.Array:
        rows = _matrix(x) if len(x) else np.zeros((0, size), np.int64)
        out = model.value.whitened(rows)
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * kept)
        return pa.StructArray.from_arrays(
            [pa.array(map(str, model.value.deviations(rows)), pa.string()), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
            ["deviation", "whitened"],
        )

    found = same.select("id", F.arrow_udf(project, "struct<deviation string, whitened array<double>>")("x").alias("of"))
    error = 0.0
    if kept:
        whitened = found.select(F.col("of.whitened").alias("w"))
        means = whitened.select(F.posexplode("w").alias("at", "w")).groupBy("at").agg(F.avg("w").alias("mean")).orderBy("at").collect()
        mean = np.array([r["mean"] for r in means])
        spread = centred_covariance(whitened, "w", kept, model.value.n, lambda rows: rows - mean)
        error = float(np.abs(spread - np.eye(kept)).max())
    shares = (model.value.variances / (model.value.total_variance or 1.0)).tolist()
    return found.select(
        F.col("id").alias(id_col), F.lit(model.value.n).cast("long").alias("n"),
        F.col("of.deviation").cast("decimal(38,0)").alias("deviation"), "of.whitened",
        F.lit(shares).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def components_as_rows(whitened: DataFrame, id_col: str = "vec_id") -> DataFrame:
    """One row per vector and component (from 1): id, component, n, deviation, whitened, explained, identity_error."""
    return whitened.select(
        id_col, "n", "deviation", "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"),
    ).select(
        id_col, (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "of.whitened", "of.explained", "identity_error",
    )
