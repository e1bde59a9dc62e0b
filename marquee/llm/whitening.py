"""Whitening embeddings: uncorrelated components of variance one.

Entries are first rounded down to whole numbers of a fixed grid. Many rows then share one
vector, and such rows are worked on once: the distinct vectors and their numbers of copies
give mean and covariance, each distinct vector is projected once, and the result is joined
back to the rows. Sums and distances are exact; the covariance is that of centred vectors.

Left out are rows whose vector is null, empty or has a null or non-finite entry, or one
beyond 32 bits on the grid, and vectors that lack the commonest number of entries. Rows
that repeat a ``vec_id`` count and are returned each. Components without variance are not
returned, so equal vectors only, a single one, or an empty table give an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, written

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
# A component with less than this part of the largest variance has none: it would be rounding noise.
LEAST_VARIANCE = 1e-11
# Vectors with more than this part of all rows are sent to every task; there are fewer than its inverse.
FREQUENT = 1 / 1000

Batches = Iterator[pa.RecordBatch]


class Whitening(NamedTuple):
    """What all vectors together give: their number, sums per dimension, component variances and directions."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    directions: np.ndarray


def _on_grid(scale: int, offset: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("embedding")), 0), 0))
            lists = batch.column("embedding")
            if not len(lists):
                continue
            values = pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False)
            x = np.floor(scale * values) + offset
            fits = np.abs(x) < 2.0**31  # false for NaN and infinities
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            begins = np.append(0, ends[:-1])
            good = np.logical_and.reduceat(fits, begins)
            packed = np.where(fits, x, 0).astype("<i4").tobytes()
            kept = [packed[4 * a:4 * b] for a, b, ok in zip(begins.tolist(), ends.tolist(), good.tolist()) if ok]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.array(kept, pa.binary())],
                                             names=["vec_id", "x"])

    return run


def grid_vectors(embeddings: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id, x`` with ``x = floor(scale * entry) + offset`` as packed 32-bit numbers, for complete vectors."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.mapInArrow(_on_grid(scale, offset), "vec_id long, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors as rows: packed numbers, or lists of equal length."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(groups: DataFrame, column: str, size: int, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``part(vectors, copies)``, an array of ``size`` numbers, over all batches."""

    def run(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(column)), batch.column("copies").to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.ravel())], names=["cell", "value"])

    rows = groups.select(column, "copies").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for row in rows.collect():  # as many rows as a vector or a covariance has entries
        out[row.cell] = row.value
    return out


def _covariance(groups: DataFrame, column: str, n: int, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the vectors in ``column``, each counted as often as it has copies."""

    def products(vectors: np.ndarray, copies: np.ndarray) -> np.ndarray:
        y = centred(vectors)
        return (y * copies[:, None]).T @ y

    return _added(groups, column, width * width, "double", products).reshape(width, width) / n


def fit_whitening(groups: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Mean, variances and directions of the vectors in ``groups`` (``x, copies``), weighted by copies."""
    n = groups.agg(F.sum("copies")).first()[0]
    sums = _added(groups, "x", width, "long", lambda x, copies: copies @ x)
    covariance = _covariance(groups, "x", n, width, lambda x: (n * x - sums) / n)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * max(variances[-1], 0.0)]
    return Whitening(n, sums, variances[order], float(np.trace(covariance)), directions[:, order])


def _project(fit: Whitening) -> Callable[[Batches], Batches]:
    matrix = fit.directions / np.sqrt(fit.variances)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if not len(batch):
                continue
            off = fit.n * _matrix(batch.column("x")) - fit.sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = (off / fit.n) @ matrix
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), pa.array((off * off).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32), whitened.ravel())],
                names=["x", "copies", "deviation", "whitened"])

    return run


def _joined_back(rows: DataFrame, groups: DataFrame, n: int) -> DataFrame:
    """Give every row what its vector got. A vector that many rows share is not shuffled."""
    frequent = groups.filter(F.col("copies") > n * FREQUENT).drop("copies")
    others = groups.filter(F.col("copies") <= n * FREQUENT).drop("copies")
    rest = rows.join(F.broadcast(frequent.select("x")), "x", "left_anti")
    return rows.join(F.broadcast(frequent), "x").unionByName(rest.join(others, "x"))


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every complete vector.

    ``whitened`` lists the components by falling variance and ``explained`` their shares of
    all variance. ``deviation`` is ``n`` squared times the squared distance from the mean on
    the grid, null beyond 64 bits. ``identity_error`` is how far the covariance of the
    result is from the identity at most. Without ``count_copies`` the fit, ``n`` included, takes
    every distinct vector once.
    """
    spark = embeddings.sparkSession
    rows = written(grid_vectors(embeddings), "vectors")
    groups = written(rows.groupBy("x").agg(F.count("*").alias("copies")), "groups")
    width = (groups.groupBy(F.length("x").alias("bytes")).agg(F.sum("copies").alias("rows"))
             .orderBy(F.desc("rows"), F.desc("bytes")).first())
    nothing = spark.createDataFrame([], "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    if width is None:
        return nothing
    groups = groups.filter(F.length("x") == width.bytes)
    counted = groups if count_copies else groups.withColumn("copies", F.lit(1).cast("long"))
    fit = fit_whitening(counted, width.bytes // 4, components)
    found = len(fit.variances)
    if not found:
        return nothing
    projected = written(counted.mapInArrow(_project(fit), "x binary, copies long, deviation long, whitened array<double>"), "whitened")
    means = _added(projected, "whitened", found, "double", lambda z, copies: copies @ z) / fit.n
    error = np.abs(_covariance(projected, "whitened", fit.n, found, lambda z: z - means) - np.eye(found)).max()
    return _joined_back(rows, projected, fit.n).select(
        "vec_id", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit((fit.variances / fit.total_variance).tolist()).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, a row each."""
    rows = whitened_embeddings(load(spark, data_dir, "embeddings"))
    return (rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"))
