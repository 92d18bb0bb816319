"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the covariance of the distinct vectors. Its eigenvectors are first found in
single precision and then corrected by matrix products in extended precision, after Ogita
and Aishima; eigenvectors whose values lie too close together for that are parted by a
small eigenvalue problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored

ROUNDS = 12
#: Eigenvalues nearer than this share of the largest are always solved together: dividing by so small a gap would lose the precision gained.
CLUSTER = 1e-8


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Better eigenvectors of a symmetric matrix from approximate ones, and how far they moved.

    The error shrinks quadratically. Clusters of values that the approximation can't tell
    apart are solved within the space that their vectors span.
    """
    overlap = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    values = np.diag(turned) / (1 - np.diag(overlap))
    unsure = 2 * (np.abs(turned - np.diag(values)).sum(1).max() + np.abs(matrix).sum(1).max() * np.abs(overlap).sum(1).max())
    unsure = max(unsure, CLUSTER * np.abs(values).max())
    apart = values[None, :] - values[:, None]
    near = np.abs(apart) <= unsure
    step = np.where(near, overlap / 2, (turned + values[None, :] * overlap) / np.where(near, 1, apart))
    better = vectors + vectors @ step

    order = np.argsort(-values)
    breaks = np.flatnonzero(-np.diff(values[order]) > unsure) + 1
    for cluster in np.split(order, breaks):
        if len(cluster) > 1:
            part = better[:, cluster]
            inner = part.T @ (matrix @ part - values[cluster].mean() * part)
            scale = np.abs(inner).max()
            if scale > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1]
                better[:, cluster] = part @ turn.astype(matrix.dtype)
    return better, float(np.abs(step).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) to double precision."""
    exact = np.asarray(matrix, np.longdouble)
    scale = np.abs(exact).max()
    if not scale > 0:
        return np.zeros(len(exact)), np.eye(len(exact))
    exact = exact / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(ROUNDS):
        vectors, moved = corrected(exact, vectors)
        if moved < 1e-12:  # the next error is about its square
            break
    vectors = vectors / np.sqrt((vectors**2).sum(0))
    values = (vectors * (exact @ vectors)).sum(0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(exact))])
    return (values[order] * scale).astype(np.float64), (vectors * signs).astype(np.float64)


def fixed_point(vector: Column, steps: int) -> Column:
    """Entries in whole steps of 1/``steps``; null if an entry is null, NaN or infinite, or there are none."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * float(steps))))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.int64)


def covariance(vectors: DataFrame, column: str, count: int, sums: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors in a column, centred before they are multiplied.

    ``turn`` is a matrix that is first applied to the centred vectors. Every task sends one
    row per dimension; Spark adds them up.
    """
    mean = sums / count
    size = len(mean) if turn is None else turn.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch[column]) - mean
                centred = centred if turn is None else centred @ turn
                total += centred.T @ centred
        yield pd.DataFrame({"row": np.arange(size), "part": list(total)})

    parts = vectors.select(column).mapInPandas(products, "row int, part array<double>")
    entries = parts.select("row", F.posexplode("part").alias("col", "value")).groupBy("row", "col").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((size, size))
    out[entries["row"], entries["col"]] = entries["value"]
    return out / count


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``count`` distinct vectors with ``sums`` per dimension.

    ``turn`` takes a centred vector to its whitened components, the widest first;
    ``explained`` holds each one's share of the variance, and ``identity_error`` how far
    their covariance, measured over the fitted vectors, is from the identity.
    """

    count: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Learn the whitening of whole-number vectors of one length; each distinct vector counts once.

    Copies are merged before the shuffle. Components without variance are left out.
    None if there are no vectors.
    """
    distinct = stored(vectors.select(column).where(F.col(column).isNotNull()).distinct(), "distinct_vectors")
    totals = distinct.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).toPandas()
    if not len(totals):
        return None
    count, sums = int(totals["n"].max()), totals.sort_values("at")["sum"].to_numpy(np.int64)
    spread = covariance(distinct, column, count, sums)
    values, found = eigenvectors(spread)
    wide = int((values > len(values) * np.finfo(np.float64).eps * max(values[0], 0)).sum())
    wide = min(wide, components or wide)
    turn = found[:, :wide] / np.sqrt(values[:wide])
    error = np.abs(covariance(distinct, column, count, sums, turn) - np.eye(wide)).max() if wide else 0.0
    return Whitening(count, sums, turn, values[:wide] / np.trace(spread) if wide else values[:0], float(error))


def whitened(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """The rows of ``vectors`` with ``whitened``, the components of each vector, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared count, exact; null
    if a long can't hold it. Null vectors give nulls.
    """
    mean, count = fit.sums / fit.count, fit.count

    @F.pandas_udf("whitened array<double>, deviation long")
    def parts(column: pd.Series) -> pd.DataFrame:
        known = column.notna().to_numpy()
        out = pd.DataFrame({"whitened": [None] * len(column), "deviation": pd.array([None] * len(column), "Int64")})
        if known.any():
            x = _matrix(column[known])
            far = count * x.astype(np.float64) - fit.sums
            if (far**2).sum(1).max() < 2**62:
                apart = ((count * x - fit.sums) ** 2).sum(1).tolist()
            else:
                apart = [sum((count * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sums)) for row in x]
            out.loc[known, "deviation"] = pd.array([a if a < 2**63 else None for a in apart], "Int64")
            out.loc[known, "whitened"] = pd.Series(list((x - mean) @ fit.turn), index=out.index[known], dtype=object)
        return out

    return vectors.withColumn("_parts", parts(F.col(column))).select(*vectors.columns, "_parts.*")


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 256, components: int = 4) -> DataFrame:
    """One row per vector and component: id, component (from 1), n, deviation, whitened, explained and identity_error.

    Entries are read in whole steps of 1/``steps``, so that equal vectors are found exactly.
    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left out, and
    so are those whose length isn't the most common one. Repeated rows each get their rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col), steps).alias("x")).where("x is not null")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    fit = fit_whitening(rows, "x", components) if usual else None
    if fit is None:
        return spark.createDataFrame([], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {schema}")
    shares = F.array(*[F.lit(float(e)) for e in fit.explained]) if len(fit.explained) else F.array().cast("array<double>")
    each = whitened(rows, "x", fit).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
