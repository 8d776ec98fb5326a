"""Whitening of embeddings, fitted on distinct vectors.

Embeddings repeat as texts do. Equal vectors are grouped first; each distinct one
then counts once in the fit, or as often as it occurs. Tasks add up the products
of centred vectors, and only sums per dimension and one covariance matrix reach
the driver. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import materialize

#: Steps per unit when entries are rounded down to whole numbers, in which sums are exact.
STEPS = 256
COMPONENTS = 4

_RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def stepped_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: the usable rows of ``vectors`` (vec_id, embedding), their entries in whole steps.

    Rows whose vector is null or holds a null or non-finite entry are left out,
    as are those whose length is not the most common one (of several, the largest).
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    rows = rows.where(F.forall("e", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size("e") > 0))
    length = rows.groupBy(F.size("e").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("e") == (length.length if length else 0)).select("vec_id", F.transform("e", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(distinct: DataFrame) -> tuple[int, list[int]]:
    """Sum of the weights, and the exact weighted sum of ``x`` in every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                weights, x = batch.column("weight").to_numpy(), _matrix(batch, "x")
                small = float(np.abs(x.astype(float)).max()) * float(weights.sum()) < 2**62
                own = weights @ x if small else weights.astype(object) @ x.astype(object)
                totals = totals + np.array([int(weights.sum()), *own], object)
        if not isinstance(totals, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], ["i", "total"])

    rows = distinct.select("x", "weight").mapInArrow(run, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).collect()
    n, *sums = [int(r.total) for r in sorted(rows)] or [0]
    return n, sums


def _covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance of the vectors in ``column``, centred before they are multiplied."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch, column) - mean
                products += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(products[i, j])], ["i", "j", "product"])

    out = np.zeros((len(mean), len(mean)))
    products = rows.select(column, "weight").mapInArrow(run, "i int, j int, product double")
    for i, j, product in products.groupBy("i", "j").agg(F.sum("product")).collect():  # a row per pair of dimensions
        out[i, j] = out[j, i] = product / n
    return out


def _whitened(distinct: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> DataFrame:
    """``distinct`` with each vector's exact ``deviation`` and its coordinates on ``axes``, in an array."""
    mean = np.array([s / n for s in sums])

    def deviations(x: np.ndarray) -> pa.Array:
        fits = 2 * n * float(np.abs(x.astype(float)).max()) < 2**62
        gaps = n * x - np.array(sums) if fits else n * x.astype(object) - np.array(sums, object)
        if (gaps.astype(float) ** 2).sum(axis=1).max() < 2**62:
            return pa.array((gaps**2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = (gaps.astype(object) ** 2).sum(axis=1)
        return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x")
                whitened = pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviations(x), whitened], [*batch.schema.names, "deviation", "whitened"])

    return distinct.mapInArrow(run, "x array<bigint>, weight bigint, deviation decimal(38,0), whitened array<double>")


def whiten(points: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> DataFrame:
    """Leading whitened components of every row of ``points``: ``vec_id`` and ``x``, whole numbers of one length.

    A row per vector and component, numbered from 1 by falling variance: ``n``,
    the number of vectors fitted; ``deviation``, the sum over all dimensions of
    ``(n * x - sum)`` squared, null beyond 38 digits; ``whitened``; ``explained``,
    the component's share of all variance; and ``identity_error``, how far the
    covariance of what was whitened is from the identity. With ``count_copies`` a
    vector counts in the fit as often as it occurs, otherwise once. Components
    without variance, such as all of a single vector, are left out. Rows that
    share an id are whitened one by one. Other columns are not read.
    """
    spark = points.sparkSession
    weight = F.count(F.lit(1)) if count_copies else F.first(F.lit(1))
    distinct = materialize(points.groupBy("x").agg(weight.cast("bigint").alias("weight")), "distinct-vectors")
    n, sums = _total(distinct)
    if not n:
        return spark.createDataFrame([], _RESULT)
    covariance = _covariance(distinct, "x", np.array([s / n for s in sums]), n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * max(values.max(), 1e-300)]
    if not len(order):
        return spark.createDataFrame([], _RESULT)
    axes = vectors[:, order] / np.sqrt(values[order])
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(order))])  # eigenvectors have no sign of their own
    whitened = materialize(_whitened(distinct, n, sums, axes), "whitened-vectors")
    means = whitened.agg(*[F.sum(F.col("weight") * F.get("whitened", F.lit(i))) / n for i in range(len(order))]).first()
    error = np.abs(_covariance(whitened, "whitened", np.array(means), n) - np.eye(len(order))).max()
    explained = F.array(*[F.lit(float(v)) for v in values[order] / np.trace(covariance)])
    # Both sides are shuffled by the vector, and a vector with very many rows is split.
    rows = points.select("vec_id", "x").join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``embeddings`` whitened on their distinct vectors; a deviation beyond 64 bits is null."""
    out = whiten(stepped_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return out.withColumn("deviation", F.col("deviation").try_cast("bigint"))
