"""Whitening of embeddings: their largest components, each scaled to variance 1.

The vectors are taken as whole numbers, so their scatter matrix is summed
exactly, however it is dealt over tasks. Only that matrix, one row and column
per dimension, comes to the driver.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.spectrum import eigenvectors, largest_eigenvalues, symmetric_sums
from arrearscope.llm.storage import written
from arrearscope.llm.vectors import as_matrix, embeddings, integer_vectors


def _products(vectors: DataFrame, size: int) -> list[list[int]]:
    """Sums over all vectors of the products of any two entries of (1, x)."""
    def sums(batches):
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = as_matrix(batch.column(0), size)
            x = np.column_stack([np.ones(len(x), np.int64), x])
            # As many rows at once as 64 bits hold for certain.
            step = (1 << 62) // int(np.abs(x).max(initial=1)) ** 2
            for start in range(0, len(x), step):
                part = x[start:start + step]
                total += part.T @ part
        rows, columns = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()),
             pa.array([Decimal(int(c)) for c in total[rows, columns]], pa.decimal128(38, 0))], ["i", "j", "part"])

    out = [[0] * (size + 1) for _ in range(size + 1)]
    for cell in vectors.select("x").mapInArrow(sums, "i int, j int, part decimal(38,0)").groupBy("i", "j").agg(
            F.sum("part").alias("total")).collect():
        out[cell["i"]][cell["j"]] = out[cell["j"]][cell["i"]] = int(cell["total"])
    return out


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64,
           components: int = 4) -> DataFrame:
    """One row per vector and component: `vec_id`, component, n, deviation,
    whitened, explained and identity_error.

    Works on `integer_vectors`, which leaves unusable vectors out. Mean and
    components come from the n distinct vectors; every row is projected, repeats
    and null ids too. deviation is n^2 times the squared distance from the mean,
    null where it exceeds 64 bits; explained is the component's share of the
    variance; identity_error tells how far the whitened vectors' covariance is
    from the identity. Directions without variance are no components: with
    fewer than two distinct vectors, or none at all, there are no rows.
    """
    spark = vectors.sparkSession
    table = written(integer_vectors(vectors, vec_id, vector, size), "integer-vectors")
    distinct = written(table.select("x").distinct(), "distinct-vectors")
    products = _products(distinct, size)
    n, sums = products[0][0], np.array(products[0][1:], object)
    # n^2 times the covariance, in whole numbers.
    scatter = (n * np.array([row[1:] for row in products[1:]], object) - np.outer(sums, sums)).tolist()
    trace = sum(scatter[i][i] for i in range(size))
    id_type = table.schema[vec_id].dataType.simpleString()
    if not trace:
        return spark.createDataFrame([], f"`{vec_id}` {id_type}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    values = largest_eigenvalues(symmetric_sums(spark, scatter), components)
    # Rows of n * x - S are n times too long, and the roots of the values n times too large.
    scaled = (eigenvectors(scatter, values) / np.sqrt([float(value) for value in values])[:, None]).T
    totals = np.array([int(s) for s in sums], np.int64)

    def project(batches):
        for batch in batches:
            centred = n * as_matrix(batch.column("x"), size) - totals
            rough = (centred.astype(float) ** 2).sum(1)
            white = centred.astype(float) @ scaled
            # Whole numbers wrap around, so a sum that fits is right whatever its parts did.
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((centred ** 2).sum(1), mask=rough > 9.2e18),
                 pa.array(white.tolist(), pa.list_(pa.float64()))], ["id", "deviation", "white"])

    fitted = distinct.select(F.lit(None).cast("int").alias("id"), "x").mapInArrow(
        project, "id int, deviation long, white array<double>")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    covariance = fitted.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    error = max(abs(found - (i == j)) for found, (i, j) in zip(covariance, pairs))
    explained = F.array(*[F.lit(float(value / trace)) for value in values])
    return table.mapInArrow(project, f"id {id_type}, deviation long, white array<double>").select(
        F.col("id").alias(vec_id), "deviation", F.posexplode("white").alias("at", "whitened")).select(
        vec_id, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four largest whitened components of each embedding."""
    return whiten(embeddings(spark, base_dir))
