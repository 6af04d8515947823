"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components beyond this, embeddings beyond half a million in size, count as it. Squared distances then fit 64 bits.
LARGEST = 1 << 27


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vectors below `base_dir`: vec_id, embedding and what else they have."""
    return spark.read.parquet(f"{base_dir}/embeddings.parquet")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def integer_vectors(vectors: DataFrame, vec_id: str, vector: str, size: int) -> DataFrame:
    """(`vec_id`, x): each component c as floor(256 * c).

    Vectors that are null, of another size, or hold a null or non-finite
    component are left out. Other columns are dropped.
    """
    whole = F.transform(vector, lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * 256))).cast("int"))
    return vectors.where((F.size(vector) == size) & F.forall(vector, _finite)).select(vec_id, whole.alias("x"))


def as_matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """The vectors of one Arrow column as rows of 64-bit whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
