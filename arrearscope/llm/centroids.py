"""Centroid clustering with nearest centroids found by the threshold algorithm.

In each dimension the centroids are kept in order of their value there. A
vector walks these lists outward from its own value, all dimensions in step.
Each centroid it meets is compared in full. The squares of the distances walked
so far, summed over the dimensions, are the least distance a centroid not yet
met can have; once that sum exceeds the best distance found, the search ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import written
from arrearscope.llm.vectors import as_matrix, embeddings, integer_vectors

#: Vectors searched together; bounds the memory of a task.
BLOCK = 2048
FAR = 1 << 29


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally
    near ones the smallest number."""
    count, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Ends of the lists, farther than any centroid.
    values = np.vstack([np.full(size, -FAR), np.take_along_axis(centroids, order, 0), np.full(size, FAR)])
    order = np.vstack([np.zeros(size, order.dtype), order, np.zeros(size, order.dtype)])
    dims = np.arange(size)

    best = np.full(len(x), np.iinfo(np.int64).max)
    cluster = np.zeros(len(x), np.int32)
    met = np.zeros((len(x), count), bool)
    active = np.arange(len(x))
    above = np.stack([np.searchsorted(values[:, d], x[:, d]) for d in dims], 1)
    below = above - 1
    while len(active):
        own = x[active]
        down, up = own - values[below, dims], values[above, dims] - own
        lower = down <= up
        new = np.zeros((len(active), count), bool)
        new[np.arange(len(active))[:, None], order[np.where(lower, below, above), dims]] = True
        new &= ~met[active]
        met[active] |= new
        for number in np.flatnonzero(new.any(0)):
            rows = np.flatnonzero(new[:, number])
            gap = own[rows] - centroids[number]
            distance = np.einsum("ij,ij->i", gap, gap)
            rows = active[rows]
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], number
        walked = np.minimum(down, up)
        frontier = np.einsum("ij,ij->i", walked, walked)
        going = (frontier <= best[active]) & ~met[active].all(1)
        below, above = np.where(lower, below - 1, below)[going], np.where(lower, above, above + 1)[going]
        active = active[going]
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            yield block, as_matrix(block.column("x"), size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floor of their vectors' mean; those without vectors stay."""
    count, size = centroids.shape

    def sums(batches):
        total = np.zeros((count, size + 1), np.int64)
        for _, x in _blocks(batches, size):
            cluster, _ = nearest(x, centroids)
            for number in np.unique(cluster):
                mine = x[cluster == number]
                total[number] += np.append(mine.sum(0), len(mine))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    # One row per centroid and component comes to the driver, however many vectors there are.
    cells = vectors.select("x").mapInArrow(sums, "cluster int, sums array<long>").select(
        "cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    totals: dict[int, dict[int, int]] = {}
    for cell in cells:
        totals.setdefault(cell["cluster"], {})[cell["at"]] = int(cell["total"])
    moved = centroids.copy()
    for number, parts in totals.items():
        moved[number] = [parts[at] // parts[size] for at in range(size)]
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64,
                    clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of each vector: `vec_id`, cluster, distance (squared),
    cluster_inertia, inertia and centroid_sha256.

    Works on `integer_vectors`, which leaves unusable vectors out. The first
    centroids are the vectors with the smallest SHA-256 of '<seed>:<id>'; with
    fewer vectors than `clusters`, there are as many as vectors. Repeated rows
    count each; null ids come last in that choice and keep their rows. A table
    without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    table = written(integer_vectors(vectors, vec_id, vector, size), "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    first = table.select("x", digest.alias("digest")).orderBy(F.col("digest").asc_nulls_last(), "x").limit(
        clusters).collect()
    id_type = table.schema[vec_id].dataType.simpleString()
    schema = f"`{vec_id}` {id_type}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["x"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(table, centroids)

    def assign(batches):
        for block, x in _blocks(batches, size):
            cluster, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(cluster), pa.array(distance)], [vec_id, "cluster", "distance"])

    assigned = written(table.mapInArrow(assign, schema), "vector-clusters")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    # One row per cluster.
    described = spark.createDataFrame(
        [(number, total, sum(inertia.values()), names[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of each embedding, among 40."""
    return cluster_vectors(embeddings(spark, base_dir))
