"""Vectors grouped around centroids, exactly, with few distances measured.

The distances from each vector to a few pivots are taken once. They place the vector as the apex of a simplex
over the pivots, and from two apexes follow a least and a greatest distance between their vectors. In every
round these bounds rule out most centroids; the rest are compared in whole numbers, so the groups are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.scratch import written
from tapewise.llm.vectors import SUMS, group_sums, matrix, means, sums_batch, whole_vectors

WIDTH, CLUSTERS, ROUNDS, SEED = 64, 8, 10, "3"
#: A pivot nearer to the span of those before it than this share of its distance to the first adds nothing.
FLAT = 1e-3
#: Rounding moves a bound by less than this share of the squared distances it comes from.
SLACK = 1e-6


class Simplex:
    """Pivots, and the apex over them of any point; the last coordinate is the apex's height, never negative."""

    def __init__(self, points: np.ndarray):
        points = points.astype(np.int64)
        chosen, axes = [0], np.zeros((0, points.shape[1]))
        for k in range(1, len(points)):
            side = (points[k] - points[0]).astype(float)
            height = side - (side @ axes.T) @ axes
            if np.linalg.norm(height) > FLAT * max(np.linalg.norm(side), 1):
                axes = np.vstack([axes, height / np.linalg.norm(height)])
                chosen.append(k)
        self.pivots = points[chosen]
        corners = (self.pivots[1:] - self.pivots[0]) @ axes.T  # the other pivots in the plane that all span, the first at 0
        self.solve, self.lengths = np.linalg.inv(2 * corners), (corners ** 2).sum(axis=1)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        squares = np.stack([((points - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1).astype(float)
        flat = (squares[:, :1] - squares[:, 1:] + self.lengths) @ self.solve.T
        return np.column_stack([flat, np.sqrt(np.maximum(squares[:, 0] - (flat ** 2).sum(axis=1), 0))])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (of equally near ones the first), and its squared distance."""
    plane = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(axis=2)
    mine, theirs = apexes[:, None, -1], centroid_apexes[None, :, -1]
    least, most = plane + (mine - theirs) ** 2, plane + (mine + theirs) ** 2
    slack = 1 + SLACK * ((apexes ** 2).sum(axis=1, keepdims=True) + (centroid_apexes ** 2).sum(axis=1).max())
    possible = least <= most.min(axis=1, keepdims=True) + slack
    distance = np.full(possible.shape, np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        gap = points[rows] - centroid
        distance[rows, k] = np.einsum("ij,ij->i", gap, gap)
    return distance.argmin(axis=1).astype(np.int32), distance.min(axis=1)


def _placer(simplex: Simplex):
    def place(column: pa.Array) -> pa.Array:
        apexes = simplex.apexes(matrix(column).astype(np.int64)) if len(column) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * apexes.shape[1]), pa.array(apexes.ravel()))
    return F.arrow_udf(place, "array<double>")


def _summer(centroids: np.ndarray, centroid_apexes: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                points = matrix(batch.column("whole"))
                total = total + group_sums(nearest(points, matrix(batch.column("apex")), centroids, centroid_apexes)[0], points, len(centroids))
        if np.any(total):
            yield sums_batch(total)
    return add


def _assigner(centroids: np.ndarray, centroid_apexes: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(matrix(batch.column("whole")), matrix(batch.column("apex")), centroids, centroid_apexes)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(cluster), pa.array(distance)], ["row", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int | None = None, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: str = SEED) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's id with ``cluster`` and ``distance`` (squared), and the centroids.

    The centroids begin as the vectors whose ids have the smallest hashes; rows that share an id are ordered by
    their vectors, and rows without an id come last. Vectors that aren't usable (see ``whole_vectors``) have no row.
    """
    rows = whole_vectors(vectors, vector_col, width)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = rows.select("whole", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "whole").limit(clusters).select("whole").toArrow()
    if not first.num_rows:
        return rows.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.zeros((0, 1), np.int64)
    centroids = matrix(first["whole"].combine_chunks()).astype(np.int64)
    simplex = Simplex(centroids)
    placed = written(rows.select(F.struct(id_col).alias("row"), "whole").withColumn("apex", _placer(simplex)("whole")), "apexes")
    for _ in range(rounds):
        centroids = means(placed.select("whole", "apex").mapInArrow(_summer(centroids, simplex.apexes(centroids)), SUMS), centroids)
    kind = placed.schema["row"].dataType.simpleString()
    assigned = placed.mapInArrow(_assigner(centroids, simplex.apexes(centroids)), f"row {kind}, cluster int, distance long")
    return written(assigned.select(F.col("row")[id_col].alias(id_col), "cluster", "distance"), "clusters"), centroids


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the summed distances of its cluster and of all, and a checksum of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", WIDTH)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each of the few clusters
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]

    return assigned.select("vec_id", "cluster", "distance", of_cluster([inertia.get(k, 0) for k in range(len(digests))], "long").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
