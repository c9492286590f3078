"""Clusters of vectors, with most centroids ruled out by a few distances from fixed pivots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.rows import packed_rows, unpacked_rows
from dimforge.llm.vectors import squared_distances, summed, usable, whole_numbers
from dimforge.session import new_table_path

#: Pivots at most; each adds a coordinate to every stored vector.
PIVOTS = 8
#: Vectors compared at once.
STEP = 2000


class Simplex:
    """A simplex whose corners are pivots, and the apex over it of any vector with known distances from them.

    The straight distance of two apexes is never greater than that of their vectors, and with
    one apex mirrored at the base never smaller.
    """

    def __init__(self, candidates: np.ndarray) -> None:
        """Take as pivots the first candidate and, one by one, that farthest from the base so far."""
        self.pivots = candidates[:1].astype(np.int64)
        self._measure()
        while len(self.pivots) < min(PIVOTS, len(candidates)):
            height = self.apexes(candidates)[:, -1]
            # a flat simplex would make the coordinates inexact
            if height.max() <= 0.05 * np.sqrt(squared_distances(candidates, candidates).max()):
                break
            self.pivots = np.vstack([self.pivots, candidates[height.argmax()]])
            self._measure()

    def _measure(self) -> None:
        """Place the pivots: the first at the origin, each next one in one dimension more."""
        between = squared_distances(self.pivots, self.pivots).astype(np.float64)
        self.sides = between[0, 1:]
        self.corners = np.linalg.cholesky((self.sides[:, None] + self.sides - between[1:, 1:]) / 2)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of each point, from its distances from the pivots alone; the last is the height over the base."""
        distances = squared_distances(points, self.pivots).astype(np.float64)
        base = np.linalg.solve(self.corners, ((distances[:, :1] + self.sides - distances[:, 1:]) / 2).T).T
        return np.column_stack([base, np.sqrt(np.maximum(distances[:, 0] - np.square(base).sum(1), 0))])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (the first of equals) and its exact squared distance.

    ``apexes`` and ``over`` place the points and the centroids over one simplex. Only centroids
    whose lower bound is within the least upper bound are compared exactly.
    """
    base = np.square(apexes[:, None, :-1] - over[:, :-1]).sum(2)
    lower, upper = (base + np.square(apexes[:, -1, None] + sign * over[:, -1]) for sign in (-1, 1))
    slack = 1e-6 * (1 + np.square(apexes).sum(1)[:, None] + np.square(over).sum(1))  # far above any rounding error
    point, centroid = np.nonzero(lower - slack <= (upper + slack).min(axis=1, keepdims=True))
    distances = np.full(base.shape, np.iinfo(np.int64).max)
    distances[point, centroid] = np.square(points[point] - centroids[centroid]).sum(1)
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(points)), cluster]


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, clusters: int = 16,
                    rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Group vectors around ``clusters`` centroids by squared distance.

    Components count as whole numbers, ``scale`` times their value, rounded down, so results
    are exact and do not depend on how the table is dealt out. Centroids start as the vectors
    with the smallest hash of ``seed`` and id, and each of ``rounds`` moves them to the mean,
    rounded down, of the vectors nearest to them. Distances from the pivots are computed once
    and stored with each vector as its apex. Only one sum for each centroid reaches the driver.

    Returns the rows with ``cluster`` and ``distance`` (squared) in place of the vector, and the
    final centroids. Input columns named ``cluster`` or ``distance`` are replaced; others pass.
    Rows without a vector of ``dims`` finite components are left out; rows with NULL ids come
    last in the choice of centroids; repeated rows count each time; fewer rows than ``clusters``
    give fewer centroids, and an empty table an empty result.
    """
    results, spark, vector = ["cluster", "distance"], vectors.sparkSession, F.col(vector_col)
    kept = packed_rows(vectors.where(usable(vector, dims)), results, (vector_col,),
                       draw=F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), point=whole_numbers(vector, scale))
    start = kept.select("draw", "point").orderBy(F.col("draw").asc_nulls_last(), "point").limit(clusters).collect()
    schema = kept.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    if not start:
        return unpacked_rows(spark.createDataFrame([], schema), results), np.zeros((0, dims), np.int64)
    centroids = np.array([row.point for row in start], np.int64)
    simplex = Simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, dims)
            apexes = pa.array(simplex.apexes(points).ravel())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(simplex.pivots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, apexes)], names=["row", "point", "apex"])

    path = new_table_path(spark, "apexes")
    placed = kept.select("row", "point")
    placed.mapInArrow(place, placed.withColumn("apex", F.lit(None).cast("array<double>")).schema).write.parquet(path)
    placed = spark.read.parquet(path)

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        over = simplex.apexes(centroids)
        for batch in batches:
            for low in range(0, batch.num_rows, STEP):
                part = batch.slice(low, STEP)
                points, apexes = (part.column(name).flatten().to_numpy().reshape(part.num_rows, -1) for name in ("point", "apex"))
                yield part, points, *nearest(points.astype(np.int64), apexes, centroids, over)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, points, cluster, _ in assigned(batches, centroids):
                counts += np.bincount(cluster, minlength=len(centroids))
                np.add.at(sums, cluster, points)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": counts[used],
                                              "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

        new = centroids.copy()
        found = summed(placed.select("point", "apex").mapInArrow(add, "cluster int, n long, sums array<long>"), ["cluster"], dims)
        for (cluster,), (n, sums) in found.items():
            new[cluster] = [x // n for x in sums]
        return new

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["row", *results])

    return unpacked_rows(placed.mapInArrow(label, schema), results), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster and distance of every embedding, the summed distance of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    path = new_table_path(spark, "vector_clusters")
    found.select("vec_id", "cluster", "distance").write.parquet(path)
    found = spark.read.parquet(path)
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    # one row for each of the few centroids
    ends = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
