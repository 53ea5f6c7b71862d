"""Clusters around centroids, assigned by Orchard's search.

Each centroid has a list of the others by distance. A vector starts at one
centroid and walks along its list; as soon as it finds a closer centroid, it
goes on with that one's list. Centroids that it has visited aren't computed
again, and it stops where the list goes strictly beyond twice its current
distance: nothing farther can be as close.

Vectors and centroids are whole numbers, so sums and distances are exact, and
the result does not depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .vectors import matrix, whole_vector


class Centroids:
    """Centroids with their neighbour lists: as many numbers as the square of
    the number of centroids, which is a parameter."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.between = np.stack([((places - place) ** 2).sum(axis=1) for place in places])
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each point;
        ties go to the smaller number."""
        here, at = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
        distance = ((points - self.places[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.places)), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(len(points))
        while len(walking):
            other = self.neighbours[here[walking], at[walking]]
            within = self.between[here[walking], other] <= 4 * distance[walking]
            walking, other = walking[within], other[within]
            at[walking] += 1
            new = ~visited[walking, other]
            point, other = walking[new], other[new]
            visited[point, other] = True
            found = ((points[point] - self.places[other]) ** 2).sum(axis=1)
            closer = (found < distance[point]) | ((found == distance[point]) & (other < here[point]))
            point, other = point[closer], other[closer]
            here[point], distance[point], at[point] = other, found[closer], 0
            walking = walking[at[walking] < len(self.places)]
        return here, distance


def moved(points: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the floor of the mean of their vectors; those without any
    stay. Only one sum per centroid and component reaches the driver."""
    count, size = centroids.places.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((count, size), dtype=object), np.zeros(count, dtype=np.int64)
        for batch in batches:
            own = matrix(batch.column("x"), size)
            cluster, _ = centroids.nearest(own)
            for number in np.unique(cluster):
                total[number] += own[cluster == number].sum(axis=0).astype(object)
            rows += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))), pa.array([int(x) for x in total[used].ravel()], pa.decimal128(38, 0)), pa.array(np.repeat(rows[used], size))],
            names=["cluster", "place", "total", "n"],
        )

    summed = points.select("x").mapInArrow(sums, "cluster long, place long, total decimal(38,0), n long")
    places = centroids.places.copy()
    for row in summed.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        places[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return Centroids(places)


def cluster(
    vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign each vector to one of ``count`` centroids.

    Components are turned into ``floor(scale * x)``. The centroids start as the
    vectors with the smallest SHA-256 of ``seed:id`` and move ``rounds`` times.
    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the components joined by commas).

    Vectors that are null, don't have ``size`` components, hold a null or
    non-finite one, or are longer than 2**29 after scaling are left out. With
    fewer vectors than ``count``, each is a centroid; without any, the result is
    empty. Repeated rows count each. Only the two columns are read.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(id_col).alias("vec_id"), F.when(F.size(vector_col) == size, whole_vector(F.col(vector_col), scale)).alias("x"))
    points = materialise(points.where("x IS NOT NULL"), "cluster-points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "x").limit(count).collect()
    columns = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = Centroids(np.array([row["x"] for row in first], dtype=np.int64))
    for _ in range(rounds):
        centroids = moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = centroids.nearest(matrix(batch.column("x"), size))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = materialise(points.mapInArrow(assign, columns), "clusters")
    inertia = {row["cluster"]: int(row["sum"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    digest = lambda place: hashlib.sha256(",".join(map(str, place.tolist())).encode()).hexdigest()
    known = [(number, total, sum(inertia.values()), digest(centroids.places[number])) for number, total in sorted(inertia.items())]
    summary = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
