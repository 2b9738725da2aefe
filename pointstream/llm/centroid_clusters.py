"""Clusters of vectors around centroids, found exactly by a tournament of bisecting planes.

A vector lies nearer to one of two centroids by the side of the plane halfway between
them. With integers, the plane's normal and threshold are exact, so each match is one
sign test without rounding. The winner of one match meets the next centroid: k - 1 tests
find the nearest of k, and only its distance is then computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructType

from pointstream.llm.integer_vectors import SUMS_SCHEMA, floor_means, group_sums, matrix, sums_batch


class Bisectors:
    """The planes halfway between every two of a few centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        # For centroids a and b, a vector v is nearer to b if v @ normals[a, b] > thresholds[a, b].
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller one on a tie."""
        winner = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, other]) - self.thresholds[winner, other]
            winner[side > 0] = other
        return winner

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to the centroid of its number."""
        return ((vectors - self.centroids[numbers]) ** 2).sum(axis=1)


def fit_centroids(points: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Moves centroids to the floored means of the vectors nearest to them, ``rounds`` times.

    ``points`` has ``vector`` columns as :func:`integer_vectors` makes them. A centroid without
    vectors stays where it is. Only sums leave the tasks.
    """
    for _ in range(rounds):
        planes = Bisectors(centroids)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k, length = planes.centroids.shape
            total = np.zeros((k, length + 1), np.int64)
            for batch in batches:
                vectors = matrix(batch["vector"], length)
                total += group_sums(vectors, planes.nearest(vectors), k)
            yield sums_batch(total)

        centroids = floor_means(points.select("vector").mapInArrow(sums, SUMS_SCHEMA), centroids)
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``row``, ``cluster`` (the nearest centroid's number) and ``distance`` (squared) of every vector."""
    planes = Bisectors(centroids)
    schema = StructType([points.schema["row"]]).add("cluster", IntegerType()).add("distance", LongType())

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], planes.centroids.shape[1])
            cluster = planes.nearest(vectors)
            columns = [batch["row"], pa.array(cluster.astype(np.int32)), pa.array(planes.distances(vectors, cluster))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "cluster", "distance"])

    return points.select("row", "vector").mapInArrow(assigned, schema)
