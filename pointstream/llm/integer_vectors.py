"""Vectors as scaled integers, so that distances, sums and ties are exact on any cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components below this keep squared distances of up to 64 components within 64 bits.
LIMIT = 2**27


def integer_vectors(table: DataFrame, column: str, scale: int, length: int | None = None) -> DataFrame:
    """``row``, all other columns, and ``vector``, the components times ``scale``, rounded down.

    Rows whose vector is NULL, or holds a NULL, NaN or infinite component or one of
    :data:`LIMIT` or more after scaling, are left out, as are those of another
    ``length`` if one is given.
    """
    others = [F.col(f"`{name}`") for name in table.columns if name != column]
    rows = table.select(F.struct(*others).alias("row"), F.col(column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < LIMIT))
    if length is not None:
        sound &= F.size("vector") == length
    return rows.where(F.col("vector").isNotNull() & sound).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int")))


def first_vectors(points: DataFrame, n: int, length: int, order: Column) -> np.ndarray:
    """The vectors of the ``n`` first rows in an order, NULLs last; rows that are equal in it go by their components."""
    first = points.select(order.alias("place"), "vector").orderBy(F.asc_nulls_last("place"), "vector").limit(n).collect()
    return np.array([r.vector for r in first], np.int64).reshape(-1, length)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long integer lists as rows of 64-bit integers."""
    return column.flatten().to_numpy().reshape(-1, length).astype(np.int64)


def group_sums(vectors: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of the vectors of each group, and in a last column their number."""
    sums = np.zeros((n_groups, vectors.shape[1] + 1), np.int64)
    order = np.argsort(groups, kind="stable")
    present, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
    if len(present):
        sums[present, :-1] = np.add.reduceat(vectors[order], starts)
        sums[present, -1] = counts
    return sums


SUMS_SCHEMA = "centre int, place int, total bigint, n bigint"


def sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """A task's :func:`group_sums`, as rows of :data:`SUMS_SCHEMA` for the groups that have vectors."""
    centre = np.flatnonzero(sums[:, -1])
    width = sums.shape[1] - 1
    columns = [
        np.repeat(centre, width).astype(np.int32),
        np.tile(np.arange(width, dtype=np.int32), len(centre)),
        sums[centre, :-1].ravel(),
        np.repeat(sums[centre, -1], width),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["centre", "place", "total", "n"])


def floor_means(sums: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Moves each centre to its vectors' mean, rounded down; one without vectors stays.

    Spark adds up the tasks' sums; one row per centre and component comes back.
    """
    moved = centres.copy()
    for r in sums.groupBy("centre", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r.centre, r.place] = r.total // r.n
    return moved
