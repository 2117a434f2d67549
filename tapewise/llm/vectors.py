"""Vectors as whole numbers, and the exact means that clustering them needs.

Whole numbers add up to the same sum in any order, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Components count as this at most, so that squared distances fit in 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, vector_col: str, width: int | None = None) -> DataFrame:
    """Rows with a usable vector, and ``whole``: its components times SCALE, rounded down.

    A vector is usable if it has ``width`` components, none of them null, NaN or infinite. Without ``width``
    the commonest size counts (of equally common ones the largest).
    """
    vector = F.col(vector_col)
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)
    rows = rows.where(usable)
    if width is None:
        commonest = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
        width = commonest["width"] if commonest else 1
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return rows.where(F.size(vector) == width).withColumn("whole", whole)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix, one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int32)


def group_sums(groups: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups, how many points it has, then their sum in each dimension."""
    order = np.argsort(groups, kind="stable")
    found, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
    sums = np.zeros((n, points.shape[1] + 1), np.int64)
    if len(found):
        sums[found, 0] = counts
        sums[found, 1:] = np.add.reduceat(points[order].astype(np.int64), starts, axis=0)
    return sums


def sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """The groups with points as rows (entry, sums), for :func:`means`."""
    used = np.flatnonzero(sums[:, 0])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums[used].ravel()))
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), lists], ["entry", "sums"])


SUMS = "entry int, sums array<long>"


def means(partial: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of each group's points, rounded down; a group without points keeps its row of ``before``.

    There are no more rows to fetch than groups.
    """
    totals = partial.groupBy("entry").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(before.shape[1] + 1)]).alias("sums")).collect()
    after = before.copy()
    for entry, sums in totals:
        after[entry] = np.array(sums[1:]) // sums[0]
    return after
