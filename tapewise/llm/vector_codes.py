"""Compact codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

Which entries can be nearest is found for whole cells of a grid and remembered: an entry whose least distance
to a cell exceeds another's greatest distance can't be nearest to any point in it. Only the others are
measured for each point. All arithmetic is in whole numbers, so codes are exact and ties go to the lower entry.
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

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A cell spans 2**CELL_BITS whole numbers in each dimension.
CELL_BITS = 6
#: Cells that a task remembers for each part; then it begins anew.
CELLS_KEPT = 1 << 16
#: Points that are measured at once.
_BLOCK = 1024


class CellMemo:
    """Finds the nearest entries of one codebook."""

    def __init__(self, book: np.ndarray):
        self.book = book.astype(np.int64)
        self.rows: dict[bytes, int] = {}
        self.possible = np.zeros((0, (len(book) + 7) // 8), np.uint8)

    def _judge(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that can be nearest to one of its points, as packed bits."""
        low = cells.astype(np.int64) << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        least = np.zeros((len(cells), len(self.book)), np.int64)
        most = np.zeros_like(least)
        for d in range(cells.shape[1]):
            under, over = low[:, d, None] - self.book[:, d], self.book[:, d] - high[:, d, None]
            least += np.maximum(np.maximum(under, over), 0) ** 2
            most += np.maximum(np.abs(under), np.abs(over)) ** 2
        return np.packbits(least <= most.min(axis=1, keepdims=True), axis=1)

    def _possible(self, points: np.ndarray) -> np.ndarray:
        cells, of = np.unique(points >> CELL_BITS, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        new = [k for k, key in enumerate(keys) if key not in self.rows]
        if len(self.rows) + len(new) > CELLS_KEPT:
            self.rows, self.possible, new = {}, self.possible[:0], range(len(keys))
        if len(new):
            self.rows.update((keys[k], len(self.possible) + i) for i, k in enumerate(new))
            self.possible = np.concatenate([self.possible, *[self._judge(cells[list(new[i:i + _BLOCK])]) for i in range(0, len(new), _BLOCK)]])
        return self.possible[[self.rows[key] for key in keys]][of.ravel()]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, and its squared distance."""
        entry, distance, possible = np.zeros(len(points), np.int32), np.zeros(len(points), np.int64), self._possible(points)
        for start in range(0, len(points), _BLOCK):
            block = slice(start, start + _BLOCK)
            point, candidate = np.nonzero(np.unpackbits(possible[block], axis=1, count=len(self.book)))
            gap = points[block][point] - self.book[candidate]
            apart = np.einsum("ij,ij->i", gap, gap)
            firsts = np.flatnonzero(np.diff(point, prepend=-1))
            distance[block] = np.minimum.reduceat(apart, firsts)
            hit = np.flatnonzero(apart == distance[block][point])
            entry[block] = candidate[hit[np.unique(point[hit], return_index=True)[1]]]
        return entry, distance


def _memos(books: np.ndarray) -> list[CellMemo]:
    return [CellMemo(book) for book in books]


def _parts(column: pa.Array, parts: int) -> list[np.ndarray]:
    return np.split(matrix(column), parts, axis=1)


def _summer(books: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos, total = _memos(books), 0
        for batch in batches:
            if len(batch):
                total = total + np.concatenate([group_sums(memo.nearest(part)[0], part, len(memo.book))
                                                for memo, part in zip(memos, _parts(batch.column("whole"), len(books)))])
        if np.any(total):
            yield sums_batch(total)
    return add


def _coder(books: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = _memos(books)
        for batch in batches:
            if len(batch):
                found = [memo.nearest(part) for memo, part in zip(memos, _parts(batch.column("whole"), len(books)))]
                codes = np.stack([entry for entry, _ in found], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(books)), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("row"), lists, pa.array(sum(d for _, d in found))], ["row", "codes", "error"])
    return code


def fit_codebooks(vectors: DataFrame, order_by: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (parts x entries x size of a part) for vectors that have ``whole``; None without vectors.

    They begin as the parts of the first vectors by ``order_by``; a value that occurs twice is ordered by its
    vectors. Each round replaces every entry by the mean of the parts nearest to it.
    """
    first = vectors.orderBy(F.asc_nulls_last(order_by), "whole").select("whole").limit(entries).toArrow()
    if not first.num_rows:
        return None
    points = matrix(first["whole"].combine_chunks()).astype(np.int64)
    if points.shape[1] % parts:
        raise ValueError(f"vectors of {points.shape[1]} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(points, parts, axis=1))
    for _ in range(rounds):
        flat = means(vectors.select("whole").mapInArrow(_summer(books), SUMS), books.reshape(-1, books.shape[2]))
        books = flat.reshape(books.shape)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of vectors that have ``whole``, with ``codes`` (an entry for each part) and ``error`` (squared distance)."""
    rows = vectors.select(F.struct(*columns).alias("row"), "whole")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_coder(books), f"row {kind}, codes array<int>, error long").select(*[F.col("row")[c].alias(c) for c in columns], "codes", "error")


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows with ``decoded``: the whole numbers that their codes stand for."""
    def decode(column: pa.Array) -> pa.Array:
        codes = matrix(column)
        found = np.concatenate([book[codes[:, k]] for k, book in enumerate(books)], axis=1) if len(codes) else np.zeros((0, 1), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    return codes.withColumn("decoded", F.arrow_udf(decode, "array<long>")("codes"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable vector with its error, the error of all vectors with its label, and a checksum of the codebooks."""
    vectors = written(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding").select("vec_id", "label", "whole"), "vectors")
    books = fit_codebooks(vectors, "vec_id")
    if books is None:
        books = np.zeros((PARTS, 1, 1), np.int64)
    coded = written(encode_vectors(vectors, books, ["vec_id", "label"]), "vector-codes")
    by_label = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
