"""Tables that a job writes on its way, and fixed-size key filters made from them."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.session import checkpoint_dir

#: Slots of a key filter: 4 MB, whatever the number of keys.
FILTER_BITS = 25


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which all executors share.

    Only a local session that names no such folder gets one of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = checkpoint_dir(spark, tempfile.mkdtemp(prefix="tapewise-"))
    return f"{root.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation, and a plan that uses the
    rows more than once computes them once.
    """
    path = shared_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def put_file(folder: str, data: bytes) -> str:
    """Write bytes to a new file in a shared folder, from any task; returns its path.

    A task that runs again writes another file, so only a path that arrives in a task's result counts.
    """
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{place}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def get_file(path: str) -> bytes:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as source:
        return source.read()


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that holds every key, and with small chance others.

    ``column`` has 64-bit hashes. Test values with :func:`maybe_in`. More keys make the filter let
    more strangers through, so use it only to skip work, never to decide.
    """
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    words = (keys.select(F.shiftright(slot, 6).cast("int").alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
