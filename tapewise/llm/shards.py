"""Shards of nearly equal size by a histogram sort.

Rows are put in the order of a 63-bit key. Splitters between shards are found by counting, over all
partitions, the exact bytes that lie below candidate boundaries, and looking closer around each target
until a boundary is near enough. Only then are the rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.llm.scratch import written

SHARDS = 8
#: How far a shard's border may lie from its target, as a share of a shard.
TOLERANCE = 0.002
_LAST = (1 << 63) - 1
#: Bits of the key that each look leaves open: down to whole texts first, then inside groups of equal texts.
_LOOKS = (53, 43, 32, 22, 12, 2, 0)


def text_key(id_col: Column, text_col: Column) -> Column:
    """A key under which equal texts are neighbours: 31 bits of the text's hash, then 32 of the id's."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text_col, F.lit(""))), 33)
    low = F.shiftrightunsigned(F.xxhash64(id_col), 32)
    return F.shiftleft(high, 32).bitwiseOR(low)


def find_splitters(rows: DataFrame, key: str, size: str, shards: int, tolerance: float) -> list[int]:
    """The first keys of shards 1, 2, ...; ``rows`` is scanned once a look."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    found: dict[int, int] = {}
    above, inside = 63, {k: (0, 0) for k in range(shards - 1)}  # for each splitter: the leading bits and the bytes below them
    for shift in _LOOKS:
        if not inside:
            break
        leading = sorted({lead for lead, _ in inside.values()})
        counted = (rows.where(F.shiftrightunsigned(key, above).isin(leading)).groupBy(F.shiftrightunsigned(key, shift).alias("bin"))
                   .agg(F.sum(size).alias("bytes")).collect())
        bins = sorted((r["bin"], r["bytes"]) for r in counted)
        for k, (lead, below) in list(inside.items()):
            for position, held in ((b, n) for b, n in bins if b >> (above - shift) == lead):
                if below + held >= targets[k]:
                    edge, off = min((position, targets[k] - below), (position + 1, below + held - targets[k]), key=lambda x: x[1])
                    if off <= tolerance * total / shards or shift == 0:
                        found[k] = min(edge << shift, _LAST)
                        del inside[k]
                    else:
                        inside[k] = (position, below)
                    break
                below += held
            else:
                found[k] = _LAST  # nothing left to share out
                del inside[k]
        above = shift
    return [found[k] for k in sorted(found)]


def histogram_shards(rows: DataFrame, key: str, size: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The same rows, written in the order of their key, with their shard and their slot in it, from 0.

    ``key`` is a column of longs from 0 and ``size`` one of longs; rows where either is null come first and
    weigh nothing. Equal keys stay together; rows that are equal in every column are interchangeable. An
    empty table gives an empty result. ``rows`` is read several times, so write it first where it is costly.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*names).withColumns({key: F.coalesce(key, F.lit(0)), size: F.coalesce(size, F.lit(0))})
    shard = F.lit(0)
    for first in find_splitters(rows, key, size, shards, tolerance):
        shard = shard + (F.col(key) >= F.lit(first)).cast("int")
    ties = [c for c in names if c != key]
    placed = written(rows.select(F.struct(*names).alias("row"), shard.alias("shard")).repartitionByRange(f"row.{key}", *[f"row.{c}" for c in ties])
                     .sortWithinPartitions(f"row.{key}", *[f"row.{c}" for c in ties]).withColumn("at", F.monotonically_increasing_id()), "shards")
    # an id's upper bits are its partition, in the order of the keys; its lower bits count the rows there
    placed = placed.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
             .select("shard", "part", "first", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    return placed.join(parts, ["shard", "part"]).select("row.*", "shard", (F.col("at") - F.col("first") + F.col("before")).alias("slot"))


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes; small groups of equal texts share a shard."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                               text_key(F.col("doc_id"), F.col("text")).alias("key")), "sizes")
    return (histogram_shards(rows, "key", "size")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
