"""Exact copies by progressive refinement: length, then a hash of the beginning, then a hash of all.

Two texts are copies when they are the same after A to Z are lower-cased; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.scratch import key_filter, maybe_in, written

PREFIX_CHARS = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digests(batches: Iterator[pa.RecordBatch], rivals: np.ndarray, every: bool) -> Iterator[pa.RecordBatch]:
    """Hash the whole text where a rival exists, or of every row on demand."""
    for batch in batches:
        rival = maybe_in(rivals, batch.column("start").to_numpy().view(np.uint64))
        texts = batch.column("text").cast(pa.large_binary())
        digests = [hashlib.sha256((text.as_py() or b"").lower()).digest() if every or r else None for text, r in zip(texts, rival)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rival), pa.array(digests, pa.binary())], ["id", "rival", "digest"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the document with the largest id stays. Only texts that share their length and their
    beginning with another are read whole; the others have a null text_sha256, unless ``digest_all`` asks
    for everyone's. Rows that repeat both id and text count towards group_size and stay or go together. A
    null id is smaller than any other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text)
    start = F.xxhash64(length, F.translate(F.substring(text, 1, PREFIX_CHARS), _UPPER, _LOWER))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), length.alias("length"), start.alias("start"))

    by_start = written(texts.groupBy("length", "start").agg(F.count("*").alias("docs")), "starts")
    by_length = by_start.groupBy("length").agg(F.sum("docs").alias("same_length")).where("same_length > 1")
    rivals = key_filter(by_start.join(by_length, "length", "left_semi").where("docs > 1"), "start")

    id_type = docs.schema[id_col].dataType.simpleString()
    seen = written(texts.select("id", "text", "start").mapInArrow(lambda b: _digests(b, rivals, digest_all), f"id {id_type}, rival boolean, digest binary"), "digests")
    # written, so that the join below has two plain inputs, whose hot keys Spark can split
    groups = written(seen.where("rival").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "groups")
    rival = seen.where("rival").join(groups, "digest", "left").select("id", "digest", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                                                                      F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"))
    alone = seen.where("not rival").select("id", "digest", F.lit(1).alias("group_size"), F.col("id").alias("keep_id"))
    return rival.union(alone).select(F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long").alias("group_size"),
                                     F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, with everyone's digest."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), digest_all=True)
