"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Each document draws an exponential key, divided by its quality weight. A source first gives whole epochs;
the rest of its budget is filled in the order of the keys, so better documents are likelier to be taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.llm.scratch import written
from tapewise.llm.texts import SPACE, TextBatch, count_between

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Size of the mix, as a share of all words.
SHARE = 1.5
#: The most epochs that a source may give.
MOST_EPOCHS = 2
#: Keys are summed in so many ranges for each source before any are sorted.
KEY_RANGES = 4096

_LETTERS = np.ones(256, bool)
_LETTERS[:128] = [chr(c).isalpha() for c in range(128)]


def _size_and_quality(texts: pa.Array) -> pa.Array:
    """Words of a text, and the share of their bytes that belongs to letters, 0.05 at least."""
    batch = TextBatch(texts)
    starts, _ = batch.words()
    letters, inside = batch.per_document(_LETTERS[batch.data]), batch.per_document(~SPACE[batch.data])
    return pa.StructArray.from_arrays([pa.array(count_between(starts, batch.bounds)), pa.array(np.maximum(0.05, letters / np.maximum(inside, 1)))],
                                      ["size", "quality"])


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """For rows (source, source_size), the words that each source gives: source, source_size and target.

    Sources are ordered by name, null last. They share the mix by weight; what a source can't give within
    ``most`` epochs goes to the others by weight. One row per source, which one task sorts.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    # those that run out first come first; the others share what these leave
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True).over(everyone)
    rows = rows.withColumn("target", F.coalesce(F.least(F.col("most"), level * F.col("weight")), F.col("most")).cast("double"))
    return rows.select("source", "source_size", "target")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """One row per document: its id, size, source_size, target, and taken, the words that the mix takes.

    ``times`` is how often the document occurs in the mix, from 0 to MOST_EPOCHS. The key depends on id and
    seed alone, so reruns agree. A null text has size 0 and null is a source of its own. Rows that repeat an
    id draw the same key, and are taken one after the other. An empty table gives an empty result.
    """
    measured = F.arrow_udf(_size_and_quality, "struct<size: long, quality: double>")(F.col(text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), measured.alias("m"), uniform.alias("uniform"))
            .select("id", "source", "m.size", (-F.log("uniform") / F.col("m.quality")).alias("key")))
    rows = written(rows.withColumn("range", F.least(F.lit(KEY_RANGES - 1), F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)).cast("int")), "keys")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("held"))
    until = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")))
    ranges = ranges.withColumn("end", F.sum("held").over(until)).alias("r")
    ranges = ranges.join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ranges = ranges.withColumn("epochs", epochs).withColumn("rest", F.expr("target - epochs * source_size"))
    rows = (rows.alias("d").join(ranges.alias("r"), F.expr("d.source <=> r.source and d.range = r.range"))
            .select("d.*", "source_size", "target", "epochs", "rest", "end", (F.col("end") - F.col("held")).alias("start")))

    # only the range in which a source's budget ends has to be sorted
    sure = rows.where("end <= rest or start >= rest").withColumn("more", F.expr("end <= rest"))
    passed = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    split = rows.where("end > rest and start < rest").withColumn("more", F.expr("start - size / 2") + F.sum("size").over(passed) <= F.col("rest"))
    return (sure.union(split).withColumn("times", (F.col("epochs") + F.col("more").cast("int")).cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
