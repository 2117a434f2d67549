"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage is a function (spark, docs, sf_dir) of the documents that the stage before kept. Its result is
written as Parquet and read again before the next begins. All stages but the last return the columns of the
documents. A row without an id can't be judged by its id, and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.bpe import encode, read_definition
from tapewise.llm.exact_copies import exact_copies
from tapewise.llm.jaccard_join import near_copies
from tapewise.llm.mixture import mix_sources
from tapewise.llm.scratch import written
from tapewise.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score


def _without(docs: DataFrame, judged: DataFrame, kept: str) -> DataFrame:
    """The documents, but for those of whose rows ``judged`` keeps none."""
    gone = judged.groupBy("doc_id").agg(F.max(F.expr(kept)).alias("kept")).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic; all of them if none is labelled."""
    weights = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(weights)(F.col("text")) < THRESHOLD) if weights.any() else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each different text, the one with the largest id; a row that occurs twice stays once."""
    return _without(docs, exact_copies(docs), "kept").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return _without(docs, near_copies(docs), "doc_id = component_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    times = mix_sources(docs).groupBy("doc_id").agg(F.max("times").alias("times"))
    row = F.struct(*[F.col(f"d.`{c}`") for c in docs.columns])
    copies = F.explode(F.array_repeat(row, F.coalesce("m.times", F.lit(1)))).alias("row")
    return docs.alias("d").join(times.alias("m"), "doc_id", "left").select(copies).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
