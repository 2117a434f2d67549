"""Toxicity by logistic regression over hashed words, trained online with FTRL-proximal steps.

Features are a text's different words, pairs of neighbours and pairs that skip one word, hashed to a fixed
number of places. Each place has its own learning rate, and the L1 term leaves most weights at exactly
zero, so the model is small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.texts import TextBatch, count_between, mix, slices

FEATURE_BITS = 20
#: The model is fitted to so many labelled documents at most, chosen by a hash of their ids.
TRAINING_DOCS = 16_384
EPOCHS = 4
THRESHOLD = 0.3

RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 8.0, 0.0


def features(texts: TextBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each document, in order of the documents, and how many each has.

    Place 0 is the bias, which every document has. Of the others, only those marked in ``wanted`` are given.
    """
    starts, ends = texts.words()
    words, counts = texts.hashes(starts, ends), count_between(starts, texts.bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    found, of = [words], [owner]
    for gap in (1, 2):
        near = owner[gap:] == owner[:-gap] if len(owner) > gap else np.zeros(0, bool)
        found.append(mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(gap))[near] if len(near) else words[:0])
        of.append(owner[gap:][near] if len(near) else owner[:0])
    place, owner = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS), np.concatenate(of)
    if wanted is not None:
        place, owner = place[wanted[place]], owner[wanted[place]]
    keys = np.concatenate([(owner.astype(np.uint64) << np.uint64(FEATURE_BITS)) + place,
                           np.arange(len(texts), dtype=np.uint64) << np.uint64(FEATURE_BITS)])
    keys = np.unique(keys)
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), np.bincount((keys >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=len(texts))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            places, counts = features(TextBatch(part.column("text"), lower=True))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(places))
            yield pa.RecordBatch.from_arrays([part.column("draw"), part.column("label"), lists], ["draw", "label", "places"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over the rows in the order given; gives the weights that are not zero."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = L1 * (at != 0)  # the bias isn't shrunk
        return np.where(np.abs(z[at]) <= shrink, 0.0, (np.sign(z[at]) * shrink - z[at]) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    for batch in batches:
        for label, places in zip(batch.column("label").to_pylist(), batch.column("places")):
            at = places.values.to_numpy()
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / RATE * w
            n[at] += slope * slope
    found = weights(np.arange(1 << FEATURE_BITS))
    kept = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(found[kept])], ["place", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Learn from the labelled documents; returns the weight of each place.

    Rows with a null id or label teach nothing, and an id labelled twice counts as toxic if either label is.
    Without any labelled document all weights are 0 and every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    draw = F.xxhash64(F.col(id_col), F.lit("draw"))
    chosen = known.withColumn("draw", draw).orderBy("draw").limit(TRAINING_DOCS)
    # at most TRAINING_DOCS rows of three numbers: small enough to broadcast, so the texts stay where they are
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("draw", "label", "text")
    rows = rows.mapInArrow(_training_rows, "draw long, label int, places array<int>")
    epochs = rows.select(F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))).alias("epoch"), "draw", "label", "places")
    ordered = epochs.repartition(1).sortWithinPartitions("epoch", F.xxhash64("draw", "epoch"))
    model = ordered.select("label", "places").mapInArrow(_train, "place int, weight double").toArrow()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[model["place"].to_numpy()] = model["weight"].to_numpy()
    return weights


def toxicity_score(weights: np.ndarray):
    """A function of a text column that gives its score from 0 to 1; a null text scores as an empty one."""
    at = np.flatnonzero(weights)
    values = weights[at]

    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << FEATURE_BITS)
        dense[at] = values
        scores = [np.zeros(0)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            places, counts = features(TextBatch(part.column("text"), lower=True), dense != 0)
            scores.append(1 / (1 + np.exp(-np.clip(np.add.reduceat(dense[places], np.cumsum(counts) - counts), -30, 30))))
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")


def fold(id_col: str, folds: int) -> F.Column:
    """Which of the folds a document belongs to, by the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a model that never saw the labels of fold 2 of 4."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    score = toxicity_score(fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2)))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
