"""Text quality by a linear-chain conditional random field that labels every line good or bad.

A line's evidence is what can be measured in it and in the lines beside it; the chain adds how often lines
that follow each other are alike. Only whole documents have labels, so each line learns from its document's.
A document's quality is the chance of its lines to be good, weighted by their lengths.

A null or empty text counts as one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.texts import SPACE, TextBatch, count_between, slices, sum_between
from tapewise.llm.toxicity import fold

#: The model is fitted to so many labelled documents at most, chosen by a hash of their ids.
TRAINING_DOCS = 16_384
#: Learning takes so many steps at least, and passes over the documents; then documents in a step, its length, and the pull of weights to zero.
LEAST_STEPS, EPOCHS, GROUP_DOCS, RATE, DECAY = 400, 12, 256, 0.05, 1e-4
THRESHOLD = 0.3

#: Each measured share or amount falls into one of these steps.
STEPS = 8
_SHARES = np.array([0.004, 0.02, 0.06, 0.15, 0.3, 0.5, 0.8])
_AMOUNTS = np.array([1, 2, 4, 8, 16, 64, 256])
MEASURES = 13
#: Weights of a line's own steps, then of those of the line before and the line after.
_EVIDENCE = 3 * MEASURES * STEPS

_UPPER, _LOWER, _DIGIT, _MARK, _SENTENCE = (np.zeros(256, bool) for _ in range(5))
_UPPER[ord("A"):ord("Z") + 1] = True
_LOWER[ord("a"):ord("z") + 1] = True
_DIGIT[ord("0"):ord("9") + 1] = True
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_SENTENCE[[ord(c) for c in ".,;:'\"()-"]] = True


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks each value that occurred earlier in its group."""
    order = np.lexsort((hashes, groups))
    same = (hashes[order][1:] == hashes[order][:-1]) & (groups[order][1:] == groups[order][:-1])
    seen = np.zeros(len(hashes), bool)
    seen[order[1:][same]] = True
    return seen


def line_steps(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The steps of each line (lines x MEASURES), its length in bytes, and the number of lines of each document."""
    breaks = np.flatnonzero(texts.data == ord("\n"))
    counts = count_between(breaks, texts.bounds) + 1
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([texts.bounds[1:], breaks]))
    size = ends - starts

    def share(mask: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(mask[texts.data])])
        return (seen[ends] - seen[starts]) / np.maximum(of, 1)

    word_starts, word_ends = texts.words()
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    words = last - first
    spans = np.concatenate([first, [len(word_starts)]])

    def of_words(values: np.ndarray) -> np.ndarray:
        return sum_between(values.astype(np.int64), spans) / np.maximum(words, 1)

    line, hashes = np.repeat(np.arange(len(starts)), words), texts.hashes(word_starts, word_ends)
    marked = _MARK & ~_SENTENCE
    upper, lower = share(_UPPER, 1), share(_LOWER, 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    padded = np.append(texts.data, 0)
    shares = np.stack([
        share(marked, size), upper / np.maximum(upper + lower, 1), share(_DIGIT, size), share(SPACE, size), share(_SENTENCE, size),
        of_words(_repeats(line, hashes)), of_words(again), of_words(marked[padded[word_ends - 1]]), of_words(word_ends - word_starts == 1),
        _repeats(owner, texts.hashes(starts, ends)) & (words > 0), _SENTENCE[padded[ends - 1]] & (size > 0),
    ], axis=1)
    amounts = np.stack([words, of_words(word_ends - word_starts)], axis=1)
    steps = np.concatenate([np.searchsorted(_SHARES, shares), np.searchsorted(_AMOUNTS, amounts)], axis=1)
    return steps.astype(np.uint8), size, counts


class Chain:
    """The lines of some documents, laid end to end, with the field's forward and backward messages.

    ``places`` names the weights that speak for each line being good; a line has MEASURES of its own and as
    many of each neighbour, where place ``_EVIDENCE`` stands for a neighbour that doesn't exist.
    """

    def __init__(self, steps: np.ndarray, counts: np.ndarray):
        own = steps.astype(np.int64) + np.arange(MEASURES) * STEPS
        none = np.full((1, MEASURES), _EVIDENCE)
        self.starts = np.cumsum(counts) - counts
        self.ends = np.cumsum(counts)
        before = np.concatenate([none, own[:-1] + MEASURES * STEPS])
        after = np.concatenate([own[1:] + 2 * MEASURES * STEPS, none])
        before[self.starts], after[self.ends - 1] = _EVIDENCE, _EVIDENCE
        self.places = np.concatenate([own, before, after], axis=1)
        self.longest = int(counts.max()) if len(counts) else 0
        self.counts = counts

    def messages(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Evidence factors, forward and backward messages (lines x 2, each summing to 1); state 1 is good."""
        evidence, bias, stay = np.append(weights[:_EVIDENCE], 0.0), weights[-2], weights[-1]
        score = np.clip(evidence[self.places].sum(axis=1) + bias, -60, 60) / 2
        factor = np.exp(np.stack([-score, score], axis=1))
        follow = np.exp(np.array([[stay, -stay], [-stay, stay]]) / 2)
        forward = follow[None] * factor[:, None, :]
        forward[self.starts] = factor[self.starts, None, :]  # the same from both states: nothing passes from one document to the next
        backward = np.swapaxes(follow[None] * factor[:, None, :], 1, 2).copy()  # from the line after to this one's predecessor
        backward = np.concatenate([backward[1:], np.ones((1, 2, 2))])[:len(factor)]
        backward[self.ends - 1] = 1.0
        return factor, follow, _products(forward, self.longest)[:, 0], _products(backward[::-1], self.longest)[::-1, 0]

    def good(self, weights: np.ndarray) -> np.ndarray:
        """The chance of each line to be good."""
        _, _, forward, backward = self.messages(weights)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices, scaled to a sum of 1, over the last ``longest`` at least.

    Products are built from halves, so the number of passes grows with the logarithm of the longest document.
    """
    total, reach = steps / steps.sum(axis=(1, 2), keepdims=True), 1
    while reach < longest:
        joined = total.copy()
        joined[reach:] = total[:-reach] @ total[reach:]
        total = joined / joined.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    return total / total.sum(axis=2, keepdims=True)


def slope(chain: Chain, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How the log likelihood of the lines' labels, which are those of their documents, changes with each weight."""
    factor, follow, forward, backward = chain.messages(weights)
    both = forward * backward
    missed = np.repeat(label, chain.counts) - both[:, 1] / both.sum(axis=1)
    later = np.ones(len(missed), bool)
    later[chain.starts] = False
    later = np.flatnonzero(later)  # lines with a line before them
    pair = forward[later - 1][:, :, None] * follow * (factor * backward)[later][:, None, :]
    unlike = (pair[:, 0, 1] + pair[:, 1, 0]) / pair.sum(axis=(1, 2))
    evidence = np.bincount(chain.places.ravel(), np.repeat(missed, chain.places.shape[1]), _EVIDENCE + 1)[:_EVIDENCE]
    return np.concatenate([evidence, [missed.sum(), unlike.sum()]])


def document_share(good: np.ndarray, size: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mean chance of a document's lines to be good, weighted by their lengths."""
    weight, bounds = size + 1.0, np.concatenate([[0], np.cumsum(counts)])
    return np.clip(sum_between(good * weight, bounds) / sum_between(weight, bounds), 0, 1)


def fit_chain(examples: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Weights learned from (label, steps of the lines) in the order given, by Adam steps over groups of documents."""
    weights = np.zeros(_EVIDENCE + 2)
    mean, spread, t = np.zeros_like(weights), np.zeros_like(weights), 0
    groups = [examples[k:k + GROUP_DOCS] for k in range(0, len(examples), GROUP_DOCS)]
    chains = [(Chain(np.concatenate([s for _, s in g]), np.array([len(s) for _, s in g])), np.array([y for y, _ in g])) for g in groups]
    for epoch in range(max(EPOCHS, -(-LEAST_STEPS // len(chains)))):
        for chain, label in chains:
            t += 1
            gain = slope(chain, label, weights) / len(label) - DECAY * weights
            mean, spread = 0.9 * mean + 0.1 * gain, 0.99 * spread + 0.01 * gain * gain
            weights = weights + RATE / (1 + epoch) ** 0.5 * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return weights


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            steps, _, counts = line_steps(TextBatch(part.column("text")))
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([part.column("draw"), part.column("label"), pa.array([steps[e - n:e].tobytes() for e, n in zip(ends, counts)])],
                                             ["draw", "label", "steps"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(y, np.frombuffer(s, np.uint8).reshape(-1, MEASURES)) for b in batches for y, s in zip(b["label"].to_pylist(), b["steps"].to_pylist())]
    if examples:
        yield pa.RecordBatch.from_arrays([pa.array([fit_chain(examples)])], ["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Learn from the labelled documents; returns the field's weights.

    Rows with a null id or label teach nothing, and an id labelled twice counts as good only if both labels do.
    Without any labelled document all weights are 0 and every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).cast("int").alias("label"))
    chosen = known.withColumn("draw", F.xxhash64(F.col(id_col), F.lit("draw"))).orderBy("draw").limit(TRAINING_DOCS)
    # at most TRAINING_DOCS rows of three numbers: small enough to broadcast, so the texts stay where they are
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("draw", "label", "text")
    rows = rows.mapInArrow(_training_rows, "draw long, label int, steps binary")
    model = rows.repartition(1).sortWithinPartitions("draw", "steps").mapInArrow(_train, "weights array<double>").first()
    return np.array(model["weights"]) if model else np.zeros(_EVIDENCE + 2)


def quality_score(weights: np.ndarray):
    """A function of a text column that gives its quality from 0 to 1."""
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            steps, size, counts = line_steps(TextBatch(part.column("text")))
            scores.append(document_share(Chain(steps, counts).good(weights), size, counts))
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")


def label_lines(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The documents with ``line_quality``: the chance of each of its lines to be good, in order."""
    def label(texts: pa.Array) -> pa.Array:
        chances, counts = [np.zeros(0)], [np.zeros(1, np.int64)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            steps, _, lines = line_steps(TextBatch(part.column("text")))
            chances.append(Chain(steps, lines).good(weights))
            counts.append(lines)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(chances)))

    return docs.withColumn("line_quality", F.arrow_udf(label, "array<double>")(F.col(text_col)))


def quality_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by a model that never saw the labels of fold 0 of 5."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    score = quality_score(fit_quality(docs, labels.where(fold("doc_id", 5) != 0)))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
