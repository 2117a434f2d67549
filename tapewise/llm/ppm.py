"""Scoring texts by prediction by partial matching (PPM) over bytes.

A trie of byte contexts is counted over the whole training corpus. A byte is predicted from the longest
context that the trie holds; if it never followed there, the model escapes to the next shorter context,
where bytes that the longer one would have predicted are excluded. Below the empty context all remaining
bytes are equally likely. A document's score is the sum over its bytes and the end of the text.

The probability of a byte depends on the five bytes before it and on nothing else. So texts are packed into
chunks, and each chunk asks once for each of its different runs of six bytes. The runs are dealt into buckets
by the three bytes before the last: a bucket holds every longer context of its runs, and the part of the trie
below, runs of up to three bytes, has at most 2**24 entries whatever the corpus and goes to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tapewise.llm.scratch import get_file, put_file, shared_folder, written
from tapewise.llm.texts import TextBatch, mix, slices, sum_between
from tapewise.llm.toxicity import fold
from tapewise.llm.word_tables import CHUNK_BYTES, bring_back, bucket_count, look_up, pack, unpack

CONTEXT = 5
#: Stands for the end of a text, and for what comes before its start. It never occurs in UTF-8.
END = 0xFF
#: Runs of up to so many bytes are known to every bucket.
ROOT = 3
#: Bytes of text whose runs are in memory at once; they take about 50 times as much.
PART_BYTES = 1 << 20
#: Runs that a bucket answers or adds up at once.
RUNS_AT_ONCE = 1 << 19
#: Weight in escapes of each different byte that followed a context.
NOVELTY = 0.5


def byte_runs(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each document and its end: the last six bytes as one number; and each document's bounds."""
    bounds = texts.bounds + np.arange(len(texts) + 1)
    data = np.full(bounds[-1], END, np.uint8)
    own = np.ones(len(data), bool)
    own[bounds[1:] - 1] = False
    data[own] = texts.data
    runs = data.astype(np.int64)
    since = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, CONTEXT + 1):
        back = np.full(len(data), END, np.int64)
        back[k:] = data[:-k] if k < len(data) else back[k:]
        back[since < k] = END
        runs |= back << (8 * k)
    return runs, bounds


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Trie:
    """Counts of byte runs by length, and for each context what it predicts in all."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, length: int = CONTEXT + 1, root: Trie | None = None):
        """``runs`` have ``length`` bytes. Those of the lengths that ``root`` has are taken from there."""
        self.runs, self.contexts = ([*root.runs], [*root.contexts]) if root else ([], [])
        for k in range(len(self.runs), length):
            followers, n = _summed(runs & _mask(k + 1), counts.astype(float))
            keys, first, kinds = np.unique(followers >> 8, return_index=True, return_counts=True)
            # what the next shorter context has counted for the same followers: excluded there after an escape
            shorter = _find(self.runs[k - 1], followers & _mask(k)) if k else np.zeros(len(followers))
            seen, shorter = (np.add.reduceat(x, first) if len(first) else x for x in (n, shorter))
            self.runs.append((followers, n))
            self.contexts.append((keys, seen, kinds, np.where(kinds < 256, NOVELTY * kinds, 0), shorter))

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each run's last byte after the others."""
        total, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)
        excluded, excluded_kinds = np.zeros(len(runs)), np.zeros(len(runs))
        for k in range(len(self.contexts) - 1, -1, -1):
            keys, seen, kinds, escapes, shorter = self.contexts[k]
            context = (runs >> 8) & _mask(k)
            at = np.minimum(np.searchsorted(keys, context), max(len(keys) - 1, 0))
            here = open_ & (keys[at] == context) if len(keys) else np.zeros(len(runs), bool)
            here = np.flatnonzero(here)
            at, count = at[here], _find(self.runs[k], runs[here] & _mask(k + 1))
            left, escape, hit = seen[at] - excluded[here], escapes[at], count > 0
            # a context that predicts nothing beyond the longer one is passed over
            new = kinds[at] > excluded_kinds[here]
            total[here[new]] += np.log10(np.where(hit, count, escape)[new] / (left + escape)[new])
            excluded[here], excluded_kinds[here] = shorter[at], kinds[at]
            open_[here[hit]] = False
        total[open_] -= np.log10(256 - excluded_kinds[open_])
        return total


def _mask(k: int) -> int:
    return (1 << (8 * k)) - 1


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


class _Sums:
    """Counts of runs, added up every now and then, so that little more than the different runs is in memory."""

    def __init__(self):
        self.total, self.held, self.size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0

    def add(self, runs: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((runs, counts))
        self.size += len(runs)
        if self.size > max(RUNS_AT_ONCE, len(self.total[0])):
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        self.total, self.held, self.size = _summed(*map(np.concatenate, zip(self.total, *self.held))), [], 0
        return self.total


class _Chunk:
    """Documents of one chunk so far, compressed, and their runs."""

    def __init__(self, schema: pa.Schema):
        self.size, self.runs, self.sink = 0, _Sums(), pa.BufferOutputStream()
        self.out = pa.ipc.new_stream(self.sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))

    def add(self, part: pa.RecordBatch, text: str) -> None:
        runs, bounds = byte_runs(TextBatch(part.column(text), lower=True))
        learns = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
        marked = np.sort(runs << 1 | learns)
        first = np.flatnonzero(np.diff(marked, prepend=-1))
        self.runs.add(marked[first] >> 1, np.diff(first, append=len(marked)) * (marked[first] & 1))
        self.out.write_batch(part)
        self.size += len(runs)

    def rows(self, number: int, buckets: int, folder: str) -> pa.RecordBatch:
        """One row that leads to the documents, and one for each bucket that has some of the runs."""
        self.out.close()
        runs, counts = self.runs.sums()
        order, used, ends = _dealt(runs, buckets)
        payloads = [put_file(folder, pack(np.frombuffer(self.sink.getvalue(), np.uint8), np.diff(runs, prepend=0))).encode()]
        for own in np.split(order, ends[:-1]):
            payloads.append(pack(np.diff(runs[own], prepend=0), counts[own]))
        return pa.record_batch([pa.array([number] * len(payloads)), pa.array([-1, *used.tolist()], pa.int32()), pa.array(payloads, pa.binary())], ["chunk", "bucket", "payload"])


def _ask(batches: Iterator[pa.RecordBatch], text: str, buckets: int, folder: str) -> Iterator[pa.RecordBatch]:
    number, chunk = TaskContext.get().partitionId() << 32, None
    for batch in batches:
        for part in slices(batch, text, PART_BYTES):
            chunk = chunk or _Chunk(part.schema)
            chunk.add(part, text)
            if chunk.size >= CHUNK_BYTES:
                yield chunk.rows(number, buckets, folder)
                number, chunk = number + 1, None
        batch = part = None  # not in memory while the next one arrives
    if chunk:
        yield chunk.rows(number, buckets, folder)


def _dealt(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted runs in order of their buckets: their indexes, the buckets that have any, and where each ends."""
    bucket = (mix((runs >> 8) & _mask(ROOT)) % np.uint64(buckets)).astype(np.int32)
    used, sizes = np.unique(bucket, return_counts=True)
    return np.argsort(bucket, kind="stable"), used, np.cumsum(sizes)


def _count(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Add up the runs of one bucket over all chunks; gives its file, and its counts of the root's longest runs."""
    sums = _Sums()
    for batch in batches:
        bucket = batch.column("bucket")[0]
        for blob in batch.column("payload"):
            steps, counts = unpack(blob.as_py(), np.int64, np.int64)
            learnt = counts > 0
            sums.add(np.cumsum(steps)[learnt], counts[learnt])
    runs, counts = sums.sums()
    short, n = _summed(runs & _mask(ROOT), counts)
    path = put_file(folder, pack(np.diff(runs, prepend=0), counts))
    yield pa.record_batch([pa.array([bucket.as_py()], pa.int32()), pa.array([path]), pa.array([short], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64()))], ["bucket", "path", "runs", "counts"])


def _answer(batches: Iterator[pa.RecordBatch], root: Trie, paths: dict[int, str]) -> Iterator[pa.RecordBatch]:
    """The log10 probabilities that the chunks ask one bucket for."""
    trie, held, size = None, [], 0

    def answers() -> pa.RecordBatch:
        found = trie.log10(np.concatenate([runs for _, runs in held]))
        parts = np.split(found, np.cumsum([len(runs) for _, runs in held])[:-1])
        return pa.record_batch([pa.array([chunk for chunk, _ in held]), pa.array([bucket] * len(held), pa.int32()), pa.array([pack(p) for p in parts], pa.binary())], ["chunk", "bucket", "payload"])

    for batch in batches:
        if trie is None:
            bucket = batch.column("bucket")[0].as_py()
            steps, counts = unpack(get_file(paths[bucket]), np.int64, np.int64)
            trie = Trie(np.cumsum(steps), counts, root=root)
        for chunk, blob in zip(batch.column("chunk").to_pylist(), batch.column("payload")):
            held.append((chunk, np.cumsum(unpack(blob.as_py(), np.int64, np.int64)[0])))
            size += len(held[-1][1])
            if size > RUNS_AT_ONCE:
                yield answers()
                held, size = [], 0
    if held:
        yield answers()


def score_texts(docs: DataFrame, learn: F.Column, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The same rows with the log10 probability of each text, by a model of the texts marked ``learn``.

    Every run of bytes that occurs in those texts counts, however rare. A null text counts as empty. Without
    texts to learn from, all bytes are equally likely. A column called ``score_col`` is replaced.
    """
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != score_col]
    buckets, text = bucket_count(docs, text_col), f"c{columns.index(text_col)}"
    texts, models = shared_folder(spark, "texts"), shared_folder(spark, "runs")
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns)], F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = written(rows.mapInArrow(lambda b: _ask(b, text, buckets, texts), "chunk long, bucket int, payload binary"), "chunks")
    asked = chunks.where("bucket >= 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(batches, models)

    counted = written(asked.groupBy("bucket").applyInArrow(count, "bucket int, path string, runs array<long>, counts array<long>"), "counts")
    short = counted.select(F.explode(F.arrays_zip("runs", "counts")).alias("r")).groupBy("r.runs").agg(F.sum("r.counts").alias("n")).toArrow()
    root = Trie(short["runs"].to_numpy(), short["n"].to_numpy(), ROOT)
    paths = {r["bucket"]: r["path"] for r in counted.select("bucket", "path").collect()}

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _answer(batches, root, paths)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by("bucket")
        blobs = group["payload"].to_pylist()
        found = np.concatenate([unpack(blob, float)[0] for blob in blobs[1:]])
        stream, steps = unpack(get_file(blobs[0].decode()), np.uint8, np.int64)
        runs, values = np.cumsum(steps), np.empty(len(steps))
        values[_dealt(runs, buckets)[0]] = found
        for part in pa.ipc.open_stream(pa.py_buffer(stream)):
            every, bounds = byte_runs(TextBatch(part.column(text), lower=True))
            codes, different = pd.factorize(every)
            scores = sum_between(values[np.searchsorted(runs, different)][codes], bounds)
            yield pa.record_batch([*part.columns[:-1], pa.array(scores)], [*columns, score_col])

    answers = asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, payload binary")
    schema = StructType([*[docs.schema[c] for c in columns], StructField(score_col, DoubleType())])
    return chunks.where("bucket < 0").unionByName(answers).groupBy("chunk").applyInArrow(scored, schema)


def word_scores(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """The plain score that a model has to beat: each word by its frequency among the words to learn from.

    One row per row of ``docs``, also where ids are null or repeat: its id, n_tokens and n_known (words, and one
    end), train_tokens, base_score and the columns named in ``carry``. The frequencies are smoothed by half a
    count, with one place for what was never seen.
    """
    learn = F.coalesce(learn, F.lit(False))
    own = F.struct(F.col(id_col).alias("id"), learn.alias("learn"), *[F.col(c).alias(f"c{k}") for k, c in enumerate(carry)])
    rows = docs.select(own.alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))

    def answer(words: list[bytes], counts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], list[int]]:
        return (np.ones(len(words), np.int64), counts), [int((counts > 0).sum()), int(counts.sum())]

    chunks, answers = look_up(rows, TextBatch.words, answer, lower=True)
    answers = written(answers, "answers")

    def sums(ids: pa.Array, counts: np.ndarray, positions: np.ndarray, _starts: np.ndarray, _lengths: np.ndarray, values: np.ndarray) -> pa.Table:
        bounds, found = np.concatenate([[0], np.cumsum(counts)]), values[positions]
        return pa.table({"id": ids, "words": pa.array(counts), "known": pa.array(sum_between((found > 0).astype(np.int64), bounds)), "logs": pa.array(sum_between(np.log10(found + 0.5), bounds))})

    per_doc = bring_back(chunks, answers, np.int64, sums, f"id {rows.schema['id'].dataType.simpleString()}, words long, known long, logs double")
    distinct, words = answers.agg(F.sum(F.get("told", F.lit(0))), F.sum(F.get("told", F.lit(1)))).first()
    # the chunks are written: counting there doesn't make the rows again
    ends = chunks.where("bucket < 0").select(F.explode("ids").alias("id")).where("id.learn").count()
    tokens, kinds = ends + (words or 0), (distinct or 0) + (ends > 0)
    total = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return per_doc.select(F.col("id.id").alias(id_col), (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                          (F.col("logs") + float(np.log10(ends + 0.5)) - (F.col("words") + 1) * total).alias("base_score"), *[F.col(f"id.c{k}").alias(c) for k, c in enumerate(carry)])


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a model that never saw those of fold 1 of 5, nor any without an id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    learn = F.coalesce(fold("doc_id", 5) != 1, F.lit(False))
    scored = written(score_texts(docs.select("doc_id", "text", (~learn).alias("held_out")), learn), "scored")
    return word_scores(scored, learn, carry=("held_out", "score"))
