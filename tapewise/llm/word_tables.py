"""Looking up every distinct word of a corpus once, and bringing the answers back by position.

Documents are packed into chunks. A chunk keeps its texts as numbers of its own distinct words and sends
only those words out, dealt by hash into buckets. A bucket sees each of its words from all chunks, answers
it once, and the answers go back to the chunk, whose numbers wait in a file of the shared folder. So only one
short list of words for each chunk is ever shuffled, however often a word occurs, and no task holds more than
a chunk or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.llm.scratch import get_file, put_file, shared_folder, written
from tapewise.llm.texts import TextBatch, count_between, slices

CHUNK_BYTES = 24 << 20
#: Text for each bucket, at most; its words from all chunks are in one task's memory.
BUCKET_BYTES = 128 << 20

Split = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; each is written plane by plane, which compresses small numbers well."""
    parts = [np.array([len(a) for a in arrays], np.int64).tobytes()]
    parts += [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes() if len(a) else b"" for a in arrays]
    return zstandard.compress(b"".join(parts), 3)


def unpack(blob: bytes, *types: type) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(blob), 8 * len(types), []
    for n, kind in zip(np.frombuffer(data, np.int64, len(types)), types):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, int(n) * width, at).reshape(width, int(n))
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += int(n) * width
    return out


def take_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + lengths[i] - 1`` for each i, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def split_words(joined: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    data, ends = joined.tobytes(), np.cumsum(lengths).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


class _Chunk:
    """Texts of one chunk so far; each part has its own distinct words until the chunk is closed."""

    def __init__(self):
        self.size, self.ids, self.counts, self.codes, self.hashes, self.words, self.lengths, self.weights = 0, [], [], [], [], [], [], []
        self.known = 0

    def add(self, part: pa.RecordBatch, split: Split, lower: bool) -> None:
        texts = TextBatch(part.column("text"), lower=lower)
        starts, ends = split(texts)
        counts = count_between(starts, texts.bounds)
        codes, hashes = pd.factorize(texts.hashes(starts, ends))
        first = np.full(len(hashes), len(codes))
        np.minimum.at(first, codes, np.arange(len(codes)))
        lengths = ends[first] - starts[first]
        learns = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), counts)
        self.ids.append(part.column("id"))
        self.counts.append(counts)
        self.codes.append(codes + self.known)
        self.hashes.append(hashes)
        self.words.append(texts.data[take_runs(starts[first], lengths)])
        self.lengths.append(lengths)
        self.weights.append(np.bincount(codes[learns], minlength=len(hashes)))
        self.known += len(hashes)
        self.size += len(texts.data)

    def rows(self, chunk: int, buckets: int, folder: str) -> pa.RecordBatch:
        """One row that leads to the documents, and one for each bucket that has some of the chunk's words."""
        merged, hashes = pd.factorize(np.concatenate(self.hashes))
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        first = np.full(len(hashes), len(merged))
        np.minimum.at(first, merged, np.arange(len(merged)))
        weights = np.bincount(merged, np.concatenate(self.weights), len(hashes)).astype(np.int64)
        lengths = np.concatenate(self.lengths)
        at, words = np.cumsum(lengths) - lengths, np.concatenate(self.words)
        positions = number[merged[np.concatenate(self.codes)]] if len(merged) else np.zeros(0, np.int64)
        used, sizes = np.unique(bucket, return_counts=True)
        path = put_file(folder, pack(np.concatenate(self.counts).astype(np.int32), positions.astype(np.int32)))
        payloads, end = [path.encode()], 0
        for n in sizes.tolist():
            own = order[end:end + n]
            source = first[own]
            payloads.append(pack(lengths[source].astype(np.int32), weights[own], words[take_runs(at[source], lengths[source])]))
            end += n
        ids = pa.chunked_array(self.ids).combine_chunks()
        ids = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (len(used) + 1), pa.int32()), ids)
        return pa.RecordBatch.from_arrays([pa.array([chunk] * len(payloads)), pa.array([-1, *used.tolist()], pa.int32()), pa.array(payloads, pa.binary()), ids],
                                          ["chunk", "bucket", "payload", "ids"])


def _chunks(batches: Iterator[pa.RecordBatch], split: Split, lower: bool, buckets: int, folder: str) -> Iterator[pa.RecordBatch]:
    number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
    for batch in batches:
        for part in slices(batch, "text"):
            chunk.add(part, split, lower)
            if chunk.size >= CHUNK_BYTES:
                yield chunk.rows(number, buckets, folder)
                number, chunk = number + 1, _Chunk()
    if chunk.ids:
        yield chunk.rows(number, buckets, folder)


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """One bucket for every ``BUCKET_BYTES`` of text, and at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def look_up(docs: DataFrame, split: Split, answer: Callable[[list[bytes], np.ndarray], tuple[tuple[np.ndarray, np.ndarray], list[int]]],
            lower: bool = False) -> tuple[DataFrame, DataFrame]:
    """Answer every distinct word of ``docs`` (id, text, learn) once.

    ``split`` gives the spans of a batch's words. ``answer`` gets a bucket's distinct words, with the number
    of times that each occurs in texts marked ``learn``, and returns the length of each word's run of values,
    all values, and numbers to be kept for the bucket. Returns the chunks, which are written, and
    the answers (chunk, bucket, payload, told), which are not. ``docs`` is read twice.
    """
    buckets = bucket_count(docs)
    id_type, folder = docs.schema["id"].dataType.simpleString(), shared_folder(docs.sparkSession, "positions")
    chunks = written(docs.select("id", "text", "learn").mapInArrow(lambda b: _chunks(b, split, lower, buckets, folder),
                                                                  f"chunk long, bucket int, payload binary, ids array<{id_type}>"), "chunks")

    def answered(group: pa.Table) -> pa.Table:
        asked = [unpack(blob, np.int32, np.int64, np.uint8) for blob in group["payload"].to_pylist()]
        codes, words = pd.factorize(np.array([w for lengths, _, joined in asked for w in split_words(joined, lengths)], object))
        counts = np.bincount(codes, np.concatenate([weights for _, weights, _ in asked]), len(words)).astype(np.int64)
        (lengths, values), told = answer(words.tolist(), counts)
        at, payloads, end = np.cumsum(lengths) - lengths, [], 0
        for asking, _, _ in asked:
            own = codes[end:end + len(asking)]
            payloads.append(pack(lengths[own].astype(np.int32), values[take_runs(at[own], lengths[own])]))
            end += len(asking)
        return pa.table({"chunk": group["chunk"], "bucket": group["bucket"], "payload": pa.array(payloads, pa.binary()), "told": pa.array([told] + [None] * (len(asked) - 1), pa.list_(pa.int64()))})

    asked = chunks.where("bucket >= 0").select("chunk", "bucket", "payload")
    return chunks, asked.groupBy("bucket").applyInArrow(answered, "chunk long, bucket int, payload binary, told array<long>")


def bring_back(chunks: DataFrame, answers: DataFrame, value_type: type, finish: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Meet each chunk with its answers.

    ``finish`` gets the ids of the chunk's documents, their numbers of words, the number of each position's
    word in the chunk, and for each such word the start and length of its run in the values.
    """
    def met(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        blobs = group["payload"].to_pylist()
        counts, positions = unpack(get_file(blobs[0].decode()), np.int32, np.int32)
        found = [unpack(blob, np.int32, value_type) for blob in blobs[1:]]
        lengths = np.concatenate([np.zeros(0, np.int64), *(n for n, _ in found)]).astype(np.int64)
        values = np.concatenate([np.zeros(0, value_type), *(v for _, v in found)])
        return finish(group["ids"].combine_chunks()[0].values, counts.astype(np.int64), positions, np.cumsum(lengths) - lengths, lengths, values)

    rows = chunks.where("bucket < 0").unionByName(answers.select("chunk", "bucket", "payload", F.lit(None).cast(chunks.schema["ids"].dataType).alias("ids")))
    return rows.groupBy("chunk").applyInArrow(met, schema)
