"""Token ids in binary files, stored as byte planes.

A file holds the documents of one range of ids. Its token ids are cut into blocks of a fixed size; a block
is transposed, so that all lowest bytes come first and all highest last, and each plane is compressed with
zstandard. After the blocks come a table of the documents, a table of the blocks (place and length of each
plane) and the places of both tables. A reader can therefore fetch any block alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewise.llm.bpe import encode_words, load_tokenizer, read_definition, spaced_words
from tapewise.llm.scratch import shared_folder, written
from tapewise.llm.texts import TextBatch, count_between, slices, sum_between
from tapewise.llm.word_tables import split_words, take_runs

BLOCK_IDS = 1 << 16
END_ID = 2
#: Words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000
_PLANES = 4
_FOOTER = struct.Struct("<qq8s")
_MAGIC = b"TOKPLANE"


class WordEncoder:
    """Encodes batches of texts, each distinct word once as long as it is remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each document, and all ids."""
        starts, ends = spaced_words(texts)
        codes, hashes = pd.factorize(texts.hashes(starts, ends))
        first = np.full(len(hashes), len(codes))
        np.minimum.at(first, codes, np.arange(len(codes)))
        spans = (ends - starts)[first]
        words = split_words(texts.data[take_runs(starts[first], spans)], spans)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        before, known = len(self.known), self.known
        numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
        lengths, ids = encode_words(self.tokenizer, [words[i] for i in np.flatnonzero(numbers >= before).tolist()])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        at, own = np.cumsum(self.lengths) - self.lengths, numbers[codes]
        counts = sum_between(self.lengths[own], np.concatenate([[0], np.cumsum(count_between(starts, texts.bounds))]))
        return counts, self.ids[take_runs(at[own], self.lengths[own])]


class PlaneWriter:
    """Writes one file; ``stream`` is any binary stream."""

    def __init__(self, stream):
        self.stream, self.at, self.left, self.blocks, self.docs = stream, 0, [], [], []
        self.waiting = 0

    def _put(self, data: bytes) -> tuple[int, int]:
        self.stream.write(data)
        self.at += len(data)
        return self.at - len(data), len(data)

    def add(self, names: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(pa.record_batch([names, pa.array(counts, pa.int64())], ["id", "count"]))
        self.left.append(ids.astype("<u4"))
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._blocks(last=False)

    def _blocks(self, last: bool) -> None:
        ids = np.concatenate([np.zeros(0, "<u4"), *self.left])
        end = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, end, BLOCK_IDS):
            block = ids[at:min(at + BLOCK_IDS, end)]
            planes = np.ascontiguousarray(block.view(np.uint8).reshape(-1, _PLANES).T)
            self.blocks.append((len(block), *(x for p in planes for x in self._put(zstandard.compress(p.tobytes(), 3)))))
        self.left, self.waiting = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._blocks(last=True)
        blocks = pa.table({"numbers": pa.array(self.blocks, pa.list_(pa.int64()))})
        places = [self._put(_table_bytes(t))[0] for t in (pa.Table.from_batches(self.docs), blocks)]
        self.stream.write(_FOOTER.pack(*places, _MAGIC))
        self.stream.close()


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def read_planes(source) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The documents of a file, some at a time: their names and their ids. ``source`` can seek."""
    source.seek(source.size() - _FOOTER.size)
    docs_at, blocks_at, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _MAGIC:
        raise ValueError("not a file of token planes")
    source.seek(docs_at)
    docs = pa.ipc.open_stream(source.read(blocks_at - docs_at)).read_all()
    source.seek(blocks_at)
    blocks = iter(pa.ipc.open_stream(source.read(source.size() - _FOOTER.size - blocks_at)).read_all()["numbers"].to_pylist())
    held = np.zeros(0, "<u4")
    for batch in docs.to_batches():
        counts, found = batch.column("count").to_pylist(), []
        for n in counts:
            parts, size = [held], len(held)
            while size < n:
                length, *places = next(blocks)
                planes = []
                for at, stored in zip(places[::2], places[1::2]):
                    source.seek(at)
                    planes.append(np.frombuffer(zstandard.decompress(source.read(stored)), np.uint8))
                parts.append(np.ascontiguousarray(np.stack(planes, 1)).reshape(-1).view("<u4"))
                size += length
            held = np.concatenate(parts) if len(parts) > 1 else held
            found.append(held[:n])
            held = held[n:]
        yield batch.column("id"), found


def write_token_files(docs: DataFrame, folder: str, definition: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write all documents in ascending order of their ids; returns the list of files.

    Each text is encoded whole and followed by ``end_id``; a null text counts as empty. Null ids come first,
    and rows that repeat an id are in the order of a hash of their texts. The list has path, docs, ids, and start, the
    ids in all files before. A file counts only if it is on the list: a task that is run again writes another.
    An empty table gives an empty list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, docs, ids = WordEncoder(load_tokenizer(definition)), None, 0, 0
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place)
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
        for batch in batches:
            for part in slices(batch, "text"):
                out = out or PlaneWriter(store.open_output_stream(f"{place}/{name}"))
                counts, found = encoder.encode(TextBatch(part.column("text")))
                ended = np.insert(found, np.cumsum(counts), end_id)
                out.add(part.column("id"), counts + 1, ended)
                docs, ids = docs + len(counts), ids + len(ended)
        if out:
            out.close()
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([f"{folder}/{name}"]), pa.array([docs]), pa.array([ids])], ["part", "path", "docs", "ids"])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = written(ordered.mapInArrow(write, "part long, path string, docs long, ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "docs", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """One row per document, from the files: its id, start (ids before it in all files), n_tokens and ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    for names, found in read_planes(source):
                        counts = np.array([len(ids) for ids in found], np.int64)
                        sums = pa.array([zlib.crc32(ids.tobytes()) for ids in found], pa.int64())
                        yield pa.record_batch([names, pa.array(start + np.cumsum(counts) - counts), pa.array(counts), sums], [id_col, "start", "n_tokens", "ids_crc32"])
                        start += int(counts.sum())

    return files.repartition(max(1, files.count())).mapInArrow(read, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files in the shared folder, and read them back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(docs, shared_folder(spark, "tokens"), read_definition())
    return read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
