"""Byte-pair encoding with a table of distinct words, and decoding by joining ids to their pieces."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewise.llm.texts import SPACE, TextBatch
from tapewise.llm.word_tables import bring_back, look_up, take_runs

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words that are encoded as one text, at most.
JOINED_WORDS = 256
_STOP, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?)"]] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@functools.cache
def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its file; truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.cache
def _piece_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id stands for."""
    sizes = {i: len(piece) for piece, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    sizes |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return lengths, np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum()))


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids one after the other.

    Words that could follow each other in a text, cut before a single space (see :func:`spaced_words`), are
    encoded as one text, which saves a result object for each word. The sizes of the ids' pieces tell where a
    word ends; if an id lies across an end, each word is encoded alone.
    """
    texts = [w.decode() for w in words]
    cuts = [k for k, (last, word) in enumerate(zip(texts, texts[1:]), 1)
            if k % JOINED_WORDS == 0 or word[0] != " " or len(word) == 1 or word[1].isspace() or last[-1].isspace()]
    _, ids = _encode_each(tokenizer, ["".join(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)])])
    id_ends = np.cumsum(_piece_sizes(tokenizer)[ids])
    word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    last = np.searchsorted(id_ends, word_ends)
    if not np.array_equal(id_ends[-1:], word_ends[-1:]) or not np.array_equal(id_ends[last], word_ends):
        return _encode_each(tokenizer, texts)
    return np.diff(last, prepend=-1), ids


def spaced_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before every single space between two characters that aren't white space, and before a
    stop that follows a letter from A to Z.

    A byte-level tokenizer never joins anything across such a cut, unless a special token has a stop in it,
    so the parts, which hold every byte of the text, can be encoded alone. White space is what Unicode counts
    as such.
    """
    data = texts.data
    blank = SPACE[data]
    for lead, follow in ((0xC2, (b"\x85", b"\xa0")), (0xE1, (b"\x9a\x80",)), (0xE3, (b"\x80\x80",)),
                         (0xE2, (*(bytes([0x80, c]) for c in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), b"\x81\x9f"))):
        at = np.flatnonzero(data == lead)
        for tail in follow:
            hit = at[at + len(tail) < len(data)]
            for k, c in enumerate(tail):
                hit = hit[data[hit + 1 + k] == c]
            for k in range(len(tail) + 1):
                blank[hit + k] = True
    start = np.zeros(len(data), bool)
    start[1:-1] = (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:]
    start[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    start[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts


def pieces(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table that decoding joins ids with: start and length of each id's piece, and the pieces' bytes."""
    # the vocabulary writes each byte as a character: printable ones as themselves, the others from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    found = json.loads(definition)
    words = {i: w for w, i in found["model"]["vocab"].items()}
    words |= {t["id"]: t["content"] for t in found["added_tokens"]}
    table = [bytes(byte_of[c] for c in words.get(i, "")) for i in range(max(words) + 1)]
    lengths = np.fromiter(map(len, table), np.int64, len(table))
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(table), np.uint8)


def _documents(counts: np.ndarray, positions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of each document of a chunk."""
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends):
        own = positions[a:b]
        yield values[take_runs(starts[own], lengths[own])]


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: its id and its token ids, or with ``digests`` only what proves the round trip.

    ``definition`` is the text of a byte-level tokenizer's file. Each distinct word of the corpus is encoded
    once. With ``digests``, the ids are decoded again and the row has n_tokens, ids_sha256 (ids as
    little-endian 32-bit integers) and decoded_sha256. A null text counts as empty and has no ids. Rows are
    encoded alone, so repeated rows repeat. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(False).alias("learn"))
    chunks, answers = look_up(rows, spaced_words, lambda words, _: (encode_words(load_tokenizer(definition), words), []))

    def ids(names: pa.Array, *chunk: np.ndarray) -> pa.Table:
        found = list(_documents(*chunk))
        bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.table({id_col: names, "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).astype(np.int32)))})

    def proofs(names: pa.Array, counts: np.ndarray, positions: np.ndarray, *words: np.ndarray) -> pa.Table:
        table = pieces(definition)
        found = [(len(own), hashlib.sha256(own.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decode_ids(own, table)).hexdigest())
                 for own in _documents(counts, positions, *words)]
        n, encoded, decoded = zip(*found)
        return pa.table({id_col: names, "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(encoded), "decoded_sha256": pa.array(decoded)})

    if digests:
        return bring_back(chunks, answers, np.uint32, proofs, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return bring_back(chunks, answers, np.uint32, ids, f"`{id_col}` {id_type}, ids array<int>")


def decode_ids(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    """UTF-8 of the text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
    starts, lengths, data = table
    ids = np.asarray(ids, np.int64)
    return data[take_runs(starts[ids], lengths[ids])].tobytes().decode("utf-8", "replace").encode()


def decode(rows: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """The same rows with ``text``, decoded from a column of token ids; null ids give a null text.

    Each id is joined to its piece where it is: the table of pieces is as large as the vocabulary, whatever
    the corpus, and goes to every task.
    """
    table = pieces(definition)

    def texts(ids: pa.Array) -> pa.Array:
        return pa.array([None if own is None else decode_ids(own, table).decode() for own in ids.to_pylist()], pa.string())

    return rows.withColumn("text", F.arrow_udf(texts, "string")(F.col(ids_col)))


def read_definition(path: str | None = None) -> str:
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        return file.read()


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return encode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_definition(), digests=True)
