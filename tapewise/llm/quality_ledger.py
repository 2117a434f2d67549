"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores the measurements and one bit for each
rule that failed, so a policy is a mask over those bits: a new policy, or what a policy would keep without
one of its rules, costs a bitwise operation and no second look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.texts import TextBatch, count_between, mix, slices, sum_between, windows

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

#: Each rule's name and the condition under which a document fails it. A rule's bit is its place here: add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "echoed_words": "100 * n_echoes > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
#: The rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "echoed_words", "word_length"),
}

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes")
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks what occurs more than once in its document, and what occurred there before."""
    _, first, inverse, counts = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(hashes), bool)
    earlier[first] = False
    return counts[inverse] > 1, earlier


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text. A null text has none of anything.

    word_chars counts code points inside words. A line counts when it has a word; it is a duplicate when an
    earlier line of the text is the same. n_repeat_words counts the words that lie in a run of five which
    occurs at least twice in the text, its first occurrence included. n_echoes counts the words that equal the
    word before.
    """
    batch = TextBatch(texts)
    data = batch.data
    starts, ends = batch.words()
    counts = count_between(starts, batch.bounds)

    first, last = batch.spans(data != ord("\n"))
    with_word = count_between(starts, np.append(first, len(data))) > 0
    first, last = first[with_word], last[with_word]
    lines = count_between(first, batch.bounds)
    _, seen = _repeats(batch.hashes(first, last), np.repeat(np.arange(len(batch)), lines))

    words = batch.hashes(starts, ends)
    echo = np.zeros(len(words), np.int64)
    echo[1:] = words[1:] == words[:-1]
    echo[(np.cumsum(counts) - counts)[counts > 0]] = 0

    runs, n_runs = windows(words, counts, WINDOW_WORDS)
    again, _ = _repeats(runs, np.repeat(np.arange(len(batch)), n_runs))
    # where a run starts, among all words
    at = (np.arange(len(runs)) + np.repeat((np.cumsum(counts) - counts) - (np.cumsum(n_runs) - n_runs), n_runs))[again]
    cover = np.zeros(len(starts) + WINDOW_WORDS + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW_WORDS, -1)
    covered = np.cumsum(cover)[:len(starts)] > 0

    return {
        "n_words": counts, "word_chars": batch.per_document(((data & 0xC0) != 0x80) & _inside(starts, ends, len(data))),
        "n_symbols": batch.per_document(_IS_SYMBOL[data]), "n_lines": lines,
        "n_dup_lines": sum_between(seen.astype(np.int64), np.concatenate([[0], np.cumsum(lines)])),
        "n_repeat_words": sum_between(covered.astype(np.int64), np.concatenate([[0], np.cumsum(counts)])),
        "n_echoes": sum_between(echo, np.concatenate([[0], np.cumsum(counts)])),
    }


def _inside(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    edges = np.zeros(length + 1, np.int8)
    edges[starts] = 1
    edges[ends] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def _measurements(texts: pa.Array) -> pa.Array:
    parts = [measure(part.column("text")) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(p[m] for p in parts)])) for m in _MEASURES], list(_MEASURES))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a bit for each rule that it fails.

    A null text is measured as an empty one. Documents are measured alone, so repeated rows get equal
    results; an empty table gives an empty ledger.
    """
    measurements = F.arrow_udf(_measurements, "struct<" + ", ".join(f"{m}: long" for m in _MEASURES) + ">")
    rows = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("m")).select(id_col, "m.*")
    failures = F.lit(0)
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), 1 << bit).otherwise(0))
    return rows.withColumn("failures", failures)


def mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> F.Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(mask(policy)) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many would be kept without it."""
    failed = rows.select(F.col("failures").bitwiseAND(mask(policy)).alias("failed")).groupBy("failed").agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]])
    each = failed.select("failed", "docs", F.explode(rules).alias("r")).select("failed", "docs", "r.*")
    return each.groupBy("rule").agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("fails"),
                                    F.sum(F.when(F.col("failed") == F.col("bit"), F.col("docs")).otherwise(0)).alias("kept_without"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents under the base policy and the current one."""
    rows = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.withColumns({"base_failed": ~passes("base"), "kept": passes("v1")})
