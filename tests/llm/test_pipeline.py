"""The stages of the corpus pipeline, one by one and together. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapewise.llm import ppm
from tapewise.llm.bpe import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, row string, times int, kept boolean"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


def rows_of(texts):
    return [(k, t, "en", ["a", "b", None][k % 3], len(t or ""), 7, "r", 9, False) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    clean = [prose(k) for k in range(60)]
    toxic = [prose(100 + k) + " vile scum " * 4 for k in range(30)]
    near = [clean[5] + " tail", clean[6].replace("w", "v", 1)]
    texts = [*clean, *toxic, clean[3].upper(), clean[3], *near, None, ""]
    spark.createDataFrame([*rows_of(texts), (None, "no id", "en", "a", 5, 7, "r", 9, True)], SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(k, int(60 <= k < 90)) for k in range(90) if k % 5], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, folder)
    assert {r["doc_id"] for r in kept.collect()} == {*range(60), *range(90, 96), None}

    single = stages["exact dedup"](spark, kept, folder)
    assert {r["doc_id"] for r in single.collect()} == {*range(60), *range(91, 94), 95, None} - {3}  # the largest id of equal texts stays

    apart = stages["near copies"](spark, single, folder)
    assert {r["doc_id"] for r in apart.collect()} == {*range(60), 91, 95, None} - {3}  # the smallest id of near copies stays

    mixed = stages["source mix"](spark, apart, folder)
    assert kept.columns == single.columns == apart.columns == mixed.columns == docs.columns
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert max(times.values()) == 2 and {(r["copy"], r["row"], r["times"]) for r in mixed.collect()} == {(7, "r", 9)}
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    assert words["a"] > words[None] > 0 and words["b"] > 0

    tokenizer = Tokenizer.from_file(tokenizer_path())
    got = stages["tokens"](spark, mixed, folder).collect()
    assert len(got) == mixed.count()
    texts = {r["doc_id"]: r["text"] for r in mixed.collect()}
    assert all(r["ids"] == tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids for r in got)


def test_run_keeps_what_the_stages_keep(spark, folder):
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids <= {*range(60), 91, 95, None} - {3} and len(ids) > 50


def test_scores_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([(k, "old", prose(k)) for k in range(6)], "doc_id long, score string, text string")
    got = ppm.score_texts(docs, docs["doc_id"] > 1).collect()
    assert len(got) == 6 and all(r["score"] < 0 for r in got)
