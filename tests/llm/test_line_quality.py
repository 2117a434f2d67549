"""The quality of texts and their lines: the chain against all labellings, and labels held out. All texts are made up for the tests."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa

from tapewise.llm import line_quality as lq
from tapewise.llm.texts import TextBatch


def prose(rng, bad):
    words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 40))]
    return " ".join(f"{w}{rng.choice('#$%')}" if bad else w for w in words) + "."


def test_chances_equal_those_over_all_labellings():
    rng = np.random.default_rng(3)
    steps, _, counts = lq.line_steps(TextBatch(pa.array(["one two.\nA## B##\n\nlast one", None, "x x x x", "p q\nr s"])))
    assert counts.tolist() == [4, 1, 1, 2]
    weights = rng.normal(0, 1, 3 * lq.MEASURES * lq.STEPS + 2)
    chain = lq.Chain(steps, counts)
    scores = np.append(weights[:-2], 0)[chain.places].sum(axis=1) + weights[-2]

    def log_weight(labels, own):
        return sum(s * y for s, y in zip(own, labels)) + weights[-1] * sum(a == b for a, b in zip(labels, labels[1:]))

    expected, start = [], 0
    for n in counts:
        own = scores[start:start + n]
        chances = {y: math.exp(log_weight(y, own)) for y in itertools.product((0, 1), repeat=int(n))}
        expected += [sum(c for y, c in chances.items() if y[k]) / sum(chances.values()) for k in range(n)]
        start += n
    assert np.allclose(chain.good(weights), expected)

    def likelihood(w):
        total, start = 0, 0
        scores = np.append(w[:-2], 0)[chain.places].sum(axis=1) + w[-2]
        for n, label in zip(counts, labels):
            own = scores[start:start + n]
            each = [sum(s * y for s, y in zip(own, ys)) + w[-1] * sum(a == b for a, b in zip(ys, ys[1:])) for ys in itertools.product((0, 1), repeat=int(n))]
            total += each[-1 if label else 0] - math.log(sum(map(math.exp, each)))
            start += n
        return total

    labels = np.array([1, 0, 1, 0])
    slope = lq.slope(chain, labels, weights)
    for k in [*np.unique(chain.places)[:40:7], len(weights) - 2, len(weights) - 1]:
        step = np.zeros(len(weights))
        step[k] = 1e-5
        assert abs((likelihood(weights + step) - likelihood(weights - step)) / 2e-5 - slope[k]) < 1e-4


def test_job_scores_texts_it_never_saw_labels_of(spark, tmp_path):
    rng = random.Random(8)
    texts, quality = [None, "", "\n" * 50_000, "a " * 200_000], [1, None, 0, 1]
    for k in range(500):
        bad = k % 4 == 0
        texts.append("\n".join(prose(rng, bad and rng.random() < 0.8) for _ in range(rng.randrange(1, 9))))
        quality.append(int(not bad))
    rows = [(k, t, "src", 0.5) for k, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[20], (None, "no id", "b", 1.0)], "doc_id long, text string, label string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, q) for k, q in enumerate(quality)]
    spark.createDataFrame([*labels, labels[20], (None, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = lq.quality_score_job(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) + 2 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    known = [r for r in got if r["doc_id"] is not None]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in known)
    judged = [(r["score"] >= 0.5) == (quality[r["doc_id"]] == 1) for r in known if r["held_out"] and r["doc_id"] > 3]
    assert len(judged) > 60 and sum(judged) > 0.95 * len(judged)


def test_lines_are_told_apart(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(k, "\n".join(prose(rng, k % 2 == 0) for _ in range(5))) for k in range(200)], "doc_id long, text string")
    weights = lq.fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality"))
    mixed = spark.createDataFrame([("\n".join(prose(rng, bad) for bad in (0, 0, 0, 0, 1, 1, 1, 1)), "old"), (None, "old")], "text string, line_quality string")
    lines, empty = [r["line_quality"] for r in lq.label_lines(mixed.coalesce(1), weights).collect()]
    assert len(empty) == 1 and [c > 0.5 for c in lines] == [True] * 4 + [False] * 4
    assert not lq.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).any()
    assert lq.label_lines(mixed.limit(0), weights).count() == 0
