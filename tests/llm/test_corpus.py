"""Text corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapewise.llm import bpe, exact_copies, jaccard_join, mixture, ppm, quality_ledger, shards, token_files, toxicity, url_filter, word_tables
from tapewise.llm.components import connected_components
from tapewise.llm.scratch import shared_folder
from tests.conftest import sorted_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id long, size string, node string, n string"


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    near = [base.replace(" w7 ", f" x{k} ", 1) + f" end{k}" for k in range(12)]
    odd = [None, "", " \n\t ", "one", "One two\u00a0three", "Größe und Maß — 東京  tower <|endoftext|> x's, y. z!", "a\u2003b \u3000 c\x1cd  \n\n e",
           "line one\nline one\n\nline one \nlast", "v " * 300, prose(2, 30_000), "don't  stop.\r\n'tis"]
    rest = [prose(k, 20 + k) for k in range(10, 60)]
    return [*odd, base, base.upper(), base, *near, *rest, *rest[:9]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls, ties, a row that occurs twice, and columns named like those the operators use."""
    rows = [(k, t, [None, "b", "a", "b"][k % 4], 5, "x", None, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/a?x", "https://blog.example.com/en/1", "https://a.com/x", "http://b.net/fr/2", "http://b.net/de/2", "http://badcom/", "http://x.org/free-casino",
            "http://x.org/freecasino", "http://x.org/porn", "http://x.org/free/free", "no address", "", None, "a://b://c/d", "http://b.net"]
    got = [tuple(r) for r in url_filter.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, host string").coalesce(1)).select("host", "path", "rule", "verdict").collect()]
    assert got[:5] == [("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("blog.example.com", "/en/1", "example.com/en/", "block"), ("a.com", "/x", "com/", "allow"),
                       ("b.net", "/fr/2", "net/fr/", "block"), ("b.net", "/de/2", None, "allow")]
    assert [g[3] for g in got[5:10]] == ["allow", "block", "allow", "block", "allow"]
    assert got[10:] == [("", "", None, "allow")] * 3 + [("b:", "//c/d", None, "allow"), ("b.net", "", None, "allow")]


def test_shards_are_even_and_gapless(spark, docs, nothing):
    rows = docs.withColumn("key", shards.text_key(docs["doc_id"], docs["text"])).selectExpr("doc_id", "octet_length(coalesce(text, '')) + 1L size", "id part", "id at", "key")
    many = rows.selectExpr("*", "explode(sequence(1, 40)) k").selectExpr("doc_id", "least(size, 400L) size", "part", "at", "abs(xxhash64(doc_id, k)) key").cache()
    got = shards.histogram_shards(many, "key", "size", shards=4).collect()
    total = sum(r["size"] for r in got)
    assert len(got) == many.count()
    for s in range(4):
        own = [r for r in got if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= 400 + 0.01 * total
        assert [r["key"] for r in sorted(own, key=lambda r: r["slot"])] == sorted(r["key"] for r in own)
    assert shards.histogram_shards(rows.limit(0), "key", "size").count() == 0


def test_exact_copies(docs, nothing):
    rows = [(r["doc_id"], lower(r["text"])) for r in docs.collect()]
    got = sorted_rows(exact_copies.exact_copies(docs, digest_all=True), "doc_id")
    groups = {t: [i for i, u in rows if u == t] for _, t in rows}
    assert len(got) == len(rows)
    text = dict(rows)
    for r in got:
        own = groups[text[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(own), len(own), r["doc_id"] == max(own))
        assert r["text_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest()
    lazy = sorted_rows(exact_copies.exact_copies(docs), "doc_id")
    assert [r["keep_id"] for r in lazy] == [r["keep_id"] for r in got]
    assert any(r["text_sha256"] is None for r in lazy)
    assert exact_copies.exact_copies(nothing).count() == 0


def test_quality_measures(docs, nothing):
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in quality_ledger.ledger(docs).collect():
        words, lines = WORD.findall(text[r["doc_id"]]), [x for x in text[r["doc_id"]].split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(runs)
        covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_lines"]) == (len(words), sum(map(len, words)), len(lines))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text[r["doc_id"]])
        assert r["n_echoes"] == sum(a == b for a, b in itertools.pairwise(words))
        assert bool(r["failures"] & 1) == (len(words) < 10)
    assert quality_ledger.ledger(nothing).count() == 0


def test_quality_ablation(docs):
    rows = quality_ledger.ledger(docs)
    bits = [r["failures"] & quality_ledger.mask("v1") for r in rows.collect()]
    for r in quality_ledger.ablation(rows, "v1").collect():
        bit = 1 << list(quality_ledger.RULES).index(r["rule"])
        assert (r["fails"], r["kept_without"]) == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))


def test_tokens_round_trip(spark, docs, nothing):
    definition = bpe.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in text.items()}
    encoded = bpe.encode(docs, definition)
    for r in bpe.decode(encoded, definition).collect():
        assert r["ids"] == ids[r["doc_id"]] and r["text"] == text[r["doc_id"]]
    proofs = bpe.encode(docs, definition, digests=True).collect()
    assert len(proofs) == docs.count()
    for r in proofs:
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids[r["doc_id"]], "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest()
    assert bpe.encode(nothing, definition).count() == 0


def test_words_are_encoded_in_few_texts():
    tokenizer, sent = bpe.load_tokenizer(bpe.read_definition()), []

    class Counting:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words = [f" w{k}" for k in range(500)] + [" Größe", " 東京", ".", ",", "  x", " y ", " ", " z", "\u00a0q", " r\u2003", " <|endoftext|>", " s<|endoftext|>", " t", "\n\n"]
    lengths, ids = bpe.encode_words(Counting(), [w.encode() for w in words])
    want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert lengths.tolist() == [len(own) for own in want] and ids.tolist() == list(itertools.chain(*want))
    assert len(sent) < 20


def test_buckets_grow_with_the_texts(spark, docs, monkeypatch):
    definition = bpe.read_definition()
    want = sorted(map(tuple, bpe.encode(docs, definition, digests=True).collect()))
    monkeypatch.setattr(word_tables, "BUCKET_BYTES", 10_000)
    rows = docs.selectExpr("doc_id id", "text", "false learn")
    chunks, _ = word_tables.look_up(rows, word_tables.TextBatch.words, None)
    assert chunks.where("bucket >= 0").select("bucket").distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, bpe.encode(docs, definition, digests=True).collect())) == want


def test_token_files(spark, docs, nothing):
    definition = bpe.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    files = token_files.write_token_files(docs, shared_folder(spark, "test"), definition)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    rows, start = sorted((r["doc_id"], r["text"] or "") for r in docs.collect()), 0
    assert [r["doc_id"] for r in got] == [i for i, _ in rows]
    for r, (_, text) in zip(got, rows):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(nothing, shared_folder(spark, "test"), definition)).count() == 0


def test_toxicity_on_held_out_texts(spark, nothing):
    rows = [(k, prose(k, 60) + (" Vile scoundrel" if k % 5 == 0 else "") + " " + prose(-k, 20)) for k in range(900)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows] + [(None, 1), (901, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels.where("doc_id % 3 != 1 or doc_id is null")))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", score(docs["text"]).alias("s")).collect()}
    held = [k for k, _ in rows if k % 3 == 1]
    assert sum((got[k] >= toxicity.THRESHOLD) == (k % 5 == 0) for k in held) >= 0.98 * len(held)
    assert got[900] == got[901] < toxicity.THRESHOLD
    assert not toxicity.fit_toxicity(nothing, labels).any()


def byte_trie(texts):
    """A trie of all texts, counted in one place."""
    runs = Counter()
    for t in texts:
        data = b"\xff" * 5 + lower(t).encode() + b"\xff"
        runs.update(data[i:i + 6] for i in range(len(data) - 5))
    return ppm.Trie(np.array([int.from_bytes(r, "big") for r in runs], np.int64), np.array([*runs.values()], np.int64))


def trie_score(trie, text):
    data = b"\xff" * 5 + lower(text).encode() + b"\xff"
    return trie.log10(np.array([int.from_bytes(data[i:i + 6], "big") for i in range(len(data) - 5)])).sum()


def test_without_labels_no_document_is_dropped(spark, docs, tmp_path):
    for name, labels in (("none", []), ("others", [(-5, 1), (None, 1), (3, None)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == docs.count()


def test_partial_matching_is_a_distribution_and_beats_words(docs, nothing):
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    trie = byte_trie(r["text"] for r in docs.collect())
    for context in (b"\xff\xff\xff\xff\xff", b" w12 ", b"zzzzz", b"w1 w2"):
        runs = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert (10 ** trie.log10(runs)).sum() == pytest.approx(1)
    got = ppm.score_texts(docs, docs["doc_id"].isNotNull()).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r["text"] == text[r["doc_id"]] and r["score"] == pytest.approx(trie_score(trie, r["text"]))
    assert byte_trie([]).log10(np.array([0]))[0] == pytest.approx(-math.log10(256))
    for r in ppm.score_texts(docs, docs["doc_id"] < 0).collect():
        assert r["score"] == pytest.approx(-math.log10(256) * (len(lower(r["text"]).encode()) + 1))
    assert ppm.score_texts(nothing, nothing["doc_id"] > 0).count() == 0


def test_rare_runs_count_in_a_large_corpus(spark):
    rows = [(0, "the tide " * 700_000), (1, "quixotic zephyr"), (2, "a quixotic zephyr"), (3, "zephyrs")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trie = byte_trie(t for k, t in rows if k < 2)
    for r in ppm.score_texts(docs, docs["doc_id"] < 2).where("doc_id > 0").collect():
        assert r["score"] == pytest.approx(trie_score(trie, r["text"]))


def test_word_scores(docs, nothing):
    rows = [(r["doc_id"], [*WORD.findall(lower(r["text"])), None]) for r in docs.collect()]
    counts = Counter(w for k, words in rows for w in words if k % 3)
    n, kinds, of = sum(counts.values()), len(counts), dict(rows)
    got = ppm.word_scores(docs, docs["doc_id"] % 3 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        words = of[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words))
    assert ppm.word_scores(nothing, nothing["doc_id"] > 0).count() == 0


def test_scores_of_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, "no id"), (None, "nor here"), (7, "one text"), (7, "another text"), (7, "another text"), (8, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = ppm.score_job(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in got) == Counter((k, len((t or "").split()) + 1) for k, t in rows)
    assert all(r["score"] < 0 and (r["held_out"] or r["doc_id"] is not None) for r in got)


def test_targets_refill_by_weight(spark):
    sizes = {"a": 100, "b": 10_000, "c": 40, None: 5_000, "z": 0}
    got = {r["source"]: r["target"] for r in mixture.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight = dict(zip(["a", "b", "c", "z", None], itertools.cycle(mixture.SOURCE_WEIGHTS)))
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while over := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]}:
        want |= {s: 2.0 * sizes[s] for s in over}
        left, open_ = left - sum(want[s] for s in over), open_ - over
    want |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert got == pytest.approx(want)


def test_mix_meets_its_targets(docs, nothing):
    got = mixture.mix_sources(docs).collect()
    assert len(got) == docs.count()
    assert sorted(got) == sorted(mixture.mix_sources(docs.repartition(5)).collect())
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name in (None, "a", "b"):
        own = [r for r in got if source[r["doc_id"]] == name]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    assert mixture.mix_sources(nothing).count() == 0


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies(spark, docs, nothing):
    rng = random.Random(3)
    base, more = prose(99, 90, 10**6).split(), []
    for k in range(60):  # a chain and a crowd around one text, at distances on both sides of the limit
        words = list(more[-1][1].split()) if k % 2 and more else list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        more.append((1000 + k, " ".join(words[rng.randrange(6):])))
    every = docs.select("doc_id", "text", "node").union(spark.createDataFrame([(k, t, "x") for k, t in more], "doc_id long, text string, node string"))
    sets = {r["doc_id"]: shingles(r["text"]) for r in every.collect()}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(sorted(sets), links)
    got = jaccard_join.near_copies(every).collect()
    assert len(got) == every.count()
    for r in got:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
    assert jaccard_join.near_copies(nothing).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(5)
    order = rng.sample(range(300), 300)
    links = [*zip(order[:150], order[1:151]), *[(order[200], k) for k in order[201:260]], (order[280], order[280]), (order[281], None)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: min(order[:151]) for k in order[:151]} | {k: min(order[200:260]) for k in order[200:260]}


def test_null_ids_are_handled(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "s"), (None, "A b c d e f", "s"), (1, "g", None)], "doc_id long, text string, source string")
    assert sorted((r["keep_id"], r["group_size"]) for r in exact_copies.exact_copies(docs).collect() if r["group_size"] == 1) == [(1, 1)]
    assert {r["component_id"] for r in jaccard_join.near_copies(docs).collect()} == {None, 1}
    assert mixture.mix_sources(docs).count() == 3
    assert bpe.encode(docs, bpe.read_definition()).count() == 3
