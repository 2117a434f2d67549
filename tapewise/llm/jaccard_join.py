"""Near copies by an exact Jaccard join in metric space.

Documents are compared by their sets of five-word shingles; two are linked when their Jaccard
similarity is at least 0.8, that is, when their Jaccard distance is at most 0.2.

Most documents are at distance 1 from each other, so whole documents make poor pivots for a first
split. The first pivots are therefore single shingles, of which a document is near exactly those that
it holds. A document must be copied into the region of each pivot in whose region a partner within 0.2
can lie: with a document's shingles sorted from rare to common, those are the first
``n - ceil(0.8 n) + 1``. Inside a region the most central document becomes the next pivot and everyone
is measured against it. What is not settled by that pivot goes on: members of other components meet
the rest of the region, within the window of sizes that the triangle inequality leaves open
(a set's size is its distance to the empty set). So every pair that could be linked is either in one
component already or measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.llm.components import connected_components
from tapewise.llm.scratch import key_filter, maybe_in, written
from tapewise.llm.texts import TextBatch, count_between, mix, slices, sum_between, windows

SHINGLE_WORDS = 5
PERCENT = 80
#: Share of all shingles, by hash, that decides which documents can have a partner at all.
SAMPLED = 0.3
#: Bytes of text whose shingles are sorted at once.
SLICE_BYTES = 2 << 20

_NEED = f"cast(ceil({PERCENT} * n / 100) as int)"


def _sets(batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document in order of the documents, their number, and a hash of each set."""
    texts = TextBatch(batch.column(text), lower=True)
    starts, ends = texts.words()
    shingles, runs = windows(texts.hashes(starts, ends), count_between(starts, texts.bounds), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(runs)), runs)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, counts = shingles[new], np.bincount(owner[new], minlength=len(runs))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return shingles, counts, mix(sum_between(mix(shingles + np.uint64(1)), bounds) + counts.astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text, SLICE_BYTES):
            _, counts, nodes = _sets(part, text)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in part.schema.names if c != text), pa.array(counts), pa.array(nodes)],
                                             [*(c for c in part.schema.names if c != text), "n", "node"])


def _first_of_each(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Marks one document of each different non-empty set."""
    first = np.zeros(len(nodes), bool)
    first[np.unique(nodes, return_index=True)[1]] = True
    return first & (counts > 0)


def _sampled_shingles(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text, SLICE_BYTES):
            shingles, counts, nodes = _sets(part, text)
            keep = (shingles < np.uint64(int(SAMPLED * 2**64))) & np.repeat(_first_of_each(nodes, counts), counts)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[keep].view(np.int64)), pa.array(np.repeat(nodes, counts)[keep])], ["shingle", "node"])


def _chosen_sets(batches: Iterator[pa.RecordBatch], text: str, chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, text, SLICE_BYTES):
            shingles, counts, nodes = _sets(part, text)
            take = _first_of_each(nodes, counts) & maybe_in(chosen, nodes.view(np.uint64))
            values = pa.array(shingles[np.repeat(take, counts)].view(np.int64))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts[take])]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[take]), pa.ListArray.from_arrays(offsets, values)], ["node", "shingles"])


def _shared_shingles(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        keep = maybe_in(shared, values.view(np.uint64))
        owner = np.repeat(np.arange(len(counts)), counts)[keep]
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(values[keep]), pa.array(nodes[owner]), pa.array(counts[owner].astype(np.int32))], ["shingle", "node", "n"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Words are compared without regard to the case of A to Z. A document with fewer than five words has
    its whole sequence as its only shingle. A document without words, or with a null text, has no
    shingle and no partner. component_id is the smallest id that a document reaches by links, its own
    included. Repeated rows give repeated results; a row with a null id takes part, and gets the
    smallest id of its component, or null. An empty table gives an empty result.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    seen = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(lambda b: _describe(b, "text"), f"id {docs.schema[id_col].dataType.simpleString()}, n long, node long"), "sets")
    classes = seen.where("n > 0").groupBy("node").agg(F.min("n").cast("int").alias("n"), F.min("id").alias("least"))
    regions, sets = _regions(texts, classes)
    links = _measured(_to_pivots(regions), sets)
    groups = connected_components(links)
    later = _measured(_unsettled(regions, groups), sets)
    groups = written(_merged(groups, later), "groups")

    # the smallest id of a component, over the classes of equal sets in it
    named = classes.join(groups, "node").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(named, "component").select("node", "component_id")
    least = classes.join(linked, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    return (seen.join(least, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def _regions(texts: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Region members (shingle, node, n, place), and the shingles of each node that has any chance of a partner."""
    sampled = texts.mapInArrow(lambda b: _sampled_shingles(b, "text"), "shingle long, node long")
    alone = sampled.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    # a document with more shingles of its own than a link allows has no partner
    lonely = alone.groupBy("node").agg(F.count("*").alias("own"))
    chosen = classes.join(lonely, "node", "left").where(f"coalesce(own, 0) <= n - {_NEED}").select("node")
    wanted = key_filter(chosen, "node")
    sets = written(texts.mapInArrow(lambda b: _chosen_sets(b, "text", wanted), "node long, shingles array<long>").dropDuplicates(["node"]), "shingles")

    spread = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    spread = written(spread, "spread")
    shared = key_filter(spread, "shingle")
    rows = sets.mapInArrow(lambda b: _shared_shingles(b, shared), "shingle long, node long, n int").join(spread, "shingle")
    own = Window.partitionBy("node")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("spread", "shingle")) - 1
    return written(rows.select("shingle", "node", "n", place.cast("int").alias("place")).where(f"n - place >= {_NEED}"), "regions"), sets


def _possible(a: str, b: str) -> str:
    """Whether two sets that first meet at these places can still share enough."""
    need = f"{PERCENT} * ({a}.n + {b}.n)"
    return f"{100 + PERCENT} * ({a}.n - {a}.place) >= {need} and {100 + PERCENT} * ({b}.n - {b}.place) >= {need}"


def _to_pivots(regions: DataFrame) -> DataFrame:
    """Pairs (a, b) of each region's members and its pivot, the document with the fewest rare shingles."""
    # written, so that the join has two plain inputs, whose hot keys Spark can split
    pivots = written(regions.groupBy("shingle").agg(F.min(F.struct("place", "n", "node")).alias("p"), F.count("*").alias("members"))
                     .where("members > 1").select("shingle", "p.*"), "pivots")
    return (regions.alias("x").join(pivots.alias("p"), "shingle").where("x.node != p.node and " + _possible("x", "p"))
            .select(F.least("x.node", "p.node").alias("a"), F.greatest("x.node", "p.node").alias("b")).distinct())


def _unsettled(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a region that lie in different components and inside each other's window."""
    members = written(regions.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "members")
    mixed = (members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("smallest"),
                                            F.min(F.struct("place", "n", "node", "component")).alias("p"))
             .where("low != high").select("shingle", "smallest", F.col("p.component").alias("main")))
    members = members.join(written(mixed, "mixed"), "shingle")
    # the largest partner that x may have, from the shingles it has left
    widest = f"floor({100 + PERCENT} * (n - place) / {PERCENT}) - n"
    apart = members.where(f"component != main and {widest} >= greatest(smallest, {_NEED})")
    return (apart.alias("x").join(members.alias("y"), "shingle").where("x.component != y.component and " + _possible("x", "y"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs whose similarity is high enough."""
    pairs = written(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = written(sets.join(ends, "node", "left_semi"), "measured")
    both = (pairs.join(needed.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(needed.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return both.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links between them."""
    def named(end: str) -> DataFrame:
        return groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))

    links = written(links.join(named("a"), "a", "left").join(named("b"), "b", "left")
                    .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), "later")
    if links.isEmpty():
        return groups
    joined = connected_components(links).toDF("component", "merged")
    alone = joined.join(groups, "component", "left_anti").select(F.col("component").alias("node"), F.col("merged").alias("component"))
    return (groups.join(joined, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
            .union(alone))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("n_shingles", F.col("n_shingles").cast("long"))
