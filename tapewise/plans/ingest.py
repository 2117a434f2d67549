"""Ingestion jobs: vendor bars to a clean table, merges, coercion views and watchlist scans."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.bars import multi_interval_bars, resample_bars, valid_distinct_ticks
from tapewise.plans.common import output_dir, tables
from tapewise.sources.bar_feed import (accepted_rows, bar_rejects, clean_bars, coerce_numeric, drop_incomplete,
                                       label_versions, quarantine_rows)
from tapewise.sources.bar_store import BarStore
from tapewise.sources.tables import Tables

# Default split between the stored table and the merged batch.
UPSERT_CUTOFF = "2025-06-09 00:00:00"


def ingest_bar_feed(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean bar table and the quarantine table to a new folder; return the clean table as written.

    Every raw row is labelled in one pass (kept clean version, or why not); the
    labelled rows are persisted so both tables come from a single scan.
    """
    labelled = label_versions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_path = os.path.join(out_dir, "clean_bars")
        accepted_rows(labelled).write.parquet(clean_path)
        quarantine_rows(labelled).write.parquet(os.path.join(out_dir, "quarantine"))
    finally:
        labelled.unpersist()
    return raw.sparkSession.read.parquet(clean_path)


def bar_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ingest_bar_feed(t.bar_feed(), output_dir(spark, "bar_feed_ingest"))


def upsert_bars(store: BarStore, existing_raw: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Build the stored table from ``existing_raw``, merge ``batch_raw`` into it, return the table."""
    store.merge(existing_raw, "base")
    store.merge(batch_raw, "next")
    return store.current()


def bar_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    raw = t.bar_feed()
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    store = BarStore(spark, output_dir(spark, "bar_upsert"), t.instruments())
    return upsert_bars(store, raw.filter(F.col("ingested_at") < cutoff), raw.filter(F.col("ingested_at") >= cutoff))


def _store_in_two_batches(t: Tables, root: str) -> BarStore:
    store, raw, cutoff = BarStore(t.spark, root, t.instruments()), t.bar_feed(), F.lit(UPSERT_CUTOFF).cast("timestamp")
    store.merge(raw.filter(F.col("ingested_at") < cutoff), "base")
    store.merge(raw.filter(F.col("ingested_at") >= cutoff), "next")
    return store


def bar_session_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's sessions in the bar store: how many bars, how many clean, and from when to when."""
    return _store_in_two_batches(tables(spark, data_dir), output_dir(spark, "bar_session_index")).sessions()


def bar_store_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar table from a store whose batches were folded into one."""
    store = _store_in_two_batches(tables(spark, data_dir), output_dir(spark, "bar_store_compaction"))
    store.compact()
    return store.current()


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_numeric(tables(spark, data_dir).bar_feed())


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(coerce_numeric(tables(spark, data_dir).bar_feed()))


def bar_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_rejects(tables(spark, data_dir).bar_feed())


def watched_symbols(watchlist: DataFrame, list_id=None) -> DataFrame:
    """Distinct canonical symbols on the watchlists (or one list); blanks dropped."""
    entries = watchlist if list_id is None else watchlist.filter(F.col("list_id") == F.lit(list_id))
    return (entries.select(canonical_symbol("ticker").alias("symbol"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct())


def scan_bars(raw_bars: DataFrame, watchlist: DataFrame, list_id=None) -> DataFrame:
    """Clean bars of watched symbols only. The semi-join runs before deduplication and
    parsing, so unwatched symbols never reach the heavy work."""
    watched = watched_symbols(watchlist, list_id)
    raw = raw_bars.withColumn("symbol", canonical_symbol("symbol")).join(watched, "symbol", "left_semi")
    return clean_bars(raw).select("symbol", "ts", "open", "high", "low", "close", "volume")


def scan_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return scan_bars(t.bar_feed(), t.watchlist_entries())


def resample_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample_bars(valid_distinct_ticks(tables(spark, data_dir).trade_ticks()), "5 minutes")


def multi_interval_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_interval_bars(valid_distinct_ticks(tables(spark, data_dir).trade_ticks()))
