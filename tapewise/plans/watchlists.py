"""Watchlist jobs: canonical symbols, data-quality verdicts and per-list snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.snapshot import FULL, snapshot_metrics
from tapewise.plans.common import tables, vendor_lookback
from tapewise.plans.ingest import watched_symbols

# Profile, session zone and minimum bar counts (raw, clean) each report profile needs.
PROFILE_GATES = (
    ("full", "exchange", 5, 2),
    ("mobile", "utc", 0, 5),
    ("basic", "utc", 1, 0),
)


def normalize_symbols(watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Canonical symbol per watchlist entry, and whether the instrument master knows it."""
    known = instruments.select("symbol").distinct().withColumn("known", F.lit(True))
    entries = (watchlist.select("entry_id", "list_id", canonical_symbol("ticker").alias("symbol"))
               .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    return (entries.join(known, "symbol", "left")
            .select("entry_id", "list_id", "symbol", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def _gate_counts(bar_feed: DataFrame, instruments: DataFrame, symbols: DataFrame, zone: str) -> DataFrame:
    raw = bar_feed.withColumn("symbol", canonical_symbol("symbol")).join(symbols, "symbol", "left_semi")
    lb = vendor_lookback(raw, instruments, tz=None if zone == "exchange" else "UTC")
    return lb.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_raw"), F.count_if("is_clean").alias("n_clean"))


def verdict_expr(min_raw, min_clean) -> F.Column:
    return (F.when(F.col("n_raw") == 0, F.lit("no_data"))
            .when(F.col("n_raw") < min_raw, F.lit("too_few_raw"))
            .when(F.col("n_clean") < min_clean, F.lit("too_few_clean"))
            .otherwise(F.lit("ok")))


def quality_gate(watchlist: DataFrame, bar_feed: DataFrame, instruments: DataFrame,
                 profiles=PROFILE_GATES) -> DataFrame:
    """A verdict per watched symbol and profile instead of a failed job."""
    symbols = watched_symbols(watchlist)
    parts = []
    for zone in sorted({z for _, z, _, _ in profiles}):
        counts = _gate_counts(bar_feed, instruments, symbols, zone)
        for name, z, min_raw, min_clean in profiles:
            if z != zone:
                continue
            rows = (symbols.join(counts, "symbol", "left")
                    .select("symbol", F.lit(name).alias("profile"),
                            F.coalesce(F.col("n_raw"), F.lit(0)).cast("long").alias("n_raw"),
                            F.coalesce(F.col("n_clean"), F.lit(0)).cast("long").alias("n_clean")))
            parts.append(rows.withColumn("verdict", verdict_expr(min_raw, min_clean)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watchlist_snapshot(watchlist: DataFrame, bar_feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each (list, symbol) once, with its full-profile verdict and, when ok, its snapshot."""
    entries = (watchlist.select("list_id", canonical_symbol("ticker").alias("symbol"))
               .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct())
    symbols = entries.select("symbol").distinct()
    raw = bar_feed.withColumn("symbol", canonical_symbol("symbol")).join(symbols, "symbol", "left_semi")
    lb = vendor_lookback(raw, instruments)
    counts = lb.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_raw"), F.count_if("is_clean").alias("n_clean"))
    snap = snapshot_metrics(lb, rules=FULL, gate=True).select(
        "symbol", "latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status")
    out = (entries.join(counts, "symbol", "left")
           .withColumn("n_raw", F.coalesce("n_raw", F.lit(0)))
           .withColumn("n_clean", F.coalesce("n_clean", F.lit(0)))
           .withColumn("verdict", verdict_expr(FULL.min_raw, FULL.min_clean))
           .join(snap, "symbol", "left"))
    ok = F.col("verdict") == "ok"
    metrics = ["latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status"]
    return out.select("list_id", "symbol", "verdict", *[F.when(ok, F.col(m)).alias(m) for m in metrics])


def normalize_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return normalize_symbols(t.watchlist_entries(), t.instruments())


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality_gate(t.watchlist_entries(), t.bar_feed(), t.instruments())


def watchlist_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return watchlist_snapshot(t.watchlist_entries(), t.bar_feed(), t.instruments())
