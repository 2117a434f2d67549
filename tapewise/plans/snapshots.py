"""Snapshot jobs: the flagship per-symbol snapshot and the screens built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.operators.bars import resample_bars, usable_ticks
from tapewise.operators.sessions import assign_sessions, lookback, recent_rows
from tapewise.operators.snapshot import FULL, SNAPSHOT_COLUMNS, snapshot_metrics
from tapewise.plans.common import LOOKBACK_SESSIONS, tables, vendor_lookback


def snapshot_from_bars(bar_feed: DataFrame, instruments: DataFrame, sessions: int = LOOKBACK_SESSIONS,
                       as_of=None) -> DataFrame:
    """Flagship snapshot of every symbol from vendor bars, profile full.

    Versions are deduplicated, the five latest session dates (exchange zone) kept,
    bars cleaned, the gate applied (5 raw, 2 clean), then all metrics computed in
    one aggregate per symbol.
    """
    lb = vendor_lookback(bar_feed, instruments, sessions, as_of=as_of)
    return snapshot_metrics(lb, rules=FULL).select(*SNAPSHOT_COLUMNS)


def snapshot_from_ticks(trade_ticks: DataFrame, instruments: DataFrame, sessions: int = LOOKBACK_SESSIONS,
                        interval: str = "5 minutes") -> DataFrame:
    """Snapshot straight from trades: 5-minute bars, then the flagship rules (every bar is clean)."""
    recent = recent_rows(usable_ticks(trade_ticks), instruments, sessions)
    bars = resample_bars(recent.dropDuplicates(["seq"]), interval)
    dated = assign_sessions(bars.repartition("symbol"), instruments)
    lb = lookback(dated, sessions).withColumn("is_clean", F.lit(True))
    return snapshot_metrics(lb, rules=FULL).select(*SNAPSHOT_COLUMNS)


def snapshot_from_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return snapshot_from_bars(t.bar_feed(), t.instruments())


def snapshot_from_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return snapshot_from_ticks(t.trade_ticks(), t.instruments())


# ---- screens on the snapshot ----------------------------------------------------------------

BREAKOUT_STATUSES = ("Above Range (Bullish)", "Below Range (Bearish)")


def breakout_screen(snapshot: DataFrame, min_rvol: float = 0.0) -> DataFrame:
    """Symbols trading outside their opening range with at least ``min_rvol`` relative volume."""
    return (snapshot.filter(F.col("orb_status").isin(*BREAKOUT_STATUSES) & (F.col("rvol") >= min_rvol))
            .select("symbol", "orb_status", "latest_price", "orb_high", "orb_low", "rvol", "vwap_dev", "ema_dev"))


def top_rvol_symbols(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the highest relative volume (ties by symbol), ranked 1..k.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps k rows);
    only those k rows are ranked.
    """
    order = [F.col("rvol").desc(), F.col("symbol").asc()]
    top = snapshot.select("symbol", "rvol", "latest_price", "orb_status").orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "symbol", "rvol", "latest_price", "orb_status")


def breakout_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakout_screen(snapshot_from_bars_job(spark, data_dir))


def top_rvol_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rvol_symbols(snapshot_from_bars_job(spark, data_dir))
