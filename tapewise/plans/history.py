"""Snapshots through time: point in time, end of every session, after every bar, and refreshes.

Replaying history never loops on the driver, and reads each bar once: what a
session adds to the snapshots of later ones is a small state, and the states of
a lookback combine (see ``operators.session_state``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.as_of import snapshots_as_of
from tapewise.operators.enrichment import stated_rating
from tapewise.operators.session_state import bar_states, number_sessions, snapshots_of_states
from tapewise.operators.sessions import assign_sessions
from tapewise.operators.snapshot import FULL, SNAPSHOT_COLUMNS, SnapshotRules, snapshot_metrics
from tapewise.plans.common import LOOKBACK_SESSIONS, kept_lookback, output_dir, tables
from tapewise.plans.snapshots import snapshot_from_bars
from tapewise.sources.bar_feed import is_complete, latest_versions
from tapewise.sources.bar_store import BarStore
from tapewise.sources.batches import write_batch

# Defaults of the replay jobs.
POINT_IN_TIME = "2025-06-11 16:00:00"
REFRESH_CUTOFF = "2025-06-09 00:00:00"
BAR_MINUTES = 5


def snapshot_point_in_time(bar_feed: DataFrame, instruments: DataFrame, as_of: str = POINT_IN_TIME,
                           bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """The flagship snapshot as it stood at ``as_of``: only rows ingested by then, of bars closed by then."""
    cutoff = F.lit(as_of).cast("timestamp")
    closed = F.col("ts") <= cutoff - F.make_interval(mins=F.lit(bar_minutes))
    known = bar_feed.filter((F.col("ingested_at") <= cutoff) & closed)
    return snapshot_from_bars(known, instruments)


def _bar_states(bar_feed: DataFrame, instruments: DataFrame, sessions: int, rules: SnapshotRules) -> DataFrame:
    kept = latest_versions(bar_feed, cluster_by_symbol=True).withColumn("is_clean", is_complete())
    return bar_states(number_sessions(assign_sessions(kept, instruments)), sessions, rules)


def snapshot_backtest(bar_feed: DataFrame, instruments: DataFrame, sessions: int = LOOKBACK_SESSIONS,
                      rules: SnapshotRules = FULL) -> DataFrame:
    """The flagship snapshot as of the end of every session that holds a clean bar."""
    # unusable bars at a session's end count as received
    ends = _bar_states(bar_feed, instruments, sessions, rules).where("is_last").withColumn("n_raw", F.col("n_raw_session"))
    return snapshots_of_states(ends, rules).select("symbol", "session_date", *SNAPSHOT_COLUMNS[1:])


def snapshot_every_bar(bar_feed: DataFrame, instruments: DataFrame, sessions: int = LOOKBACK_SESSIONS,
                       rules: SnapshotRules = FULL) -> DataFrame:
    """The flagship snapshot as it stood after every clean bar, per (symbol, ts)."""
    return snapshots_of_states(_bar_states(bar_feed, instruments, sessions, rules), rules).select("symbol", "ts", *SNAPSHOT_COLUMNS[1:])


def reply_context(replies: DataFrame, bar_feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every reply of profile full with the rating it states and the metrics as known when it was requested.

    Metrics are null where there was too little to analyse.
    """
    asked = replies.where("profile = 'full'").select("reply_id", "symbol", "requested_at", stated_rating().alias("technical_rating"))
    known = snapshots_as_of(bar_feed, instruments, asked.withColumnRenamed("requested_at", "as_of")).withColumnRenamed("as_of", "requested_at")
    return asked.join(known, ["symbol", "requested_at"], "left").select("reply_id", "symbol", "requested_at", "technical_rating", *SNAPSHOT_COLUMNS[1:])


def snapshot_of_versions(kept: DataFrame, instruments: DataFrame) -> DataFrame:
    """The flagship snapshot from deduplicated bar versions (``usable`` marks clean ones)."""
    lb = kept_lookback(kept.drop("usable"), instruments)
    return snapshot_metrics(lb, rules=FULL).select(*SNAPSHOT_COLUMNS)


def refresh_snapshot(store: BarStore, instruments: DataFrame, stored: DataFrame, batch_raw: DataFrame,
                     batch_id, out_path: str) -> DataFrame:
    """Merge a batch of vendor rows and bring the stored snapshot up to date.

    Only symbols named in the batch are recomputed, from the dates of their lookbacks in the store; the other
    stored rows are carried over untouched. The result is a batch of the table ``out_path`` (see
    ``sources.batches``), so a refresh that runs again replaces its own earlier result.
    """
    store.merge(batch_raw, batch_id)
    touched = (batch_raw.select(canonical_symbol("symbol").alias("symbol"))
               .filter(F.col("symbol") != "").distinct())
    fresh = snapshot_of_versions(store.lookback(LOOKBACK_SESSIONS, touched), instruments)
    return write_batch(stored.join(touched, "symbol", "left_anti").unionByName(fresh), out_path, batch_id)


# ---- jobs -----------------------------------------------------------------------------------

def snapshot_point_in_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return snapshot_point_in_time(t.bar_feed(), t.instruments())


def reply_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reply_context(t.model_replies(), t.bar_feed(), t.instruments())


def snapshot_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return snapshot_backtest(t.bar_feed(), t.instruments())


def snapshot_every_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return snapshot_every_bar(t.bar_feed(), t.instruments())


def snapshot_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    raw, instruments = t.bar_feed(), t.instruments()
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp")
    root = output_dir(spark, "snapshot_refresh")
    store = BarStore(spark, os.path.join(root, "bars"), instruments)
    store.merge(raw.filter(F.col("ingested_at") < cutoff), "base")
    snapshots = os.path.join(root, "snapshots")
    stored = write_batch(snapshot_of_versions(store.lookback(LOOKBACK_SESSIONS), instruments), snapshots, "base")
    return refresh_snapshot(store, instruments, stored, raw.filter(F.col("ingested_at") >= cutoff), "next", snapshots)
