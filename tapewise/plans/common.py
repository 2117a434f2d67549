"""Shared building blocks of the jobs: clean lookback bars and output locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.sessions import assign_sessions, lookback, recent_rows
from tapewise.session import checkpoint_dir, ensure_settings
from tapewise.sources.bar_feed import drop_incomplete, is_complete, latest_versions
from tapewise.sources.tables import Tables

LOOKBACK_SESSIONS = 5


def vendor_lookback(bar_feed: DataFrame, instruments: DataFrame | None, sessions: int = LOOKBACK_SESSIONS,
                    tz: str | None = None, as_of=None) -> DataFrame:
    """Kept bar versions of each symbol's latest ``sessions`` session dates, before cleaning.

    Older dates are left out before anything is parsed or shuffled. The lookback is taken
    on the deduplicated raw rows (as a provider's range would be), and ``is_clean`` marks the bars that survive cleaning. The rows are
    clustered by symbol once; every later window and the per-symbol aggregate reuse it.
    """
    named = bar_feed.withColumn("symbol", canonical_symbol("symbol"))
    kept = latest_versions(recent_rows(named, instruments, sessions, as_of, tz), cluster_by_symbol=True)
    return kept_lookback(kept, instruments, sessions, tz, as_of)


def kept_lookback(kept: DataFrame, instruments: DataFrame | None, sessions: int = LOOKBACK_SESSIONS,
                  tz: str | None = None, as_of=None) -> DataFrame:
    """The lookback of already deduplicated bar versions (one row per symbol and ts)."""
    dated = assign_sessions(kept, instruments, tz=tz)
    return lookback(dated, sessions, as_of=as_of).withColumn("is_clean", is_complete())


def lookback_bars(bar_feed: DataFrame, instruments: DataFrame | None, sessions: int = LOOKBACK_SESSIONS,
                  tz: str | None = None) -> DataFrame:
    """Clean bars of each symbol's lookback: symbol, ts, values, session_date, session_rank."""
    return (vendor_lookback(bar_feed, instruments, sessions, tz).filter(F.col("is_clean"))
            .select("symbol", "ts", "open", "high", "low", "close", "volume", "session_date", "session_rank"))


def clean_dated_bars(bar_feed: DataFrame, instruments: DataFrame | None) -> DataFrame:
    """All clean bars with their exchange-zone session date."""
    return assign_sessions(drop_incomplete(latest_versions(bar_feed, cluster_by_symbol=True)), instruments)


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """Raw tables of a data folder, with the session's settings in place."""
    ensure_settings(spark)
    return Tables(spark, data_dir)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a job, under the shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a local
    session without it gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = checkpoint_dir(spark, tempfile.mkdtemp(prefix="tapewise-"))
    return os.path.join(root, "tapewise", job, f"run-{uuid.uuid4().hex}")
