"""Vendor bar stream jobs: the clean bar table kept current, and opening-range alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.sessions import assign_sessions
from tapewise.operators.snapshot import orb_status_expr, r4
from tapewise.sources.bar_store import BarStore
from tapewise.sources.batches import read_batches, write_batch
from tapewise.sources.tables import BAR_FEED
from tapewise.streaming.common import read_stream, run_to_end


def bar_stream_upsert(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                      on_batch=None, instruments: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch of vendor rows into the clean bar store (see ``BarStore``).

    A version never replaces a later one, whatever order the batches arrive in;
    rejected versions are quarantined per batch.
    """
    store = BarStore(spark, store_dir, instruments)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)
        if on_batch is not None:
            on_batch(store, batch, batch_id)

    run_to_end(read_stream(spark, source_dir, BAR_FEED, files_per_batch).writeStream.foreachBatch(merge), checkpoint)
    return store.current()


def orb_status_changes(clean_dated: DataFrame, orb_bars: int = 6) -> DataFrame:
    """Bars where the opening-range status differs from the previous bar's in the session
    (a session's first bar always counts), judging each bar as if it were the last."""
    w = Window.partitionBy("symbol", "session_date").orderBy("ts")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_n = F.col("_rn") <= orb_bars
    judged = (clean_dated.withColumn("_rn", F.row_number().over(w))
              .withColumn("_high", r4(F.max(F.when(first_n, F.col("high"))).over(running)))
              .withColumn("_low", r4(F.min(F.when(first_n, F.col("low"))).over(running))))
    status = orb_status_expr(F.col("_rn"), r4(F.col("close")), F.col("_high"), F.col("_low"), orb_bars)
    judged = judged.withColumn("orb_status", status)
    changed = judged.withColumn("_prev", F.lag("orb_status").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("orb_status")))
    return changed.select("symbol", "session_date", "ts", "close", "orb_status")


def orb_status_changes_stream(spark: SparkSession, source_dir: str, instruments: DataFrame, out_dir: str,
                              checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Range-status alerts kept current from the vendor bar stream.

    Each micro-batch is merged into the bar store, then the alerts of the sessions
    it touched are recomputed from the store's clean bars.
    """
    alerts_root = os.path.join(out_dir, "alerts")

    def refresh(store: BarStore, batch: DataFrame, batch_id: int) -> None:
        touched = assign_sessions(batch.select(canonical_symbol("symbol").alias("symbol"), "ts"), instruments) \
            .select("symbol", "session_date").distinct()
        dates = [row[0] for row in touched.select("session_date").distinct().collect()]
        clean = assign_sessions(store.current(dates), instruments).join(touched, ["symbol", "session_date"], "left_semi")
        session_rows = orb_status_changes(clean).withColumn("_present", F.lit(True))
        # every touched session is rewritten whole: its alerts replace the earlier ones
        marker = touched.withColumn("ts", F.lit(None).cast("timestamp"))
        write_batch(session_rows.unionByName(marker, allowMissingColumns=True), alerts_root, batch_id)

    bar_stream_upsert(spark, source_dir, os.path.join(out_dir, "bars"), checkpoint, refresh, instruments, files_per_batch)
    rows = read_batches(spark, alerts_root).withColumn("batch", F.col("batch").cast("long"))
    newest = rows.groupBy("symbol", "session_date").agg(F.max("batch").alias("batch"))
    current = rows.join(newest, ["symbol", "session_date", "batch"])
    return current.filter(F.col("_present")).select("symbol", "session_date", "ts", "close", "orb_status")
