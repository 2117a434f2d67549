"""Trade stream jobs: distinct trades, 5-minute bars, session VWAP and snapshots."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.functions import canonical_symbol
from tapewise.operators.bars import BAR_COLUMNS, bucket_start, interval_micros, is_valid_price
from tapewise.operators.indicators import with_session_vwap
from tapewise.operators.sessions import assign_sessions, lookback
from tapewise.operators.snapshot import FULL, SNAPSHOT_COLUMNS, snapshot_metrics
from tapewise.sources.batches import read_batches, write_batch
from tapewise.sources.tables import TRADE_TICKS
from tapewise.streaming.common import latest_rows, read_stream, run_to_end, write_metrics

_USABLE = "valid and symbol != ''"

LANDED = T.StructType([*TRADE_TICKS.fields, T.StructField("valid", T.BooleanType()),
                       T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])


def landed_near(batch: DataFrame, batch_id: int, trades_dir: str) -> DataFrame:
    """The trades of earlier batches among which this batch's repeated deliveries are.

    Deliveries of one trade share ``seq`` and ``ts``, so only the days that the batch touches are searched, and
    there only its range of ``seq``. Numbers mostly rise with time, so Parquet skips most of what has landed.
    """
    days = batch.groupBy(F.to_date("ts").alias("day")).agg(F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
    touched = [(F.col("day") == F.lit(d["day"])) & F.col("seq").between(d["low"], d["high"]) for d in days]
    return read_batches(batch.sparkSession, trades_dir, LANDED).where(reduce(or_, touched, F.lit(False)) & (F.col("batch") < batch_id))


def land_new_trades(batch: DataFrame, batch_id: int, trades_dir: str) -> DataFrame:
    """Add a micro-batch's trades to the table of distinct trades; returns those that it had not yet.

    A repeated delivery is found however late it arrives. The batch is compared with earlier batches only, so
    one that is run again after a stop gives the same rows.
    """
    new = (batch.withColumn("symbol", canonical_symbol("symbol")).withColumn("valid", F.coalesce(is_valid_price(), F.lit(False)))
           .withColumn("day", F.to_date("ts")).dropDuplicates(["seq"]))
    if batch_id > 0:
        new = new.join(landed_near(batch, batch_id, trades_dir).select("seq"), "seq", "left_anti")
    return write_batch(new.select(*LANDED.names[:-2], "day"), trades_dir, batch_id, "day")


def landed_trades(spark: SparkSession, trades_dir: str) -> DataFrame:
    return read_batches(spark, trades_dir, LANDED).drop("batch", "day")


def tick_stream_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Land the trade stream as distinct trades with a validity flag; restartable, exactly once.

    No trade is dropped for being late or bad.
    """
    ticks = read_stream(spark, source_dir, TRADE_TICKS, files_per_batch)
    run_to_end(ticks.writeStream.foreachBatch(lambda batch, batch_id: land_new_trades(batch, batch_id, out_dir) and None), checkpoint)
    return landed_trades(spark, out_dir)


def partial_bars(ticks: DataFrame) -> DataFrame:
    """Bars of one batch of distinct trades, with the (ts, seq) keys of their first and last
    trade so that partial bars of the same window combine exactly later."""
    order = F.struct("ts", "seq")
    return (ticks.withColumn("_bar", bucket_start("ts", interval_micros("5 minutes")))
            .groupBy("symbol", "_bar").agg(
                F.min(order).alias("open_key"), F.min_by("price", order).alias("open"),
                F.max(order).alias("close_key"), F.max_by("price", order).alias("close"),
                F.max("price").alias("high"), F.min("price").alias("low"),
                F.sum(F.coalesce(F.col("size"), F.lit(0.0))).alias("volume"),
                F.count(F.lit(1)).alias("n_ticks"))
            .withColumnRenamed("_bar", "ts"))


def combine_partial_bars(partials: DataFrame) -> DataFrame:
    return partials.groupBy("symbol", "ts").agg(
        F.min_by("open", "open_key").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"), F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks")).select(*BAR_COLUMNS)


def tick_stream_bars(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     on_batch=None, files_per_batch: int = 1) -> DataFrame:
    """5-minute bars kept current from the trade stream, late and repeated trades tolerated.

    Each micro-batch lands the trades that are new and writes their partial bars under its batch id; the bar
    table combines the partials of every window exactly, so a late trade still lands in its bar, and a batch
    that is run again replaces its own partials. ``<out_dir>/late_ticks`` holds how many usable trades the
    bars leave out after each run, counted from both tables.
    """
    partial_root, trades_dir = os.path.join(out_dir, "partials"), os.path.join(out_dir, "trades")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = land_new_trades(batch, batch_id, trades_dir)
        partials = write_batch(partial_bars(new.where(_USABLE)), partial_root, batch_id)
        if on_batch is not None:
            on_batch(partials, batch_id)

    run_to_end(read_stream(spark, source_dir, TRADE_TICKS, files_per_batch).writeStream.foreachBatch(sink), checkpoint)
    in_bars = read_batches(spark, partial_root).agg(F.coalesce(F.sum("n_ticks"), F.lit(0))).first()[0]
    usable = landed_trades(spark, trades_dir).where(_USABLE).count()
    write_metrics(spark, os.path.join(out_dir, "late_ticks"), late_ticks_left_out=usable - in_bars)
    return current_stream_bars(spark, out_dir)


def current_stream_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return combine_partial_bars(read_batches(spark, os.path.join(out_dir, "partials")).drop("batch"))


def session_vwap_stream(spark: SparkSession, source_dir: str, instruments: DataFrame, out_dir: str,
                        checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Running session VWAP of every streamed bar, recomputed for the sessions each batch touches."""
    vwap_root = os.path.join(out_dir, "vwap")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = assign_sessions(batch.select("symbol", "ts"), instruments).select("symbol", "session_date").distinct()
        bars = assign_sessions(current_stream_bars(spark, out_dir), instruments)
        bars = bars.join(touched, ["symbol", "session_date"], "left_semi")
        rows = with_session_vwap(bars).select("symbol", "ts", "session_date", "cum_volume", "vwap")
        write_batch(rows, vwap_root, batch_id)

    tick_stream_bars(spark, source_dir, out_dir, checkpoint, refresh, files_per_batch)
    return latest_rows(spark, vwap_root, ["symbol", "ts"])


def snapshot_stream(spark: SparkSession, source_dir: str, instruments: DataFrame, out_dir: str,
                    checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Every symbol's snapshot kept current: each batch recomputes the symbols it touched."""
    snap_root = os.path.join(out_dir, "snapshots")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("symbol").distinct()
        bars = current_stream_bars(spark, out_dir).join(touched, "symbol", "left_semi")
        lb = lookback(assign_sessions(bars, instruments), 5).withColumn("is_clean", F.lit(True))
        everyone = snapshot_metrics(lb, rules=FULL, gate=False)
        gated = (everyone.select("symbol", *SNAPSHOT_COLUMNS[1:], "n_raw")
                 .withColumn("passes", F.col("n_raw") >= FULL.min_raw).drop("n_raw"))
        write_batch(gated, snap_root, batch_id)

    tick_stream_bars(spark, source_dir, out_dir, checkpoint, refresh, files_per_batch)
    return latest_rows(spark, snap_root, ["symbol"]).filter(F.col("passes")).select(*SNAPSHOT_COLUMNS)
