"""Repair of the vendor's bar history from the other sources of bars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.operators.bars import resample_bars, usable_ticks
from tapewise.plans.common import clean_dated_bars, output_dir, tables
from tapewise.plans.monitoring import bar_gaps
from tapewise.sources.bar_feed import VALUE_COLUMNS
from tapewise.sources.payloads import chosen_payload_bars


def payload_bar_of_latest_request(fetches: DataFrame) -> DataFrame:
    """One payload bar per symbol and time: that of the request fetched last (of equals the larger request_id)."""
    fetched = fetches.groupBy("request_id").agg(F.max("fetched_at").alias("_fetched"))
    bars = chosen_payload_bars(fetches).join(fetched, "request_id")
    return bars.groupBy("symbol", "ts").agg(F.max_by(F.struct(*VALUE_COLUMNS), F.struct("_fetched", "request_id", *VALUE_COLUMNS)).alias("_payload"))


def gap_filled_bars(bar_feed: DataFrame, instruments: DataFrame, fetches: DataFrame, trades: DataFrame) -> DataFrame:
    """All clean vendor bars, and a row for each bar missing between a session's first and last.

    ``source`` says where the values come from: ``feed``, else ``payload``, else ``trades``; a bar that no source
    has is ``missing``, with null values. A bar is taken whole from one source.
    """
    columns = ["symbol", "ts", "session_date", *VALUE_COLUMNS]
    feed = clean_dated_bars(bar_feed, instruments).select(*columns, F.lit("feed").alias("source"))
    gaps = bar_gaps(bar_feed, instruments).select("symbol", "ts", "session_date")
    # the days with gaps are few, and only trades in missing bars are built into bars
    wanted = gaps.select("symbol", F.col("ts").alias("_bar"))
    bar_start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 300) * 300)
    in_gaps = usable_ticks(trades).withColumn("_bar", bar_start).join(wanted, ["symbol", "_bar"], "left_semi").drop("_bar").dropDuplicates(["seq"])
    traded = resample_bars(in_gaps).select("symbol", "ts", F.struct(*VALUE_COLUMNS).alias("_traded"))
    filled = gaps.join(payload_bar_of_latest_request(fetches), ["symbol", "ts"], "left").join(traded, ["symbol", "ts"], "left")
    source = F.when(F.col("_payload").isNotNull(), "payload").when(F.col("_traded").isNotNull(), "trades").otherwise("missing")
    values = filled.withColumn("_v", F.coalesce("_payload", "_traded"))
    return feed.unionByName(values.select("symbol", "ts", "session_date", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS], source.alias("source")))


def gap_filled_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired history as written; the bars that stay missing are listed beside it."""
    t, root = tables(spark, data_dir), output_dir(spark, "gap_filled_bars")
    gap_filled_bars(t.bar_feed(), t.instruments(), t.chart_fetches(), t.trade_ticks()).write.parquet(os.path.join(root, "bars"))
    bars = spark.read.parquet(os.path.join(root, "bars"))
    bars.where("source = 'missing'").select("symbol", "session_date", "ts").write.parquet(os.path.join(root, "missing"))
    return bars
