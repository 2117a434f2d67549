"""Indicator jobs over each symbol's lookback bars.

Per-bar series (true range, ATR, session VWAP, EMA, the combined panel) and
per-symbol figures (latest bar, relative volume, opening range, trend,
deviations, range status). Per-symbol figures reuse the snapshot aggregate
without the gate, so each is one pass over the lookback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.functions import integer_part
from tapewise.operators.bars import valid_distinct_ticks
from tapewise.operators.charts import charted_trend
from tapewise.operators.indicators import (ATR_BARS, EMA_SPAN, ema_series, with_atr, with_ema,
                                           with_session_vwap, with_true_range)
from tapewise.operators.sessions import assign_sessions, latest_session, lookback, session_order
from tapewise.operators.snapshot import FULL, SnapshotRules, r2, r4, snapshot_metrics
from tapewise.plans.common import clean_dated_bars, lookback_bars, tables, vendor_lookback

BAR_VALUES = ("open", "high", "low", "close", "volume")


# ---- per-bar series -------------------------------------------------------------------------

def true_range_series(bars: DataFrame) -> DataFrame:
    return with_true_range(bars).select("symbol", "ts", "prev_close", "true_range")


def atr_series(bars: DataFrame, n: int = ATR_BARS) -> DataFrame:
    return with_atr(with_true_range(bars), n).select("symbol", "ts", "atr")


def session_vwap(bars: DataFrame) -> DataFrame:
    return with_session_vwap(bars).select("symbol", "ts", "session_date", "typical_price", "cum_volume", "vwap")


def indicator_panel(bars: DataFrame, atr_n: int = ATR_BARS, span: int = EMA_SPAN) -> DataFrame:
    """Every lookback bar with true range, ATR, session VWAP and EMA side by side."""
    windowed = with_session_vwap(with_atr(with_true_range(bars), atr_n)).select(
        "symbol", "ts", *BAR_VALUES, "session_date", "true_range", "atr", "vwap")
    return with_ema(windowed, span)


# ---- per-symbol figures ---------------------------------------------------------------------

def symbol_figures(bar_feed: DataFrame, instruments: DataFrame, rules: SnapshotRules = FULL) -> DataFrame:
    """Snapshot metrics of every symbol with lookback bars, without the gate."""
    return snapshot_metrics(vendor_lookback(bar_feed, instruments), rules=rules, gate=False)


def latest_bar(figures: DataFrame) -> DataFrame:
    return figures.select("symbol", "latest_price", "last_high", "last_low",
                          integer_part("last_volume").alias("last_volume"))


def relative_volume(figures: DataFrame) -> DataFrame:
    return figures.select("symbol", "avg_volume", "rvol")


def vwap_deviation(figures: DataFrame) -> DataFrame:
    return figures.select("symbol", "latest_price", "vwap", "vwap_dev")


def ema_deviation(figures: DataFrame) -> DataFrame:
    return figures.select("symbol", "latest_price", "ema", "ema_dev")


def orb_status(figures: DataFrame) -> DataFrame:
    return figures.select("symbol", F.col("n_bars").cast("long").alias("n_bars"), "orb_high", "orb_low",
                          "latest_price", "orb_status")


def opening_range(bars: DataFrame, n: int = 6) -> DataFrame:
    """Per symbol and session: bar count and the rounded extremes of its first n bars."""
    first_n = F.row_number().over(session_order()) <= n
    return (bars.withColumn("_in_range", first_n)
            .groupBy("symbol", "session_date").agg(
                F.count(F.lit(1)).alias("n_bars"),
                r4(F.max(F.when(F.col("_in_range"), F.col("high")))).alias("orb_high"),
                r4(F.min(F.when(F.col("_in_range"), F.col("low")))).alias("orb_low")))


def trend_direction(bars: DataFrame, strict: bool = False) -> DataFrame:
    """Direction of the latest session's move: up when last close >= first close."""
    return charted_trend(latest_session(bars), strict)


def daily_bars(dated_bars: DataFrame) -> DataFrame:
    """One bar per symbol and session: first open, extremes, last close, volume and VWAP."""
    tp_v = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0) * F.col("volume")
    return dated_bars.groupBy("symbol", "session_date").agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.try_divide(F.sum(tp_v), F.sum("volume")).alias("vwap"))


# ---- jobs -----------------------------------------------------------------------------------

def _lookback_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lookback_bars(t.bar_feed(), t.instruments())


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return symbol_figures(t.bar_feed(), t.instruments())


def true_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return true_range_series(_lookback_bars(spark, data_dir))


def atr_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return atr_series(_lookback_bars(spark, data_dir))


def session_vwap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_vwap(_lookback_bars(spark, data_dir))


def ema_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ema_series(_lookback_bars(spark, data_dir))


def indicator_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_panel(_lookback_bars(spark, data_dir))


def latest_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_bar(_figures(spark, data_dir))


def relative_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relative_volume(_figures(spark, data_dir))


def vwap_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vwap_deviation(_figures(spark, data_dir))


def ema_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ema_deviation(_figures(spark, data_dir))


def orb_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orb_status(_figures(spark, data_dir))


def opening_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening_range(_lookback_bars(spark, data_dir))


def rvol_by_time_of_day(lookback_rows: DataFrame) -> DataFrame:
    """Volume of the latest session's bars against earlier sessions at the same time of the exchange's day.

    The mean over all bars calls every opening busy; this one doesn't. usual_volume is the mean of the earlier
    sessions in the lookback, and n_sessions how many of their bars it has. rvol is null without any volume to compare with.
    """
    minute = F.date_format(F.from_utc_timestamp("ts", F.col("tz")), "HH:mm")
    same = Window.partitionBy("symbol", "_minute").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    rows = lookback_rows.filter("is_clean").withColumns({"_minute": minute, "_day": F.unix_date("session_date")})
    rows = rows.withColumns({"usual_volume": F.avg("volume").over(same), "n_sessions": F.count("volume").over(same)})
    return rows.filter(F.col("session_rank") == 1).select(
        "symbol", "ts", "volume", "usual_volume", "n_sessions",
        F.when(F.col("usual_volume") > 0, r2(F.col("volume") / F.col("usual_volume"))).alias("rvol"))


def rvol_by_time_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return rvol_by_time_of_day(vendor_lookback(t.bar_feed(), t.instruments()))


def trend_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_direction(_lookback_bars(spark, data_dir))


def daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return daily_bars(clean_dated_bars(t.bar_feed(), t.instruments()))


def latest_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return (latest_session(clean_dated_bars(t.bar_feed(), t.instruments()))
            .select("symbol", "ts", *BAR_VALUES, "session_date"))


def lookback_sessions(clean_dated: DataFrame, sessions: int = 5, as_of=None) -> DataFrame:
    """Clean bars of each symbol's ``sessions`` latest session dates at or before ``as_of``."""
    return lookback(clean_dated, sessions, as_of=as_of).select("symbol", "ts", *BAR_VALUES, "session_date",
                                                               "session_rank")


def lookback_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return lookback_sessions(clean_dated_bars(t.bar_feed(), t.instruments()))


def assign_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    ticks = valid_distinct_ticks(t.trade_ticks(), columns=("seq", "symbol", "ts"))
    return assign_sessions(ticks, t.instruments()).select("seq", "symbol", "ts", "tz", "session_date")
