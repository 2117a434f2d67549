"""Feed monitoring: repeated and late trades, delay quantiles, coverage and bar gaps.

Trade reports never put a whole symbol into one task: a heavily traded symbol
can hold a large share of all trades, so work is keyed by (symbol, seq),
(symbol, time bucket) or pre-aggregated before any per-symbol step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol
from tapewise.operators.bars import bucket_start, interval_micros, is_valid_price
from tapewise.operators.sessions import assign_sessions
from tapewise.plans.common import clean_dated_bars, tables

# Arrival-time bucket for the out-of-order scan: bounds the rows one task sees per symbol.
ARRIVAL_BUCKET = "1 minute"
# Trades that one task sorts in the lateness report: more trades give more tasks, not larger ones.
TRADES_PER_TASK = 250_000


def _normalized_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("symbol", canonical_symbol("symbol"))


def tick_duplicate_report(ticks: DataFrame) -> DataFrame:
    """Per symbol: rows delivered, distinct trades, repeats and the most copies of one trade."""
    per_trade = _normalized_ticks(ticks).groupBy("symbol", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    return per_trade.groupBy("symbol").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_trades"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.max("_copies").cast("long").alias("max_copies"))


def delay_seconds() -> F.Column:
    return (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def tick_lateness_report(ticks: DataFrame, instruments: DataFrame, bucket: str = ARRIVAL_BUCKET) -> DataFrame:
    """Per symbol and session: trades, late arrivals, the largest delay and out-of-order trades.

    A trade is out of order when some trade of its symbol arrived strictly earlier
    with a later ``ts``. The running maximum of ``ts`` by arrival is computed per
    (symbol, arrival bucket) and combined with the maximum of all earlier buckets,
    a small per-symbol table, so no task holds a whole symbol.
    """
    step = interval_micros(bucket)
    recv_us = F.unix_micros("recv_ts")
    tasks = ticks.count() // TRADES_PER_TASK + 1
    ticks = (_normalized_ticks(ticks).select("seq", "symbol", "ts", "recv_ts")
             .withColumn("_bucket", recv_us - F.pmod(recv_us, F.lit(step)))
             .repartition(tasks, "symbol", "_bucket")
             # copies of a trade are identical rows, so they share symbol and bucket
             .dropDuplicates(["symbol", "_bucket", "seq"])
             .withColumn("_recv_us", recv_us))
    within = Window.partitionBy("symbol", "_bucket").orderBy("_recv_us").rangeBetween(Window.unboundedPreceding, -1)
    ticks = ticks.withColumn("_max_before_in_bucket", F.max("ts").over(within))
    bucket_max = ticks.groupBy("symbol", "_bucket").agg(F.max("ts").alias("_bucket_max"))
    earlier = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.withColumn("_max_before_bucket", F.max("_bucket_max").over(earlier)).drop("_bucket_max")
    flagged = (ticks.join(prefix, ["symbol", "_bucket"], "left")
               .withColumn("_max_before", F.greatest("_max_before_in_bucket", "_max_before_bucket"))
               .withColumn("_out_of_order", F.col("ts") < F.col("_max_before")))
    dated = assign_sessions(flagged, instruments)
    delay = delay_seconds()
    return dated.groupBy("symbol", "session_date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(delay > 60).alias("n_late_1m"),
        F.count_if(delay > 3600).alias("n_late_1h"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(F.coalesce(F.col("_out_of_order"), F.lit(False))).alias("n_out_of_order"))


def tick_delay_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per venue: exact trade count and approximate median and 99th percentile of delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per venue, combined
    map-side; rank error is at most n / accuracy.
    """
    distinct = ticks.select("seq", "venue", "ts", "recv_ts").dropDuplicates(["seq"])
    q = F.percentile_approx(delay_seconds(), [0.5, 0.99], accuracy)
    return (distinct.groupBy("venue").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("_q"))
            .select("venue", "n_trades", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")))


def _count_by_symbol(df: DataFrame, name: str, distinct_col: str | None = None) -> DataFrame:
    df = df.withColumn("symbol", canonical_symbol("symbol"))
    if distinct_col is None:
        return df.groupBy("symbol").agg(F.count(F.lit(1)).alias(name))
    per_key = df.groupBy("symbol", distinct_col).agg(F.lit(1).alias("_one"))
    return per_key.groupBy("symbol").agg(F.count(F.lit(1)).alias(name))


def symbol_coverage(instruments: DataFrame, ticks: DataFrame, bar_feed: DataFrame, fetches: DataFrame,
                    replies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For every listed instrument, how much data each source holds (zero when none)."""
    bars = clean_dated_bars(bar_feed, instruments).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_clean_bars"), F.countDistinct("session_date").alias("n_sessions"))
    parts = [
        _count_by_symbol(ticks.select("symbol", "seq"), "n_trades", "seq"),
        bars,
        _count_by_symbol(fetches.select("symbol", "request_id"), "n_requests", "request_id"),
        _count_by_symbol(replies.select("symbol"), "n_replies"),
        _count_by_symbol(watchlist.select(F.col("ticker").alias("symbol")).filter(F.col("symbol").isNotNull()),
                         "n_watch_entries"),
    ]
    out = instruments.select("symbol")
    for part in parts:
        out = out.join(part, "symbol", "left")
    counts = ["n_trades", "n_clean_bars", "n_sessions", "n_requests", "n_replies", "n_watch_entries"]
    return out.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def bar_gaps(bar_feed: DataFrame, instruments: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Missing grid bars strictly inside each session's clean span, and whether the vendor
    sent an unusable row for them ('rejected') or nothing at all ('absent')."""
    step = interval_micros(interval)
    clean = clean_dated_bars(bar_feed, instruments)
    spans = clean.groupBy("symbol", "session_date").agg(
        F.unix_micros(F.min("ts")).alias("_first"), F.unix_micros(F.max("ts")).alias("_last"))
    start = F.col("_first") - F.pmod(F.col("_first"), F.lit(step)) + F.lit(step)
    stop = F.col("_last") - F.lit(1) - F.pmod(F.col("_last") - F.lit(1), F.lit(step))
    grid = (spans.filter(stop >= start)
            .select("symbol", "session_date", F.explode(F.sequence(start, stop, F.lit(step))).alias("_us"))
            .select("symbol", "session_date", F.timestamp_micros("_us").alias("ts")))
    missing = grid.join(clean.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    sent = (bar_feed.select(canonical_symbol("symbol").alias("symbol"), "ts")
            .groupBy("symbol", "ts").agg(F.lit(True).alias("_sent")))
    return (missing.join(sent, ["symbol", "ts"], "left")
            .select("symbol", "session_date", "ts",
                    F.when(F.col("_sent"), F.lit("rejected")).otherwise(F.lit("absent")).alias("cause")))


def late_trades(trades: DataFrame, minutes: int = 10, interval: str = "5 minutes") -> DataFrame:
    """Valid trades that arrived more than ``minutes`` behind the newest trade so far, with the counts of their bars.

    The newest trade so far is a running maximum over all arrivals. It is taken per minute of arrival first, so that
    only one small row a minute passes through one task, and then inside each minute.
    """
    once = trades.dropDuplicates(["seq"]).withColumn("_minute", F.floor(F.unix_micros("recv_ts") / 60_000_000))
    per_minute = once.groupBy("_minute").agg(F.max("ts").alias("_newest"))
    before = F.max("_newest").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
    within = F.max("ts").over(Window.partitionBy("_minute").orderBy(F.unix_micros("recv_ts")).rangeBetween(Window.unboundedPreceding, -1))
    seen = once.join(per_minute.select("_minute", before.alias("_before")), "_minute").withColumn("_newest", F.greatest("_before", within))
    behind = (F.unix_micros("_newest") - F.unix_micros("ts")) / 1_000_000.0
    valid = (seen.withColumn("symbol", canonical_symbol("symbol")).where((F.col("symbol") != "") & is_valid_price())
             .withColumns({"behind_s": behind, "bar_ts": bucket_start("ts", interval_micros(interval))}))
    late = F.col("behind_s") > minutes * 60
    bars = valid.groupBy("symbol", "bar_ts").agg(F.count("*").alias("bar_ticks"), F.count_if(late).alias("bar_late")).where("bar_late > 0")
    return valid.where(late).join(bars, ["symbol", "bar_ts"]).select("seq", "symbol", "bar_ts", "ts", "recv_ts", "behind_s", "price", "size", "bar_ticks", "bar_late")


# ---- jobs -----------------------------------------------------------------------------------

def stream_late_tick_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_trades(tables(spark, data_dir).trade_ticks())


def tick_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_duplicate_report(tables(spark, data_dir).trade_ticks())


def tick_lateness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return tick_lateness_report(t.trade_ticks(), t.instruments())


def tick_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_delay_quantiles(tables(spark, data_dir).trade_ticks())


def symbol_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return symbol_coverage(t.instruments(), t.trade_ticks(), t.bar_feed(), t.chart_fetches(),
                           t.model_replies(), t.watchlist_entries())


def bar_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return bar_gaps(t.bar_feed(), t.instruments())
