"""Bars from trades: valid distinct ticks, fixed-interval OHLCV bars and roll-ups.

Repeated deliveries of a trade are exact copies sharing ``seq``. Deduplication
shuffles on ``seq`` (uniform, so a hot symbol cannot skew it); the bar
aggregate then combines map-side, so only partial bars cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "n_ticks")


def is_valid_price(price: Column | str = "price") -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def usable_ticks(ticks: DataFrame, columns=("seq", "symbol", "ts", "price", "size")) -> DataFrame:
    """Ticks with a usable symbol and price; repeated deliveries are still there."""
    return (ticks.withColumn("symbol", canonical_symbol("symbol"))
            .filter((F.col("symbol") != "") & is_valid_price())
            .select(*columns))


def valid_distinct_ticks(ticks: DataFrame, columns=("seq", "symbol", "ts", "price", "size")) -> DataFrame:
    """Ticks with a usable symbol and price, each ``seq`` once."""
    return usable_ticks(ticks, columns).dropDuplicates(["seq"])


def interval_micros(interval: str) -> int:
    """'5 minutes' -> microseconds. Accepts seconds, minutes, hours and days."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale * 1_000_000


def bucket_start(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned interval holding ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def bar_aggregates(order: Column) -> list[Column]:
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.coalesce(F.col("size"), F.lit(0.0))).alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    ]


def resample_bars(distinct_ticks: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """OHLCV bars per symbol and epoch-aligned window; empty windows give no row.

    Open and close are the prices of the first and last trade by (ts, seq).
    """
    micros = interval_micros(interval)
    order = F.struct("ts", "seq")
    return (distinct_ticks.withColumn("_bucket", bucket_start("ts", micros))
            .groupBy("symbol", "_bucket").agg(*bar_aggregates(order))
            .withColumnRenamed("_bucket", "ts")
            .select(*BAR_COLUMNS))


def multi_interval_bars(distinct_ticks: DataFrame, minutes=(1, 5, 15, 60)) -> DataFrame:
    """Bars at several intervals in one job.

    The finest interval is built from the trades; every fine bar is then keyed to
    each interval's window and all intervals roll up in one aggregate (open and
    close by the fine bar's time). Trades are scanned and shuffled once, and each
    coarser bar equals the combination of the finer bars inside it. Every interval
    must be a multiple of the finest.
    """
    minutes = sorted(minutes)
    base = minutes[0]
    if any(m % base for m in minutes):
        raise ValueError(f"every interval must be a multiple of {base} minutes")
    fine = resample_bars(distinct_ticks, f"{base} minutes")
    us = F.unix_micros("ts")
    keyed = fine.select("*", F.explode(F.array(*[F.lit(m) for m in minutes])).alias("interval_minutes"))
    step = F.col("interval_minutes").cast("long") * F.lit(60_000_000)
    keyed = keyed.withColumn("_bucket", F.timestamp_micros(us - F.pmod(us, step)))
    rolled = keyed.groupBy("interval_minutes", "symbol", "_bucket").agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"))
    return rolled.select(F.col("interval_minutes").cast("int").alias("interval_minutes"), "symbol",
                         F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "n_ticks")
