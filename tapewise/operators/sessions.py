"""Trading sessions: session dates in the exchange zone, lookbacks and latest sessions.

A session is the calendar date of the bar in its exchange's time zone. The
time zone comes from the instrument master; an unknown symbol uses UTC.
Dates are computed with the session time zone pinned to UTC (see
``tapewise.session.ensure_settings``).
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TZ = "UTC"


def session_date_of(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of the instant ``ts`` in zone ``tz``."""
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    tz_c = F.col(tz) if isinstance(tz, str) else tz
    return F.to_date(F.from_utc_timestamp(ts_c, tz_c))


def with_exchange_tz(df: DataFrame, instruments: DataFrame | None, symbol_col: str = "symbol") -> DataFrame:
    """Attach ``tz``: the instrument's zone, or UTC when the symbol is unknown.

    The instrument master is small (one row per listed symbol, two columns kept),
    so the join is left to the planner's size-checked broadcast; beyond the
    threshold it falls back to a shuffle join.
    """
    if instruments is None:
        return df.withColumn("tz", F.lit(DEFAULT_TZ))
    zones = instruments.select(F.col("symbol").alias(symbol_col), F.col("tz").alias("_tz"))
    return (df.join(zones, symbol_col, "left")
            .withColumn("tz", F.coalesce(F.col("_tz"), F.lit(DEFAULT_TZ))).drop("_tz"))


def assign_sessions(df: DataFrame, instruments: DataFrame | None = None, tz: str | None = None) -> DataFrame:
    """Add ``tz`` and ``session_date``. A fixed ``tz`` (e.g. "UTC") overrides the instruments."""
    if tz is not None:
        with_tz = df.withColumn("tz", F.lit(tz))
    else:
        with_tz = with_exchange_tz(df, instruments)
    return with_tz.withColumn("session_date", session_date_of("ts", "tz"))


def symbol_order(keys=("symbol",)) -> Window:
    """Bars of one series in time order. Ordering by (session_date, ts) equals ts order
    within a symbol and lets session windows share the same sort."""
    return Window.partitionBy(*keys).orderBy("session_date", "ts")


def session_order(keys=("symbol",)) -> Window:
    return Window.partitionBy(*keys, "session_date").orderBy("ts")


def with_session_rank(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Add ``session_rank``: 1 for the series' latest session date, 2 for the one before..."""
    w = symbol_order(keys)
    first_of_session = F.when(F.lag("session_date").over(w) == F.col("session_date"), F.lit(0)).otherwise(F.lit(1))
    counted = (bars.withColumn("_new_session", first_of_session)
               .withColumn("_session_no", F.sum("_new_session").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    total = F.max("_session_no").over(Window.partitionBy(*keys))
    return (counted.withColumn("session_rank", (total - F.col("_session_no") + 1).cast("int"))
            .drop("_new_session", "_session_no"))


def lookback(bars: DataFrame, sessions: int = 5, as_of=None, keys=("symbol",)) -> DataFrame:
    """Keep each series' ``sessions`` latest session dates at or before ``as_of``.

    ``session_rank`` is added (1 = latest). Bars after ``as_of`` are removed first,
    so they can never change the result.
    """
    if as_of is not None:
        bars = bars.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return with_session_rank(bars, keys).filter(F.col("session_rank") <= sessions)


# Up to so many symbols, the first dates of all lookbacks are sent to every task (under 4 MB).
_SENT_SYMBOLS = 100_000


def recent_rows(rows: DataFrame, instruments: DataFrame | None, sessions: int, as_of=None, tz: str | None = None) -> DataFrame:
    """Only the rows of each symbol's ``sessions`` latest session dates at or before ``as_of``.

    A light pass over ``symbol`` and ``ts`` finds the instant at which each lookback starts, with dates
    combined before the shuffle; the columns with values are then read, parsed and shuffled from there on
    only, and the earliest start also reaches the scan. The starts are few, so they are fetched once and
    joined where the rows are. With more symbols than _SENT_SYMBOLS the planner joins them as it sees fit.
    """
    if as_of is not None:
        rows = rows.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    # time zones differ by whole quarter hours, so a quarter lies on one date everywhere
    quarters = rows.select("symbol", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 900) * 900).alias("ts")).distinct()
    dates = assign_sessions(quarters, instruments, tz).groupBy("symbol", "tz").agg(F.collect_set("session_date").alias("dates"))
    first = F.element_at(F.sort_array("dates", asc=False), F.least(F.lit(sessions), F.size("dates")))
    starts = dates.select("symbol", F.to_utc_timestamp(first.cast("timestamp"), F.col("tz")).alias("_from"))
    found = starts.limit(_SENT_SYMBOLS + 1).toArrow()
    if 0 < found.num_rows <= _SENT_SYMBOLS:
        rows = rows.filter(F.col("ts") >= F.lit(pc.min(found["_from"]).as_py()))
        starts = F.broadcast(rows.sparkSession.createDataFrame(found))
    return rows.join(starts, "symbol").filter(F.col("ts") >= F.col("_from")).select(*rows.columns)


def latest_session(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Keep the bars dated like each series' own last bar (the wall clock plays no part)."""
    last_date = F.max_by("session_date", "ts").over(Window.partitionBy(*keys))
    return bars.withColumn("_last", last_date).filter(F.col("session_date") == F.col("_last")).drop("_last")
