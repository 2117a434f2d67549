"""Per-bar indicators: true range, average true range, session VWAP and EMA.

Each works on a bar series ordered by ``ts`` within ``keys`` (normally just
``symbol``) and adds columns; nothing is rounded here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.operators.sessions import session_order, symbol_order

ATR_BARS = 14
EMA_SPAN = 20


def ema_factor(span: int) -> float:
    """Smoothing factor k = 2 / (span + 1)."""
    return 2.0 / (span + 1)


def true_range_expr(prev_close: Column | str = "prev_close") -> Column:
    """Largest of high-low, |high-prev_close| and |low-prev_close|; a null prev_close is
    ignored (``greatest`` skips nulls), so a series' first bar gives high-low."""
    pc = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    return F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))


def with_true_range(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Add ``prev_close`` (previous bar of the series, across sessions) and ``true_range``."""
    return (bars.withColumn("prev_close", F.lag("close").over(symbol_order(keys)))
            .withColumn("true_range", true_range_expr()))


def with_atr(bars: DataFrame, n: int = ATR_BARS, keys=("symbol",)) -> DataFrame:
    """Add ``atr``: simple mean of this bar's and the n-1 previous true ranges (fewer at the start)."""
    frame = symbol_order(keys).rowsBetween(1 - n, Window.currentRow)
    return bars.withColumn("atr", F.avg("true_range").over(frame))


def with_session_vwap(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Add ``typical_price``, ``cum_volume`` and ``vwap`` (running, reset each session;
    null while the running volume is zero)."""
    running = session_order(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    return (bars.withColumn("typical_price", tp)
            .withColumn("cum_volume", F.sum("volume").over(running))
            .withColumn("_pv", F.sum(F.col("typical_price") * F.col("volume")).over(running))
            .withColumn("vwap", F.try_divide(F.col("_pv"), F.col("cum_volume")))
            .drop("_pv"))


def ema_last(close_by_ts: Column, span: int = EMA_SPAN) -> Column:
    """EMA of a ts-ordered array of struct(ts, close) at its last element, as an
    exact left fold: seed with the first close, then close*k + previous*(1-k)."""
    k = ema_factor(span)
    seed = close_by_ts[0]["close"]
    rest = F.slice(close_by_ts, 2, F.greatest(F.size(close_by_ts) - 1, F.lit(1)))
    folded = F.aggregate(rest, seed, lambda acc, x: x["close"] * F.lit(k) + acc * F.lit(1.0 - k))
    return F.when(F.size(close_by_ts) > 1, folded).otherwise(seed)


def with_ema(bars: DataFrame, span: int = EMA_SPAN, keys=("symbol",), alias: str = "ema") -> DataFrame:
    """Add ``ema`` to every bar, keeping all other columns: seeded at the first close, never reset.

    The recursion is cut into stretches. In a stretch that starts after the average ``before``, the average at
    a bar is ``decay**n * before + own``, where n counts the stretch's bars so far and ``own`` is a running sum of
    their closes with weights that grow instead of decaying. Stretches are so long that what lies before the
    last one has no weight left in a double, and short enough for the weights not to overflow.
    """
    k = ema_factor(span)
    if k >= 1:  # each average is its own close
        return bars.withColumn(alias, F.col("close"))
    stretch = max(math.ceil(60 * math.log(2) / -math.log1p(-k)), 2)
    in_order = Window.partitionBy(*keys).orderBy("ts")
    in_stretch = Window.partitionBy(*keys, "_stretch").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    decay, place = F.lit(1 - k), F.col("_n") % stretch
    weight = F.when(F.col("_n") == 0, F.lit(1.0)).otherwise(F.lit(k)) * F.pow(decay, -place)
    numbered = bars.withColumn("_n", F.row_number().over(in_order) - 1).withColumn("_stretch", F.floor(F.col("_n") / stretch))
    summed = numbered.withColumn("_own", F.sum(F.col("close") * weight).over(in_stretch) * F.pow(decay, place))
    ended = F.last(F.when(place == stretch - 1, F.col("_own")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    average = F.col("_own") + F.coalesce(ended * F.pow(decay, place + 1), F.lit(0.0))
    # an average lies between the closes it is made of; rounding must not push it out
    inside = F.least(F.greatest(average, F.min("close").over(so_far)), F.max("close").over(so_far))
    return summed.withColumn(alias, inside).drop("_n", "_stretch", "_own")


def ema_series(bars: DataFrame, span: int = EMA_SPAN, keys=("symbol",)) -> DataFrame:
    """EMA at every bar: (keys..., ts, ema)."""
    return with_ema(bars.select(*keys, "ts", "close"), span, keys).select(*keys, "ts", "ema")
