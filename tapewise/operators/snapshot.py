"""The per-symbol snapshot: all headline metrics in one pass over the lookback.

Input is one series' lookback bars (``keys``, ts, session_date, open, high,
low, close, volume and ``is_clean``), already partitioned by the keys. Windows
over the same ordering add the per-bar terms, and a single ``groupBy(keys)``
folds them into: latest price, ATR, latest-session VWAP, EMA, relative volume
and opening-range status. The planner keeps this to the one exchange on the
keys that the input already has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import integer_part, round_half_even
from tapewise.operators.indicators import ATR_BARS, EMA_SPAN, ema_last, true_range_expr
from tapewise.operators.sessions import session_order, symbol_order

BUILDING = "Building Initial Range"
ABOVE = "Above Range (Bullish)"
BELOW = "Below Range (Bearish)"
INSIDE = "Inside Range (Chop)"

SNAPSHOT_COLUMNS = ("symbol", "latest_price", "rvol", "atr", "vwap", "vwap_dev", "ema", "ema_dev",
                    "orb_high", "orb_low", "orb_status")


@dataclass(frozen=True)
class SnapshotRules:
    """Parameters that differ between report profiles."""
    atr_bars: int = ATR_BARS
    ema_span: int = EMA_SPAN
    orb_bars: int = 6
    min_raw: int = 5
    min_clean: int = 2
    round_range_bounds: bool = True      # compare price with rounded range bounds
    truncate_last_volume: bool = True    # relative volume uses the last volume's integer part
    rvol_default: float = 1.0


FULL = SnapshotRules()
MOBILE = SnapshotRules(min_raw=0, min_clean=5, round_range_bounds=False, truncate_last_volume=False)


def r4(c):
    """Round a price to 4 places (exact value, ties to even)."""
    return round_half_even(c, 4)


def r2(c):
    """Round a ratio or percentage to 2 places (exact value, ties to even)."""
    return round_half_even(c, 2)


def orb_status_expr(n_bars, price, high, low, orb_bars: int = 6):
    """Range status of a price against opening-range bounds of a session with n_bars bars."""
    return (F.when(n_bars < orb_bars, F.lit(BUILDING))
            .when(price > high, F.lit(ABOVE))
            .when(price < low, F.lit(BELOW))
            .otherwise(F.lit(INSIDE)))


def snapshot_metrics(lookback_bars: DataFrame, keys=("symbol",), rules: SnapshotRules = FULL,
                     gate: bool = True, extra_aggs=()) -> DataFrame:
    """One row per series with the snapshot metrics plus ``n_raw`` and ``n_clean``.

    With ``gate`` the rows failing the profile's minimum raw or clean counts are dropped.
    """
    keys = tuple(keys)
    whole = Window.partitionBy(*keys)
    w = symbol_order(keys)
    counted = lookback_bars.withColumn("n_raw", F.count(F.lit(1)).over(whole))
    bars = (counted.filter(F.col("is_clean"))
            .withColumns({"prev_close": F.lag("close").over(w),
                          "_rn": F.row_number().over(w),
                          "_n": F.count(F.lit(1)).over(whole),
                          "_rn_session": F.row_number().over(session_order(keys)),
                          "_last_session": F.max("session_date").over(whole)})
            .withColumn("true_range", true_range_expr()))

    in_latest = F.col("session_date") == F.col("_last_session")
    volume = F.col("volume")
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    in_range = in_latest & (F.col("_rn_session") <= rules.orb_bars)

    agg = bars.groupBy(*keys).agg(
        F.max("n_raw").alias("n_raw"),
        F.count(F.lit(1)).alias("n_clean"),
        F.max_by(F.struct("close", "high", "low", "volume"), "ts").alias("_last"),
        F.avg(F.when(F.col("_rn") > F.col("_n") - rules.atr_bars, F.col("true_range"))).alias("_atr"),
        F.sum(F.when(in_latest, typical * volume)).alias("_pv"),
        F.sum(F.when(in_latest, volume)).alias("_v"),
        F.count_if(in_latest).alias("_n_latest"),
        F.max(F.when(in_range, F.col("high"))).alias("_orb_high"),
        F.min(F.when(in_range, F.col("low"))).alias("_orb_low"),
        F.avg("volume").alias("avg_volume"),
        ema_last(F.array_sort(F.collect_list(F.struct("ts", "close"))), rules.ema_span).alias("_ema"),
        *extra_aggs,
    )
    if gate:
        agg = agg.filter((F.col("n_raw") >= rules.min_raw) & (F.col("n_clean") >= rules.min_clean))
    flat = agg.withColumns({"_last_close": F.col("_last.close"), "_last_high": F.col("_last.high"),
                            "_last_low": F.col("_last.low"), "_last_volume": F.col("_last.volume")}).drop("_last")
    return finish_metrics(flat, rules)


def finish_metrics(df: DataFrame, rules: SnapshotRules = FULL) -> DataFrame:
    """Rounded metrics and status from the raw terms of a snapshot.

    Expects ``_last_close``, ``_last_high``, ``_last_low``, ``_last_volume``, ``_atr``,
    ``_pv`` and ``_v`` (latest session sums), ``_n_latest``, ``_orb_high``, ``_orb_low``,
    ``avg_volume`` and ``_ema``.
    """
    price = F.col("latest_price")
    last_volume = (integer_part("_last_volume").cast("double") if rules.truncate_last_volume
                   else F.col("_last_volume"))
    vwap_on = F.col("_v") > 0
    rounded = df.withColumns({
        "latest_price": r4(F.col("_last_close")),
        "last_high": r4(F.col("_last_high")),
        "last_low": r4(F.col("_last_low")),
        "last_volume": F.col("_last_volume"),
        "atr": r4(F.col("_atr")),
        "_vwap": r4(F.try_divide(F.col("_pv"), F.col("_v"))),
        "ema": r4(F.col("_ema")),
        "rvol": F.when(F.col("avg_volume") > 0, r2(last_volume / F.col("avg_volume")))
                 .otherwise(F.lit(float(rules.rvol_default))),
        "orb_high": r4(F.col("_orb_high")),
        "orb_low": r4(F.col("_orb_low")),
        "n_bars": F.col("_n_latest"),
    })
    if rules.round_range_bounds:
        high, low = F.col("orb_high"), F.col("orb_low")
    else:
        high, low = F.col("_orb_high"), F.col("_orb_low")
    out = rounded.withColumns({
        "vwap": F.when(vwap_on, F.col("_vwap")).otherwise(price),
        "vwap_dev": F.when(vwap_on, r2(F.try_divide(price - F.col("_vwap"), F.col("_vwap")) * 100.0))
                     .otherwise(F.lit(0.0)),
        "ema_dev": r2(F.try_divide(price - F.col("ema"), F.col("ema")) * 100.0),
        "orb_status": orb_status_expr(F.col("n_bars"), price, high, low, rules.orb_bars),
    })
    return out.drop("_last_close", "_last_high", "_last_low", "_last_volume", "_atr", "_pv", "_v", "_n_latest",
                    "_orb_high", "_orb_low", "_ema", "_vwap")
