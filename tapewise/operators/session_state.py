"""Snapshot terms per session that combine exactly, so that no bar is read again for each lookback it is in.

A session's state holds what a snapshot needs of it: sums, extremes, its latest true ranges, and its moving
average as a pair (``decay``, ``own``): after the session the average is ``decay * before + own``. The state of
a lookback follows from those of its sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.operators.indicators import ema_factor, true_range_expr
from tapewise.operators.snapshot import SnapshotRules, finish_metrics

#: What earlier sessions add to a snapshot; the rest comes from the latest session alone.
SHARED = ("n", "volume", "first_close", "first_range", "ranges", "decay", "own")


def number_sessions(dated: DataFrame) -> DataFrame:
    """Add ``session_no``: 1 for a symbol's first session date, 2 for the next..."""
    w = Window.partitionBy("symbol").orderBy("session_date", "ts")
    new = F.when(F.lag("session_date").over(w) == F.col("session_date"), 0).otherwise(1)
    return dated.withColumn("_new", new).withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def bar_states(numbered: DataFrame, sessions: int, rules: SnapshotRules) -> DataFrame:
    """Every clean bar with the state of its session so far, and ``prior``: the shared states of the sessions before
    it in its lookback. ``n_raw`` counts the lookback's bars so far, ``n_raw_session`` those to the session's end.

    ``numbered`` has ``session_no`` and ``is_clean``. All windows use one partitioning and one order.
    """
    k = ema_factor(rules.ema_span)
    symbol = Window.partitionBy("symbol").orderBy("session_no")
    series = Window.partitionBy("symbol").orderBy("session_no", "ts")
    session = Window.partitionBy("symbol", "session_no").orderBy("ts")
    so_far = session.rowsBetween(Window.unboundedPreceding, 0)
    earlier = symbol.rangeBetween(1 - sessions, -1)
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    decay, in_range = F.lit(1 - k), F.col("n") <= rules.orb_bars
    raw, before = F.count(F.lit(1)), F.coalesce(F.count(F.lit(1)).over(earlier), F.lit(0))
    clean = numbered.withColumns({"n_raw": before + raw.over(so_far), "n_raw_session": before + raw.over(symbol.rangeBetween(0, 0))}).where("is_clean")
    states = (clean.withColumn("prev_close", F.lag("close").over(series))
              .withColumns({"true_range": true_range_expr(), "n": F.row_number().over(session)})
              .withColumns({
                  "_volume": F.sum("volume").over(so_far), "_pv": F.sum(typical * F.col("volume")).over(so_far),
                  "_orb_high": F.max(F.when(in_range, F.col("high"))).over(so_far), "_orb_low": F.min(F.when(in_range, F.col("low"))).over(so_far),
                  "first_close": F.first("close").over(so_far), "first_range": F.first(F.col("high") - F.col("low")).over(so_far),
                  "ranges": F.collect_list("true_range").over(session.rowsBetween(1 - rules.atr_bars, 0)),
                  # weights grow instead of decaying; a session is short enough for them
                  "own": F.sum(F.col("close") * k * F.pow(decay, 1 - F.col("n"))).over(so_far) * F.pow(decay, F.col("n") - 1),
                  "decay": F.pow(decay, F.col("n")),
                  "is_last": F.lead("ts").over(session).isNull()}))
    shared = F.struct(*[F.col("_volume" if c == "volume" else c).alias(c) for c in SHARED])
    return states.withColumn("prior", F.collect_list(F.when(F.col("is_last"), shared)).over(earlier))


def snapshots_of_states(states: DataFrame, rules: SnapshotRules) -> DataFrame:
    """The snapshot as of each row of ``bar_states``, where the gate lets it pass."""
    def total(field: str, start: Column) -> Column:
        return F.aggregate("prior", start, lambda acc, s: acc + s[field])

    first = F.get("prior", F.lit(0))
    n = total("n", F.col("n"))
    ranges = F.concat(F.flatten(F.transform("prior", lambda s: s["ranges"])), F.col("ranges"))
    # with so few bars the lookback's first one counts, whose range knows no bar before it
    few = F.concat(F.array(F.coalesce(first["first_range"], F.col("first_range"))), F.slice(ranges, 2, rules.atr_bars))
    taken = F.when(F.col("_n") <= rules.atr_bars, few).otherwise(F.slice(ranges, -rules.atr_bars, rules.atr_bars))
    before = F.aggregate("prior", F.coalesce(first["first_close"], F.col("first_close")), lambda acc, s: acc * s["decay"] + s["own"])
    terms = states.withColumn("_n", n).where((F.col("n_raw") >= rules.min_raw) & (F.col("_n") >= rules.min_clean)).withColumns({
        "_atr": F.aggregate(taken, F.lit(0.0), lambda acc, x: acc + x) / F.least("_n", F.lit(rules.atr_bars)),
        "avg_volume": total("volume", F.col("_volume")) / F.col("_n"),
        "_ema": before * F.col("decay") + F.col("own"),
        "_v": F.col("_volume"), "_n_latest": F.col("n"),
        "_last_close": F.col("close"), "_last_high": F.col("high"), "_last_low": F.col("low"), "_last_volume": F.col("volume")})
    return finish_metrics(terms, rules)
