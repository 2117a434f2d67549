"""Snapshots as of many moments at once: what was known of each symbol then, and nothing later.

Two things change with time: which version of a bar counts, and which sessions make up the lookback. Both are
turned into intervals of validity first, so that a moment finds its bars by comparing times.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.operators.sessions import assign_sessions
from tapewise.operators.snapshot import FULL, SNAPSHOT_COLUMNS, SnapshotRules, snapshot_metrics
from tapewise.sources.bar_feed import all_versions, is_complete

#: Later than any moment; the end of what still holds.
_OPEN_END = pd.Timestamp("2262-01-01")


def version_intervals(bar_feed: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Every version of every bar with the time from which it counts and the time at which a better one does.

    A version is known when it has been ingested and its bar has closed. One that is outdone at once is left out.
    """
    known = F.greatest("ingested_at", F.col("ts") + F.make_interval(mins=F.lit(bar_minutes)))
    better = F.lead("valid_from").over(Window.partitionBy("symbol", "ts").orderBy("_version"))
    versions = all_versions(bar_feed, cluster_by=("symbol", "ts")).where("symbol != ''").withColumn("valid_from", known)
    return (versions.withColumn("valid_to", F.coalesce(better, F.lit(_OPEN_END))).where("valid_from < valid_to")
            .select("symbol", "ts", "open", "high", "low", "close", "volume", "valid_from", "valid_to"))


def _lookback_interval(sessions: int):
    def find(dates: pd.DataFrame) -> pd.DataFrame:
        """A date is in the lookback until as many later ones are known as the lookback has sessions."""
        dates, later, ends = dates.sort_values("session_date", ascending=False), [], []
        for known in dates["enters"]:
            ends.append(-later[0] if len(later) == sessions else _OPEN_END.value)
            heapq.heappush(later, -known.value)  # the earliest times, their latest on top
            if len(later) > sessions:
                heapq.heappop(later)
        return dates.assign(leaves=pd.to_datetime(ends))
    return find


def lookback_intervals(dated: DataFrame, sessions: int) -> DataFrame:
    """Each symbol's session dates with the times at which they enter and leave its lookback.

    Dates arrive in any order. A group has one small row for each date of a symbol.
    """
    known = dated.groupBy("symbol", "session_date").agg(F.min("valid_from").alias("enters"))
    spans = known.groupBy("symbol").applyInPandas(_lookback_interval(sessions), "symbol string, session_date date, enters timestamp, leaves timestamp")
    return spans.where("enters < leaves")


def snapshots_as_of(bar_feed: DataFrame, instruments: DataFrame, moments: DataFrame, sessions: int = 5, rules: SnapshotRules = FULL) -> DataFrame:
    """The snapshot of each (symbol, as_of) in ``moments`` from what was known then; one row each, if the gate lets it pass.

    A moment meets only the bars of its own lookback, whatever the length of the history.
    """
    dated = assign_sessions(version_intervals(bar_feed), instruments)
    asked = moments.select("symbol", "as_of").where("as_of is not null").distinct()
    spans = asked.join(lookback_intervals(dated, sessions), "symbol").where("enters <= as_of and as_of < leaves").select("symbol", "as_of", "session_date")
    known = spans.join(dated, ["symbol", "session_date"]).where("valid_from <= as_of and as_of < valid_to")
    bars = known.repartition("symbol", "as_of").withColumn("is_clean", is_complete())
    return snapshot_metrics(bars, ("symbol", "as_of"), rules).select("symbol", "as_of", *SNAPSHOT_COLUMNS[1:])
