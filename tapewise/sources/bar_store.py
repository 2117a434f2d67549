"""A clean bar table kept current by merging batches of vendor rows.

The store is merge-on-read: each merged batch writes, per ``(symbol, ts)``, only
its own winning version (with the version order key and whether it is usable)
under ``versions``, and the rows that lost under ``quarantine``. The current table
is the latest version of every bar over all batches, minus bars whose latest
version is unusable. A later version always wins whatever order the batches
arrive in, and merging a batch again changes nothing.

Versions lie in folders by session date, and an index has one row per symbol and
session. A merge reads only the dates of its batch, and a lookback only the dates
that it needs.

Many batches make reads slow, so ``compact`` folds them into one folder. The
store never deletes: ``compact`` returns the folders that readers no longer use.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.operators.sessions import assign_sessions
from tapewise.sources.bar_feed import CLEAN_COLUMNS, VALUE_COLUMNS, all_versions, is_complete, label_versions, quarantine_rows
from tapewise.sources.batches import newest_runs, read_batches, write_batch
from tapewise.sources.tables import BAR_FEED

_FOLD = "fold-"
SESSION_COLUMNS = ("n_raw", "n_clean", "first_ts", "last_ts", "last_clean_ts")
_STATE_COLUMNS = ("symbol", "ts", *VALUE_COLUMNS, "vendor", "ingested_at", "_version", "usable")


def _latest(versions: DataFrame) -> DataFrame:
    """The latest of the versions of each bar."""
    columns = [c for c in versions.columns if c not in ("symbol", "ts", "_version")]
    # equal versions are equal in all else, so only the order key decides
    kept = versions.groupBy("symbol", "ts").agg(F.max(F.struct("_version", *columns)).alias("_k"))
    return kept.select("symbol", "ts", "_k.*")


class BarStore:
    """Clean vendor bars under ``root``, merged batch by batch.

    ``instruments`` gives each symbol's time zone, which must stay the same; without it sessions are UTC dates.
    """

    def __init__(self, spark: SparkSession, root: str, instruments: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.instruments = instruments
        self._versions_dir, self._quarantine_dir, self._folds_dir, self._index_dir = (
            os.path.join(root, d) for d in ("versions", "quarantine", "folds", "sessions"))

    def batch_winners(self, raw: DataFrame) -> DataFrame:
        """The latest version of every bar within one batch, usable or not."""
        winners = _latest(all_versions(raw, cluster_by=("symbol", "ts")).filter(F.col("symbol") != "").withColumn("usable", is_complete()).select(*_STATE_COLUMNS))
        return assign_sessions(winners, self.instruments).drop("tz")

    def merge(self, raw: DataFrame, batch_id) -> None:
        """Merge one batch of raw vendor rows; merging it again changes nothing."""
        folders, folded = self._folders()
        if str(batch_id) in folded:
            return
        winners = write_batch(self.batch_winners(raw), self._versions_dir, batch_id, "session_date")
        dates = [row[0] for row in winners.select("session_date").distinct().collect()]  # as many as the batch has days
        stored = self._read([folder for name, folder in folders.items() if name != str(batch_id)], dates)
        write_batch(quarantine_rows(label_versions(raw)).unionByName(self._beaten(winners, stored)), self._quarantine_dir, batch_id)
        self._index(winners, stored, batch_id)

    def _index(self, winners: DataFrame, stored: DataFrame, batch_id) -> None:
        """Write anew the index rows of the sessions that a batch touches."""
        session = ["symbol", "session_date"]
        new, old = (side.select(*session, "ts", "usable", "_version").where("session_date is not null") for side in (winners, stored))
        kept = _latest(new.unionByName(old.join(new.select(*session).distinct(), session, "left_semi")))
        clean = F.when(F.col("usable"), F.col("ts"))
        rows = kept.groupBy(*session).agg(
            F.count("ts").alias("n_raw"), F.count(clean).alias("n_clean"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max(clean).alias("last_clean_ts"))
        write_batch(rows.withColumn("written_at", F.lit(time.time_ns())), self._index_dir, batch_id)

    def sessions(self) -> DataFrame:
        """One row per symbol and session: its bars, clean ones among them, and their first and last times."""
        rows = read_batches(self.spark, self._index_dir)
        newest = rows.groupBy("symbol", "session_date").agg(F.max_by(F.struct(*SESSION_COLUMNS), "written_at").alias("_s"))
        return newest.select("symbol", "session_date", "_s.*")

    @staticmethod
    def _beaten(winners: DataFrame, stored: DataFrame) -> DataFrame:
        """Of each bar that a batch and the store both have, the version that loses, if it was usable until now."""
        sides = [side.select("symbol", "ts", F.struct("_version", "usable").alias(name))
                 for side, name in ((winners, "new"), (_latest(stored.select("symbol", "ts", "usable", "_version")), "old"))]
        lost = F.when(F.col("new._version") > F.col("old._version"), F.col("old")).otherwise(F.col("new"))
        return (sides[0].join(sides[1], ["symbol", "ts"]).select("symbol", "ts", lost.alias("v")).filter("v.usable")
                .select("symbol", "ts", F.col("v._version.vendor_name").alias("vendor"), "v._version.ingested_at", F.lit("superseded").alias("reason"),
                        *[F.col(f"v._version._{c}_text").alias(f"{c}_text") for c in VALUE_COLUMNS]))

    def _folders(self) -> tuple[dict[str, str], set[str]]:
        """The folders that hold the store's versions now, each with its batch, and the batches that were folded."""
        try:
            folders = newest_runs(self.spark, self._versions_dir)
        except AnalysisException:  # nothing merged yet
            return {}, set()
        try:
            covered = {row["folder"] for row in self.spark.read.parquet(self._folds_dir).collect()}
        except AnalysisException:  # never compacted
            covered = set()
        return {name: folder for name, folder in folders.items() if folder not in covered}, {name for name, folder in folders.items() if folder in covered}

    def _read(self, folders: list[str], dates: list | None = None) -> DataFrame:
        """The versions in some folders, of some session dates only if they are given."""
        if folders:
            rows = self.spark.read.option("basePath", self._versions_dir).parquet(*folders)
        else:  # the filter tells the planner that there is nothing to join with
            rows = self.batch_winners(self.spark.createDataFrame([], BAR_FEED)).where(F.lit(False))
        rows = rows.select(*_STATE_COLUMNS, "session_date")
        return rows if dates is None else rows.where(F.col("session_date").isin(dates))

    def kept_versions(self, dates: list | None = None) -> DataFrame:
        """Each bar's latest version, usable or not (``usable`` tells): the deduplicated raw bars, of some dates only if given."""
        return _latest(self._read(list(self._folders()[0].values()), dates)).drop("_version")

    def current(self, dates: list | None = None) -> DataFrame:
        """The clean bar table now: each bar's latest version, if usable."""
        return self.kept_versions(dates).filter("usable").select(*CLEAN_COLUMNS)

    def lookback(self, sessions: int, symbols: DataFrame | None = None, as_of=None) -> DataFrame:
        """The kept versions of each symbol's latest ``sessions`` session dates at or before ``as_of``, of some symbols only if given.

        The index tells which dates these are, so no other date is read.
        """
        index = self.sessions().select("symbol", "session_date", "first_ts")
        if symbols is not None:
            index = index.join(symbols, "symbol", "left_semi")
        if as_of is not None:
            index = index.where(F.col("first_ts") <= F.lit(as_of).cast("timestamp"))
        latest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("session_date")))
        wanted = index.withColumn("_rank", latest).where(F.col("_rank") <= sessions)
        dates = [row[0] for row in wanted.select("session_date").distinct().collect()]
        kept = self.kept_versions(dates)
        if as_of is not None:
            kept = kept.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
        return kept.join(wanted.select("symbol", "session_date"), ["symbol", "session_date"], "left_semi")

    def quarantine(self) -> DataFrame:
        """Every merged row that is not the current version of its bar, with the batch that settled it and the reason."""
        return read_batches(self.spark, self._quarantine_dir)

    def compact(self) -> list[str]:
        """Fold the store into one batch; returns the folders that it replaces.

        They stay until whoever runs the store removes them, once no reader that began earlier is left. They are
        marked as replaced last, so a stop before that leaves the store as it was. A batch whose merge was
        stopped midway isn't folded, so that it can be merged again.
        """
        settled = newest_runs(self.spark, self._index_dir)
        covered = sorted(folder for name, folder in self._folders()[0].items() if name in settled or name.startswith(_FOLD))
        write_batch(_latest(self._read(covered)), self._versions_dir, f"{_FOLD}{uuid.uuid4().hex}", "session_date")
        self.spark.createDataFrame([(folder,) for folder in covered], "folder string").coalesce(1).write.mode("append").parquet(self._folds_dir)
        return covered
