"""Laws between jobs: replays end where the live snapshot is, merges equal a full load."""

import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewise.operators.sessions import assign_sessions, lookback
from tapewise.plans import history, ingest, snapshots
from tapewise.plans.common import tables
from tapewise.sources.bar_feed import bar_rejects, clean_bars, is_complete, latest_versions
from tapewise.sources.bar_store import BarStore


def _last_per_symbol(df, order_col):
    w = Window.partitionBy("symbol").orderBy(F.col(order_col).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", order_col)


def _rows(df):
    return sorted(df.collect(), key=lambda r: r["symbol"])


def test_replays_end_at_the_live_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    live = _rows(snapshots.snapshot_from_bars_job(spark, folder))
    assert live
    assert _rows(_last_per_symbol(history.snapshot_backtest_job(spark, folder), "session_date")) == live
    assert _rows(_last_per_symbol(history.snapshot_every_bar_job(spark, folder), "ts")) == live
    assert _rows(history.snapshot_refresh_job(spark, folder)) == live


def test_point_in_time_after_everything_is_the_live_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = tables(spark, folder)
    late = history.snapshot_point_in_time(t.bar_feed(), t.instruments(), as_of="2030-01-01 00:00:00")
    assert _rows(late) == _rows(snapshots.snapshot_from_bars_job(spark, folder))


def _texts(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_upsert_equals_full_ingest_and_is_idempotent(spark, data_root, tmp_path):
    t = tables(spark, os.path.join(data_root, "sf0.01"))
    raw, cutoff = t.bar_feed(), F.lit(ingest.UPSERT_CUTOFF).cast("timestamp")
    store = BarStore(spark, str(tmp_path / "store"), t.instruments())
    early, late = raw.filter(F.col("ingested_at") < cutoff), raw.filter(F.col("ingested_at") >= cutoff)
    first = ingest.upsert_bars(store, early, late)
    expected = sorted(clean_bars(raw).collect())
    assert sorted(first.collect()) == expected
    store.merge(late, "next")
    assert sorted(store.current().collect()) == expected

    # whatever is not in the table is in quarantine, once, and neither folding the batches nor merging one again changes either
    row = ("symbol", "ts", "vendor", "ingested_at")
    rejected = _texts(bar_rejects(raw), *row)
    assert _texts(store.quarantine(), *row) == rejected
    replaced = store.compact()
    assert len(replaced) == 2 and all(os.path.isdir(f.removeprefix("file:")) for f in replaced)
    store.merge(late, "next")
    store.merge(early, "base")
    assert sorted(store.current().collect()) == expected and _texts(store.quarantine(), *row) == rejected
    store.merge(early, "again under another name")
    assert len(store.compact()) == 2
    assert sorted(store.current().collect()) == expected


def test_session_index_and_lookbacks_of_stored_bars(spark, data_root, tmp_path):
    t = tables(spark, os.path.join(data_root, "sf0.01"))
    raw = t.bar_feed()
    store = BarStore(spark, str(tmp_path / "store"), t.instruments())
    for name, days in (("later", "ingested_at >= '2025-06-10'"), ("first", "ingested_at < '2025-06-05'"), ("second", "ingested_at between '2025-06-05' and '2025-06-10'")):
        store.merge(raw.where(days), name)
    kept = assign_sessions(latest_versions(raw), t.instruments()).withColumn("clean_ts", F.when(is_complete(), F.col("ts")))
    expected = kept.groupBy("symbol", "session_date").agg(F.count("*"), F.count("clean_ts"), F.min("ts"), F.max("ts"), F.max("clean_ts"))
    assert sorted(map(tuple, store.sessions().collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert store.sessions().agg(F.sum("n_clean")).first()[0] == clean_bars(raw).count()

    for as_of in (None, "2025-06-11 15:00:00"):
        stored = store.lookback(2, as_of=as_of)
        plain = lookback(assign_sessions(latest_versions(raw), t.instruments()), 2, as_of=as_of)
        assert _texts(stored, "symbol", "ts", "close", "ingested_at") == _texts(plain, "symbol", "ts", "close", "ingested_at")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[session_date#\d+ IN \(", plan)


def test_rejects_and_clean_rows_add_up_to_the_input(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        raw = tables(spark, os.path.join(data_root, folder)).bar_feed()
        assert clean_bars(raw).count() + bar_rejects(raw).count() == raw.count()


def test_multi_interval_rollup_law(spark, data_root):
    bars = ingest.multi_interval_bars_job(spark, os.path.join(data_root, "sf0.001"))
    five = bars.filter("interval_minutes = 5").withColumn(
        "bucket", F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(900_000_000))))
    rolled = five.groupBy("symbol", "bucket").agg(F.sum("n_ticks").alias("n"), F.max("high").alias("h"))
    fifteen = bars.filter("interval_minutes = 15").select("symbol", F.col("ts").alias("bucket"), "n_ticks", "high")
    diff = rolled.join(fifteen, ["symbol", "bucket"], "full").filter("n <=> n_ticks AND h <=> high").count()
    assert diff == fifteen.count() == rolled.count()
