"""Trade streams across late arrivals, repeated deliveries and a restart. The trades are made up for the test."""

from datetime import datetime, timedelta

from tapewise.operators.bars import resample_bars, valid_distinct_ticks
from tapewise.plans.snapshots import snapshot_from_ticks
from tapewise.sources.tables import INSTRUMENTS, TRADE_TICKS
from tapewise.streaming import ticks

START = datetime(2025, 6, 3, 14)


def trade(seq, minute, arrives, price=10.0):
    ts, recv = START + timedelta(minutes=minute), START + timedelta(minutes=arrives)
    values = {"seq": seq, "symbol": " abc", "ts": ts, "recv_ts": recv, "price": price, "size": 5.0, "venue": "XXX", "conditions": []}
    return tuple(values[f.name] for f in TRADE_TICKS.fields)


def test_late_and_repeated_trades_land_once_across_a_restart(spark, tmp_path):
    source, batches = str(tmp_path / "source"), [
        [trade(1, 0, 0), trade(2, 1, 1, 11.0), trade(1, 0, 0)],
        [trade(3, 400, 400), trade(2, 1, 1, 11.0), trade(4, 401, 401, float("nan"))],
        [trade(5, 2, 180, 9.0), trade(3, 400, 400), trade(6, -3000, 181)],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(source)
        if k == 1:
            continue  # the third run finds two new files
        landed = ticks.tick_stream_dedup(spark, source, str(tmp_path / "trades"), str(tmp_path / "c1"))
        bars = ticks.tick_stream_bars(spark, source, str(tmp_path / "bars"), str(tmp_path / "c2"))
    assert sorted((r["seq"], r["symbol"], r["valid"]) for r in landed.collect()) == [(k, "ABC", k != 4) for k in range(1, 7)]
    every = spark.createDataFrame([r for rows in batches for r in rows], TRADE_TICKS)
    want = resample_bars(valid_distinct_ticks(every)).select(*bars.columns)
    assert sorted(bars.collect()) == sorted(want.collect())
    assert spark.read.json(str(tmp_path / "bars" / "late_ticks")).first()["late_ticks_left_out"] == 0


def test_only_trades_near_a_batch_are_searched_for_repeats(spark, tmp_path):
    folder, undated = str(tmp_path / "trades"), tuple(None if f.name == "ts" else v for f, v in zip(TRADE_TICKS.fields, trade(9, 0, 0)))
    first, second = (spark.createDataFrame(rows, TRADE_TICKS) for rows in (
        [trade(1, 0, 0), trade(2, 1, 1), trade(3, 2, 2), trade(7, -3000, 2), undated],
        [trade(3, 2, 2), trade(4, 3, 3), trade(None, 3000, 3), undated]))
    ticks.land_new_trades(first, 0, folder)
    assert [r["seq"] for r in ticks.landed_near(second, 1, folder).collect()] == [3]
    assert sorted(str(r["seq"]) for r in ticks.land_new_trades(second, 1, folder).collect()) == ["4", "9", "None"]


def test_a_stream_may_begin_without_trades(spark, tmp_path):
    source = str(tmp_path / "source")
    for rows in ([], [trade(1, 0, 0), trade(1, 0, 0)], [trade(1, 0, 0), trade(2, 1, 1)]):
        spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(source)
    landed = ticks.tick_stream_dedup(spark, source, str(tmp_path / "trades"), str(tmp_path / "c1"))
    assert sorted(r["seq"] for r in landed.collect()) == [1, 2]


def test_bars_of_a_stream_that_begins_without_trades(spark, tmp_path):
    source = str(tmp_path / "source")
    for rows in ([], [trade(1, 0, 0), trade(1, 0, 0)], [trade(1, 0, 0), trade(2, 1, 1, 11.0), trade(3, 5, 5)]):
        spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(source)
    bars = ticks.tick_stream_bars(spark, source, str(tmp_path / "bars"), str(tmp_path / "c1"))
    assert sorted((r["ts"], r["open"], r["close"], r["n_ticks"]) for r in bars.collect()) == [
        (START, 10.0, 11.0, 2), (START + timedelta(minutes=5), 10.0, 10.0, 1)]


def test_session_vwap_of_a_stream_that_begins_without_trades(spark, tmp_path):
    source, instruments = str(tmp_path / "source"), spark.createDataFrame([], INSTRUMENTS)
    for rows in ([], [trade(1, 0, 0), trade(1, 0, 0)], [trade(1, 0, 0), trade(2, 6, 6, 13.0)]):
        spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(source)
    vwap = ticks.session_vwap_stream(spark, source, instruments, str(tmp_path / "out"), str(tmp_path / "c1"))
    assert sorted((r["ts"], r["session_date"], r["cum_volume"], r["vwap"]) for r in vwap.collect()) == [
        (START, START.date(), 5.0, 10.0), (START + timedelta(minutes=5), START.date(), 10.0, 11.5)]


def test_snapshots_of_a_stream_that_begins_without_trades(spark, tmp_path):
    source, instruments = str(tmp_path / "source"), spark.createDataFrame([], INSTRUMENTS)
    trades = [trade(k, 5 * k, 5 * k, 10.0 + k) for k in range(8)]
    for rows in ([], trades[:4], trades[3:]):
        spark.createDataFrame(rows, TRADE_TICKS).coalesce(1).write.mode("append").parquet(source)
    snapshots = ticks.snapshot_stream(spark, source, instruments, str(tmp_path / "out"), str(tmp_path / "c1"))
    want = snapshot_from_ticks(spark.createDataFrame(trades, TRADE_TICKS), instruments)
    assert snapshots.collect() == want.select(*snapshots.columns).collect() != []
