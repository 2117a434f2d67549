from pyspark.sql import functions as F

from tapewise.operators.charts import chart_points, chart_window, charted_trend
from tapewise.operators.snapshot import FULL, snapshot_metrics
from tapewise.plans.common import kept_lookback
from tests.golden import EXPECTED_FULL, GOLDEN_SCHEMA, golden_rows

COLUMNS = ("latest_price", "atr", "vwap", "vwap_dev", "ema", "ema_dev", "rvol", "orb_high", "orb_low", "orb_status")


def golden_bars(spark):
    return spark.createDataFrame(golden_rows(), GOLDEN_SCHEMA)


def test_snapshot_matches_hand_worked_values(spark):
    lb = kept_lookback(golden_bars(spark), None)
    got = {r["symbol"]: tuple(r[c] for c in COLUMNS) for r in snapshot_metrics(lb, rules=FULL).collect()}
    assert got == EXPECTED_FULL


def test_up_series_true_ranges_and_vwap(spark):
    from tapewise.operators.indicators import with_session_vwap, with_true_range
    lb = kept_lookback(golden_bars(spark), None).filter(F.col("symbol") == "UP")
    rows = (with_session_vwap(with_true_range(lb)).filter(F.col("session_date") == "2024-01-03")
            .orderBy("ts").collect())
    assert [r["true_range"] for r in rows] == [4.0, 2.0, 2.0, 3.0, 2.0, 3.0, 2.0, 3.0]
    assert [round(r["vwap"], 4) for r in rows[:3]] == [106.0, 106.4, 106.3333]


def test_down_chart_points_and_trend(spark):
    lb = kept_lookback(golden_bars(spark), None)
    window = chart_window(lb, profiles=("full",)).drop("profile")
    pts = chart_points(window).filter(F.col("symbol") == "DOWN").orderBy("idx").collect()
    assert [p["x"] for p in pts] == [0.0, 50.0, 100.0, 150.0, 200.0, 250.0, 300.0]
    assert [p["y"] for p in pts] == [30.0, 0.0, 30.0, 60.0, 30.0, 60.0, 150.0]
    trend = {r["symbol"]: r["trend"] for r in charted_trend(window).collect()}
    assert trend["DOWN"] == "down" and trend["FLAT"] == "up"
    strict = {r["symbol"]: r["trend"] for r in charted_trend(window, strict=True).collect()}
    assert strict["FLAT"] == "down"


def test_flat_chart_has_vwap_on_last_four_only(spark):
    lb = kept_lookback(golden_bars(spark), None)
    window = chart_window(lb, profiles=("full",)).drop("profile")
    pts = chart_points(window).filter(F.col("symbol") == "FLAT").orderBy("idx").collect()
    assert all(p["y"] == 150.0 for p in pts)
    assert [p["vwap_y"] is not None for p in pts] == [False, False, True, True, True, True]


def test_one_bar_session_chart_selection(spark):
    lb = kept_lookback(golden_bars(spark), None).filter(F.col("symbol") == "ONE")
    rows = chart_window(lb).collect()
    full = [r for r in rows if r["profile"] == "full"]
    mobile = sorted((r for r in rows if r["profile"] == "mobile"), key=lambda r: r["ts"])
    assert len(full) == 1
    assert len(mobile) == 7 and [r["vwap"] is not None for r in mobile] == [False] * 6 + [True]
    assert chart_points(chart_window(lb, profiles=("full",)).drop("profile")).count() == 0


def test_session_dates_follow_the_exchange_zone(spark):
    from datetime import datetime, timezone
    from tapewise.operators.sessions import assign_sessions
    df = spark.createDataFrame([("A", datetime(2024, 1, 3, 0, 30, tzinfo=timezone.utc))], "symbol string, ts timestamp")
    utc = assign_sessions(df, None, tz="UTC").first()["session_date"]
    ny = assign_sessions(df, None, tz="America/New_York").first()["session_date"]
    assert str(utc) == "2024-01-03" and str(ny) == "2024-01-02"


def test_result_ignores_partitioning_and_row_order(spark):
    bars = golden_bars(spark)
    a = snapshot_metrics(kept_lookback(bars, None)).orderBy("symbol").collect()
    b = snapshot_metrics(kept_lookback(bars.orderBy(F.rand(7)).repartition(7), None)).orderBy("symbol").collect()
    assert a == b
