"""The Spark jobs against plain DuckDB SQL written beside them."""

import os

import duckdb
import pytest

from tapewise.plans.snapshots import snapshot_from_bars_job

RAW_TABLES = ("bar_feed", "instruments", "trade_ticks", "watchlist_entries", "chart_fetches", "model_replies")
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tapewise", "plans")


def run_sql(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return con.sql(fh.read()).df()


def frames_equal(spark_df, duck_df, key):
    left = spark_df.toPandas().sort_values(key).reset_index(drop=True)
    right = duck_df[list(left.columns)].sort_values(key).reset_index(drop=True)
    assert len(left) == len(right)
    for col in left.columns:
        a, b = left[col].tolist(), right[col].tolist()
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or x != x or y != y:
                    assert (x is None or x != x) and (y is None or y != y), (col, x, y)
                else:
                    assert x == pytest.approx(y, rel=1e-12, abs=1e-12), (col, x, y)
            else:
                assert x == y, (col, x, y)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_snapshot_from_bars_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder) if folder != "odd" else os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.exists(path):
        path = os.path.join(data_root, folder)
    frames_equal(snapshot_from_bars_job(spark, path), run_sql(path, "snapshot_from_bars"), "symbol")


def test_resample_bars_matches_sql(spark, data_root):
    from tapewise.plans.ingest import resample_bars_job
    path = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW trade_ticks AS SELECT * FROM read_parquet('{path}/trade_ticks.parquet')")
    sql_path = os.path.join(os.path.dirname(SQL_DIR), "operators", "resample_bars.sql")
    with open(sql_path, encoding="utf-8") as fh:
        expected = con.sql(fh.read()).df()
    got = resample_bars_job(spark, path).toPandas()
    expected["ts"] = expected["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    got["ts"] = got["ts"].dt.tz_localize(None) if getattr(got["ts"].dt, "tz", None) else got["ts"]
    key = ["symbol", "ts"]
    left = got.sort_values(key).reset_index(drop=True)
    right = expected[list(left.columns)].sort_values(key).reset_index(drop=True)
    assert len(left) == len(right)
    for col in left.columns:
        if col in key:
            assert left[col].astype(str).tolist() == right[col].astype(str).tolist()
        else:
            assert left[col].tolist() == pytest.approx(right[col].tolist(), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_duplicate_report_matches_sql(spark, data_root, folder):
    from tapewise.plans.monitoring import tick_duplicate_report_job
    path = os.path.join(data_root, folder)
    frames_equal(tick_duplicate_report_job(spark, path), run_sql(path, "tick_duplicate_report"), "symbol")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_symbols_matches_sql(spark, data_root, folder):
    from tapewise.plans.watchlists import normalize_symbols_job
    path = os.path.join(data_root, folder)
    frames_equal(normalize_symbols_job(spark, path), run_sql(path, "normalize_symbols"), "entry_id")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_trades_match_sql(spark, data_root, folder):
    from tapewise.plans.monitoring import stream_late_tick_audit_job
    path = os.path.join(data_root, folder)
    columns = ["seq", "symbol", "behind_s", "price", "size", "bar_ticks", "bar_late"]
    got = stream_late_tick_audit_job(spark, path)
    assert got.count() > 50
    frames_equal(got.select(*columns), run_sql(path, "stream_late_tick_audit"), "seq")
