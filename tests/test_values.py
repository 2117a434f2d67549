"""Operators against rows worked out by hand. Prices, tickers and replies are made up for the tests."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tapewise.operators import charts, enrichment
from tapewise.operators.as_of import lookback_intervals, snapshots_as_of, version_intervals
from tapewise.operators.indicators import with_ema
from tapewise.operators.sessions import assign_sessions
from tapewise.plans import indicators, ingest, ratings, repairs, reports, watchlists
from tapewise.plans.common import kept_lookback
from tapewise.plans.history import snapshot_point_in_time
from tapewise.sources.bar_store import BarStore
from tests.golden import GOLDEN_SCHEMA, golden_rows

FEED = "symbol string, ts timestamp, open string, high string, low string, close string, volume string, vendor string, ingested_at timestamp"
DAY = datetime(2024, 3, 4, 15, 0, tzinfo=timezone.utc)  # a Monday


@pytest.fixture(scope="module")
def golden(spark):
    return kept_lookback(spark.createDataFrame(golden_rows(), GOLDEN_SCHEMA), None).cache()


def feed_row(symbol, day, bar, close, volume="10", late=timedelta(minutes=6), vendor="primary"):
    ts = DAY + timedelta(days=day, minutes=5 * bar)
    high = low = close
    return (symbol, ts, close, high, low, close, volume, vendor, ts + late)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_latest_bar_opening_range_and_trend(spark, golden):
    from tapewise.operators.snapshot import snapshot_metrics
    last = by(indicators.latest_bar(snapshot_metrics(golden, gate=False)), "symbol")
    assert tuple(last["UP"])[1:] == (112.0, 113.0, 111.0, 600) and tuple(last["ONE"])[1:] == (40.0, 41.0, 39.0, 200)
    ranges = by(indicators.opening_range(golden), "symbol", "session_date")
    assert tuple(ranges["UP", date(2024, 1, 2)])[2:] == (10, 103.0, 98.0)
    assert tuple(ranges["UP", date(2024, 1, 3)])[2:] == (8, 110.0, 105.0)
    assert tuple(ranges["FIVE", date(2024, 1, 3)])[2:] == (5, 15.0, 9.0)
    trend = by(indicators.trend_direction(golden), "symbol")
    assert tuple(trend["DOWN"])[1:] == (50.0, 46.0, "down") and tuple(trend["UP"])[1:] == (106.0, 112.0, "up") and trend["FLAT"]["trend"] == "up"
    assert by(indicators.trend_direction(golden, strict=True), "symbol")["FLAT"]["trend"] == "down"


def test_average_true_range_at_every_bar(golden):
    got = [r["atr"] for r in indicators.atr_series(golden.where("symbol = 'DOWN'"), 3).orderBy("ts").collect()]
    assert got == pytest.approx([2, 2, 2, 2, 2, 2, 8 / 3])  # only the last bar opens a gap: 49 to 45


def test_ema_over_many_stretches(spark):
    closes = [100 + (k * 7919 % 101) / 10 for k in range(1000)]
    bars = spark.createDataFrame([("A", k, c) for k, c in enumerate(closes)] + [("FLAT", k, 10.1) for k in range(900)], "symbol string, ts long, close double")
    for span in (1, 2, 20):
        got, ema = with_ema(bars, span).orderBy("symbol", "ts").collect(), closes[0]
        for row, close in zip(got, closes):
            ema = close * 2 / (span + 1) + ema * (1 - 2 / (span + 1))
            assert row["ema"] == pytest.approx(ema, rel=1e-13)
        assert all(r["ema"] == 10.1 for r in got[1000:])


def test_lookback_and_latest_session(spark):
    rows = [feed_row("A", day, bar, str(10 + day)) for day in (0, 1, 2, 3, 4, 7, 8) for bar in range(2)] + [feed_row("B", 1, 0, "5"), feed_row("B", 9, 0, "n/a")]
    dated = assign_sessions(ingest.clean_bars(spark.createDataFrame(rows, FEED)), None)
    kept = indicators.lookback_sessions(dated).where("symbol = 'A'").select("session_date", "session_rank").distinct()
    assert sorted((r[0].day, r[1]) for r in kept.collect()) == [(6, 5), (7, 4), (8, 3), (11, 2), (12, 1)]
    early = indicators.lookback_sessions(dated, 2, as_of="2024-03-08 15:00:00").select("symbol", "ts", "session_rank")
    assert sorted((r[0], r[1].day, r[1].minute, r[2]) for r in early.collect()) == [("A", 7, 0, 2), ("A", 7, 5, 2), ("A", 8, 0, 1), ("B", 5, 0, 1)]
    latest = indicators.latest_session(dated).select("symbol", "session_date").distinct()
    assert sorted((r[0], r[1].day) for r in latest.collect()) == [("A", 12), ("B", 5)]  # B's unusable bar opens no session


def test_gate_and_watched_bars(spark):
    rows = [feed_row("OK", 0, k, "10") for k in range(5)] + [feed_row("DIRTY", 0, k, "10" if k < 1 else "abc") for k in range(6)] + [feed_row(" few\t", 0, k, "10") for k in range(3)] \
        + [feed_row("OTHER", 0, 0, "10")]
    feed = spark.createDataFrame(rows, FEED)
    watched = spark.createDataFrame([(1, "ok "), (1, "Dirty"), (2, "FEW"), (2, "none"), (2, None), (2, " ")], "list_id long, ticker string")
    zones = spark.createDataFrame([("OK", "America/New_York")], "symbol string, tz string")
    verdicts = {k: tuple(r)[2:] for k, r in by(watchlists.quality_gate(watched, feed, zones), "symbol", "profile").items()}
    assert {s: verdicts[s, "full"] for s in ("OK", "DIRTY", "FEW", "NONE")} == {
        "OK": (5, 5, "ok"), "DIRTY": (6, 1, "too_few_clean"), "FEW": (3, 3, "too_few_raw"), "NONE": (0, 0, "no_data")}
    assert verdicts["FEW", "mobile"][2] != "ok" and verdicts["FEW", "basic"] == (3, 3, "ok")
    assert sorted(r["symbol"] for r in ingest.scan_bars(feed, watched, 2).collect()) == ["FEW"] * 3


def test_tones_items_and_outlooks(spark):
    report = spark.createDataFrame([("A", "Strong Buy", 0.0, -0.1), ("B", "sell", None, 1.0), ("C", "", -2.0, 0.0), ("D", "Hold", 1.0, None)],
                                   "symbol string, technical_rating string, vwap_dev double, ema_dev double")
    assert [tuple(r)[1:] for r in reports.signal_tones(report).orderBy("symbol").collect()] == [
        ("positive", "positive", "negative"), ("negative", "unknown", "positive"), ("unknown", "negative", "positive"), ("neutral", "positive", "unknown")]
    items = [(1, "A", [("x", "first", "RISK"), ("y", "second", "GOOD"), ("z", None, "WATCH")]), (2, "B", [])]
    parsed = spark.createDataFrame(items, "reply_id long, symbol string, briefing_items array<struct<label string, description string, status string>>")
    assert [tuple(r)[2:] for r in enrichment.explode_briefings(parsed).orderBy("pos").collect()] == [
        (0, "x", "first", "RISK", "negative"), (1, "y", "second", "GOOD", "positive"), (2, "z", None, "WATCH", "neutral")]
    texts = ['{"outlook_text": "Up", "technical_rating": "Buy"}', '{"outlook_text": 3}', "{bad", None, '{"technical_rating": "Buy", "technical_rating": "Sell"}']
    replies = spark.createDataFrame([(k, "A", "basic", t) for k, t in enumerate(texts)], "reply_id long, symbol string, profile string, reply string")
    assert [tuple(r)[2:] for r in enrichment.parse_outlooks(replies).orderBy("reply_id").collect()] == [
        (True, "Up", "Buy"), (True, "", "Neutral"), (False, "", "Neutral"), (False, "", "Neutral"), (True, "", "Sell")]


def test_fallback_decisions(spark):
    good = json.dumps({"technical_rating": "Sell", "briefing_items": []})
    wrapped = json.dumps({"candidates": [{"content": {"parts": [{"text": good}]}}]})
    cases = {"MODEL": (good, None), "QUOTA": (None, "code 429"), "EXHAUSTED": (good, "RESOURCE_EXHAUSTED"), "OTHER": (None, "timeout"), "BROKEN": ("{429", None), "WRAPPED": (wrapped, None)}
    rows = [(k, s, p, DAY, reply, error) for p in ("full", "mobile") for k, (s, (reply, error)) in enumerate(cases.items())]
    replies = spark.createDataFrame(rows, "reply_id long, symbol string, profile string, requested_at timestamp, reply string, error string")
    snap = spark.createDataFrame([("QUOTA", 1.5, 0.0005, "Inside")], "symbol string, rvol double, vwap_dev double, orb_status string")
    got = by(reports.apply_fallbacks(replies, snap), "profile", "symbol")
    assert {s: (got["full", s]["briefing_source"], got["full", s]["technical_rating"]) for s in cases} == {
        "MODEL": ("model", "Sell"), "QUOTA": ("quota_fallback", "Buy"), "EXHAUSTED": ("quota_fallback", "Buy"), "OTHER": ("failed", None), "BROKEN": ("failed", None),
        "WRAPPED": ("model", "Neutral")}
    assert {s: (got["mobile", s]["briefing_source"], got["mobile", s]["technical_rating"]) for s in cases} == {
        "MODEL": ("model", "Sell"), "WRAPPED": ("model", "Sell"), **{s: ("error_fallback", "Neutral") for s in ("QUOTA", "EXHAUSTED", "OTHER", "BROKEN")}}
    assert [i["description"] for i in got["full", "QUOTA"]["briefing_items"]][1:4] == ["rvol: 1.5", "vwap_dev: 0.0005", "orb_status: Inside"]


def test_basic_report_keeps_missing_values(spark):
    rows = [feed_row("A", 0, 0, "10", "100"), feed_row("A", 0, 1, "12", "300"), feed_row("B", 0, 0, "5", "10"), feed_row("B", 0, 1, "abc", "n/a"), feed_row("C", 0, 0, "5", "0")]
    replies = spark.createDataFrame([(1, "A", "basic", DAY, '{"outlook_text": "Up"}', None), (2, "B", "basic", DAY, None, "timeout")],
                                    "reply_id long, symbol string, profile string, requested_at timestamp, reply string, error string")
    got = by(reports.basic_outlook_report(spark.createDataFrame(rows, FEED), replies), "symbol")
    assert [(s, got[s]["latest_price"], got[s]["rvol"], got[s]["outlook"], got[s]["technical_rating"], got[s]["error"]) for s in "ABC"] == [
        ("A", 12.0, 1.5, "Up", "Neutral", None), ("B", None, None, None, None, "timeout"), ("C", 5.0, 0.0, None, None, None)]
    assert got["A"]["chart_img"] and got["C"]["chart_img"] is None


def test_point_strings(spark):
    points = spark.createDataFrame([("A", k, x, y, v, 1.0 + k) for k, (x, y, v) in enumerate([(0.0, 150.0, None), (150.0, 75.456, 80.0), (300.0, 0.0, 81.005)])],
                                   "symbol string, idx int, x double, y double, vwap_y double, close double")
    row = charts.sparklines(points).first()
    assert row["price_points"] == "0.00,150.00 150.00,75.46 300.00,0.00" and row["vwap_points"].startswith("150.00,80.00 300.00,81.0")


def test_shape_of_a_trade_chart(spark):
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    trades = [("A", start + timedelta(seconds=s), seq, p) for seq, (s, p) in enumerate([(0, 5.0), (1, 9.0), (1, 9.0), (2, 1.0), (3, 1.0), (4, 6.0), (50, 7.0), (99, 3.0), (100, 8.0)])]
    df = spark.createDataFrame([*trades, ("ONE", start, 20, 4.0), ("ONE", start, 21, 3.0)], "symbol string, ts timestamp, seq long, price double")
    got = sorted((r["symbol"], r["x"], r["seq"]) for r in charts.shape_points(df, 10, ("symbol",)).collect())
    assert got == [("A", 0, 0), ("A", 0, 1), ("A", 0, 3), ("A", 0, 5), ("A", 5, 6), ("A", 9, 7), ("A", 9, 8), ("ONE", 0, 20), ("ONE", 0, 21)]


def test_exports_replace_each_other(spark, tmp_path):
    report = spark.createDataFrame([("A", 1.0005), ("B", None)], "symbol string, latest_price double")
    for name in reports.REPORT_COLUMNS[2:]:
        report = report.withColumn(name, F.lit(None).cast("string"))
    assert reports.export_reports(report, str(tmp_path / "out")).count() == 2
    again = reports.export_reports(report.where("symbol = 'A'"), str(tmp_path / "out"))
    assert [(r["symbol"], json.loads(r["json"])["latest_price"]) for r in again.collect()] == [("A", 1.0005)]


def test_each_moment_sees_what_was_known(spark):
    hours, day = (lambda h: timedelta(hours=h)), timedelta(days=1)
    rows = [feed_row("A", d, bar, str(10 + d + bar)) for d in (0, 1, 2, 3) for bar in range(4)]
    rows += [feed_row("A", 1, 3, "99", late=hours(30)), feed_row("A", 1, 3, "abc", late=hours(60)), feed_row("A", -9, 0, "7", late=12 * day), feed_row("A", 0, 0, "50", late=hours(1), vendor="backup"),
             feed_row("A", 0, 0, "51", late=hours(1))]
    feed, zones = spark.createDataFrame(rows, FEED), spark.createDataFrame([("A", "America/New_York")], "symbol string, tz string")
    moments = [DAY + hours(h) for h in (-1, 0.3, 1, 5, 25, 54.2, 55, 60, 80, 86, 100)]
    asked = spark.createDataFrame([("A", m) for m in [*moments, moments[3]]] + [("A", None), ("NONE", DAY)], "symbol string, as_of timestamp")
    many = {r["as_of"]: tuple(r)[2:] for r in snapshots_as_of(feed, zones, asked, sessions=5).collect()}
    for moment in moments:
        one = [tuple(r)[1:] for r in snapshot_point_in_time(feed, zones, as_of=str(moment)).collect()]
        assert one == [many[m] for m in many if m == moment.replace(tzinfo=None)], moment
    assert 4 < len(many) < len(moments)


def test_moments_read_and_shuffle_the_bars_once(spark, tmp_path):
    spark.createDataFrame([feed_row("A", d, bar, "10") for d in (0, 1) for bar in range(4)], FEED).write.parquet(str(tmp_path / "feed"))
    asked = spark.createDataFrame([("A", DAY + timedelta(days=2))], "symbol string, as_of timestamp")
    found = snapshots_as_of(spark.read.schema(FEED).parquet(str(tmp_path / "feed")), spark.createDataFrame([("A", "UTC")], "symbol string, tz string"), asked)
    assert [r["latest_price"] for r in found.collect()] == [10.0]
    ran = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1


def test_versions_of_odd_rows(spark):
    twice, bad = feed_row(" a\t", 0, 0, "10"), feed_row("A", 0, 0, "x", late=timedelta(hours=1))
    rows = [twice, twice, bad, feed_row(None, 0, 0, "1"), feed_row("  ", 0, 0, "1"), ("B", None, *feed_row("B", 0, 0, "5")[2:])]
    got = sorted(((r["symbol"], r["close"], r["valid_to"].year) for r in version_intervals(spark.createDataFrame(rows, FEED)).collect()), key=str)
    assert got == [("A", 10.0, 2024), ("A", None, 2262), ("B", 5.0, 2262)]


def test_merges_of_odd_rows_shuffle_vendor_rows_as_they_came(spark, tmp_path):
    store, first = BarStore(spark, str(tmp_path / "store")), feed_row("A", 0, 0, "10")
    early = spark.createDataFrame([first, first, feed_row("A", 0, 1, "11"), feed_row(None, 0, 0, "1"), feed_row("  ", 0, 0, "1"), ("A", None, *first[2:])], FEED)
    ways = store.batch_winners(early)._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert len(ways) == 2 and "Aggregate" not in ways[1]  # no derived columns below the only exchange
    store.merge(early, "early")
    assert [(r["symbol"], r["n_raw"], r["n_clean"]) for r in store.sessions().collect()] == [("A", 2, 2)]
    store.merge(spark.createDataFrame([feed_row(" a", 0, 0, "x", late=timedelta(hours=1)), feed_row("B", 0, 0, "5")], FEED), "late")
    assert sorted((r["symbol"], r["n_raw"], r["n_clean"]) for r in store.sessions().collect()) == [("A", 2, 1), ("B", 1, 1)]
    assert sorted((r["symbol"], r["close"]) for r in store.current().where("ts is not null").collect()) == [("A", 11.0), ("B", 5.0)]
    lost = [(r["vendor"], r["ingested_at"], r["close_text"]) for r in store.quarantine().where("batch = 'late' and reason = 'superseded'").collect()]
    assert lost == [("primary", first[-1].replace(tzinfo=None), "10")]


def test_sessions_leave_a_lookback_when_later_ones_are_known(spark):
    at = (lambda d: datetime(2024, 1, d))
    known = [("A", date(2024, 1, 1), at(1)), ("A", date(2024, 1, 2), at(9)), ("A", date(2024, 1, 3), at(3)), ("A", date(2024, 1, 4), at(4)), ("A", date(2024, 1, 5), at(5))]
    spans = by(lookback_intervals(spark.createDataFrame(known, "symbol string, session_date date, valid_from timestamp"), 2), "session_date")
    assert {d.day: (r["enters"].day, r["leaves"].day if r["leaves"].year == 2024 else None) for d, r in spans.items()} == {1: (1, 4), 3: (3, 5), 4: (4, None), 5: (5, None)}


def test_ratings_against_the_move_that_followed(spark):
    rows = [feed_row("A", 0, 0, "10"), feed_row("A", 0, 2, "12"), feed_row("A", 0, 5, "8"), feed_row("A", 1, 0, "20"), feed_row("A", 1, 1, "25"), feed_row("B", 0, 0, "0"), feed_row("B", 0, 1, "3")]
    at = (lambda h: DAY + timedelta(hours=h))
    reply = (lambda r: json.dumps({"technical_rating": r}))
    asked = [("A", "full", at(0), reply("Buy")), ("A", "full", at(0.1), reply("Buy")), ("A", "full", at(0.4), reply("Buy")), ("A", "full", at(1), reply("Buy")), ("A", "basic", at(-73), reply("Buy")),
             ("A", "basic", at(-72), reply("Buy")), ("A", "full", at(30), reply("Buy")), ("B", "full", at(0), reply("Sell")), ("B", "full", at(0), "{}"), ("NONE", "full", at(0), reply("Sell"))]
    replies = spark.createDataFrame([(k, *r, None) for k, r in enumerate(asked)] + [(99, "A", "full", at(0), reply("Buy"), "429")],
                                    "reply_id long, symbol string, profile string, requested_at timestamp, reply string, error string")
    dated = assign_sessions(ingest.clean_bars(spark.createDataFrame(rows, FEED)), None)
    scored = ratings.scored_ratings(replies, dated).cache()
    # at the last bar of a session nothing follows; 73 hours before the first bar is too early
    assert {r["reply_id"]: r["return_pct"] for r in scored.collect()} == {0: -20.0, 1: pytest.approx(-100 / 3), 2: None, 3: 25.0, 4: None, 5: -20.0, 6: None, 7: None, 9: None}
    record = {k: tuple(r)[2:] for k, r in by(ratings.rating_track_record(scored), "profile", "technical_rating").items()}
    assert record == {("full", "Buy"): (5, 3, 1, 2, pytest.approx((25 - 20 - 100 / 3) / 3)), ("basic", "Buy"): (2, 1, 0, 1, -20.0), ("full", "Sell"): (2, 0, 0, 0, None)}


def test_gaps_are_filled_from_one_source_each(spark):
    feed = spark.createDataFrame([feed_row("A", 0, 0, "10"), feed_row("A", 0, 2, "abc"), feed_row("A", 0, 5, "15")], FEED)
    stamp = (lambda k: int((DAY + timedelta(minutes=5 * k)).timestamp()))

    def body(value, bars):
        values = [value] * len(bars)
        quote = {"open": [None] * len(bars), "high": values, "low": values, "close": values, "volume": values}
        return json.dumps({"chart": {"result": [{"timestamp": [stamp(k) for k in bars], "indicators": {"quote": [quote]}}]}})

    fetches = spark.createDataFrame([(1, 1, "a", 1, DAY + timedelta(days=3), body(1.0, [1, 7, 8]), None), (2, 2, "A", 1, DAY + timedelta(days=4), body(2.0, [1, 9, 10]), None),
                                     (3, 3, "A", 1, DAY, body(3.0, [0, 1, 9]), None)],
                                    "fetch_id long, request_id long, symbol string, attempt int, fetched_at timestamp, body string, error string")
    trades = spark.createDataFrame([(k, " a", DAY + timedelta(minutes=m), DAY, p, 5.0) for k, (m, p) in enumerate([(6, 9.0), (11, 9.0), (14, 7.0), (60, 1.0)])],
                                   "seq long, symbol string, ts timestamp, recv_ts timestamp, price double, size double")
    zones = spark.createDataFrame([("A", "America/New_York")], "symbol string, tz string")
    got = repairs.gap_filled_bars(feed, zones, fetches, trades.union(trades)).orderBy("ts").collect()
    assert [(r["source"], r["open"], r["close"], r["volume"]) for r in got] == [
        ("feed", 10.0, 10.0, 10.0), ("payload", None, 2.0, 2.0), ("trades", 9.0, 7.0, 10.0), ("missing", None, None, None), ("missing", None, None, None), ("feed", 15.0, 15.0, 10.0)]
    assert {r["session_date"] for r in got} == {date(2024, 3, 4)}
