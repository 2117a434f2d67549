"""Reports from fetched payloads. Payloads and replies are made up for the test."""

import json

from tapewise.plans import live

RISING = [10.0, 10.5, 11.0, 11.5, 12.0, 12.5, 14.0]


def transport(symbol):
    closes = RISING[:4] if symbol == "FEW" else RISING
    quote = {"open": closes, "high": closes, "low": closes, "close": closes, "volume": [100.0] * (len(closes) - 1) + [200.0]}
    stamps = [1749562200 + 300 * i for i in range(len(closes))]
    return json.dumps({"chart": {"result": [{"timestamp": stamps, "indicators": {"quote": [quote]}}]}})


def client(system, prompt, schema):
    if "BAD" in prompt:
        raise RuntimeError("no answer")
    return json.dumps({"technical_rating": "Buy", "briefing_items": []})


def _watchlist(spark):
    return spark.createDataFrame([(1, " up"), (1, "bad"), (2, "UP"), (2, "few"), (2, " ")], "list_id long, ticker string")


def test_mobile_report_from_fetched_payloads(spark, tmp_path):
    report = live.fetched_mobile_report(_watchlist(spark), transport, client, str(tmp_path), pause=0.0)
    rows = {r["symbol"]: r for r in report.collect()}
    assert set(rows) == {"UP", "BAD"}
    assert rows["UP"]["latest_price"] == 14.0 and rows["UP"]["rvol"] == 1.75
    assert rows["UP"]["orb_status"] == "Above Range (Bullish)" and len(rows["UP"]["chart_bars"]) == 7
    assert (rows["UP"]["technical_rating"], rows["UP"]["briefing_source"]) == ("Buy", "model")
    assert (rows["BAD"]["technical_rating"], rows["BAD"]["briefing_source"]) == ("Neutral", "error_fallback")
    assert len(rows["BAD"]["briefing_items"]) == 3


def test_full_report_from_fetched_payloads(spark, tmp_path):
    zones = spark.createDataFrame([("UP", "America/New_York")], "symbol string, tz string")
    report = live.fetched_briefing_report(_watchlist(spark), zones, transport, client, str(tmp_path), pause=0.0)
    rows = {r["symbol"]: r for r in report.collect()}
    assert set(rows) == {"UP", "BAD"}
    assert rows["UP"]["latest_price"] == 14.0 and rows["UP"]["chart_img"].startswith("data:image/svg+xml;base64,")
    assert rows["UP"]["briefing_source"] == "model" and rows["BAD"]["briefing_source"] == "failed"
