"""Replies, prompts and payloads against hand-worked rows. All replies and payloads are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tapewise.functions.json_text import is_json_object
from tapewise.operators import enrichment


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1}', True), (' {"a": [1]} \n', True), ("{}", True), ('{"a": 1} and more', False), ("{'a': 1}", False),
    ('{"a": "x\ny"}', False), ("{} {}", False), ("{},{}", False), ("[1]", False), ("1", False), ("null", False),
    ("", False), ("{bad", False), (None, False), ('{"a": 1}] junk [', False)])
def test_only_one_whole_object_counts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object("t")).first()[0] is expected


def replies(spark, *texts, profile="full"):
    return spark.createDataFrame([(k, "ABC", profile, t) for k, t in enumerate(texts)], "reply_id long, symbol string, profile string, text string")


def test_briefings(spark):
    item = {"label": "L", "description": "D", "status": "GOOD"}
    good = json.dumps({"technical_rating": "Buy", "briefing_items": [item]})
    off = json.dumps({"technical_rating": "Hold", "briefing_items": [item | {"status": "WATCH"}]})
    rows = enrichment.parse_briefings(replies(spark, good, off, "{}", good + " Hope this helps!", None)).orderBy("reply_id").collect()
    assert [(r["parsed"], r["conforms"], r["technical_rating"]) for r in rows] == [
        (True, True, "Buy"), (True, False, "Hold"), (True, False, "Neutral"), (False, False, None), (False, False, None)]
    assert [tuple(i) for i in rows[0]["briefing_items"]] == [("L", "D", "GOOD")]
    assert rows[1]["briefing_items"][0]["status"] == "WATCH" and rows[2]["briefing_items"] == [] and rows[3]["briefing_items"] is None


def test_envelopes(spark):
    wrapped = json.dumps({"candidates": [{"content": {"parts": [{"text": "inner"}]}}]})
    df = replies(spark, wrapped, "plain", wrapped + " x").withColumnRenamed("text", "reply")
    assert [(r["enveloped"], r["text"]) for r in enrichment.unwrap_replies(df).orderBy("reply_id").collect()] == [
        (True, "inner"), (False, "plain"), (False, wrapped + " x")]


def test_fixed_briefings(spark):
    df = spark.createDataFrame([(1.5, None, "Inside Range (Chop)")], "rvol double, vwap_dev double, orb string")
    items = df.select(enrichment.quota_briefing(F.col("rvol"), F.col("vwap_dev"), F.col("orb"))).first()[0]
    assert [(i["label"], i["status"]) for i in items] == list(zip(enrichment.BRIEFING_LABELS, ("GOOD", "GOOD", "NEUTRAL", "GOOD", "GOOD", "RISK", "RISK")))
    assert "1.5" in items[1]["description"] and "unknown" in items[2]["description"] and "Inside Range (Chop)" in items[3]["description"]


@pytest.mark.parametrize("profile, shown", [("full", ("ABC", "112.0", "0.0005", "unknown", "Above Range (Bullish)", *enrichment.BRIEFING_LABELS, "GOOD", "RISK", "NEUTRAL")),
                                            ("mobile", ("ABC", "112.0")), ("basic", ("ABC", "112.0", "2.25"))])
def test_prompts_show_their_figures_in_order(spark, profile, shown):
    df = spark.createDataFrame([("ABC", 112.0, 2.25, 0.0005, None, 1.0, "Above Range (Bullish)")],
                               "symbol string, latest_price double, rvol double, atr double, vwap_dev double, ema_dev double, orb_status string")
    row = enrichment.build_prompts(df, profile).first()
    places = [row["prompt"].find(text) for text in shown]
    assert -1 not in places and (places == sorted(places) or profile != "full")
    assert (row["system"] is None) == (profile == "basic")
