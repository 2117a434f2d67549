"""Report jobs: model replies, payload bars, charts and the per-symbol reports of each profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.operators import enrichment as en
from tapewise.operators.bars import valid_distinct_ticks
from tapewise.operators.charts import chart_points, chart_window, shape_points, sparklines
from tapewise.operators.sessions import assign_sessions
from tapewise.operators.snapshot import FULL, MOBILE, r2, r4, snapshot_metrics
from tapewise.plans.common import lookback_bars, output_dir, tables, vendor_lookback
from tapewise.sources.bar_feed import clean_bars
from tapewise.sources.batches import read_batches, write_batch
from tapewise.sources.payloads import (chosen_payload_bars, fetch_resolution, payload_status,
                                       payload_to_bars, resolve_attempts, with_parsed_payload)

ITEM_FIELDS = ("label", "description", "status")


# ---- replies --------------------------------------------------------------------------------

def apply_fallbacks(replies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per (symbol, profile) of full and mobile: the model's briefing, a fixed fallback, or failure."""
    latest = en.latest_replies(replies, ("full", "mobile"))
    joined = latest.join(snapshot.select("symbol", "rvol", "vwap_dev", "orb_status"), "symbol", "left")
    return joined.select("symbol", "profile", *en.briefing_or_fallback(F.col("profile") == "mobile"))


def reply_quality_summary(replies: DataFrame) -> DataFrame:
    """Per profile: replies, errors, quota hits, envelopes, parsed and conforming replies."""
    enveloped, text = en.unwrap_text("reply")
    brief = en.briefing_columns(text)
    outlook = en.outlook_columns("reply")
    basic = F.col("profile") == "basic"
    parsed = F.when(basic, outlook["parsed"]).otherwise(brief["parsed"])
    conforming = F.when(basic, en.outlook_conforms("reply")).otherwise(brief["conforms"])
    return replies.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("error").isNotNull()).alias("n_error"),
        F.count_if(en.has_quota_error()).alias("n_quota"),
        F.count_if(enveloped).alias("n_enveloped"),
        F.count_if(parsed).alias("n_parsed"),
        F.count_if(conforming).alias("n_conforming"))


def briefing_status_matrix(items: DataFrame, parsed: DataFrame) -> DataFrame:
    """Briefing items counted by (profile, label, status), with the replies they came from."""
    with_profile = items.join(parsed.select("reply_id", "profile"), "reply_id")
    return with_profile.groupBy("profile", "label", "status").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("reply_id").alias("n_replies"))


# ---- charts ---------------------------------------------------------------------------------

def full_chart_images(lookback_clean: DataFrame) -> DataFrame:
    """symbol, chart_img for the full profile's chart (latest session)."""
    window = chart_window(lookback_clean, profiles=("full",)).drop("profile")
    return sparklines(chart_points(window)).select("symbol", "chart_img")


# ---- reports --------------------------------------------------------------------------------

REPORT_COLUMNS = ("symbol", "latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status", "chart_img",
                  "technical_rating", "briefing_items", "briefing_source")


def full_briefing_report(bar_feed: DataFrame, instruments: DataFrame, replies: DataFrame) -> DataFrame:
    """Profile full, per symbol passing the gate: metrics, chart and briefing with fallbacks.

    Symbols are gated before the replies are joined, so only analysable symbols
    get a briefing; a missing or broken reply marks the row ``failed``.
    """
    snap, charts = gated_snapshot_and_charts(bar_feed, instruments)
    reply = en.latest_replies(replies, ("full",)).select("symbol", "reply", "error")
    return briefing_report(snap, charts, reply)


def gated_snapshot_and_charts(bar_feed: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The full-profile snapshot of symbols passing the gate, and chart images (joined to the
    snapshot later, so symbols failing the gate drop out there)."""
    return snapshot_and_charts(vendor_lookback(bar_feed, instruments))


def snapshot_and_charts(lookback_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return snapshot_metrics(lookback_rows, rules=FULL), full_chart_images(lookback_rows.filter(F.col("is_clean")))


def briefing_report(snap: DataFrame, charts: DataFrame, reply: DataFrame) -> DataFrame:
    """Join one (symbol, reply, error) row per symbol to its metrics and apply the full fallbacks."""
    joined = snap.join(reply, "symbol", "left").join(charts, "symbol", "left")
    return joined.select("symbol", "latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status", "chart_img", *en.briefing_or_fallback(F.lit(False)))


def signal_tones(report: DataFrame) -> DataFrame:
    return report.select("symbol", en.rating_tone("technical_rating").alias("rating_tone"),
                         en.deviation_tone("vwap_dev").alias("vwap_tone"),
                         en.deviation_tone("ema_dev").alias("ema_tone"))


def rating_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("technical_rating", "briefing_source").agg(F.count(F.lit(1)).alias("n_symbols"))


def report_json(report: DataFrame) -> DataFrame:
    """(symbol, json): each report as one JSON object keyed ``ticker``; nulls kept as null."""
    doc = F.struct(F.col("symbol").alias("ticker"), *[F.col(c) for c in REPORT_COLUMNS[1:]])
    return report.select("symbol", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def export_reports(report: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per symbol under ``path`` and read it back.

    A second export to the same place counts instead of the first: ``exported_reports`` reads the newest.
    """
    write_batch(report_json(report).select("json"), path, "reports", fmt="text")
    return exported_reports(report.sparkSession, path)


def exported_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports that were exported to ``path`` last: symbol and JSON document."""
    lines = read_batches(spark, path, fmt="text")
    return lines.select(F.get_json_object("value", "$.ticker").alias("symbol"), F.col("value").alias("json"))


def read_exported(exported: DataFrame, schema: T.StructType) -> DataFrame:
    """Reports back from their JSON documents, with the columns of ``schema``."""
    doc = T.StructType([T.StructField("ticker", T.StringType()), *[f for f in schema.fields if f.name != "symbol"]])
    parsed = exported.select("symbol", F.from_json("json", doc).alias("doc"))
    return parsed.select(*[F.col("symbol") if c == "symbol" else F.col(f"doc.{c}") for c in schema.names])


def mobile_briefing_report(fetches: DataFrame, replies: DataFrame) -> DataFrame:
    """Profile mobile, per provider request: payload metrics, charted bars and briefing.

    Bars are the request's chosen payload (UTC sessions, all bars); the gate needs
    five. Range bounds are compared unrounded and the last volume is used as is.
    """
    snap, charted = mobile_metrics_and_charts(chosen_payload_bars(fetches))
    return mobile_report(snap, charted, en.latest_replies(replies, ("mobile",)).select("symbol", "reply", "error"))


def mobile_metrics_and_charts(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metrics and charted bars of each request's payload bars."""
    dated = assign_sessions(bars, None, tz="UTC").withColumn("is_clean", F.lit(True))
    keys = ("request_id", "symbol")
    snap = snapshot_metrics(dated, keys=keys, rules=MOBILE)
    charted = (chart_window(dated, profiles=("mobile",), keys=("request_id",))
               .groupBy("request_id").agg(
                   F.array_sort(F.collect_list(F.struct("ts", "close", "vwap"))).alias("chart_bars")))
    return snap, charted


def mobile_report(snap: DataFrame, charted: DataFrame, reply: DataFrame) -> DataFrame:
    """Join one (symbol, reply, error) row per symbol to its requests and apply the mobile fallback."""
    joined = snap.join(reply, "symbol", "left").join(charted, "request_id", "left")
    return joined.select("request_id", "symbol", "latest_price", "rvol", "atr", "vwap_dev", "ema_dev", "orb_status",
                         *en.briefing_or_fallback(F.lit(True)), "chart_bars")


def basic_metrics_and_charts(bar_feed: DataFrame, sessions: int = 5) -> tuple[DataFrame, DataFrame]:
    """Profile basic metrics (latest price, relative volume; no cleaning) and charts per symbol."""
    lb = vendor_lookback(bar_feed, None, sessions, tz="UTC")
    last = lb.groupBy("symbol").agg(F.max_by(F.struct("close", "volume"), "ts").alias("_last"),
                                    F.avg("volume").alias("_avg"))
    rvol = F.when(F.col("_last.volume").isNull(), F.lit(None).cast("double")) \
        .when(F.col("_avg") > 0, r2(F.try_divide(F.col("_last.volume"), F.col("_avg")))).otherwise(F.lit(0.0))
    metrics = last.select("symbol", r4(F.col("_last.close")).alias("latest_price"), rvol.alias("rvol"))
    window = lb.filter(F.col("close").isNotNull()).select(
        "symbol", "ts", "close", F.lit(None).cast("double").alias("vwap"))
    charts = sparklines(chart_points(window), strict=True).select("symbol", "chart_img")
    return metrics, charts


def outlook_report(metrics: DataFrame, charts: DataFrame, reply: DataFrame) -> DataFrame:
    """Join one (symbol, reply_id, reply, error) row per symbol: an error is copied, otherwise the
    outlook and rating are parsed leniently; no reply row leaves all three null."""
    cols = en.outlook_columns("reply")
    has_row = F.col("reply_id").isNotNull()
    ok = has_row & F.col("error").isNull()
    out = metrics.join(reply, "symbol", "left").join(charts, "symbol", "left")
    return out.select("symbol", "latest_price", "rvol", "chart_img",
                      F.when(ok, F.coalesce(cols["outlook"], F.lit(""))).alias("outlook"),
                      F.when(ok, F.coalesce(cols["technical_rating"], F.lit(en.DEFAULT_RATING)))
                      .alias("technical_rating"),
                      F.when(has_row, F.col("error")).alias("error"))


def basic_outlook_report(bar_feed: DataFrame, replies: DataFrame, sessions: int = 5) -> DataFrame:
    """Profile basic, per symbol: price, relative volume, chart and outlook, without cleaning."""
    metrics, charts = basic_metrics_and_charts(bar_feed, sessions)
    reply = en.latest_replies(replies, ("basic",)).select("symbol", "reply_id", "reply", "error")
    return outlook_report(metrics, charts, reply)


# ---- jobs -----------------------------------------------------------------------------------

def _snapshot(t) -> DataFrame:
    return snapshot_metrics(vendor_lookback(t.bar_feed(), t.instruments()), rules=FULL)


def unwrap_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.unwrap_replies(tables(spark, data_dir).model_replies())


def parse_briefings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.parse_briefings(en.unwrap_replies(tables(spark, data_dir).model_replies()))


def parse_outlooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.parse_outlooks(tables(spark, data_dir).model_replies())


def explode_briefings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.explode_briefings(parse_briefings_job(spark, data_dir))


def briefing_status_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_briefings_job(spark, data_dir)
    return briefing_status_matrix(en.explode_briefings(parsed), parsed)


def reply_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_quality_summary(tables(spark, data_dir).model_replies())


def apply_fallbacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return apply_fallbacks(t.model_replies(), _snapshot(t))


def build_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.build_prompts(_snapshot(tables(spark, data_dir)), "full")


def payload_to_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_to_bars(tables(spark, data_dir).chart_fetches())


def payload_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_status(tables(spark, data_dir).chart_fetches())


def fetch_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_resolution(tables(spark, data_dir).chart_fetches())


def ingest_payloads(fetches: DataFrame, out_dir: str) -> DataFrame:
    """Write each request's resolution and the bars of its chosen payload; return the bars."""
    spark = fetches.sparkSession
    resolution = resolve_attempts(with_parsed_payload(fetches).select(
        "request_id", "fetch_id", "symbol", "attempt", "error", "bars"))
    resolution.write.parquet(os.path.join(out_dir, "resolution"))
    bars_path = os.path.join(out_dir, "bars")
    chosen_payload_bars(fetches).write.parquet(bars_path)
    return spark.read.parquet(bars_path)


def payload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ingest_payloads(t.chart_fetches(), output_dir(spark, "payload_ingest"))


def bar_source_reconcile(payload_bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Payload bars next to the vendor's clean bar at the same (symbol, ts)."""
    feed = clean.select("symbol", "ts", F.col("close").alias("feed_close"), F.col("volume").alias("feed_volume"))
    joined = payload_bars.join(feed, ["symbol", "ts"])
    diff = F.try_divide(F.col("close") - F.col("feed_close"), F.col("feed_close")) * 100.0
    return joined.select("request_id", "symbol", "ts", F.col("close").alias("payload_close"), "feed_close",
                         diff.alias("close_diff_pct"), F.col("volume").alias("payload_volume"), "feed_volume")


def bar_source_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return bar_source_reconcile(chosen_payload_bars(t.chart_fetches()), clean_bars(t.bar_feed()))


def chart_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return chart_window(lookback_bars(t.bar_feed(), t.instruments()))


def chart_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    window = chart_window(lookback_bars(t.bar_feed(), t.instruments()), profiles=("full",)).drop("profile")
    return chart_points(window).drop("close")


def trade_chart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's chart from all its trades, as few points as its line needs."""
    t = tables(spark, data_dir)
    trades = assign_sessions(valid_distinct_ticks(t.trade_ticks(), columns=("seq", "symbol", "ts", "price")), t.instruments())
    return shape_points(trades).select("symbol", "session_date", "seq", "x", "ts", "price")


def sparklines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    window = chart_window(lookback_bars(t.bar_feed(), t.instruments()), profiles=("full",)).drop("profile")
    return sparklines(chart_points(window))


def _full_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return full_briefing_report(t.bar_feed(), t.instruments(), t.model_replies())


def full_briefing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports, exported as JSON documents and read back from them."""
    report = _full_reports(spark, data_dir)
    exported = export_reports(report, os.path.join(output_dir(spark, "full_briefing_report"), "reports"))
    return read_exported(exported, report.schema)


def signal_tones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_tones(_full_reports(spark, data_dir))


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_summary(_full_reports(spark, data_dir))


def report_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports(_full_reports(spark, data_dir), os.path.join(output_dir(spark, "report_export"), "reports"))


def mobile_briefing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return mobile_briefing_report(t.chart_fetches(), t.model_replies())


def basic_outlook_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return basic_outlook_report(t.bar_feed(), t.model_replies())
