"""Reports with live outside services: a language-model client and a chart-payload transport.

The caller passes the client or transport; credentials stay inside it. Calls are
recorded under ``out_dir`` round by round before the report is built, so a report
that is computed again, or starts again after a stop, repeats no recorded call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.operators import enrichment as en
from tapewise.plans.common import kept_lookback
from tapewise.plans.ingest import watched_symbols
from tapewise.plans.reports import (basic_metrics_and_charts, briefing_report, gated_snapshot_and_charts,
                                    mobile_metrics_and_charts, mobile_report, outlook_report, snapshot_and_charts)
from tapewise.sources.fetch import fetch_payloads
from tapewise.sources.payloads import chosen_payload_bars, payload_to_bars


def live_briefing_report(bar_feed: DataFrame, instruments: DataFrame, client, out_dir: str,
                         max_concurrent: int = 4) -> DataFrame:
    """Profile full reports whose briefing comes from ``client``; only gated symbols are sent."""
    snap, charts = gated_snapshot_and_charts(bar_feed, instruments)
    return briefing_report(snap, charts, _briefings(snap, "full", client, out_dir, max_concurrent))


def _briefings(snap: DataFrame, profile: str, client, out_dir: str, max_concurrent: int) -> DataFrame:
    replies = en.llm_enrich(en.build_prompts(snap, profile), client, os.path.join(out_dir, "replies"), max_concurrent=max_concurrent)
    return replies.select("symbol", "reply", "error")


def live_outlook_report(bar_feed: DataFrame, client, out_dir: str, max_concurrent: int = 4) -> DataFrame:
    """Profile basic reports whose outlook comes from ``client``."""
    metrics, charts = basic_metrics_and_charts(bar_feed)
    prompts = en.build_prompts(metrics, "basic")
    replies = en.llm_enrich(prompts, client, os.path.join(out_dir, "replies"), max_concurrent=max_concurrent)
    reply = replies.select("symbol", F.lit(0).cast("long").alias("reply_id"), "reply", "error")
    return outlook_report(metrics, charts, reply)


def live_payload_fetch(watchlist: DataFrame, transport, out_dir: str, pause: float = 1.0,
                       max_concurrent: int = 4, sleep=None) -> DataFrame:
    """Fetch payloads for every watched symbol, with verdicts on what came back."""
    kwargs = {} if sleep is None else {"sleep": sleep}
    fetched = fetch_payloads(watched_symbols(watchlist), transport, os.path.join(out_dir, "payloads"),
                             pause=pause, max_concurrent=max_concurrent, **kwargs)
    verdict = (F.when(F.col("n_bars").isNull() | (F.col("n_bars") == 0), F.lit("no_data"))
               .when(F.col("n_bars") < 5, F.lit("too_few_raw")).otherwise(F.lit("ok")))
    return fetched.withColumn("verdict", verdict)


def _as_requests(fetched: DataFrame) -> DataFrame:
    """Fetched payloads as a log of requests: one settled attempt for each symbol."""
    return fetched.select(F.col("symbol").alias("request_id"), F.col("symbol").alias("fetch_id"), "symbol", F.lit(1).alias("attempt"), "body", "error")


def fetched_briefing_report(watchlist: DataFrame, instruments: DataFrame, transport, client, out_dir: str, max_concurrent: int = 4,
                            **fetching) -> DataFrame:
    """Profile full from start to end: fetch each watched symbol's payload, analyse its bars and ask ``client``.

    A symbol whose payload has too few bars is not sent and has no row.
    """
    fetched = live_payload_fetch(watchlist, transport, out_dir, max_concurrent=max_concurrent, **fetching)
    snap, charts = snapshot_and_charts(kept_lookback(payload_to_bars(_as_requests(fetched)), instruments))
    return briefing_report(snap, charts, _briefings(snap, "full", client, out_dir, max_concurrent))


def fetched_mobile_report(watchlist: DataFrame, transport, client, out_dir: str, max_concurrent: int = 4, **fetching) -> DataFrame:
    """Profile mobile from start to end: fetch each watched symbol's payload, analyse its bars and ask ``client``.

    A failed or unusable reply gives the error briefing; a symbol with fewer than five complete bars has no row.
    """
    fetched = live_payload_fetch(watchlist, transport, out_dir, max_concurrent=max_concurrent, **fetching)
    snap, charted = mobile_metrics_and_charts(chosen_payload_bars(_as_requests(fetched)))
    return mobile_report(snap, charted, _briefings(snap, "mobile", client, out_dir, max_concurrent)).drop("request_id")
