"""Bulk fetching of provider chart payloads with the retry rule of a single request.

For each symbol: up to ``attempts`` tries; stop at the first payload with more
than ``enough`` bars; pause only after an exception; keep the last payload that
arrived even if a later try raised. The transport is caller-supplied
(``transport(symbol) -> body text``), runs inside tasks over a bounded number
of partitions, in rounds that are recorded as they finish.
"""

from __future__ import annotations

import json
import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tapewise.sources.calls import CALLS_PER_ROUND, MAX_CONCURRENT, call_in_rounds

FETCHED = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("n_bars", T.IntegerType()), T.StructField("tries", T.IntegerType()),
    T.StructField("pauses", T.IntegerType()), T.StructField("error", T.StringType()),
])


def payload_bar_count(body: str | None) -> int | None:
    """Timestamps in the first result of a payload; 0 for other text, None for no body."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
        stamps = doc["chart"]["result"][0]["timestamp"]
        return len(stamps) if isinstance(stamps, list) else 0
    except (ValueError, KeyError, IndexError, TypeError):
        return 0


def _fetcher(transport, attempts: int, enough: int, pause: float, sleep):
    def fetch(batches):
        for pdf in batches:
            rows = []
            for symbol in pdf["symbol"]:
                body, n_bars, error, tries, pauses = None, None, None, 0, 0
                for _ in range(attempts):
                    tries += 1
                    try:
                        body = transport(symbol)
                        n_bars = payload_bar_count(body)
                        error = None
                        if n_bars is not None and n_bars > enough:
                            break
                    except Exception as exc:
                        error = str(exc) or type(exc).__name__
                        pauses += 1
                        sleep(pause)
                rows.append((symbol, body, n_bars, tries, pauses, None if body is not None else error))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])
    return fetch


def fetch_payloads(symbols: DataFrame, transport, folder: str, attempts: int = 3, enough: int = 5, pause: float = 1.0, sleep=time.sleep,
                   per_round: int = CALLS_PER_ROUND, max_concurrent: int = MAX_CONCURRENT) -> DataFrame:
    """Fetch one payload per symbol: (symbol, body, n_bars, tries, pauses, error).

    Settled symbols are recorded in ``folder`` round by round, and a run that starts again there fetches only the
    others (see ``call_in_rounds``).
    """
    return call_in_rounds(symbols.select("symbol"), ("symbol",), _fetcher(transport, attempts, enough, pause, sleep), FETCHED,
                          folder, per_round, max_concurrent).drop("round")
