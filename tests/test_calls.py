"""Calls in rounds, counted by the services themselves. Services, replies and failures are made up for the tests."""

import glob
import json
from collections import Counter

import pytest

from tapewise.operators.enrichment import OUTLOOK_SCHEMA, llm_enrich
from tapewise.sources.fetch import fetch_payloads


class Service:
    """Notes each call in a file and fails for some prompts; with ``dies`` its task dies once a round is finished."""

    def __init__(self, log, dies=False):
        self.log, self.dies = str(log), dies

    def __call__(self, system, prompt, schema):
        with open(f"{self.log}/{prompt}", "a") as note:
            note.write("x")
        if self.dies and glob.glob(f"{self.log}/../ledger/finished/1-*/_SUCCESS"):
            raise SystemExit("the machine is gone")
        if prompt.endswith("7"):
            raise RuntimeError("no answer")
        return json.dumps([system, schema == OUTLOOK_SCHEMA])

    def counts(self):
        return Counter({f.rsplit("/", 1)[1]: len(open(f).read()) for f in glob.glob(f"{self.log}/*")})


@pytest.fixture
def prompts(spark):
    rows = [(f"S{k}" if k else None, "basic" if k % 2 else "full", None if k % 3 else "be brief", f"p{k}") for k in range(60)]
    return spark.createDataFrame(rows, "symbol string, profile string, system string, prompt string")


def test_restart_repeats_only_the_round_that_was_stopped(spark, prompts, tmp_path):
    (tmp_path / "log").mkdir()
    folder = str(tmp_path / "ledger")
    with pytest.raises(Exception, match="gone|SystemExit|crashed|exited"):
        llm_enrich(prompts, Service(tmp_path / "log", dies=True), folder, per_round=12)
    before = {(r["symbol"], r["profile"]) for r in spark.read.parquet(*glob.glob(f"{folder}/finished/*-*")).collect()}
    assert 0 < len(before) < 60
    calls = Service(tmp_path / "log")
    done = llm_enrich(prompts, calls, folder, per_round=12).collect()
    assert len(done) == len({(r["symbol"], r["profile"]) for r in done}) == 60
    counts = calls.counts()
    assert len(counts) == 60
    assert all(counts[r["prompt"]] == 1 for r in prompts.collect() if (r["symbol"], r["profile"]) in before)
    assert llm_enrich(prompts, calls, folder, per_round=12).count() == 60 and calls.counts() == counts  # nothing is left to ask
    by_symbol = {r["symbol"]: r for r in done}
    assert (by_symbol["S7"]["reply"], by_symbol["S7"]["error"]) == (None, "no answer")
    assert json.loads(by_symbol["S9"]["reply"]) == ["be brief", True] and json.loads(by_symbol[None]["reply"]) == ["be brief", False]


def payload(bars):
    return json.dumps({"chart": {"result": [{"timestamp": list(range(bars))}]}})


class Transport:
    """What each try gives: a number of bars, an exception, or text that isn't a payload."""

    TRIES = {"ENOUGH": [6], "THIRD": [2, ValueError("reset"), 9], "NEVER": [ValueError("a"), ValueError("b"), ValueError("c")],
             "LAST": [5, 3, ValueError("late")], "PAGE": ["<html>", "<html>", "<html>"], "EMPTY": [None, 7]}

    def __init__(self):
        self.tried = Counter()

    def __call__(self, symbol):
        result = self.TRIES[symbol][self.tried[symbol]]
        self.tried[symbol] += 1
        if isinstance(result, Exception):
            raise result
        return payload(result) if isinstance(result, int) else result


def test_payload_retries(spark, tmp_path):
    symbols = spark.createDataFrame([(s,) for s in Transport.TRIES], "symbol string")
    got = {r["symbol"]: tuple(r)[2:] for r in fetch_payloads(symbols, Transport(), str(tmp_path), pause=0, per_round=2).collect()}
    # number of bars, tries, pauses (after exceptions only), error
    assert got == {"ENOUGH": (6, 1, 0, None), "THIRD": (9, 3, 1, None), "NEVER": (None, 3, 3, "c"), "LAST": (3, 3, 1, None), "PAGE": (0, 3, 0, None),
                   "EMPTY": (7, 2, 0, None)}
