"""The lateness report's tasks stay small however many trades there are. The trades are made up for the test."""

from datetime import datetime, timedelta

from tapewise.plans import monitoring
from tapewise.sources.tables import INSTRUMENTS, TRADE_TICKS

START = datetime(2025, 6, 3, 14)


def test_more_trades_give_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(monitoring, "TRADES_PER_TASK", 10)
    # every third trade happened two minutes before it arrived
    rows = [(k, "ABC", START + timedelta(minutes=k - 2 * (k % 3 == 2)), START + timedelta(minutes=k), 10.0, 5.0, "XXX", []) for k in range(60)]
    report = monitoring.tick_lateness_report(spark.createDataFrame(rows, TRADE_TICKS), spark.createDataFrame([], INSTRUMENTS))
    assert "hashpartitioning(symbol" in (plan := report._jdf.queryExecution().toString()) and ", 7), REPARTITION_BY_NUM" in plan
    row = report.first()
    assert (row["n_trades"], row["n_late_1m"], row["max_delay_s"], row["n_out_of_order"]) == (60, 20, 120.0, 20)
