"""tapewise: intraday market analytics as Spark DataFrame jobs.

Trades, vendor bars and provider chart payloads go in; clean session-aware bar
tables, per-symbol indicator snapshots (ATR, session VWAP, EMA, opening-range
status, relative volume), chart data and language-model briefings come out.
Every operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst
plans each job as a whole and the work spreads over the cluster by symbol.
"""

__version__ = "0.1.0"
