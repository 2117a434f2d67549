"""Structured Streaming jobs: trades, vendor bars, fetch logs and replies as they arrive.

Sources are folders that receive Parquet files over time. Every job keeps its
progress and state in a checkpoint folder and writes idempotently: each micro-batch
has its own folders, of which only the newest run counts, so a replayed batch
changes nothing and the current table is the latest row per key over all batches.
"""
