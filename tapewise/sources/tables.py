"""Declared schemas of the raw market tables and a reader for a folder of them.

Every table is read with its schema declared up front (no inference), so a
malformed file fails fast and the Parquet scan only decodes the columns a job
selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

WATCHLIST_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

TRADE_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
])

BAR_FEED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CHART_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "watchlist_entries": WATCHLIST_ENTRIES,
    "trade_ticks": TRADE_TICKS,
    "bar_feed": BAR_FEED,
    "chart_fetches": CHART_FETCHES,
    "model_replies": MODEL_REPLIES,
}


def table_path(root: str, name: str) -> str:
    """A table is ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name))


class Tables:
    """The raw tables of one data folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def instruments(self) -> DataFrame:
        return self.read("instruments")

    def watchlist_entries(self) -> DataFrame:
        return self.read("watchlist_entries")

    def trade_ticks(self) -> DataFrame:
        return self.read("trade_ticks")

    def bar_feed(self) -> DataFrame:
        return self.read("bar_feed")

    def chart_fetches(self) -> DataFrame:
        return self.read("chart_fetches")

    def model_replies(self) -> DataFrame:
        return self.read("model_replies")
