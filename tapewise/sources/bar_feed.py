"""Vendor bar ingestion: versions, numeric coercion, cleaning and quarantine.

A vendor bar ``(symbol, ts)`` may arrive several times: exact repeats, late
revisions with another close or volume, or a backup vendor's copy. The kept
version is the one with the latest ``ingested_at``; ties go to the primary
vendor, then to the larger parsed volume. The kept version stands even when its
values are unusable: it then removes the bar, and the row goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions import canonical_symbol, parse_decimal

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
# A bar without these values cannot be analysed; a missing open is tolerated.
REQUIRED_COLUMNS = ("close", "high", "low", "volume")
CLEAN_COLUMNS = ("symbol", "ts", *VALUE_COLUMNS, "vendor", "ingested_at")
PRIMARY_VENDOR = "primary"


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Parse the five text values to DOUBLE; unparseable text becomes null. Rows untouched otherwise."""
    return raw.select(
        "symbol", "ts", *[parse_decimal(c).alias(c) for c in VALUE_COLUMNS], "vendor", "ingested_at")


def is_complete() -> Column:
    """True when close, high, low and volume are all present."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Keep bars holding close, high, low and volume; a null open or zero volume is kept."""
    return bars.filter(is_complete())


def all_versions(raw: DataFrame, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Normalized symbol, parsed values and the version order key of every raw row.

    With ``cluster_by`` the rows are hash-partitioned by these columns before they are parsed: the order key
    repeats what the row has, and so would be shuffled twice.
    """
    named = raw.withColumn("symbol", canonical_symbol("symbol"))
    if cluster_by:
        named = named.repartition(*cluster_by)
    parsed = named.select(
        "symbol", "ts",
        *[parse_decimal(c).alias(c) for c in VALUE_COLUMNS],
        "vendor", "ingested_at",
        *[F.col(c).alias(f"_{c}_text") for c in VALUE_COLUMNS])
    # Later ingestion wins, then the primary vendor, then the larger volume; the raw
    # texts only make the choice deterministic between otherwise equal versions.
    order = F.struct(
        F.col("ingested_at"), (F.col("vendor") == F.lit(PRIMARY_VENDOR)).alias("primary"),
        F.col("volume").alias("vol"), *[F.col(f"_{c}_text") for c in VALUE_COLUMNS],
        F.col("vendor").alias("vendor_name"))
    return parsed.withColumn("_version", order)


def latest_versions(raw: DataFrame, cluster_by_symbol: bool = False) -> DataFrame:
    """One row per normalized ``(symbol, ts)``: its kept version, parsed, clean or not.

    With ``cluster_by_symbol`` the rows are hash-partitioned by symbol first, so the
    per-symbol windows that usually follow reuse this one exchange.
    """
    v = all_versions(raw).filter(F.col("symbol") != "")
    if cluster_by_symbol:
        v = v.repartition("symbol")
    kept = v.groupBy("symbol", "ts").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "vendor", "ingested_at"), F.col("_version")).alias("_kept"))
    return kept.select("symbol", "ts", *[F.col(f"_kept.{c}").alias(c) for c in (*VALUE_COLUMNS, "vendor", "ingested_at")])


def clean_bars(raw: DataFrame, cluster_by_symbol: bool = False) -> DataFrame:
    """The clean bar table: kept versions that hold close, high, low and volume."""
    return drop_incomplete(latest_versions(raw, cluster_by_symbol))


def label_versions(raw: DataFrame) -> DataFrame:
    """Every raw row with its fate: ``reason`` null for the kept clean version, else why not."""
    v = all_versions(raw, cluster_by=("symbol", "ts"))
    w = Window.partitionBy("symbol", "ts").orderBy(F.col("_version").desc())
    rn = F.row_number().over(w)
    reason = (F.when(F.col("symbol") == "", F.lit("empty_symbol"))
              .when(rn > 1, F.lit("superseded")))
    for c in REQUIRED_COLUMNS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    return v.withColumn("reason", reason).drop("_version")


def bar_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that is not the kept clean version of its bar, with the reason."""
    return (label_versions(raw).filter(F.col("reason").isNotNull())
            .select("symbol", "ts", "vendor", "ingested_at", "reason"))


def quarantine_rows(labelled: DataFrame) -> DataFrame:
    """Rejected rows with their raw texts, for inspection and replay."""
    return labelled.filter(F.col("reason").isNotNull()).select(
        "symbol", "ts", "vendor", "ingested_at", "reason",
        *[F.col(f"_{c}_text").alias(f"{c}_text") for c in VALUE_COLUMNS])


def accepted_rows(labelled: DataFrame) -> DataFrame:
    """The clean bars out of a labelled frame."""
    return labelled.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
