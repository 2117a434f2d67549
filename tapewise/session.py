"""Session helpers: a sensible local session and the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Sessions and dates are computed from instants, so every timestamp is read in UTC. Of a key that a JSON
# object repeats, the last value counts, as in common JSON parsers.
SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(app_name: str = "tapewise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        **SETTINGS,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_settings(spark: SparkSession) -> None:
    """Set what date, session and JSON logic assume of a session."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a local run or a test) is ``fallback`` taken and registered.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is unset and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
