"""Model-reply stream: parse replies as they arrive, keep the latest per symbol and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.operators import enrichment as en
from tapewise.sources.batches import read_batches, write_batch
from tapewise.sources.tables import MODEL_REPLIES
from tapewise.streaming.common import read_stream, run_to_end


def parsed_reply_rows(replies: DataFrame) -> DataFrame:
    """reply_id, requested_at, parsed, technical_rating and error of each reply, by its profile's rules."""
    _, text = en.unwrap_text("reply")
    brief = en.briefing_columns(text)
    outlook = en.outlook_columns("reply")
    basic = F.col("profile") == "basic"
    parsed = F.when(basic, outlook["parsed"]).otherwise(brief["parsed"])
    rating = F.when(basic, F.coalesce(outlook["technical_rating"], F.lit(en.DEFAULT_RATING))) \
        .otherwise(brief["technical_rating"])
    return replies.select("symbol", "profile", "reply_id", "requested_at", parsed.alias("parsed"),
                          rating.alias("technical_rating"), "error")


def reply_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Latest parsed reply per (symbol, profile), whatever order the replies arrive in."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(parsed_reply_rows(batch), out_dir, batch_id)

    run_to_end(read_stream(spark, source_dir, MODEL_REPLIES, files_per_batch).writeStream.foreachBatch(sink), checkpoint)
    rows = read_batches(spark, out_dir).drop("batch")
    cols = [c for c in rows.columns if c not in ("symbol", "profile")]
    latest = rows.groupBy("symbol", "profile").agg(
        F.max_by(F.struct(*cols), F.struct("requested_at", "reply_id")).alias("_r"))
    return latest.select("symbol", "profile", *[F.col(f"_r.{c}").alias(c) for c in cols])
