"""How the model's ratings turned out: the price move between each rating and the end of the next session."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.operators.enrichment import stated_rating
from tapewise.plans.common import clean_dated_bars, output_dir, tables

#: A rating is judged by a bar that follows within so many hours.
ENTRY_HOURS = 72


def scored_ratings(replies: DataFrame, clean_dated: DataFrame, hours: int = ENTRY_HOURS) -> DataFrame:
    """Every rating that a reply states, with its entry, exit and return; null where it can't be scored.

    Entry is the symbol's first clean bar from the request on, exit the last clean bar of that session. Replies
    and bars pass in one ordered run per symbol, so no reply is compared with bars that it doesn't need.
    """
    last = F.max_by(F.struct("ts", "close"), "ts").over(Window.partitionBy("symbol", "session_date"))
    bars = clean_dated.withColumn("_exit", last).select("symbol", "ts", F.struct("ts", "close", F.col("_exit").alias("exit")).alias("_bar"))
    ratings = replies.select("symbol", F.col("requested_at").alias("ts"), F.struct("reply_id", "profile", stated_rating().alias("rating")).alias("_reply"))
    ratings = ratings.where("_reply.rating is not null")
    # from the latest time back, the last bar passed is the next one to come; at equal times the bar passes first
    back = Window.partitionBy("symbol").orderBy(F.desc("ts"), F.col("_reply").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = (bars.unionByName(ratings, allowMissingColumns=True).withColumn("_next", F.last("_bar", ignorenulls=True).over(back)).where("_reply is not null")
           .withColumn("_entry", F.when(F.col("_next.ts") <= F.col("ts") + F.make_interval(hours=F.lit(hours)), F.col("_next"))))
    entry, leave = F.col("_entry.close"), F.col("_entry.exit.close")
    scored = (F.col("_entry.exit.ts") > F.col("_entry.ts")) & (entry > 0)
    return met.select("_reply.reply_id", "_reply.profile", "symbol", F.col("ts").alias("requested_at"), F.col("_reply.rating").alias("technical_rating"),
                      F.col("_entry.ts").alias("entry_ts"), entry.alias("entry_close"), F.col("_entry.exit.ts").alias("exit_ts"), leave.alias("exit_close"),
                      F.when(scored, (leave - entry) / entry * 100).alias("return_pct"))


def rating_track_record(scored: DataFrame) -> DataFrame:
    """Per profile and rating: how many ratings, how many scored, rising and falling, and their mean return."""
    was_scored = F.col("return_pct").isNotNull()
    return scored.groupBy("profile", "technical_rating").agg(
        F.count("*").alias("n_ratings"), F.count("return_pct").alias("n_scored"),
        F.count_if(was_scored & (F.col("exit_close") > F.col("entry_close"))).alias("n_up"),
        F.count_if(was_scored & (F.col("exit_close") < F.col("entry_close"))).alias("n_down"), F.avg("return_pct").alias("mean_return_pct"))


def rating_track_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track record, from a table of all scored ratings that is written first."""
    t, path = tables(spark, data_dir), os.path.join(output_dir(spark, "rating_track_record"), "scored_ratings")
    scored_ratings(t.model_replies(), clean_dated_bars(t.bar_feed(), t.instruments())).write.parquet(path)
    return rating_track_record(spark.read.parquet(path))
