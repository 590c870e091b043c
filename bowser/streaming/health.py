"""Hourly feed health from the stream of landed files.

Landed rows are de-duplicated by file name, whatever their age, tagged as
structurally rejected or not, and counted per feed and landing hour with an
event-time window.  The running aggregates are upserted per (feed, hour) into a
table partitioned by day after each micro-batch, which rewrites only the days it
touches; a re-executed batch rewrites the same rows.  Files land in time order, so
an hour is complete, and reported, once a later one has begun or the stream has
ended.  A file that lands late all the same corrects its hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.operators.keyed import finish_replacement, path_exists, replace_rows
from bowser.session import written_once
from bowser.sources.feed import dealt_out, feed_of, parse_documents
from bowser.streaming.ingest import BATCH_SIZE, landed_stream

HEALTH_SCHEMA = "feed STRING, hour_start TIMESTAMP_NTZ, n_files BIGINT, n_rejected BIGINT, max_lag_seconds BIGINT"


def health_updates(landed: DataFrame) -> DataFrame:
    """Streaming hourly aggregates per feed: files, rejected files, worst landing delay."""
    parsed = parse_documents(dealt_out(landed)).select(
        "file_name",
        "landed_at",
        feed_of(F.col("file_name")).alias("feed"),
        F.expr("timestampdiff(SECOND, fetched_at, landed_at)").alias("lag_seconds"),
        F.col("reason").isNotNull().alias("rejected"),
    )
    # Wall-clock landing time as an instant read in UTC: time windows need TIMESTAMP, and hourly
    # windows then align with wall-clock hours whatever the session time zone.
    event = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', landed_at)"))
    unique = (
        parsed.withColumn("event_time", event)
        .dropDuplicates(["file_name"])  # a file counts however late it is listed again
    )
    hour_start = F.expr("timestampadd(MICROSECOND, unix_micros(w.start), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return unique.groupBy("feed", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("rejected").alias("n_rejected"),
        F.max("lag_seconds").cast("bigint").alias("max_lag_seconds"),
    ).select("feed", hour_start.alias("hour_start"), "n_files", "n_rejected", "max_lag_seconds")


class FeedHealthStream:
    """Maintains the hourly feed-health table under ``root`` from a landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = os.path.join(root, "feed_health")
        self.staging = os.path.join(root, "_staging")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def _stored(self) -> DataFrame:
        """All hours so far, complete or not, with the partition column ``day``."""
        finish_replacement(self.spark, self.table, "day")
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], f"{HEALTH_SCHEMA}, day DATE")
        return self.spark.read.schema(f"{HEALTH_SCHEMA}, day DATE").parquet(self.table)

    def read(self, ended: bool = False) -> DataFrame:
        """The complete hours; all of them when the stream has ``ended``."""
        hours = self._stored().drop("day")
        if ended:
            return hours
        latest = hours.agg(F.max("hour_start")).first()[0]
        return hours.where(F.col("hour_start") < F.lit(latest))

    def _upsert(self, batch: DataFrame, epoch: int) -> None:
        new = written_once(batch.withColumn("day", F.to_date("hour_start")), "feed-health")
        days = [r["day"] for r in new.select("day").distinct().collect()]  # bounded by the calendar
        if days:
            kept = self._stored().where(F.col("day").isin(days)).join(new, ["feed", "hour_start"], "left_anti")
            replace_rows(kept.unionByName(new), self.table, "day")

    def run(self, landing_dir: str, batch_size: int = BATCH_SIZE) -> None:
        query = (
            health_updates(landed_stream(self.spark, landing_dir, batch_size))
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
