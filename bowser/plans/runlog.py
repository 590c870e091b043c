"""Run log of the jobs: filtering, per-job summaries, failures, and opening new runs.

The run log is append-only: (pipeline_name, run_id, timestamp, status) with a
``start`` row and normally one ``success`` or ``fail`` row per run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.operators.keyed import path_exists
from bowser.operators.series import numbered
from bowser.session import new_work_dir
from bowser.sources.feed import distinct_documents, parse_documents
from bowser.sources.tables import TABLE_SCHEMAS, read_table, table_path

FILTER_NAME = "fuel_ingest_f000"
NEW_JOB = "fuel_snapshot_load"
RUN_CLOCK = "2025-02-01 00:00:00"
LOAD_PREFIX = "fuel_ingest_"  # followed by the feed: the job that loads its documents
START_CONFIG = '{"source": "feed_docs"}'


def config_json(*settings: str) -> Column:
    """A run's configuration as JSON object text, from the columns named like its settings."""
    return F.to_json(F.struct(*settings))


def filter_runs(run_logs: DataFrame, name: str) -> DataFrame:
    """Run events of one job (exact, case-sensitive name)."""
    return run_logs.where(F.col("pipeline_name") == F.lit(name))


def run_log_filter(spark: SparkSession, tables_dir: str, name: str = FILTER_NAME) -> DataFrame:
    """Run events of the job ``name``."""
    return filter_runs(read_table(spark, tables_dir, "run_logs"), name)


RUN_LOG_FILTER_SQL = f"SELECT * FROM run_logs WHERE pipeline_name = '{FILTER_NAME}'"


def _runs(run_logs: DataFrame) -> DataFrame:
    """One row per (pipeline_name, run_id) with its start, success and fail facts."""
    return run_logs.groupBy("pipeline_name", "run_id").agg(
        F.count_if(F.col("status") == "start").alias("n_start"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "fail").alias("n_fail"),
        F.min(F.when(F.col("status") == "start", F.col("timestamp"))).alias("started_at"),
        F.max(F.when(F.col("status") == "success", F.col("timestamp"))).alias("last_success"),
        F.max(F.when(F.col("status").isin("success", "fail"), F.col("timestamp"))).alias("ended_at"),
        F.max(F.when(F.col("status") == "fail", F.struct("timestamp", "logs"))).alias("last_fail"),
    )


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: runs, successes, failures, unfinished runs, last success and mean duration."""
    runs = _runs(read_table(spark, tables_dir, "run_logs"))
    n_end = F.col("n_success") + F.col("n_fail")
    duration = F.when(
        (F.col("n_start") == 1) & (n_end == 1),
        F.expr("timestampdiff(MICROSECOND, started_at, ended_at)") / F.lit(1_000_000.0),
    )
    return runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("n_success") > 0).alias("n_success"),
        F.count_if(F.col("n_fail") > 0).alias("n_fail"),
        F.count_if((F.col("n_start") > 0) & (n_end == 0)).alias("n_unfinished"),
        F.max("last_success").alias("last_success"),
        F.avg(duration).alias("avg_duration_s"),
    )


RUNS_CTE = """runs AS (
  SELECT pipeline_name, run_id,
         count(*) FILTER (WHERE status = 'start') AS n_start,
         count(*) FILTER (WHERE status = 'success') AS n_success,
         count(*) FILTER (WHERE status = 'fail') AS n_fail,
         min(timestamp) FILTER (WHERE status = 'start') AS started_at,
         max(timestamp) FILTER (WHERE status = 'success') AS last_success,
         max(timestamp) FILTER (WHERE status IN ('success', 'fail')) AS ended_at,
         arg_max(logs, timestamp) FILTER (WHERE status = 'fail') AS fail_logs
  FROM run_logs GROUP BY ALL)"""

RUN_HISTORY_SUMMARY_SQL = f"""WITH {RUNS_CTE}
SELECT pipeline_name, count(*) AS n_runs, count(*) FILTER (WHERE n_success > 0) AS n_success,
       count(*) FILTER (WHERE n_fail > 0) AS n_fail,
       count(*) FILTER (WHERE n_start > 0 AND n_success + n_fail = 0) AS n_unfinished,
       max(last_success) AS last_success,
       avg(CASE WHEN n_start = 1 AND n_success + n_fail = 1 THEN epoch(ended_at - started_at) END) AS avg_duration_s
FROM runs GROUP BY ALL"""


def last_error_line(logs) -> "F.Column":
    """Last non-empty line of a log text, trailing white space removed."""
    lines = F.filter(F.split(logs, r"\r?\n"), lambda x: F.length(F.rtrim(x)) > 0)
    return F.regexp_replace(F.try_element_at(lines, F.lit(-1)), r"\s+$", "")


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that failed or never finished, with start time and the final error line."""
    runs = _runs(read_table(spark, tables_dir, "run_logs"))
    failed = F.col("n_fail") > 0
    unfinished = (F.col("n_success") == 0) & (F.col("n_fail") == 0)
    error = F.when(failed, last_error_line(F.col("last_fail.logs")))
    return runs.where(failed | unfinished).select(
        "pipeline_name",
        "run_id",
        F.when(failed, F.lit("fail")).otherwise(F.lit("unfinished")).alias("outcome"),
        "started_at",
        error.alias("error"),
    )


FAILED_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT pipeline_name, run_id, CASE WHEN n_fail > 0 THEN 'fail' ELSE 'unfinished' END AS outcome, started_at,
       CASE WHEN n_fail > 0 THEN nullif(rtrim(list_filter(string_split(replace(fail_logs, chr(13), ''), chr(10)), lambda x: length(rtrim(x)) > 0)[-1], ' ' || chr(9)), '') END AS error
FROM runs WHERE n_fail > 0 OR (n_success = 0 AND n_fail = 0)"""


def start_events(run_logs: DataFrame, extra_names: list[str], clock: str, config: str) -> DataFrame:
    """One ``start`` row per job name: run id = that name's highest run id plus one, else 1."""
    spark = run_logs.sparkSession
    names = run_logs.select("pipeline_name").union(
        spark.createDataFrame([(n,) for n in extra_names], "pipeline_name STRING")
    ).distinct()
    highest = run_logs.groupBy("pipeline_name").agg(F.max("run_id").alias("max_run_id"))
    return names.join(highest, "pipeline_name", "left").select(
        "pipeline_name",
        (F.coalesce(F.col("max_run_id"), F.lit(0)) + 1).cast("int").alias("run_id"),
        F.lit(clock).cast("timestamp_ntz").alias("timestamp"),
        F.lit("start").alias("status"),
        F.lit(config).alias("config"),
        F.lit(None).cast("string").alias("logs"),
    )


def append_run_events(spark: SparkSession, events: DataFrame, log_path: str) -> None:
    """Append run events to the run log stored as Parquet at ``log_path``."""
    events.select(*[f.split(" ")[0] for f in TABLE_SCHEMAS["run_logs"].split(", ")]).write.mode("append").parquet(log_path)


def run_log_start(
    spark: SparkSession, tables_dir: str, extra_names: tuple[str, ...] = (NEW_JOB,), clock: str = RUN_CLOCK
) -> DataFrame:
    """Open a run per job: append a start event with the next run id to a copy of the run log.

    The stored log is copied to a fresh folder under the shared work root and the
    new rows are appended there; existing rows are never rewritten.  Returns the
    appended rows, read back from the log.
    """
    log = read_table(spark, tables_dir, "run_logs")
    work = new_work_dir(spark, "run-log")
    log_path = os.path.join(work, "run_logs")
    staged_path = os.path.join(work, "staged_start_events")
    log.write.parquet(log_path)
    stored = spark.read.schema(TABLE_SCHEMAS["run_logs"]).parquet(log_path)
    # Stage the new events as written files before appending: recomputing them after
    # the append (for example after losing an executor) would allocate other ids.
    start_events(stored, list(extra_names), clock, START_CONFIG).write.parquet(staged_path)
    staged = spark.read.schema(TABLE_SCHEMAS["run_logs"]).parquet(staged_path)
    append_run_events(spark, staged, log_path)
    appended = spark.read.schema(TABLE_SCHEMAS["run_logs"]).parquet(log_path)
    return appended.join(staged.select("pipeline_name", "run_id", "timestamp", "status"),
                         ["pipeline_name", "run_id", "timestamp", "status"], "left_semi")


RUN_LOG_START_SQL = f"""
WITH names AS (SELECT DISTINCT pipeline_name FROM run_logs UNION SELECT '{NEW_JOB}')
SELECT n.pipeline_name, CAST(coalesce(max(r.run_id), 0) + 1 AS INTEGER) AS run_id,
       TIMESTAMP '{RUN_CLOCK}' AS timestamp, 'start' AS status, '{START_CONFIG}' AS config, CAST(NULL AS VARCHAR) AS logs
FROM names n LEFT JOIN run_logs r USING (pipeline_name) GROUP BY n.pipeline_name"""


def document_runs(parsed: DataFrame, run_logs: DataFrame) -> DataFrame:
    """Two run events per parsed document: its start, and its success or failure with the reason.

    Each feed has a job of its own, whose runs go on from its highest run id in document order.
    """
    docs = distinct_documents(parsed.select("file_name", "landed_at", "feed", "fetched_at", "accepted", "load_reason"))
    docs = docs.withColumn("day", F.to_date("fetched_at")).withColumn("pipeline_name", F.concat(F.lit(LOAD_PREFIX), "feed"))
    runs = numbered(docs, ["pipeline_name"], ["fetched_at", "file_name"], "day", "number")
    highest = run_logs.groupBy("pipeline_name").agg(F.max("run_id").alias("highest"))
    ended = F.when(F.col("accepted"), "success").otherwise("fail")
    return runs.join(highest, "pipeline_name", "left").select(
        "pipeline_name",
        (F.coalesce("highest", F.lit(0)) + F.col("number")).cast("int").alias("run_id"),
        F.col("landed_at").alias("timestamp"),
        F.explode(F.array(F.lit("start"), ended)).alias("status"),
        config_json("feed", "file_name").alias("config"),
        "load_reason",
    ).withColumn("logs", F.when(F.col("status") == "fail", F.col("load_reason"))).drop("load_reason")


def load_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the load of every landed document in the run log, and return the rows appended to it.

    The log is a copy of the stored one, or a new one where none exists yet.
    """
    schema, work = TABLE_SCHEMAS["run_logs"], new_work_dir(spark, "load-run-log")
    log_path, staged_path = os.path.join(work, "run_logs"), os.path.join(work, "events")
    known = path_exists(spark, table_path(tables_dir, "run_logs"))
    log = read_table(spark, tables_dir, "run_logs") if known else spark.createDataFrame([], schema)
    log.write.parquet(log_path)
    # Written before the append: the run ids depend on the log as it was.
    parsed = parse_documents(read_table(spark, tables_dir, "feed_docs"))
    document_runs(parsed, spark.read.schema(schema).parquet(log_path)).write.parquet(staged_path)
    events = spark.read.schema(schema).parquet(staged_path)
    append_run_events(spark, events, log_path)
    return events
