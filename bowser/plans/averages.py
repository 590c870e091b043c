"""Daily average prices: stored tables, per-snapshot means, and reconciliation.

Two averages exist side by side:

* the per-snapshot mean, recomputed for each landed document over its own price
  objects and upserted by (date, fuel) so a later document overwrites the day;
* the whole-history mean in cents, stored as DECIMAL(10,2): each price is
  rounded to cents first, and the exact mean is rounded half away from zero
  with integer arithmetic, so no intermediate rounding can flip the last cent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.functions.timefmt import parse_day_first
from bowser.functions.values import clean_price
from bowser.plans.sqlparts import CLEAN_PRICE, OBS_CTE, obs_time_sql
from bowser.session import new_work_dir
from bowser.sources.feed import document_prices, parse_documents
from bowser.sources.tables import read_table

DECIMAL_TABLE = "fuel_avg_prices_per_date"
RECONCILE_TOLERANCE = 0.005
STATES = ["NSW", "ACT"]


def with_required_date(prices: DataFrame) -> DataFrame:
    """Add ``date`` from the day-first time text; an unreadable text fails the job."""
    ts = parse_day_first("last_updated")
    checked = F.when(
        ts.isNull(),
        F.raise_error(F.concat(F.lit("unreadable last_updated: "), F.coalesce(F.col("last_updated"), F.lit("NULL")))),
    ).otherwise(ts)
    return prices.withColumn("date", F.to_date(checked).cast("date"))


def price_with_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored price row with its observation date (NaN price as NULL); fails on unreadable time."""
    prices = read_table(spark, tables_dir, "fuel_prices").withColumn("price", clean_price("price"))
    return with_required_date(prices).select("station_code", "last_updated", "fuel_type", "price", "state", "date")


PRICE_WITH_DATE_SQL = f"""SELECT station_code, last_updated, fuel_type, {CLEAN_PRICE} AS price, state,
CAST({obs_time_sql('last_updated')} AS DATE) AS date FROM fuel_prices"""


def state_filter(spark: SparkSession, tables_dir: str, states: tuple[str, ...] = tuple(STATES)) -> DataFrame:
    """Stored price rows of the given states (exact match), NaN price as NULL."""
    prices = read_table(spark, tables_dir, "fuel_prices")
    return prices.where(F.col("state").isin(list(states))).withColumn("price", clean_price("price"))


STATE_FILTER_SQL = f"""SELECT station_code, last_updated, fuel_type, {CLEAN_PRICE} AS price, state
FROM fuel_prices WHERE state IN ({", ".join(f"'{s}'" for s in STATES)})"""


def decimal_daily_average(prices: DataFrame) -> DataFrame:
    """(date, fuel_type, average_price DECIMAL(10,2)) over all rows; unreadable time fails the job."""
    dated = with_required_date(prices.withColumn("price", clean_price("price")))
    cents = F.round(F.col("price").cast("decimal(20,2)") * 100).cast("bigint")
    agg = dated.groupBy("date", "fuel_type").agg(F.sum(cents).alias("s"), F.count(cents).alias("n"))
    # round half away from zero: sign(s) * floor((2|s| + n) / 2n), in integer arithmetic
    rounded = F.signum("s").cast("bigint") * F.floor((F.abs("s") * 2 + F.col("n")) / (F.col("n") * 2))
    return agg.select(
        "date",
        "fuel_type",
        F.when(F.col("n") > 0, (rounded.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")).alias("average_price"),
    )


def create_decimal_average_table(df: DataFrame, path: str) -> None:
    """Create the decimal average table at ``path``; fail without writing if it exists."""
    df.write.mode("errorifexists").parquet(path)


def daily_avg_price_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and fill the decimal average table from the whole price history; return its rows."""
    path = os.path.join(new_work_dir(spark, "decimal-average"), DECIMAL_TABLE)
    create_decimal_average_table(decimal_daily_average(read_table(spark, tables_dir, "fuel_prices")), path)
    return spark.read.schema("date DATE, fuel_type STRING, average_price DECIMAL(10,2)").parquet(path)


DAILY_AVG_PRICE_DECIMAL_SQL = f"""
WITH p AS (SELECT CAST({obs_time_sql('last_updated')} AS DATE) AS date, fuel_type,
                  CAST(round(CAST({CLEAN_PRICE} AS DECIMAL(20,2)) * 100) AS BIGINT) AS c FROM fuel_prices),
a AS (SELECT date, fuel_type, sum(c) AS s, count(c) AS n FROM p GROUP BY ALL)
SELECT date, fuel_type,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * floor((2 * abs(s) + n) / (2 * n)) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS average_price
FROM a"""


def average_table_reconcile(spark: SparkSession, tables_dir: str, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Stored daily averages against the mean recomputed from history: disagreements and gaps."""
    from bowser.operators.prices import observations

    obs = observations(read_table(spark, tables_dir, "fuel_prices"))
    recomputed = obs.groupBy("date", "fuel_type").agg(F.avg("price").alias("recomputed_avg"))
    stored = read_table(spark, tables_dir, "average_fuel_prices").select(
        "date", "fuel_type", F.col("average_price").alias("stored_avg")
    )
    both = stored.join(recomputed, ["date", "fuel_type"], "full")
    diff = F.col("stored_avg") - F.col("recomputed_avg")
    return both.where(
        F.col("stored_avg").isNull() | F.col("recomputed_avg").isNull() | (F.abs(diff) > tolerance)
    ).select("date", "fuel_type", "stored_avg", "recomputed_avg", diff.alias("diff"))


AVERAGE_TABLE_RECONCILE_SQL = f"""WITH {OBS_CTE},
r AS (SELECT CAST(obs_time AS DATE) AS date, fuel_type, avg(price) AS recomputed_avg FROM obs GROUP BY ALL),
s AS (SELECT date, fuel_type, average_price AS stored_avg FROM average_fuel_prices)
SELECT date, fuel_type, stored_avg, recomputed_avg, stored_avg - recomputed_avg AS diff
FROM s FULL JOIN r USING (date, fuel_type)
WHERE stored_avg IS NULL OR recomputed_avg IS NULL OR abs(stored_avg - recomputed_avg) > {RECONCILE_TOLERANCE}"""


def snapshot_means(parsed: DataFrame) -> DataFrame:
    """Per document, day and fuel: unrounded mean of its usable prices and its number of price objects."""
    rows = document_prices(parsed, keep=["file_name", "fetched_at"]).dropDuplicates(["file_name", "pos"])
    return rows.groupBy("file_name", "fetched_at", F.to_date("obs_time").alias("date"), "fuel_type").agg(
        F.avg("price").alias("average_price"), F.count(F.lit(1)).alias("n_prices")
    )


def snapshot_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed document whose time texts all parse: mean price by day and fuel over its own prices."""
    parsed = parse_documents(read_table(spark, tables_dir, "feed_docs"))
    readable = parsed.where(
        F.col("reason").isNull() & F.forall("prices", lambda p: p.isNull() | p["obs_time"].isNotNull())
    )
    return snapshot_means(readable).select("file_name", "date", "fuel_type", "average_price", "n_prices")
