"""Checks on the stored tables: orphan prices, odd time texts, moved stations, suburbs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.functions.text import suburb_from_address
from bowser.functions.timefmt import PADDED_24H_PATTERN, parse_day_first, timestamp_form
from bowser.plans.sqlparts import obs_time_sql, suburb_sql
from bowser.sources.tables import read_table


def orphan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes that report prices but have no stored station, with their history span."""
    prices = read_table(spark, tables_dir, "fuel_prices")
    per_code = prices.withColumn("t", parse_day_first("last_updated")).groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("t").alias("first_obs"), F.max("t").alias("last_obs")
    )
    known = read_table(spark, tables_dir, "station").select("station_code").distinct()
    return per_code.join(known, "station_code", "left_anti")


ORPHAN_PRICES_SQL = f"""
SELECT station_code, count(*) AS n_rows, min({obs_time_sql('last_updated')}) AS first_obs,
       max({obs_time_sql('last_updated')}) AS last_obs
FROM fuel_prices WHERE station_code NOT IN (SELECT station_code FROM station) GROUP BY ALL"""


def bad_price_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose time text is not the padded day-first 24-hour form, and what it reads as."""
    prices = read_table(spark, tables_dir, "fuel_prices")
    t = parse_day_first("last_updated")
    odd = prices.where(~(F.col("last_updated").rlike(PADDED_24H_PATTERN) & t.isNotNull()))
    return odd.select("station_code", "last_updated", "fuel_type", timestamp_form("last_updated").alias("form"), t.alias("obs_time"))


BAD_PRICE_DATES_SQL = f"""
WITH p AS (SELECT station_code, last_updated, fuel_type, {obs_time_sql('last_updated')} AS t FROM fuel_prices)
SELECT station_code, last_updated, fuel_type,
       CASE WHEN t IS NULL THEN 'invalid' WHEN regexp_matches(last_updated, '\\s[AaPp][Mm]$') THEN '12-hour' ELSE 'unpadded' END AS form,
       t AS obs_time
FROM p WHERE NOT (regexp_full_match(last_updated, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND t IS NOT NULL)"""


def station_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored station row with the suburb parsed from its address."""
    station = read_table(spark, tables_dir, "station")
    return station.select("station_code", "lat", "lon", suburb_from_address("address").alias("suburb"))


STATION_SUBURB_SQL = f"SELECT station_code, lat, lon, {suburb_sql('address')} AS suburb FROM station"
