"""Price observations and current prices.

An *observation* is a stored price row with a usable price (not NULL, not NaN)
and a time text that parses day-first.  The *current price* of a station's fuel
is its latest observation by parsed time; equal times take the higher price.

``current_prices`` is a grouped ``max`` over a struct ordered (time, price, ...):
it aggregates partially on the map side, so a station holding a large share of
all rows still ships only one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bowser.functions.timefmt import parse_day_first
from bowser.functions.values import clean_price


def with_obs_time(prices: DataFrame) -> DataFrame:
    """Add ``obs_time`` (parsed day-first time, NULL if unreadable) and clean NaN prices."""
    return prices.withColumn("price", clean_price("price")).withColumn("obs_time", parse_day_first("last_updated"))


def observations(prices: DataFrame, require_state: bool = False) -> DataFrame:
    """Rows with a usable price and a parseable time, with ``obs_time`` and ``date``."""
    obs = with_obs_time(prices).where(F.col("price").isNotNull() & F.col("obs_time").isNotNull())
    if require_state:
        obs = obs.where(F.col("state").isNotNull())
    return obs.withColumn("date", F.to_date("obs_time"))


def current_prices(prices: DataFrame, texts: tuple[str, ...] = ("last_updated", "state")) -> DataFrame:
    """Latest observation per (station_code, fuel_type); ties take the higher price.

    Columns: station_code, fuel_type, price, obs_time and those of ``texts`` (last_updated, state).  Spark sorts
    each task's rows to find these maxima, so a text that nobody reads would only take memory.
    """
    latest = observations(prices).groupBy("station_code", "fuel_type").agg(
        F.max(F.struct("obs_time", "price", *texts)).alias("c")
    )
    return latest.select("station_code", "fuel_type", *[F.col(f"c.{c}").alias(c) for c in ("price", "obs_time", *texts)])
