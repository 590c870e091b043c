"""When a regular customer of a station should have filled the tank.

A driver uses one unit a day and fills up at the end of a day, at that day's price.  The cheapest
plan is a shortest path over days, in steps of at most a tank.  A station's fuel has one price a day,
so its year fits in a small array, and many stations' years are solved side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.operators.prices import observations
from bowser.sources.tables import read_table

TANK = 14  # units, of which one is used a day
LAST_DAY = dt.date(2024, 12, 31)
SOLVED = 1_000  # series side by side


def daily_closing_prices(prices: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """(station_code, fuel_type, days): the days up to ``last_day`` with an observation, each with its last price in cents."""
    closing = observations(prices).where(F.col("date") <= F.lit(last_day)).groupBy("station_code", "fuel_type", "date").agg(
        F.max(F.struct("obs_time", "price")).alias("last")
    )
    cents = (F.col("last.price").cast("decimal(10,2)") * 100).cast("bigint")
    return closing.groupBy("station_code", "fuel_type").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), cents.alias("cents")))).alias("days")
    )


def cheapest_stops(cents: np.ndarray, first: np.ndarray, tank: int = TANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, day, units) of every stop, for rows of daily prices that count from day ``first`` on.

    Of equally cheap plans it takes those with fewest stops, then the one with the latest stops, from the last back.
    """
    rows, days = cents.shape
    far = np.iinfo(np.int64).max // 4
    # Column d is the end of day d - 1.  Costs are in cents times ``scale``, plus the number of stops.
    scale = days + 1
    cost = np.full((rows, days + 1), far)
    cost[np.arange(rows), first] = 0
    units = np.zeros((rows, days + 1), np.int64)
    for d in range(1, days + 1):
        steps = np.arange(1, min(tank, d) + 1)
        ways = cost[:, d - steps] + steps * cents[:, d - 1, None] * scale + 1
        best = ways.argmin(axis=1)
        new = d > first
        cost[new, d] = ways[np.arange(rows), best][new]
        units[new, d] = steps[best[new]]
    stops = []
    at = np.full(rows, days)
    going = np.flatnonzero(at > first)
    while len(going):
        used = units[going, at[going]]
        stops.append((going, at[going] - 1, used))
        at[going] -= used
        going = going[at[going] > first[going]]
    return tuple(np.concatenate(c) for c in zip(*stops)) if stops else (np.zeros(0, np.int64),) * 3


def refuel_plan(spark: SparkSession, tables_dir: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per station and fuel, the days on which filling up would have cost least from its first price to ``last_day``."""
    end = (last_day - dt.date(1970, 1, 1)).days

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SOLVED):
                some = batch.slice(start, SOLVED)
                known, n = some["days"].flatten(), some["days"].value_lengths().to_numpy()
                day, cents = known.field("day").to_numpy(), known.field("cents").to_numpy()
                row, begin = np.repeat(np.arange(len(some)), n), np.cumsum(n) - n
                days = end - day.min() + 1
                column = day - day.min()
                latest = np.zeros((len(some), days), np.int64)  # the observation that holds on each day
                latest[row, column] = np.arange(len(day))
                prices = cents[np.maximum.accumulate(latest, axis=1)]
                row, column, units = cheapest_stops(prices, column[begin])
                own = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [some["station_code"].take(own), some["fuel_type"].take(own),
                     pa.array((column + day.min()).astype(np.int32), pa.date32()), pa.array(units.astype(np.int32)),
                     pa.array(prices[row, column])],
                    ["station_code", "fuel_type", "fill_date", "units", "cents"],
                )

    stops = daily_closing_prices(read_table(spark, tables_dir, "fuel_prices"), last_day).mapInArrow(
        solve, "station_code bigint, fuel_type string, fill_date date, units int, cents bigint"
    )
    return stops.select(
        "station_code", "fuel_type", "fill_date", "units", (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("price")
    )
