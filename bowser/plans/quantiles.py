"""Price quantiles of any period from small daily summaries.

A day's summary cuts its sorted prices into ``PARTS`` parts of about equal size and keeps of each
the highest price and the number of prices.  For any price, the summary's count of prices up to it
falls short of the true one by less than the day's count / ``PARTS``.  These shortfalls add up over the days
of a period to less than the period's count / ``PARTS``, however many days it joins.  Days of up to
``PARTS`` prices are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.operators.prices import observations
from bowser.session import written_once
from bowser.sources.tables import read_table

PARTS = 200  # a rank error below half a per cent
GRAINS = ("month", "quarter", "year")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_summaries(prices: DataFrame, parts: int = PARTS) -> DataFrame:
    """(state, fuel_type, date, n, parts): one row per day, with up to ``parts`` structs of price and count."""
    day = ["state", "fuel_type", "date"]
    counts = observations(prices, require_state=True).groupBy(*day, "price").agg(F.count(F.lit(1)).alias("n"))
    below = F.sum("n").over(Window.partitionBy(*day).orderBy("price")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(*day))
    cut = counts.withColumn("part", F.floor(below * parts / total))
    by_part = cut.groupBy(*day, "part").agg(F.max("price").alias("price"), F.sum("n").alias("n"))
    return by_part.groupBy(*day).agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("price", "n"))).alias("parts")
    )


def quantiles_of_periods(summaries: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile for each month, quarter and year, from the summaries alone."""
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("date", g).alias("period_start")) for g in GRAINS]))
    period = ["state", "fuel_type", "grain", "period_start"]
    weights = summaries.select("state", "fuel_type", "date", F.inline("parts")).select("*", grains.alias("g")).select(
        "state", "fuel_type", "g.*", "price", "n"
    ).groupBy(*period, "price").agg(F.sum("n").alias("n"))
    ranked = weights.withColumn("upto", F.sum("n").over(Window.partitionBy(*period).orderBy("price"))).withColumn(
        "total", F.sum("n").over(Window.partitionBy(*period))
    )
    return ranked.groupBy(*period).agg(
        F.sum("n").alias("n"), *[F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("price"))).alias(c) for c, q in QUANTILES.items()]
    )


def period_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the daily summaries of all stored prices and answers every period from them."""
    return quantiles_of_periods(written_once(daily_summaries(read_table(spark, tables_dir, "fuel_prices")), "summaries"))
