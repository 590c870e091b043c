"""When to buy: next-week price forecasts and a "cheaper tomorrow?" classifier.

Both models work on daily means per (state, fuel, day) - a table whose size is
states x fuels x days however many observations there are - and are fitted with
grouped aggregations, so training is a few small shuffles.

Forecast: prices follow a weekly cycle around a slowly moving level.  The
weekday profile of each series is the mean deviation of each weekday from its
ISO week's mean over all earlier weeks, recent ones weighing more; the level is the mean of the last week's
deseasonalised daily means; the forecast is level + profile[weekday].

Classifier: the probability that tomorrow's mean is lower is a smoothed rate of
that outcome in the training days, conditioned on the weekday and on whether
today's mean is above the trailing week's mean, backing off to coarser groups
(state and fuel, then fuel, then all) when a group has few examples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.operators.prices import observations
from bowser.session import ensure_checkpoint_dir
from bowser.sources.tables import read_table

SERIES = ["state", "fuel_type"]
FORECAST_START = dt.date(2024, 12, 25)
FORECAST_DAYS = 7
HALF_LIFE_DAYS = 28  # a week this much older counts half as much for the weekday profile
TRAIN_END = dt.date(2024, 10, 31)
TEST_START = dt.date(2024, 11, 1)
TEST_END = dt.date(2024, 12, 30)
SMOOTHING = 10.0


def daily_means(prices: DataFrame) -> DataFrame:
    """Mean observed price per (state, fuel_type, date), from the price row's own state."""
    return observations(prices, require_state=True).groupBy(*SERIES, "date").agg(F.avg("price").alias("mean"))


def stored_daily_means(prices: DataFrame) -> DataFrame:
    """Daily means written once under the checkpoint folder: every model step reads this small
    table instead of re-aggregating the whole price history."""
    ensure_checkpoint_dir(prices.sparkSession)
    return daily_means(prices).checkpoint(eager=True)


def _weekday(c: str = "date"):
    return (F.weekday(c) + 1).cast("int")


def forecast_week(daily: DataFrame, start: dt.date = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast (state, fuel_type, date, forecast_price) for ``days`` days from ``start``, using days before it."""
    train = daily.where(F.col("date") < F.lit(start))
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(start), "date") / HALF_LIFE_DAYS)
    week = F.date_trunc("week", "date")
    wk_mean = train.groupBy(*SERIES, week.alias("wk")).agg(F.avg("mean").alias("wk_mean"))
    profile = (
        train.withColumn("wk", week)
        .join(wk_mean, SERIES + ["wk"])
        .groupBy(*SERIES, _weekday().alias("weekday"))
        .agg((F.sum((F.col("mean") - F.col("wk_mean")) * weight) / F.sum(weight)).alias("effect"))
    )
    last_week = train.where(F.col("date") >= F.lit(start - dt.timedelta(days=7))).withColumn("weekday", _weekday())
    level = (
        last_week.join(profile, SERIES + ["weekday"], "left")
        .groupBy(*SERIES)
        .agg(F.avg(F.col("mean") - F.coalesce("effect", F.lit(0.0))).alias("level"))
    )
    horizon = level.select(
        *SERIES, "level", F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("date")
    ).withColumn("weekday", _weekday())
    return horizon.join(profile, SERIES + ["weekday"], "left").select(
        *SERIES, "date", (F.col("level") + F.coalesce("effect", F.lit(0.0))).alias("forecast_price")
    )


def price_forecast_next_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean price forecast per state and fuel for the last seven days of 2024."""
    return forecast_week(stored_daily_means(read_table(spark, tables_dir, "fuel_prices")))


def cheaper_tomorrow_examples(daily: DataFrame) -> DataFrame:
    """(state, fuel_type, date, weekday, above, label): features use only means up to ``date``."""
    nxt = daily.select(*SERIES, F.date_sub("date", 1).alias("date"), F.col("mean").alias("next_mean"))
    day = F.unix_date("date")
    trailing = Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-7, -1)
    feats = daily.withColumn("trail", F.avg("mean").over(trailing)).withColumn("weekday", _weekday())
    feats = feats.withColumn("above", F.coalesce(F.col("mean") > F.col("trail"), F.lit(False)))
    return feats.join(nxt, SERIES + ["date"]).withColumn("label", F.col("next_mean") < F.col("mean"))


def _smoothed(counts: DataFrame, keys: list[str], prior: str, alpha: float) -> DataFrame:
    return counts.select(*keys, ((F.col("k") + F.lit(alpha) * F.col(prior)) / (F.col("n") + F.lit(alpha))).alias("p"))


def fit_cheaper_tomorrow(train: DataFrame, alpha: float = SMOOTHING) -> dict:
    """Smoothed label rates at four levels of detail."""
    y = F.col("label").cast("double")

    def rates(keys):
        return train.groupBy(*keys).agg(F.sum(y).alias("k"), F.count(F.lit(1)).alias("n"))

    p0 = train.agg(F.avg(y)).first()[0]  # the overall rate: one number
    p0 = 0.5 if p0 is None else float(p0)
    fuel = rates(["fuel_type", "weekday"]).withColumn("p0", F.lit(p0))
    fuel = _smoothed(fuel, ["fuel_type", "weekday"], "p0", alpha).withColumnRenamed("p", "p1")
    state = rates(SERIES + ["weekday"]).join(fuel, ["fuel_type", "weekday"])
    state = _smoothed(state, SERIES + ["weekday"], "p1", alpha).withColumnRenamed("p", "p2")
    detail = rates(SERIES + ["weekday", "above"]).join(state, SERIES + ["weekday"])
    detail = _smoothed(detail, SERIES + ["weekday", "above"], "p2", alpha).withColumnRenamed("p", "p3")
    return {"base": p0, "fuel": fuel, "state": state, "detail": detail}


def predict_cheaper_tomorrow(model: dict, rows: DataFrame) -> DataFrame:
    """p_cheaper per row, from the most detailed level that has seen the row's group."""
    out = (
        rows.withColumn("p0", F.lit(model["base"]))
        .join(model["fuel"].drop("p0"), ["fuel_type", "weekday"], "left")
        .join(model["state"], SERIES + ["weekday"], "left")
        .join(model["detail"], SERIES + ["weekday", "above"], "left")
    )
    p = F.coalesce("p3", "p2", "p1", "p0")
    return out.select(*SERIES, "date", p.alias("p_cheaper"), (p >= 0.5).alias("predicted"))


def cheaper_tomorrow_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each state, fuel and day in Nov-Dec 2024: will tomorrow's mean price be lower than today's?"""
    examples = cheaper_tomorrow_examples(stored_daily_means(read_table(spark, tables_dir, "fuel_prices")))
    model = fit_cheaper_tomorrow(examples.where(F.col("date") <= F.lit(TRAIN_END)))
    test = examples.where((F.col("date") >= F.lit(TEST_START)) & (F.col("date") <= F.lit(TEST_END)))
    return predict_cheaper_tomorrow(model, test.select(*SERIES, "date", "weekday", "above"))
