"""Where is fuel cheap: analytics over current prices by station, suburb and state.

All jobs start from the current price of each station's fuel (its latest
observation) and, where a place is needed, the station's canonical row (least
lat, then lon) and the suburb parsed from its address.  Fuels are never pooled.

Statistics per place are computed with grouped aggregations, which combine
partially before the shuffle; per-row comparisons with a group statistic join
the small aggregated table back, so no single task ever holds a whole suburb,
fuel or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.functions.text import KNOWN_FUELS
from bowser.operators.joins import join_null_safe
from bowser.operators.prices import current_prices as current_prices_of
from bowser.operators.stations import canonical_stations, suburb_stations
from bowser.plans.sqlparts import CURRENT_CTE, STATION_CTE
from bowser.sources.tables import read_table

AS_OF = "2025-01-01 00:00:00"
STALE_BEFORE = "2024-12-02 00:00:00"
RANKING_K = 5


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "fuel_prices"), read_table(spark, tables_dir, "station")


def _suburb_current(prices: DataFrame, station: DataFrame) -> DataFrame:
    """Current prices of stations that have a suburb: state and suburb from the station row."""
    cur = current_prices_of(prices, texts=()).select("station_code", "fuel_type", "price")
    return cur.join(suburb_stations(station).select("station_code", "state", "suburb"), "station_code")


def _state_current(prices: DataFrame, station: DataFrame) -> DataFrame:
    """Current prices of stored stations: state and brand from the canonical station row."""
    cur = current_prices_of(prices, texts=()).select("station_code", "fuel_type", "price")
    return cur.join(canonical_stations(station).select("station_code", "state", "brand"), "station_code")


# --- current prices -------------------------------------------------------------------------


def current_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observed price of every fuel at every station (stations need not be stored)."""
    return current_prices_of(read_table(spark, tables_dir, "fuel_prices")).select(
        "station_code", "fuel_type", "price", "obs_time", "last_updated", "state"
    )


CURRENT_PRICES_SQL = f"""WITH {CURRENT_CTE}
SELECT station_code, fuel_type, price, obs_time, last_updated, state FROM cur"""


def stale_prices(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, before: str = STALE_BEFORE) -> DataFrame:
    """Current prices whose observation is older than ``before``, with their age in days at ``as_of``."""
    cur = current_prices_of(read_table(spark, tables_dir, "fuel_prices"), texts=())
    return cur.where(F.col("obs_time") < F.lit(before).cast("timestamp_ntz")).select(
        "station_code",
        "fuel_type",
        "price",
        "obs_time",
        F.expr(f"timestampdiff(DAY, obs_time, TIMESTAMP_NTZ'{as_of}')").cast("int").alias("age_days"),
    )


STALE_PRICES_SQL = f"""WITH {CURRENT_CTE}
SELECT station_code, fuel_type, price, obs_time,
       CAST(floor(epoch(TIMESTAMP '{AS_OF}' - obs_time) / 86400) AS INTEGER) AS age_days
FROM cur WHERE obs_time < TIMESTAMP '{STALE_BEFORE}'"""


# --- suburb reports -------------------------------------------------------------------------


def suburb_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and spread of current prices per suburb and fuel."""
    sc = _suburb_current(*_inputs(spark, tables_dir))
    return sc.groupBy("state", "suburb", "fuel_type").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).withColumn("spread", F.col("max_price") - F.col("min_price"))


SUBURB_CURRENT_CTE = f"""{CURRENT_CTE}, {STATION_CTE},
sc AS (SELECT cur.station_code, cur.fuel_type, cur.price, st.state, st.suburb, st.brand
       FROM cur JOIN st USING (station_code) WHERE st.suburb IS NOT NULL)"""

SUBURB_PRICE_RANGE_SQL = f"""WITH {SUBURB_CURRENT_CTE}
SELECT state, suburb, fuel_type, count(*) AS n_stations, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread
FROM sc GROUP BY ALL"""


def _suburb_means(sc: DataFrame) -> DataFrame:
    return sc.groupBy("state", "suburb", "fuel_type").agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_stations")
    )


def suburb_price_ranking(spark: SparkSession, tables_dir: str, k: int = RANKING_K) -> DataFrame:
    """Top and bottom ``k`` suburbs per state and fuel by mean current price, ties kept."""
    means = _suburb_means(_suburb_current(*_inputs(spark, tables_dir)))
    part = Window.partitionBy("state", "fuel_type")
    ranked = means.select(
        "state",
        "fuel_type",
        "suburb",
        "mean_price",
        "n_stations",
        F.rank().over(part.orderBy(F.col("mean_price").asc())).cast("int").alias("cheap_rank"),
        F.rank().over(part.orderBy(F.col("mean_price").desc())).cast("int").alias("dear_rank"),
    )
    return ranked.where((F.col("cheap_rank") <= k) | (F.col("dear_rank") <= k))


SUBURB_PRICE_RANKING_SQL = f"""WITH {SUBURB_CURRENT_CTE},
m AS (SELECT state, suburb, fuel_type, avg(price) AS mean_price, count(*) AS n_stations FROM sc GROUP BY ALL),
r AS (SELECT state, fuel_type, suburb, mean_price, n_stations,
        CAST(rank() OVER (PARTITION BY state, fuel_type ORDER BY mean_price ASC) AS INTEGER) AS cheap_rank,
        CAST(rank() OVER (PARTITION BY state, fuel_type ORDER BY mean_price DESC) AS INTEGER) AS dear_rank FROM m)
SELECT * FROM r WHERE cheap_rank <= {RANKING_K} OR dear_rank <= {RANKING_K}"""


def cheapest_in_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations at the lowest current price of each fuel in their suburb, ties kept."""
    sc = _suburb_current(*_inputs(spark, tables_dir))
    lows = sc.groupBy("state", "suburb", "fuel_type").agg(F.min("price").alias("price"))
    return join_null_safe(sc, lows, ["state", "suburb", "fuel_type", "price"]).select(
        "state", "suburb", "fuel_type", "station_code", "price"
    )


CHEAPEST_IN_AREA_SQL = f"""WITH {SUBURB_CURRENT_CTE}
SELECT state, suburb, fuel_type, station_code, price FROM sc
QUALIFY price = min(price) OVER (PARTITION BY state, suburb, fuel_type)"""


def compare_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current price per suburb and fuel, and its gap to the cheapest suburb for that fuel."""
    means = _suburb_means(_suburb_current(*_inputs(spark, tables_dir)))
    cheapest = means.groupBy("fuel_type").agg(F.min("mean_price").alias("least"))
    return means.join(cheapest, "fuel_type").select(
        "state",
        "suburb",
        "fuel_type",
        "mean_price",
        "n_stations",
        (F.col("mean_price") - F.col("least")).alias("gap_to_cheapest"),
    )


COMPARE_LOCATIONS_SQL = f"""WITH {SUBURB_CURRENT_CTE},
m AS (SELECT state, suburb, fuel_type, avg(price) AS mean_price, count(*) AS n_stations FROM sc GROUP BY ALL)
SELECT state, suburb, fuel_type, mean_price, n_stations,
       mean_price - min(mean_price) OVER (PARTITION BY fuel_type) AS gap_to_cheapest FROM m"""


def station_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's current price minus the median current price of its suburb for that fuel."""
    sc = _suburb_current(*_inputs(spark, tables_dir))
    medians = sc.groupBy("state", "suburb", "fuel_type").agg(F.median("price").alias("suburb_median"))
    return join_null_safe(sc, medians, ["state", "suburb", "fuel_type"]).select(
        "station_code",
        "fuel_type",
        "state",
        "suburb",
        "price",
        "suburb_median",
        (F.col("price") - F.col("suburb_median")).alias("premium"),
    )


STATION_PREMIUM_SQL = f"""WITH {SUBURB_CURRENT_CTE},
m AS (SELECT state, suburb, fuel_type, median(price) AS suburb_median FROM sc GROUP BY ALL)
SELECT station_code, fuel_type, state, suburb, price, suburb_median, price - suburb_median AS premium
FROM sc JOIN (SELECT state AS s, suburb AS b, fuel_type AS f, suburb_median FROM m)
  ON s IS NOT DISTINCT FROM state AND b = suburb AND f = fuel_type"""


def suburb_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each station's current price within its suburb and fuel, cheapest first.

    The rank is computed over the distinct prices of each suburb and fuel (a
    small table), then joined back, so a suburb with very many stations never
    lands in one task.
    """
    sc = _suburb_current(*_inputs(spark, tables_dir))
    distinct_prices = sc.select("state", "suburb", "fuel_type", "price").distinct()
    ranks = distinct_prices.withColumn(
        "price_rank",
        F.dense_rank().over(Window.partitionBy("state", "suburb", "fuel_type").orderBy("price")).cast("int"),
    )
    return join_null_safe(sc, ranks, ["state", "suburb", "fuel_type", "price"]).select(
        "state", "suburb", "fuel_type", "station_code", "price", "price_rank"
    )


SUBURB_STATION_RANKING_SQL = f"""WITH {SUBURB_CURRENT_CTE}
SELECT state, suburb, fuel_type, station_code, price,
       CAST(dense_rank() OVER (PARTITION BY state, suburb, fuel_type ORDER BY price) AS INTEGER) AS price_rank
FROM sc"""


def fuel_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of a suburb's stations that currently price each fuel."""
    prices, station = _inputs(spark, tables_dir)
    sc = _suburb_current(prices, station)
    sizes = suburb_stations(station).groupBy("state", "suburb").agg(F.count(F.lit(1)).alias("n_codes"))
    counts = sc.groupBy("state", "suburb", "fuel_type").agg(F.count(F.lit(1)).alias("n_stations"))
    return join_null_safe(counts, sizes, ["state", "suburb"]).select(
        "state", "suburb", "fuel_type", "n_stations", (F.col("n_stations") / F.col("n_codes")).alias("share")
    )


FUEL_AVAILABILITY_SQL = f"""WITH {SUBURB_CURRENT_CTE},
z AS (SELECT state, suburb, count(*) AS n_codes FROM st WHERE suburb IS NOT NULL GROUP BY ALL)
SELECT state, suburb, fuel_type, count(*) AS n_stations, count(*) / any_value(n_codes) AS share
FROM sc JOIN (SELECT state AS s, suburb AS b, n_codes FROM z) ON s IS NOT DISTINCT FROM state AND b = suburb GROUP BY ALL"""


# --- state reports --------------------------------------------------------------------------


def area_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum against median current price per state and fuel."""
    cur = _state_current(*_inputs(spark, tables_dir))
    return cur.groupBy("state", "fuel_type").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.max("price").alias("max_price"),
        F.median("price").alias("median_price"),
    ).withColumn("max_minus_median", F.col("max_price") - F.col("median_price"))


STATE_CURRENT_CTE = f"""{CURRENT_CTE}, {STATION_CTE},
sc AS (SELECT cur.station_code, cur.fuel_type, cur.price, st.state, st.brand FROM cur JOIN st USING (station_code))"""

AREA_PRICE_STATS_SQL = f"""WITH {STATE_CURRENT_CTE}
SELECT state, fuel_type, count(*) AS n_stations, max(price) AS max_price, median(price) AS median_price,
       max(price) - median(price) AS max_minus_median FROM sc GROUP BY ALL"""


def brand_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current price per brand in each state and fuel, and its gap to the state's mean."""
    cur = _state_current(*_inputs(spark, tables_dir))
    by_brand = cur.groupBy("state", "fuel_type", "brand").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("price").alias("mean_price")
    )
    by_state = cur.groupBy("state", "fuel_type").agg(F.avg("price").alias("state_mean"))
    return join_null_safe(by_brand, by_state, ["state", "fuel_type"]).select(
        "state", "fuel_type", "brand", "n_stations", "mean_price", (F.col("mean_price") - F.col("state_mean")).alias("gap")
    )


BRAND_PRICE_COMPARISON_SQL = f"""WITH {STATE_CURRENT_CTE},
s AS (SELECT state, fuel_type, avg(price) AS state_mean FROM sc GROUP BY ALL)
SELECT state, fuel_type, brand, count(*) AS n_stations, avg(price) AS mean_price,
       avg(price) - any_value(state_mean) AS gap
FROM sc JOIN (SELECT state AS s, fuel_type AS f, state_mean FROM s) ON s IS NOT DISTINCT FROM state AND f = fuel_type
GROUP BY state, fuel_type, brand"""


def approx_area_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of current prices per state and fuel.

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error
    is at most ``1 / accuracy`` of the group size (0.01% by default).
    """
    cur = _state_current(*_inputs(spark, tables_dir))
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return cur.groupBy("state", "fuel_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state", "fuel_type", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def station_price_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored station code: its details and the current price of each fuel in its own column."""
    prices, station = _inputs(spark, tables_dir)
    cur = current_prices_of(prices, texts=()).select("station_code", "fuel_type", "price")
    card = cur.groupBy("station_code").pivot("fuel_type", KNOWN_FUELS).agg(F.first("price"))
    for f in KNOWN_FUELS:
        card = card.withColumnRenamed(f, f"price_{f.lower()}")
    details = canonical_stations(station).select("station_code", "name", "brand", "address", "state")
    return details.join(card, "station_code", "left").select(
        "station_code", "name", "brand", "address", "state", *[f"price_{f.lower()}" for f in KNOWN_FUELS]
    )


STATION_PRICE_CARD_SQL = f"""WITH {CURRENT_CTE}, {STATION_CTE}
SELECT st.station_code, st.name, st.brand, st.address, st.state,
{", ".join(f"max(CASE WHEN cur.fuel_type = '{f}' THEN cur.price END) AS price_{f.lower()}" for f in KNOWN_FUELS)}
FROM st LEFT JOIN cur USING (station_code) GROUP BY st.station_code, st.name, st.brand, st.address, st.state"""
