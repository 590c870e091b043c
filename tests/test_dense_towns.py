"""Searches among many stations close together: the right answers, without listing every pair."""

from __future__ import annotations

import math

import pytest
from bowser.operators.prices import current_prices

# Made up for the test: 400 stations in a town of about 4 km, with prices that repeat.
STATIONS = [(i, "E10", -33.8 + (i * 37 % 101) / 2500, 151.0 + (i * 53 % 97) / 2500, 150.0 + i * 29 % 23) for i in range(400)]
LOOKUPS = [(i, "E10", -33.8 + i / 300, 151.0 + i / 400, radius) for i, radius in enumerate((0.3, 1.0, 2.0, 5.0, 50.0, 0.01))]


@pytest.fixture(scope="module")
def town(spark):
    points = spark.createDataFrame(STATIONS, "station_code BIGINT, fuel STRING, p_lat DOUBLE, p_lon DOUBLE, price DOUBLE")
    return spark.createDataFrame(LOOKUPS, "request_id BIGINT, fuel STRING, lat DOUBLE, lon DOUBLE, radius_km DOUBLE"), points


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 2 * 6371.0 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))


def _near(lookup):
    _, _, lat, lon, radius = lookup
    found = [(price, _km(lat, lon, a, b), code) for code, _, a, b, price in STATIONS]
    return [x for x in found if x[1] <= radius]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_of_current_prices_are_read_only_for_those_who_want_them(spark):
    rows = [(1, "01/02/2025 10:00:00", "E10", 150.0, "NSW"), (1, "1/2/2025 10:00:00", "E10", 151.0, "ACT")]
    prices = spark.createDataFrame(rows, "station_code BIGINT, last_updated STRING, fuel_type STRING, price DOUBLE, state STRING")
    assert current_prices(prices).first()["state"] == "ACT"
    bare = current_prices(prices, texts=())
    assert bare.columns == ["station_code", "fuel_type", "price", "obs_time"] and bare.first()["price"] == 151.0
    assert "state" not in _plan(bare).split("LogicalRDD")[0]
