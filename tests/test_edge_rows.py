"""Rows that real feeds and maps hold now and then, with results worked out by hand."""

from __future__ import annotations

import math
import random

import pytest

from bowser.functions.text import normalize_suburb
from bowser.plans import market
from bowser.sources.feed import parse_documents

NAME = "landing/f1/2025/01/02/prices_20250102T030405_f1_1.json"


@pytest.mark.parametrize(
    ("body", "reason", "sizes", "accepted"),
    [
        ('{"stations": ["x"], "prices": []}', None, (1, 0), False),
        ('{"stations": [], "prices": []} and more', "malformed", (None, None), False),
        ('{"stations": [], "prices": []}', None, (0, 0), True),
        ('{"stations": {}, "prices": []}', "no_stations", (None, 0), False),
        ('{"stations": [], "prices": [{"stationcode": 1, "fueltype": "U91", "price": "1.5d", '
         '"lastupdated": "01/01/2025 00:00:00"}]}', None, (0, 1), False),
        ('{"stations": [], "prices": [7, {"stationcode": 1, "fueltype": "U91", "price": "1.5", '
         '"lastupdated": "01/01/2025 00:00:00"}]}', None, (0, 2), False),
    ],
)
def test_document_structure(spark, body, reason, sizes, accepted):
    docs = spark.createDataFrame([(NAME, None, body)], "file_name string, landed_at timestamp_ntz, body string")
    row = parse_documents(docs).first()
    assert (row.reason, (row.n_stations, row.n_prices), row.accepted) == (reason, sizes, accepted)


def test_suburb_white_space(spark):
    rows = spark.createDataFrame([("\tNth  Sydney\t",), ("\t",), ("Mtown",), ("pt",)], "s string")
    assert [r[0] for r in rows.select(normalize_suburb("s")).collect()] == ["NORTH SYDNEY", None, "MTOWN", "PORT"]


def test_stations_without_state_stay(spark, tmp_path):
    spark.createDataFrame(
        [(1, 0.0, 0.0, "a", "B", "1 Road, TOWN NSW 2000", None), (2, 0.0, 1.0, "b", "B", "2 Road, TOWN NSW 2000", None)],
        "station_code long, lat double, lon double, name string, brand string, address string, state string",
    ).write.parquet(str(tmp_path / "station.parquet"))
    spark.createDataFrame(
        [(1, "01/02/2024 10:00:00", "U91", 150.0, "NSW"), (2, "01/02/2024 10:00:00", "U91", 160.0, "NSW")],
        "station_code long, last_updated string, fuel_type string, price double, state string",
    ).write.parquet(str(tmp_path / "fuel_prices.parquet"))
    folder = str(tmp_path)
    assert [tuple(r) for r in market.cheapest_in_area(spark, folder).collect()] == [(None, "TOWN", "U91", 1, 150.0)]
    assert sorted(r.premium for r in market.station_premium(spark, folder).collect()) == [-5.0, 5.0]
    assert sorted(r.price_rank for r in market.suburb_station_ranking(spark, folder).collect()) == [1, 2]
    assert [r.share for r in market.fuel_availability(spark, folder).collect()] == [1.0]
    assert [r.gap for r in market.brand_price_comparison(spark, folder).collect()] == [0.0]


def _km(a, b):
    (y1, x1), (y2, x2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))
