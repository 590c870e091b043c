"""Rules on small hand-made rows: time texts, rounding, suburbs, run ids, keys, loads.

All stations, prices, addresses and file names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bowser.functions.text import location_text, normalize_suburb, suburb_from_address
from bowser.functions.timefmt import parse_day_first, timestamp_form
from bowser.plans import averages, loads, runlog
from bowser.sources.tables import TABLE_SCHEMAS


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_day_first_times(spark):
    texts = ["29/08/2023 08:00:00", "1/9/2024 8:05:00", "01/09/2024 08:05:00 PM", "15/01/2024 12:52:01 AM",
             "31/02/2023 08:00:00", "01/09/2024 13:05:00 PM", "2023-08-29 08:00:00", None]
    got = _one(spark, [(t,) for t in texts], "s STRING", parse_day_first("s"))
    assert got == [
        dt.datetime(2023, 8, 29, 8, 0), dt.datetime(2024, 9, 1, 8, 5), dt.datetime(2024, 9, 1, 20, 5),
        dt.datetime(2024, 1, 15, 0, 52, 1), None, None, None, None,
    ]
    forms = _one(spark, [(t,) for t in texts[:6]], "s STRING", timestamp_form("s"))
    assert forms == ["padded", "unpadded", "12-hour", "12-hour", "invalid", "invalid"]


def test_canonical_times_are_cast_and_impossible_ones_are_not_read(spark):
    texts = ["29/02/2024 23:59:59", "29/02/2023 08:00:00", "01/01/2025 24:00:00", "01/01/2025 08:60:00", "01/01/0000 08:00:00",
             "01/01/2025 08:00:00\n", "01/01/2025 08:00:00 "]
    rows = spark.createDataFrame([(t,) for t in texts], "s STRING").select(parse_day_first("s").cast("string"))
    assert [r[0] for r in rows.collect()] == ["2024-02-29 23:59:59", None, None, None, "0000-01-01 08:00:00", None, None]
    assert "try_cast(" in rows._jdf.queryExecution().analyzed().toString()


def test_unreadable_time_fails_the_job(spark):
    rows = spark.createDataFrame([(1, "31/02/2023 08:00:00", "E10", 1.0, "NSW")], TABLE_SCHEMAS["fuel_prices"])
    with pytest.raises(PySparkException):
        averages.with_required_date(rows).collect()


def test_decimal_average_rounds_once_from_exact_cents(spark):
    rows = [(i, "29/08/2023 08:00:00", "E10", 1.01, "NSW") for i in range(10000)]
    rows += [(20000 + i, "29/08/2023 08:00:00", "E10", 1.00, "NSW") for i in range(10001)]
    rows += [(1, "30/08/2023 08:00:00", "P98", 1.005, "NSW"), (2, "30/08/2023 08:00:00", "DL", None, "NSW")]
    out = averages.decimal_daily_average(spark.createDataFrame(rows, TABLE_SCHEMAS["fuel_prices"]))
    got = {(r["date"], r["fuel_type"]): r["average_price"] for r in out.collect()}
    assert str(got[(dt.date(2023, 8, 29), "E10")]) == "1.00"
    assert str(got[(dt.date(2023, 8, 30), "P98")]) == "1.01"
    assert got[(dt.date(2023, 8, 30), "DL")] is None


def test_suburbs_and_location_text(spark):
    addresses = ["1 Main St, SYDNEY NSW 2000", "Unit 4, 20 Church St, North Parramatta NSW 2151", "Pacific Hwy",
                 "  1390  Cumduncum Cres,  moorjarbrook  nsw 2675 ", None]
    got = _one(spark, [(a,) for a in addresses], "a STRING", suburb_from_address("a"))
    assert got == ["SYDNEY", "NORTH PARRAMATTA", None, "MOORJARBROOK", None]
    typed = [" nth  sydney ", "Mt Druitt", "PT MACQUARIE", "  ", "Sthfield"]
    assert _one(spark, [(t,) for t in typed], "s STRING", normalize_suburb("s")) == [
        "NORTH SYDNEY", "MOUNT DRUITT", "PORT MACQUARIE", None, "STHFIELD"]
    locs = _one(spark, [(-33.82, 151.0), (-33.87, 151.21), (None, 151.0), (0.0001, 1e7)], "lat DOUBLE, lon DOUBLE",
                location_text("lat", "lon"))
    assert locs == ["-33.82 151", "-33.87 151.21", None, "0.0001 10000000"]


def test_next_run_ids(spark):
    ts = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [("a", 1, ts, "start", "{}", None), ("a", 3, ts, "start", "{}", None), ("b", 7, ts, "fail", "{}", "x")],
        TABLE_SCHEMAS["run_logs"],
    )
    ev = runlog.start_events(log, ["c"], "2025-02-01 00:00:00", "{}")
    assert {r["pipeline_name"]: r["run_id"] for r in ev.collect()} == {"a": 4, "b": 8, "c": 1}


def test_last_error_line(spark):
    logs = ["Traceback (most recent call last):\n  File x\nValueError: bad date  \n\n", "only line", "\n \n"]
    got = _one(spark, [(t,) for t in logs], "s STRING", runlog.last_error_line(F.col("s")))
    assert got == ["ValueError: bad date", "only line", None]


# --- a made-up two-snapshot feed ---------------------------------------------------------------

SNAPSHOT_1 = {
    "stations": [
        {"code": "1", "brand": "Alpha", "name": "Central", "address": "1 Main St, SYDNEY NSW 2000", "state": "NSW",
         "location": {"latitude": -33.87, "longitude": 151.21}},
        {"code": "2", "brand": "Beta", "name": "West", "address": "Unit 4, 20 Church St, North Parramatta NSW 2151",
         "state": "NSW", "location": {"latitude": -33.82, "longitude": 151.0}},
        {"code": "3", "brand": "Alpha", "name": "North", "address": "Pacific Hwy", "state": "NSW",
         "location": {"latitude": -32.93, "longitude": 151.78}, "extra": True},
    ],
    "prices": [
        {"stationcode": 1, "state": "NSW", "fueltype": "E10", "price": 180.9, "lastupdated": "29/08/2023 08:00:00"},
        {"stationcode": 1, "state": "NSW", "fueltype": "P98", "price": 205.9, "lastupdated": "29/08/2023 08:00:00"},
        {"stationcode": 2, "state": "NSW", "fueltype": "E10", "price": 180.9, "lastupdated": "29/08/2023 09:30:00"},
        {"stationcode": 2, "state": "NSW", "fueltype": "P98", "price": None, "lastupdated": "29/08/2023 09:30:00"},
        {"stationcode": 2, "state": "NSW", "fueltype": "DL", "price": 199.5, "lastupdated": "01/09/2023 07:00:00"},
        {"stationcode": 9, "state": "NSW", "fueltype": "E10", "price": 170.0, "lastupdated": "29/08/2023 10:00:00"},
    ],
}
SNAPSHOT_2 = {
    "stations": [
        {"code": "1", "brand": "Gamma", "name": "Central", "address": "1 Main St, SYDNEY NSW 2000", "state": "NSW",
         "location": {"latitude": -33.87, "longitude": 151.21}},
        {"code": "2", "brand": "Beta", "name": "West", "address": "Unit 4, 20 Church St, North Parramatta NSW 2151",
         "state": "NSW", "location": {"latitude": -33.83, "longitude": 151.0}},
    ],
    "prices": [
        {"stationcode": 1, "state": "NSW", "fueltype": "E10", "price": 182.9, "lastupdated": "29/08/2023 08:00:00"},
        {"stationcode": 2, "state": "NSW", "fueltype": "E10", "price": 175.5, "lastupdated": "02/09/2023 06:00:00"},
    ],
}


def _tables(spark, tmp_path, docs):
    d = str(tmp_path)
    rows = [(f"landing/f001/2023/09/0{i + 1}/prices_2023090{i + 1}T120000_f001_{i:06d}.json",
             dt.datetime(2023, 9, i + 1, 12, 5), json.dumps(body)) for i, body in enumerate(docs)]
    rows.append(("landing/f001/2023/09/05/prices_20230905T120000_f001_000009.json", dt.datetime(2023, 9, 5, 12, 5),
                 '{"stations": [], "prices": [{"stationcode": 1'))
    spark.createDataFrame(rows, TABLE_SCHEMAS["feed_docs"]).write.parquet(os.path.join(d, "feed_docs.parquet"))
    for t in ["station", "fuel_prices", "average_fuel_prices", "run_logs", "price_requests"]:
        spark.createDataFrame([], TABLE_SCHEMAS[t]).write.parquet(os.path.join(d, f"{t}.parquet"))
    return d


def test_two_snapshot_load(spark, tmp_path):
    d = _tables(spark, tmp_path, [SNAPSHOT_1, SNAPSHOT_2])
    prices = {(r[0], r[1], r[2]): r[3] for r in loads.snapshot_load(spark, d).collect()}
    assert len(prices) == 7
    assert prices[(1, "29/08/2023 08:00:00", "E10")] == 182.9
    assert prices[(2, "29/08/2023 09:30:00", "P98")] is None
    stations = loads.station_upsert(spark, d).collect()
    assert len(stations) == 4
    assert {r["brand"] for r in stations if r["station_code"] == 1} == {"Gamma"}
    assert sum(1 for r in stations if r["station_code"] == 2) == 2
    avgs = {(r[0], r[1]): r[2] for r in loads.daily_avg_upsert(spark, d).collect()}
    assert len(avgs) == 4
    assert avgs[(dt.date(2023, 8, 29), "E10")] == pytest.approx(182.9)


def test_a_load_keeps_rejects_and_logs_its_run(spark, tmp_path, monkeypatch):
    d, work = _tables(spark, tmp_path / "tables", [SNAPSHOT_1]), str(tmp_path / "work")
    monkeypatch.setattr(loads, "new_work_dir", lambda *_: work)
    loads.snapshot_load(spark, d)
    assert [r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["malformed"]
    log = spark.read.parquet(f"{work}/run_logs").orderBy("timestamp").collect()
    assert [(r["run_id"], r["status"]) for r in log] == [(1, "start"), (1, "success")]


def test_loads_create_absent_tables(spark, tmp_path):
    stored, d = _tables(spark, tmp_path / "stored", [SNAPSHOT_1, SNAPSHOT_2]), str(tmp_path / "new")
    spark.read.parquet(f"{stored}/feed_docs.parquet").write.parquet(f"{d}/feed_docs.parquet")
    avgs = {(r[0], r[1]): r[2] for r in loads.daily_avg_refresh(spark, d).collect()}
    assert len(avgs) == 4
    assert avgs[(dt.date(2023, 8, 29), "E10")] == pytest.approx((182.9 + 180.9 + 170.0) / 3)
    runs = runlog.load_run_log(spark, d).where("status != 'start'").orderBy("run_id").collect()
    assert [(r["run_id"], r["status"], r["logs"]) for r in runs] == [
        (1, "success", None), (2, "success", None), (3, "fail", "malformed")]


def test_an_existing_decimal_table_is_refused(spark, tmp_path):
    path = str(tmp_path / "averages")
    averages.create_decimal_average_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        averages.create_decimal_average_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_loading_a_snapshot_twice_changes_nothing(spark, tmp_path):
    once = _tables(spark, tmp_path / "once", [SNAPSHOT_1, SNAPSHOT_2])
    twice = _tables(spark, tmp_path / "twice", [SNAPSHOT_1, SNAPSHOT_2, SNAPSHOT_2])
    a = sorted(map(tuple, loads.snapshot_load(spark, once).collect()), key=str)
    b = sorted(map(tuple, loads.snapshot_load(spark, twice).collect()), key=str)
    assert a == b
