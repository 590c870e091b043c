"""Tables kept by the streams, on a few made-up documents."""

from __future__ import annotations

import datetime as dt
import json

from bowser.sources.tables import TABLE_SCHEMAS
from bowser.streaming.health import FeedHealthStream


def _landed(spark, *docs):
    """Rows of landed documents from (hour, price objects)."""
    rows = [
        (f"landing/f000/2025/01/02/prices_20250102T{hour:02d}0000_f000_{n:04d}.json", dt.datetime(2025, 1, 2, hour, 5),
         json.dumps({"stations": [], "prices": prices}))
        for n, (hour, prices) in enumerate(docs)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["feed_docs"])


def _price(price, code=1, time="01/01/2025 10:00:00"):
    return {"stationcode": code, "state": "NSW", "fueltype": "U91", "price": price, "lastupdated": time}


def test_hours_are_reported_once_complete_and_corrected_by_late_files(spark, tmp_path):
    landing, stream = str(tmp_path / "landing"), FeedHealthStream(spark, str(tmp_path / "health"))
    _landed(spark, (1, []), (2, [])).coalesce(1).write.parquet(landing)
    stream.run(landing)
    assert [(r.hour_start.hour, r.n_files) for r in stream.read().collect()] == [(1, 1)]
    assert sorted((r.hour_start.hour, r.n_files) for r in stream.read(ended=True).collect()) == [(1, 1), (2, 1)]
    late = _landed(spark, (5, []), (5, []), (5, []), (1, []))
    late.coalesce(1).write.mode("append").parquet(landing)
    stream.run(landing)
    assert sorted((r.hour_start.hour, r.n_files) for r in stream.read().collect()) == [(1, 2), (2, 1)]
