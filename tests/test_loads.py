"""Load jobs against a brute-force, one-document-at-a-time model of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from bowser.plans import loads
from tests import feed_model
from tests.oracle import assert_same_rows


def _frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_load_matches_sequential_model(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    got = loads.snapshot_load(spark, d)
    assert_same_rows(got, _frame(feed_model.apply_prices(d), loads.PRICE_COLUMNS))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incremental_ingest_matches_sequential_model(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    got = loads.incremental_ingest(spark, d)
    assert_same_rows(got, _frame(feed_model.apply_prices(d), loads.PRICE_COLUMNS))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_station_upsert_matches_sequential_model(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    assert_same_rows(loads.station_upsert(spark, d), _frame(feed_model.apply_stations(d), loads.STATION_COLUMNS))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_avg_upsert_matches_sequential_model(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    expected = _frame(feed_model.apply_averages(d), ["date", "fuel_type", "average_price"])
    assert_same_rows(loads.daily_avg_upsert(spark, d), expected)
