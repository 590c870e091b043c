"""Document jobs against the plain-Python model of the rules, and table jobs by round trip."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bowser.functions.timefmt import parse_day_first
from bowser.operators.prices import current_prices
from bowser.plans import averages, feeds, loads, runlog
from bowser.sources.tables import read_table
from bowser.streaming.health import health_updates
from tests import feed_model
from tests.oracle import assert_same_rows


def _frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(params=["small", "odd"])
def tables_dir(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_prices_flatten(spark, tables_dir):
    cols = ["file_name", "station_code", "state", "fuel_type", "price", "last_updated", "obs_time"]
    assert_same_rows(feeds.prices_flatten(spark, tables_dir), _frame(feed_model.flat_prices(tables_dir), cols))


def test_stations_flatten(spark, tables_dir):
    cols = ["file_name", "station_code", "brand", "name", "address", "state", "lat", "lon"]
    assert_same_rows(feeds.stations_flatten(spark, tables_dir), _frame(feed_model.flat_stations(tables_dir), cols))


def test_key_violations(spark, tables_dir):
    cols = ["file_name", "station_code", "last_updated", "fuel_type", "n", "reason"]
    assert_same_rows(feeds.key_violations(spark, tables_dir), _frame(feed_model.key_violations(tables_dir), cols))


def test_late_prices(spark, tables_dir):
    cols = ["file_name", "station_code", "fuel_type", "last_updated", "lag_hours"]
    assert_same_rows(feeds.late_prices(spark, tables_dir), _frame(feed_model.late_prices(tables_dir), cols))


def test_snapshot_daily_avg(spark, tables_dir):
    cols = ["file_name", "date", "fuel_type", "average_price", "n_prices"]
    assert_same_rows(averages.snapshot_daily_avg(spark, tables_dir), _frame(feed_model.snapshot_daily_avg(tables_dir), cols))


def test_station_latest(spark, tables_dir):
    cols = ["station_code", "name", "brand", "address", "state", "lat", "lon", "file_name"]
    assert_same_rows(loads.station_latest(spark, tables_dir), _frame(feed_model.station_latest(tables_dir), cols))


def test_station_history_scd2(spark, tables_dir):
    cols = ["station_code", "version_no", "name", "brand", "address", "state", "lat", "lon", "valid_from", "valid_to"]
    assert_same_rows(loads.station_history_scd2(spark, tables_dir), _frame(feed_model.station_history(tables_dir), cols))


def test_partitioned_history_round_trip(spark, tables_dir):
    got = loads.price_history_partition_write(spark, tables_dir)
    expected = loads.stored_prices_with_date(read_table(spark, tables_dir, "fuel_prices")).toPandas()
    assert_same_rows(got, expected)


def test_strict_append_adds_new_rows_or_fails_unchanged(spark, sf_small, sf_mid):
    stored = read_table(spark, sf_small, "fuel_prices").count()
    appended = loads.table_append(spark, sf_small)
    assert appended.count() > stored
    in_2025 = appended.where(F.year(parse_day_first("last_updated")) == 2025).count()
    assert in_2025 == appended.count() - stored
    with pytest.raises(ValueError, match="repeated_keys"):
        loads.table_append(spark, sf_mid)


def test_price_revisions(spark, tables_dir):
    cols = ["station_code", "last_updated", "fuel_type", "n_revisions", "first_price", "last_price", "last_revised_at"]
    assert_same_rows(loads.price_revisions(spark, tables_dir), _frame(feed_model.price_revisions(tables_dir), cols))


def test_feed_withdrawal(spark, tables_dir):
    cols = ["station_code", "last_updated", "fuel_type", "action", "withdrawn_price", "restored_price"]
    expected = feed_model.withdrawal(tables_dir, dt.date(2025, 1, 6), dt.date(2025, 1, 12))
    assert expected
    assert_same_rows(loads.feed_withdrawal(spark, tables_dir), _frame(expected, cols))


def test_withdrawing_again_changes_nothing(spark, sf_small):
    versions = loads.price_versions(spark, sf_small)
    gone = F.coalesce(F.to_date("_src.fetched_at") >= "2025-01-06", F.lit(False))
    assert loads.withdrawal_changes(versions, gone).count() > 0
    assert loads.withdrawal_changes(versions.where(~gone), gone).count() == 0


def test_daily_avg_refresh(spark, tables_dir):
    cols = ["date", "fuel_type", "average_price"]
    assert_same_rows(loads.daily_avg_refresh(spark, tables_dir), _frame(feed_model.refreshed_averages(tables_dir), cols))


def test_load_run_log(spark, tables_dir):
    cols = ["pipeline_name", "run_id", "timestamp", "status", "config"]
    events = runlog.load_run_log(spark, tables_dir)
    assert_same_rows(events.select(*cols), _frame(feed_model.load_runs(tables_dir), cols))
    assert events.where("(status = 'fail') != (logs IS NOT NULL)").isEmpty()


def test_feed_field_inventory(spark, tables_dir):
    cols = ["feed", "section", "field", "json_type", "n", "first_seen", "last_seen"]
    assert_same_rows(feeds.feed_field_inventory(spark, tables_dir), _frame(feed_model.field_inventory(tables_dir), cols))


def test_documents_are_dealt_out_before_they_are_parsed(spark, sf_small):
    """One row group may hold all texts, so parsing must not stay in the task that reads it."""
    plan = health_updates(read_table(spark, sf_small, "feed_docs"))._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("RepartitionByExpression [file_name")  # a plan runs from the last step to the first
    assert "from_json" in after and "from_json" not in before
