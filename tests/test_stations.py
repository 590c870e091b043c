"""Station geography against brute force."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest
from bowser.plans import stations
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("which", ["small", "mid", "odd"])
def test_moved_stations_match_reference_sql(spark, sf_small, sf_mid, odd_dir, which):
    d = {"small": sf_small, "mid": sf_mid, "odd": odd_dir}[which]
    assert_same_rows(stations.moved_stations(spark, d), duckdb_result(d, stations.MOVED_STATIONS_SQL))
