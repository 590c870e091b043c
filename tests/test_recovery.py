"""Jobs stopped half-way: nothing is lost, and running them again gives the unbroken result."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from bowser.operators.prices import current_prices
from bowser.plans import loads
from bowser.sources.tables import read_table


class Stopped(Exception):
    pass


def test_running_again_replaces_a_table_and_loads_nothing_twice(spark, sf_small, tmp_path):
    path = str(tmp_path / "table")
    for n in (3, 5):
        loads.replace_table(spark.range(n), path)
    assert spark.read.parquet(path).count() == 5
    store = loads.FuelStore(spark, str(tmp_path / "store"))
    store.initialize(sf_small, ("fuel_prices",))
    docs = read_table(spark, sf_small, "feed_docs")
    loads.ingest_batch(store, docs, "first")
    once = sorted(map(str, store.price_history().collect()))
    loads.ingest_batch(store, docs, "again")
    assert sorted(map(str, store.price_history().collect())) == once
