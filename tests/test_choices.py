"""Plans, quantiles and offers against brute force over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from bowser.operators.prices import observations
from bowser.plans import quantiles, refuel
from bowser.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def tables_dir(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def _observed(spark, tables_dir):
    return observations(read_table(spark, tables_dir, "fuel_prices")).toPandas()


@pytest.mark.parametrize("parts", [5, quantiles.PARTS])
def test_period_quantiles_keep_their_error_bound(spark, tables_dir, parts):
    summaries = quantiles.daily_summaries(read_table(spark, tables_dir, "fuel_prices"), parts).cache()
    assert max(len(r["parts"]) for r in summaries.collect()) <= parts
    prices = defaultdict(list)
    for r in _observed(spark, tables_dir).dropna(subset=["state"]).itertuples():
        month = r.date.replace(day=1)
        for grain, start in (("month", month), ("quarter", month.replace(month=(month.month - 1) // 3 * 3 + 1)), ("year", month.replace(month=1))):
            prices[r.state, r.fuel_type, grain, start].append(r.price)
    rows = quantiles.quantiles_of_periods(summaries).collect()
    assert len(rows) == len(prices)
    for r in rows:
        own = np.sort(prices[r.state, r.fuel_type, r.grain, r.period_start])
        assert r.n == len(own)
        for name, q in quantiles.QUANTILES.items():
            below, upto = np.searchsorted(own, r[name]), np.searchsorted(own, r[name], side="right")
            assert below < upto  # one of the period's prices
            assert below - r.n / parts < q * r.n <= upto


def _plan(prices: list[int]) -> list[tuple[int, int]]:
    """(day, units) of the best plan, one day after the other."""
    best = {0: (0, 0, (), [])}
    for d in range(1, len(prices) + 1):
        ways = []
        for before in range(max(0, d - refuel.TANK), d):
            cost, stops, latest, plan = best[before]
            ways.append((cost + (d - before) * prices[d - 1], stops + 1, (-d, *latest), [*plan, (d - 1, d - before)]))
        best[d] = min(ways)
    return best[len(prices)][3]


def test_refuel_plan(spark, tables_dir):
    last = {}
    for r in _observed(spark, tables_dir).sort_values(["obs_time", "price"]).itertuples():
        if r.date <= refuel.LAST_DAY:
            last.setdefault((r.station_code, r.fuel_type), {})[r.date] = Decimal(repr(r.price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = []
    for (station, fuel), days in last.items():
        dates = [min(days) + dt.timedelta(i) for i in range((refuel.LAST_DAY - min(days)).days + 1)]
        price, prices = None, []
        for date in dates:
            price = days.get(date, price)
            prices.append(price)
        expected += [(station, fuel, dates[d], units, prices[d]) for d, units in _plan([int(p * 100) for p in prices])]
    assert sorted(map(tuple, refuel.refuel_plan(spark, tables_dir).collect())) == sorted(expected)


def test_ties_between_plans():
    """Every row of two prices over six days, with a tank of three, against all plans."""
    rows = np.array(list(product([1, 2], repeat=6)))
    first = np.arange(len(rows)) % 3
    row, day, units = refuel.cheapest_stops(rows, first, tank=3)
    for i, prices in enumerate(rows):
        plans = []
        for stops in product([False, True], repeat=5 - first[i]):
            days = [first[i] + d for d, stop in enumerate([*stops, True]) if stop]
            bought = np.diff([first[i] - 1, *days])
            if bought.max() <= 3:
                plans.append(((bought * prices[days]).sum(), len(days), [-d for d in reversed(days)]))
        assert [-d for d in day[row == i]] == min(plans)[2] and units[row == i].sum() == 6 - first[i]
