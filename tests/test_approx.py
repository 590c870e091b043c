"""Approximate queries within their stated error bounds, checked against exact answers."""

from __future__ import annotations

from bowser.operators.prices import current_prices
from bowser.operators.stations import canonical_stations
from bowser.plans import market
from bowser.sources.tables import read_table


def test_area_quantiles_within_rank_error(spark, sf_mid):
    d = sf_mid
    cur = current_prices(read_table(spark, d, "fuel_prices")).drop("state").join(
        canonical_stations(read_table(spark, d, "station")).select("station_code", "state"), "station_code"
    )
    prices = {}
    for r in cur.select("state", "fuel_type", "price").collect():
        prices.setdefault((r["state"], r["fuel_type"]), []).append(r["price"])
    out = market.approx_area_quantiles(spark, d).collect()
    assert len(out) == len(prices)
    for r in out:
        vals = sorted(prices[(r["state"], r["fuel_type"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert got in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, q)
