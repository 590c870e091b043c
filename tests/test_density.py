"""Dense areas against comparing every point with every other."""

from __future__ import annotations

import random

import pytest
from bowser.operators.density import dense_areas
from bowser.sources.tables import read_table


def found(areas, *columns):
    rows = areas.select("area_id", *columns, "lat", "lon").collect()
    assert len({r.area_id for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("gap_km, n_areas", [(0.999, 1), (1.001, 2)])
def test_crowds_with_a_gap(spark, gap_km, n_areas):
    """Two rows of points face each other; only their nearest ends decide."""
    degree = 111.19492664455873
    points = [(i, "a", 0.0, (-1 if i % 2 else 1) * (gap_km / 2 + i // 2 * 0.002) / degree) for i in range(400)]
    frame = spark.createDataFrame(points, "id long, kind string, lat double, lon double")
    assert dense_areas(frame, ["kind"], 1.0, 5).count() == n_areas
    assert dense_areas(frame.limit(0), ["kind"], 1.0, 5).count() == 0
