"""Areas where points gather on the globe, without comparing all points with each other.

Points lie on the unit sphere in space, cut into cubes whose diagonal is the reach: points of one
cube always reach each other, whatever their latitude or longitude.  A cube with enough points is
thus dense without any comparison, and only points of thinly filled cubes count those around them.
Two dense cubes are linked if any two of their members are within reach.  One member of each is
compared first; where that leaves it open, both cubes are halved along each axis and only halves
that could still hold such a pair go on.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bowser.functions.geo import EARTH_RADIUS_KM, haversine_km
from bowser.operators.graph import connected_components
from bowser.session import ensure_checkpoint_dir, written_once

SAFETY = 1.000001  # room for rounding


def _cube_side(reach_km: float) -> float:
    """Side of a cube, in radii of the globe, with a diagonal just below the reach."""
    return 2 * math.sin(reach_km / 2 / EARTH_RADIUS_KM) / math.sqrt(3) / SAFETY


def _cube(depth: int) -> Column:
    """The cube a point lies in after ``depth`` halvings."""
    return F.transform("at", lambda v: F.floor(v * 2.0**depth))


def _pairs_in_reach(points: DataFrame, near: DataFrame, others: DataFrame, match: list[str], reach_km: float) -> DataFrame:
    """``points`` with each of ``others`` (columns in struct ``o``) in the cubes around them and within reach."""
    around = others.select(*match, F.col("cube").alias("other"), F.struct(*[c for c in others.columns if c not in match]).alias("o"))
    pairs = points.join(near, [*match, "cube"]).join(around, [*match, "other"])
    return pairs.where(haversine_km(F.col("lat"), F.col("lon"), F.col("o.lat"), F.col("o.lon")) <= reach_km)


def _links(members: DataFrame, pairs: DataFrame, reach_km: float) -> DataFrame:
    """Those ``pairs`` of groups (a, b, with their cubes a_in, b_in) that have members within reach of each other."""
    side_km, depth, links = _cube_side(reach_km) * EARTH_RADIUS_KM, 0, None
    while links is None or not pairs.isEmpty():
        axes = [F.col("at")[i] for i in range(3)]
        spread = F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.max(v) - F.min(v), F.lit(2)) for v in axes]))
        parts = members.groupBy("group", _cube(depth - 1).alias("in"), _cube(depth).alias("part")).agg(
            F.min(F.struct("lat", "lon")).alias("one"), (spread * side_km * SAFETY).alias("spread")
        )
        for end in ("a", "b"):
            names = {"group": end, "in": f"{end}_in", "part": f"{end}_part", "one": f"{end}_one", "spread": f"{end}_spread"}
            pairs = pairs.join(parts.withColumnsRenamed(names), [end, f"{end}_in"])
        apart = haversine_km(F.col("a_one.lat"), F.col("a_one.lon"), F.col("b_one.lat"), F.col("b_one.lon"))
        judged = pairs.where(apart - F.col("a_spread") - F.col("b_spread") <= reach_km).select(
            "a", "b", F.col("a_part").alias("a_in"), F.col("b_part").alias("b_in"), (apart <= reach_km).alias("linked")
        ).checkpoint()
        found = judged.where("linked").select("a", "b").distinct()
        links = found if links is None else links.unionByName(found)
        pairs = judged.drop("linked").join(found, ["a", "b"], "left_anti")
        depth += 1
    return links


def dense_areas(points: DataFrame, match: list[str], reach_km: float, least: int) -> DataFrame:
    """Where at least ``least`` points with equal ``match`` columns gather: area_id, match, n_points, lat, lon.

    ``points`` has a unique ``id``, ``lat``, ``lon`` and the ``match`` columns.  A point with ``least``
    points within ``reach_km``, itself included, is central; central points within reach of each other
    share an area, directly or through others.  ``area_id`` is the least id of an area's central
    points, ``lat`` and ``lon`` are their means.  ``n_points`` counts the points within reach of any of them.
    """
    ensure_checkpoint_dir(points.sparkSession)
    lat, lon, side = F.radians("lat"), F.radians("lon"), _cube_side(reach_km)
    at = F.array(*[v / side for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))])
    # Points at the very same place count as one with a weight, so a busy place stays one row.
    places = points.groupBy(*match, "lat", "lon").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    places = written_once(places.withColumn("at", at).withColumn("cube", _cube(0)), "places")

    cubes = places.groupBy(*match, "cube").agg(F.sum("n").alias("filled"))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in product(range(-2, 3), repeat=3)])
    around = cubes.select(*match, "cube", F.explode(steps).alias("step")).select(
        *match, "cube", F.zip_with("cube", "step", lambda a, b: a + b).alias("other")
    )
    near = written_once(around.join(cubes.select(*match, F.col("cube").alias("other")), [*match, "other"]), "near-cubes")

    filled = places.join(cubes, [*match, "cube"])
    counted = _pairs_in_reach(filled.where(F.col("filled") < least), near, places, match, reach_km).groupBy("id").agg(
        F.sum("o.n").alias("counted")
    )
    groups = F.coalesce(F.greatest("filled", "counted") >= least, F.lit(False))
    marked = written_once(filled.join(counted, "id", "left").withColumn("central", groups).drop("filled", "counted"), "marked")
    central = marked.where("central")
    owners = central.groupBy(*match, "cube").agg(F.min("id").alias("group"))
    members = written_once(central.join(owners, [*match, "cube"]), "central")

    ends = [owners.select(*match, F.col("cube").alias(c), F.col("group").alias(g)) for c, g in (("cube", "a"), ("other", "b"))]
    half = {f"{g}_in": F.transform(c, lambda v: F.floor(v / 2)) for c, g in (("cube", "a"), ("other", "b"))}
    pairs = near.join(ends[0], [*match, "cube"]).join(ends[1], [*match, "other"]).where("a < b").withColumns(half)
    links = _links(members, pairs.select("a", "b", *half), reach_km)
    areas = connected_components(
        owners.select(F.col("group").alias("id")), links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ).select(F.col("id").alias("group"), F.col("component").alias("area_id"))

    inner = members.join(areas, "group").select(*match, "area_id", "id", "lat", "lon", "n", "cube", F.col("n").alias("weight"))
    edge = _pairs_in_reach(marked.where(~F.col("central")), near, inner, match, reach_km).select(
        *match, F.col("o.area_id").alias("area_id"), "id", "lat", "lon", "n", "cube", F.lit(0).cast("long").alias("weight")
    ).dropDuplicates(["area_id", "id"])
    mean = [(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in ("lat", "lon")]
    return inner.unionByName(edge).groupBy("area_id", *match).agg(F.sum("n").alias("n_points"), *mean)
