"""Station geography: moved stations and local markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.functions.geo import haversine_km
from bowser.operators.graph import connected_components
from bowser.operators.spatial import index_points, within_radius
from bowser.operators.stations import canonical_stations
from bowser.sources.tables import read_table

MARKET_KM = 2.0


def moved_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes stored at more than one location, and the greatest distance between them.

    Only codes with several rows take part, and a code pairs only its own
    locations, of which a station has a handful (one per move).
    """
    station = read_table(spark, tables_dir, "station").select("station_code", "lat", "lon")
    counts = station.groupBy("station_code").agg(F.count(F.lit(1)).alias("n_locations")).where("n_locations > 1")
    moved = station.join(counts.select("station_code"), "station_code")
    a, b = moved.alias("a"), moved.alias("b")
    pairs = a.join(
        b,
        (F.col("a.station_code") == F.col("b.station_code"))
        & (F.struct(F.col("a.lat"), F.col("a.lon")) < F.struct(F.col("b.lat"), F.col("b.lon"))),
    )
    far = pairs.groupBy(F.col("a.station_code").alias("station_code")).agg(
        F.max(haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))).alias("max_distance_km")
    )
    return counts.join(far, "station_code").select("station_code", "n_locations", "max_distance_km")


MOVED_STATIONS_SQL = """
WITH m AS (SELECT station_code FROM station GROUP BY ALL HAVING count(*) > 1)
SELECT a.station_code, (SELECT count(*) FROM station s WHERE s.station_code = a.station_code) AS n_locations,
       max(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) +
           cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS max_distance_km
FROM station a JOIN station b ON a.station_code = b.station_code AND (a.lat, a.lon) < (b.lat, b.lon)
WHERE a.station_code IN (SELECT station_code FROM m) GROUP BY a.station_code"""


def market_links(stations: DataFrame, km: float = MARKET_KM) -> DataFrame:
    """(src, dst) for stations within ``km`` of each other, found through the grid index."""
    probes = stations.select(F.col("station_code").alias("src"), "lat", "lon", F.lit(km).alias("radius_km"))
    points = index_points(stations.select(F.col("station_code").alias("dst"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")), "p_lat", "p_lon")
    return within_radius(probes, points).where(F.col("src") < F.col("dst")).select("src", "dst")


def local_market_clusters(spark: SparkSession, tables_dir: str, km: float = MARKET_KM) -> DataFrame:
    """Stations grouped into local markets: connected groups of stations within ``km`` of a neighbour."""
    stations = canonical_stations(read_table(spark, tables_dir, "station")).select("station_code", "lat", "lon")
    comp = connected_components(stations.select(F.col("station_code").alias("id")), market_links(stations, km))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("station_code"), F.col("component").alias("cluster_id"), "cluster_size"
    )
