"""Station reference data: one row per code, and the suburb of each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bowser.functions.text import SUBURB_PATTERN, suburb_from_address


def canonical_stations(station: DataFrame) -> DataFrame:
    """One row per station code: the stored row with the least lat, then lon.

    A moved station keeps one stored row per location; analytics that need a
    single place per code use this one.
    """
    first = station.groupBy("station_code").agg(
        F.min(F.struct("lat", "lon", "name", "brand", "address", "state")).alias("s")
    )
    return first.select("station_code", "s.*")


def with_suburb(stations: DataFrame, pattern: str = SUBURB_PATTERN) -> DataFrame:
    """Add ``suburb`` derived from the free-text address (NULL when none is found)."""
    return stations.withColumn("suburb", suburb_from_address("address", pattern))


def suburb_stations(station: DataFrame) -> DataFrame:
    """Canonical stations that have a suburb: station_code, state, suburb, lat, lon, brand."""
    return with_suburb(canonical_stations(station)).where(F.col("suburb").isNotNull())
