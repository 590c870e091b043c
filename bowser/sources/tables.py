"""Declared schemas of the stored tables, and a reader that applies them.

Declaring the schema at the scan keeps types stable (no inference pass) and lets
Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    # Landed snapshot documents as raw JSON text.
    "feed_docs": "file_name STRING, landed_at TIMESTAMP_NTZ, body STRING",
    # Stored stations, keyed by (station_code, lat, lon): a moved station keeps a row per location.
    "station": "station_code BIGINT, lat DOUBLE, lon DOUBLE, name STRING, brand STRING, address STRING, state STRING",
    # Stored price history, keyed by (station_code, last_updated, fuel_type).
    "fuel_prices": "station_code BIGINT, last_updated STRING, fuel_type STRING, price DOUBLE, state STRING",
    # Stored daily averages, keyed by (date, fuel_type).
    "average_fuel_prices": "date DATE, fuel_type STRING, average_price DOUBLE",
    # Append-only run log of the jobs.
    "run_logs": "pipeline_name STRING, run_id INT, timestamp TIMESTAMP_NTZ, status STRING, config STRING, logs STRING",
    # Consumers' price lookups as received.
    "price_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, radius_km DOUBLE, "
        "fuel_type STRING, state STRING, suburb STRING"
    ),
}

TABLE_KEYS: dict[str, list[str]] = {
    "station": ["station_code", "lat", "lon"],
    "fuel_prices": ["station_code", "last_updated", "fuel_type"],
    "average_fuel_prices": ["date", "fuel_type"],
    "run_logs": ["pipeline_name", "run_id", "timestamp", "status"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
