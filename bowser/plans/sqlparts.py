"""DuckDB SQL fragments used by the reference SQL that tests compare jobs against.

They restate the same rules as the Spark expressions in plain SQL over the
stored tables registered as views under their own names.
"""

from bowser.functions.text import SUBURB_PATTERN
from bowser.functions.timefmt import LOOSE_PATTERN


def obs_time_sql(col: str) -> str:
    """Day-first time text to TIMESTAMP, 24-hour (padded or not) or 12-hour AM/PM."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{LOOSE_PATTERN[1:-1]}') THEN "
        f"coalesce(try_strptime({col}, '%d/%m/%Y %H:%M:%S'), try_strptime({col}, '%d/%m/%Y %I:%M:%S %p')) END)"
    )


def suburb_sql(col: str) -> str:
    return (
        f"nullif(regexp_replace(regexp_extract(upper({col}), '{SUBURB_PATTERN}', 1), '\\s+', ' ', 'g'), '')"
    )


CLEAN_PRICE = "(CASE WHEN isnan(price) THEN NULL ELSE price END)"

# Observations: usable price and parseable time.
OBS_CTE = f"""obs AS (
  SELECT * FROM (
    SELECT station_code, last_updated, fuel_type, price, state,
           {obs_time_sql('last_updated')} AS obs_time
    FROM fuel_prices WHERE price IS NOT NULL AND NOT isnan(price)) o
  WHERE obs_time IS NOT NULL)"""

# Latest observation per station and fuel, ties to the higher price.
CURRENT_CTE = f"""{OBS_CTE},
cur AS (
  SELECT station_code, fuel_type, price, obs_time, last_updated, state FROM obs
  QUALIFY row_number() OVER (PARTITION BY station_code, fuel_type
                             ORDER BY obs_time DESC, price DESC, last_updated DESC, state DESC NULLS LAST) = 1)"""

# One station row per code (least lat, then lon), with its suburb.
STATION_CTE = f"""st AS (
  SELECT station_code, lat, lon, name, brand, address, state, {suburb_sql('address')} AS suburb
  FROM station
  QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY lat, lon) = 1)"""
