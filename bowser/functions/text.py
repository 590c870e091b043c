"""Text rules: suburb from an address, normalised lookups, location text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address form `street, SUBURB STATE 1234`: the suburb is the part after the last
# comma and before a final two- or three-letter state code and four-digit postcode.
SUBURB_PATTERN = r",\s*([^,]+?)\s+[A-Z]{2,3}\s+\d{4}\s*$"

# Leading abbreviations consumers type in suburb names, and their full words.
SUBURB_ABBREVIATIONS = {"NTH": "NORTH", "STH": "SOUTH", "MT": "MOUNT", "PT": "PORT"}

# Fuel codes the feeds use.
KNOWN_FUELS = ["U91", "E10", "P95", "P98", "DL", "PDL", "LPG", "E85", "B20", "EV"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def suburb_from_address(address: Column | str, pattern: str = SUBURB_PATTERN) -> Column:
    """Suburb in upper case with single spaces, or NULL when the address has none."""
    found = F.regexp_extract(F.upper(_col(address)), pattern, 1)
    return F.nullif(F.regexp_replace(found, r"\s+", " "), F.lit(""))


def normalize_suburb(suburb: Column | str) -> Column:
    """Trim, upper-case, collapse spaces and expand a leading NTH/STH/MT/PT."""
    s = F.trim(F.regexp_replace(F.upper(_col(suburb)), r"\s+", " "))
    for short, full in SUBURB_ABBREVIATIONS.items():
        s = F.regexp_replace(s, f"^{short}(?= |$)", full)
    return F.nullif(s, F.lit(""))


def normalize_fuel(fuel: Column | str) -> Column:
    """Trim and upper-case a typed fuel code; NULL when blank."""
    return F.nullif(F.upper(F.trim(_col(fuel))), F.lit(""))


def coordinate_text(x: Column | str) -> Column:
    """Shortest decimal text of a coordinate: no exponent, no trailing '.0' (151.0 gives '151')."""
    text = _col(x).cast("string")
    # Very small or large magnitudes print in scientific notation; expand them exactly.
    expanded = F.regexp_replace(
        F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return F.when(text.contains("E"), expanded).otherwise(F.regexp_replace(text, r"\.0$", ""))


def location_text(lat: Column | str, lon: Column | str) -> Column:
    """'lat lon' as text; NULL when either part is NULL."""
    return F.concat(coordinate_text(lat), F.lit(" "), coordinate_text(lon))
