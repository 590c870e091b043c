"""Column expressions shared by the jobs; all are built-in Spark expressions."""
from bowser.functions.text import location_text, normalize_fuel, normalize_suburb, suburb_from_address
from bowser.functions.timefmt import obs_date, parse_day_first, timestamp_form
from bowser.functions.values import clean_price, to_double, to_whole_number

__all__ = [
    "clean_price",
    "location_text",
    "normalize_fuel",
    "normalize_suburb",
    "obs_date",
    "parse_day_first",
    "suburb_from_address",
    "timestamp_form",
    "to_double",
    "to_whole_number",
]
