"""Numeric cleaning of feed values that may arrive as numbers or quoted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(c: Column | str) -> Column:
    """NaN becomes NULL, so that means and ranks skip it like a missing price."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


# Casts also take type suffixes such as 1.5d, and words such as Infinity.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_double(c: Column | str) -> Column:
    """A JSON scalar read as text (quoted or not) to DOUBLE; NULL when not a finite number."""
    return F.when(_col(c).rlike(NUMBER_PATTERN), _col(c).try_cast("double"))


def to_whole_number(c: Column | str) -> Column:
    """A JSON scalar read as text (quoted or not) to BIGINT; NULL unless it is a whole number."""
    return F.trim(_col(c)).try_cast("bigint")
