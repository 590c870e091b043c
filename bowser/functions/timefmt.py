"""Parsing of the feed's day-first observation time text.

Feeds send ``dd/MM/yyyy HH:mm:ss``, but some rows arrive unpadded
(``1/9/2024 8:05:00``) or in 12-hour form (``01/09/2024 08:05:00 PM``).  The text
is wall-clock time with no zone, so it is parsed into ``TIMESTAMP_NTZ`` from its
parts: the result never depends on the session time zone, and dates that do not
exist (31 February) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any day-first date and time, optionally followed by an AM/PM marker.
LOOSE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})( ([AaPp][Mm]))?$"
# The canonical padded 24-hour form.
PADDED_24H_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
# Padded 12-hour form with a trailing AM or PM.
PADDED_12H_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]$"
# The canonical form up to the very end of the text, where `$` would let a line break pass.
_CANONICAL = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"


_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_instant_to_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant to the TIMESTAMP_NTZ wall-clock time it has in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def parse_day_first(text: Column | str) -> Column:
    """Parse day-first date-time text, 24-hour (padded or not) or 12-hour AM/PM.

    Returns NULL for anything else, including impossible dates and times.  Nearly
    all texts have the canonical form; their parts, put in ISO order, are cast,
    which is cheaper than parsing by a pattern.  Other texts are parsed with
    an explicit ``+0000`` offset, so the result is the same wall-clock time
    whatever the session time zone, and each row runs exactly one pattern.
    """
    s = F.col(text) if isinstance(text, str) else text
    zoned = F.concat(s, F.lit(" +0000"))
    instant = F.when(
        s.endswith("M") | s.endswith("m"), F.try_to_timestamp(zoned, F.lit("d/M/yyyy h:m:s a Z"))
    ).otherwise(F.try_to_timestamp(zoned, F.lit("d/M/yyyy H:m:s Z")))
    iso = F.concat(s.substr(7, 4), F.lit("-"), s.substr(4, 2), F.lit("-"), s.substr(1, 2), s.substr(11, 9))
    return F.when(s.rlike(_CANONICAL), iso.try_cast("timestamp_ntz")).when(
        s.rlike(LOOSE_PATTERN), utc_instant_to_wall_clock(instant)
    )


def obs_date(text: Column | str) -> Column:
    """Calendar date of a day-first observation time text (NULL if it does not parse)."""
    return F.to_date(parse_day_first(text))


def timestamp_form(text: Column | str) -> Column:
    """Classify a time text: 'padded', '12-hour', 'unpadded' or 'invalid'."""
    s = F.col(text) if isinstance(text, str) else text
    parsed = parse_day_first(s)
    return (
        F.when(parsed.isNull(), F.lit("invalid"))
        .when(s.rlike(PADDED_24H_PATTERN), F.lit("padded"))
        .when(s.rlike(r"\s[AaPp][Mm]$"), F.lit("12-hour"))
        .otherwise(F.lit("unpadded"))
    )
