"""Parser for landed snapshot documents.

A landed document is one JSON object ``{"stations": [...], "prices": [...]}``
stored as text with its landing path and landing time.  Feeds are dirty: bodies
may be truncated, arrays may be missing, null or of the wrong type, numbers may
arrive quoted, and keys may repeat.  Everything is read as text with a declared
schema in a single ``from_json`` pass, then typed with ``try_cast``-style
expressions, so one bad value never fails a job.

All checks are row-local (higher-order functions over the two arrays), so the
parse is a narrow transformation: no shuffle, any number of documents, one task
per file split.  Parsing is slow beside reading, and a few large row groups can
hold all the compressed texts; ``dealt_out`` spreads them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bowser.functions.timefmt import parse_day_first, utc_instant_to_wall_clock
from bowser.functions.values import to_double, to_whole_number

# Every leaf is text: quoted and unquoted numbers both survive, and are typed later.
# A `location` that is not an object (some feeds send a string) reads as NULL, and
# Spark's partial results keep the rest of the document.
ELEMENTS = {
    "stations": (
        "STRUCT<code: STRING, brand: STRING, name: STRING, address: STRING, state: STRING, "
        "location: STRUCT<latitude: STRING, longitude: STRING>>"
    ),
    "prices": "STRUCT<stationcode: STRING, state: STRING, fueltype: STRING, price: STRING, lastupdated: STRING>",
}
DOCUMENT_SCHEMA = ", ".join(f"{array} ARRAY<{element}>" for array, element in ELEMENTS.items())

# `landing/<feed>/<yyyy/MM/dd>/prices_<yyyyMMddTHHmmss>_<feed>_<seq>.json`
FEED_PATTERN = r"landing/([^/]+)/"
STAMP_PATTERN = r"(\d{8}T\d{6})[^/]*$"


def feed_of(file_name: Column) -> Column:
    """The feed: the path segment after 'landing/'."""
    return F.nullif(F.regexp_extract(file_name, FEED_PATTERN, 1), F.lit(""))


def fetched_at_of(file_name: Column) -> Column:
    """Fetch time from the yyyyMMddTHHmmss stamp in the file name (TIMESTAMP_NTZ)."""
    stamp = F.regexp_extract(file_name, STAMP_PATTERN, 1)
    instant = F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyyMMdd'T'HHmmss Z"))
    return F.when(stamp != "", utc_instant_to_wall_clock(instant))


def _elements(array: str) -> Column:
    """An array's objects.  An element that is no object makes ``from_json`` lose the whole array; then the
    array is read as texts, and only that element becomes NULL."""
    texts = F.from_json("body", f"{array} ARRAY<STRING>")[array]
    return F.coalesce(
        F.col("j")[array], F.transform(texts, lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, ELEMENTS[array])))
    )


def _typed_station(s: Column) -> Column:
    loc = s["location"]
    return F.struct(
        to_whole_number(s["code"]).alias("station_code"),
        s["code"].alias("code_text"),
        s["brand"].alias("brand"),
        s["name"].alias("name"),
        s["address"].alias("address"),
        s["state"].alias("state"),
        to_double(loc["latitude"]).alias("lat"),
        to_double(loc["longitude"]).alias("lon"),
    )


def _typed_price(p: Column) -> Column:
    number = to_double(p["price"])
    return F.struct(
        to_whole_number(p["stationcode"]).alias("station_code"),
        p["state"].alias("state"),
        p["fueltype"].alias("fuel_type"),
        number.alias("price"),
        p["price"].alias("price_text"),
        (p["price"].isNull() | number.isNotNull()).alias("price_ok"),
        p["lastupdated"].alias("last_updated"),
        parse_day_first(p["lastupdated"]).alias("obs_time"),
    )


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def complete_object(body: str) -> Column:
    """Whether a text is one JSON object and nothing else.

    The parser stops where the outermost value ends, so the text is read within an array and within
    an object: whatever could close the one early is an error in the other.
    """
    in_array = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), F.col(body), F.lit("}")), "v string", STRICT_JSON)["v"]
    complete = F.col(body).rlike(r"^[ \t\r\n]*\{") & (F.size(in_array) == 1) & in_object.isNotNull()
    return F.coalesce(complete, F.lit(False))


def dealt_out(docs: DataFrame) -> DataFrame:
    """Landed rows spread evenly over the tasks, for jobs that parse them all.

    Before a filter on the parse this is of no use: Spark moves the filter, and the parsing with it, to the reading tasks.
    """
    return docs.repartition("file_name")


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per landed row with the structural verdict and typed arrays.

    Columns: file_name, landed_at, feed, fetched_at, parsed, has_stations,
    has_prices, n_stations, n_prices, reason ('malformed', 'no_stations',
    'no_prices' or NULL), accepted, load_reason (why a document is not
    loaded, NULL when accepted), stations (typed array), prices (typed array).

    ``accepted`` is the load check: structure passes, every station code and
    price station code is a whole number, every station has numeric latitude
    and longitude, every price is numeric or null, every time text parses, and
    no price key (code, time text, fuel) or station key (code, lat, lon)
    repeats within the document.
    """
    j = F.from_json("body", DOCUMENT_SCHEMA)
    parsed_doc = docs.select(
        "file_name",
        "landed_at",
        F.col("body"),
        j.alias("j"),
    )
    complete = complete_object("body")
    out = parsed_doc.select(
        "file_name",
        "landed_at",
        feed_of(F.col("file_name")).alias("feed"),
        fetched_at_of(F.col("file_name")).alias("fetched_at"),
        complete.alias("parsed"),
        F.when(complete, _elements("stations")).alias("raw_stations"),
        F.when(complete, _elements("prices")).alias("raw_prices"),
    )
    # Told from the untyped arrays, so that jobs that only need the structure don't type every element.
    has_stations, has_prices = F.col("has_stations"), F.col("has_prices")
    out = out.select(
        "*",
        F.col("raw_stations").isNotNull().alias("has_stations"),
        F.col("raw_prices").isNotNull().alias("has_prices"),
        F.transform("raw_stations", lambda s: F.when(s.isNotNull(), _typed_station(s))).alias("stations"),
        F.transform("raw_prices", lambda p: F.when(p.isNotNull(), _typed_price(p))).alias("prices"),
    ).drop("raw_stations", "raw_prices")
    reason = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(~has_stations, F.lit("no_stations"))
        .when(~has_prices, F.lit("no_prices"))
    )
    stations_ok = F.forall(
        "stations",
        lambda s: s.isNotNull() & s["station_code"].isNotNull() & s["lat"].isNotNull() & s["lon"].isNotNull(),
    )
    prices_ok = F.forall(
        "prices",
        lambda p: p.isNotNull() & p["station_code"].isNotNull() & p["price_ok"] & p["obs_time"].isNotNull(),
    )
    station_keys_unique = F.size(
        F.array_distinct(F.transform("stations", lambda s: F.struct(s["station_code"], s["lat"], s["lon"])))
    ) == F.size("stations")
    price_keys_unique = F.size(
        F.array_distinct(
            F.transform("prices", lambda p: F.struct(p["station_code"], p["last_updated"], p["fuel_type"]))
        )
    ) == F.size("prices")
    accepted = reason.isNull() & stations_ok & prices_ok & station_keys_unique & price_keys_unique
    load_reason = (
        F.when(reason.isNotNull(), reason)
        .when(~stations_ok, F.lit("bad_station_value"))
        .when(~prices_ok, F.lit("bad_price_value"))
        .when(~station_keys_unique, F.lit("repeated_station_key"))
        .when(~price_keys_unique, F.lit("repeated_price_key"))
    )
    return out.select(
        "file_name",
        "landed_at",
        "feed",
        "fetched_at",
        "parsed",
        "has_stations",
        "has_prices",
        F.when(has_stations, F.size("stations")).cast("int").alias("n_stations"),
        F.when(has_prices, F.size("prices")).cast("int").alias("n_prices"),
        reason.alias("reason"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        load_reason.alias("load_reason"),
        "stations",
        "prices",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One landed row per file name: rows equal in file name are copies."""
    return docs.dropDuplicates(["file_name"])


def document_order(fetched_at: Column | str = "fetched_at", file_name: Column | str = "file_name") -> Column:
    """Load order of documents: by fetch stamp, then by name."""
    return F.struct(F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at,
                    F.col(file_name) if isinstance(file_name, str) else file_name)


def document_prices(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per price object (in-document repeats kept), with its array position."""
    keep = keep or ["file_name", "fetched_at"]
    return parsed.select(*keep, F.posexplode("prices").alias("pos", "p")).where(F.col("p").isNotNull()).select(
        *keep, "pos", "p.*"
    )


def document_stations(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per station object (in-document repeats kept), with its array position."""
    keep = keep or ["file_name", "fetched_at"]
    return parsed.select(*keep, F.posexplode("stations").alias("pos", "s")).where(F.col("s").isNotNull()).select(
        *keep, "pos", "s.*"
    )
