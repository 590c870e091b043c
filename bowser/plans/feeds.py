"""Reports on landed snapshot documents: scan, structural check, flattening, quality.

Landed rows that share a file name are copies of one document.  Per-document
reports parse each row where it lies (a narrow step), keep only compact
columns, and de-duplicate on the file name afterwards, so the JSON bodies are
never shuffled.  Flattening reports explode first and de-duplicate on
(file name, array position).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.session import ensure_checkpoint_dir
from bowser.sources.feed import (
    ELEMENTS,
    complete_object,
    document_prices,
    document_stations,
    feed_of,
    fetched_at_of,
    parse_documents,
)
from bowser.sources.tables import read_table

LATE_AFTER_HOURS = 24


def parsed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, tables_dir, "feed_docs"))


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed document: fetch time, landing time, whether it parses, and its array sizes."""
    return (
        parsed_documents(spark, tables_dir)
        .select("file_name", "fetched_at", "landed_at", "parsed", "n_stations", "n_prices")
        .dropDuplicates(["file_name"])
    )


SNAPSHOT_SCAN_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name) file_name, landed_at, body FROM feed_docs),
j AS (SELECT file_name, landed_at,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc FROM d)
SELECT file_name,
       strptime(regexp_extract(file_name, '(\\d{8}T\\d{6})[^/]*$', 1), '%Y%m%dT%H%M%S') AS fetched_at,
       landed_at, doc IS NOT NULL AS parsed,
       CASE WHEN json_type(doc, '$.stations') = 'ARRAY' THEN CAST(json_array_length(doc, '$.stations') AS INTEGER) END AS n_stations,
       CASE WHEN json_type(doc, '$.prices') = 'ARRAY' THEN CAST(json_array_length(doc, '$.prices') AS INTEGER) END AS n_prices
FROM j"""


def snapshot_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents that fail the structural check, with the reason, for quarantine."""
    return rejected_documents(parsed_documents(spark, tables_dir))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """(file_name, reason) of documents failing the structural check, one row per file."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "reason").dropDuplicates(["file_name"])


SNAPSHOT_VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name) file_name, body FROM feed_docs),
j AS (SELECT file_name, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc FROM d),
r AS (SELECT file_name, CASE WHEN doc IS NULL THEN 'malformed'
                             WHEN coalesce(json_type(doc, '$.stations'), '') <> 'ARRAY' THEN 'no_stations'
                             WHEN coalesce(json_type(doc, '$.prices'), '') <> 'ARRAY' THEN 'no_prices' END AS reason FROM j)
SELECT file_name, reason FROM r WHERE reason IS NOT NULL"""


def _structural(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def stations_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station rows of structurally valid documents, location split into lat and lon."""
    rows = document_stations(_structural(parsed_documents(spark, tables_dir)), keep=["file_name"])
    return rows.dropDuplicates(["file_name", "pos"]).select(
        "file_name", "station_code", "brand", "name", "address", "state", "lat", "lon"
    )


def prices_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed price rows of structurally valid documents, with the observation time parsed."""
    rows = document_prices(_structural(parsed_documents(spark, tables_dir)), keep=["file_name"])
    return rows.dropDuplicates(["file_name", "pos"]).select(
        "file_name", "station_code", "state", "fuel_type", "price", "last_updated", "obs_time"
    )


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price keys repeated within one document, or with a missing part (NULLs compare equal)."""
    rows = document_prices(_structural(parsed_documents(spark, tables_dir)), keep=["file_name"])
    rows = rows.dropDuplicates(["file_name", "pos"])
    keys = ["file_name", "station_code", "last_updated", "fuel_type"]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    has_null = F.col("station_code").isNull() | F.col("last_updated").isNull() | F.col("fuel_type").isNull()
    return counted.where(has_null | (F.col("n") > 1)).select(
        *keys, "n", F.when(has_null, F.lit("null_key")).otherwise(F.lit("repeated")).alias("reason")
    )


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and fetch day: files, malformed, missing arrays, price objects and missing prices."""
    parsed = parsed_documents(spark, tables_dir)
    per_doc = parsed.select(
        "file_name",
        "feed",
        F.to_date("fetched_at").alias("date"),
        (~F.col("parsed")).alias("malformed"),
        (F.col("parsed") & F.col("reason").isNotNull()).alias("missing_array"),
        F.when(F.col("reason").isNull(), F.size(F.filter("prices", lambda p: p.isNotNull()))).alias("n_objects"),
        F.when(
            F.col("reason").isNull(), F.size(F.filter("prices", lambda p: p.isNotNull() & p["price_text"].isNull()))
        ).alias("n_null"),
    ).dropDuplicates(["file_name"])
    return per_doc.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("malformed").alias("n_malformed"),
        F.count_if("missing_array").alias("n_missing_array"),
        F.coalesce(F.sum("n_objects"), F.lit(0)).cast("bigint").alias("n_price_objects"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("bigint").alias("n_null_prices"),
    )


FEED_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name) file_name, body FROM feed_docs),
j AS (SELECT file_name, regexp_extract(file_name, 'landing/([^/]+)/', 1) AS feed,
             CAST(strptime(regexp_extract(file_name, '(\\d{8}T\\d{6})[^/]*$', 1), '%Y%m%dT%H%M%S') AS DATE) AS date,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc FROM d),
c AS (SELECT *, coalesce(doc IS NOT NULL AND json_type(doc, '$.stations') = 'ARRAY' AND json_type(doc, '$.prices') = 'ARRAY', false) AS ok FROM j),
p AS (SELECT file_name, count(*) AS n_objects,
             count(*) FILTER (WHERE coalesce(json_type(e, '$.price'), 'NULL') = 'NULL') AS n_null
      FROM (SELECT file_name, unnest(json_extract(doc, '$.prices[*]')) AS e FROM c WHERE ok) u
      WHERE json_type(e) = 'OBJECT' GROUP BY file_name)
SELECT feed, date, count(*) AS n_files, count(*) FILTER (WHERE doc IS NULL) AS n_malformed,
       count(*) FILTER (WHERE doc IS NOT NULL AND NOT ok) AS n_missing_array,
       CAST(coalesce(sum(p.n_objects), 0) AS BIGINT) AS n_price_objects, CAST(coalesce(sum(p.n_null), 0) AS BIGINT) AS n_null_prices
FROM c LEFT JOIN p USING (file_name) GROUP BY feed, date"""


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: fetch-to-landing delay, and whether a later-fetched file of its feed landed first.

    ``out_of_order`` compares a file's landing time with the earliest landing
    among files fetched strictly later in the same feed.  That suffix minimum
    is computed per (feed, fetch day) slice plus a small per-day table of
    later days, so one busy feed does not end up in a single task.
    """
    files = (
        read_table(spark, tables_dir, "feed_docs")
        .select("file_name", "landed_at")
        .dropDuplicates(["file_name"])
        .select(
            "file_name",
            feed_of(F.col("file_name")).alias("feed"),
            fetched_at_of(F.col("file_name")).alias("fetched_at"),
            "landed_at",
        )
    )
    files = files.withColumn("day", F.to_date("fetched_at"))
    # earliest landing per distinct fetch time, then a suffix minimum over strictly later fetch times
    per_stamp = files.groupBy("feed", "day", "fetched_at").agg(F.min("landed_at").alias("stamp_min"))
    w_day = Window.partitionBy("feed", "day").orderBy(F.col("fetched_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_day = per_stamp.select("feed", "day", "fetched_at", F.min("stamp_min").over(w_day).alias("later_in_day"))
    per_day = files.groupBy("feed", "day").agg(F.min("landed_at").alias("day_min"))
    w_days = Window.partitionBy("feed").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_days = per_day.select("feed", "day", F.min("day_min").over(w_days).alias("later_days"))
    later = F.least(F.col("later_in_day"), F.col("later_days"))
    out = files.join(in_day, ["feed", "day", "fetched_at"], "left").join(later_days, ["feed", "day"], "left")
    return out.select(
        "file_name",
        "feed",
        "fetched_at",
        "landed_at",
        F.expr("timestampdiff(SECOND, fetched_at, landed_at)").cast("bigint").alias("lag_seconds"),
        F.coalesce(later < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )


LANDING_LAG_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name) file_name, landed_at FROM feed_docs),
f AS (SELECT file_name, regexp_extract(file_name, 'landing/([^/]+)/', 1) AS feed,
             strptime(regexp_extract(file_name, '(\\d{8}T\\d{6})[^/]*$', 1), '%Y%m%dT%H%M%S') AS fetched_at, landed_at FROM d)
SELECT a.file_name, a.feed, a.fetched_at, a.landed_at,
       CAST(trunc(epoch(a.landed_at - a.fetched_at)) AS BIGINT) AS lag_seconds,
       EXISTS (SELECT 1 FROM f b WHERE b.feed = a.feed AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at) AS out_of_order
FROM f a"""


def late_prices(spark: SparkSession, tables_dir: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Prices in accepted documents observed more than ``hours`` before the document was fetched."""
    parsed = parsed_documents(spark, tables_dir).where("accepted")
    rows = document_prices(parsed, keep=["file_name", "fetched_at"]).dropDuplicates(["file_name", "pos"])
    lag_h = F.expr("timestampdiff(MICROSECOND, obs_time, fetched_at)") / F.lit(3_600_000_000.0)
    return rows.withColumn("lag_hours", lag_h).where(F.col("lag_hours") > hours).select(
        "file_name", "station_code", "fuel_type", "last_updated", "lag_hours"
    )


def _json_type(value: str) -> Column:
    """The JSON type of a variant: object, array, string, boolean, null or number."""
    name = F.lower(F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0))
    return F.when(name == "void", "null").when(name.isin("object", "array", "string", "boolean"), name).otherwise("number")


@contextmanager
def _repeated_fields_allowed(spark: SparkSession) -> Iterator[None]:
    """Lets plans made and run inside parse objects that repeat a field, which otherwise read as NULL."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _object_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample of each shape of object in each feed and section, with how often and when it was seen."""
    docs = read_table(spark, tables_dir, "feed_docs")
    copies = docs.groupBy("file_name").agg(F.count(F.lit(1)).alias("copies"))
    body = docs.where(complete_object("body")).select("file_name", F.try_parse_json("body").alias("body"))
    arrays = [
        F.struct(F.lit(a).alias("section"), F.try_variant_get("body", f"$.{a}", "array<variant>").alias("items")) for a in ELEMENTS
    ]
    items = body.select("file_name", F.inline(F.array(*arrays))).select("file_name", "section", F.explode("items").alias("item"))
    shaped = items.where(_json_type("item") == "object").withColumn("shape", F.schema_of_variant("item"))
    per_doc = shaped.groupBy("file_name", "section", "shape").agg(F.count(F.lit(1)).alias("n"), F.any_value("item").alias("value"))
    seen = ["n", "first_seen", "last_seen"]
    fetched = fetched_at_of(F.col("file_name"))
    return per_doc.join(copies, "file_name").groupBy(feed_of(F.col("file_name")).alias("feed"), "section", "shape").agg(
        F.sum(F.expr("n div copies")).alias("n"), F.min(fetched).alias("first_seen"), F.max(fetched).alias("last_seen"),
        F.any_value("value").alias("value"),
    ).select("feed", "section", F.lit("").alias("parent"), *seen, "value").checkpoint()


def feed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the documents' stations and prices carry: its JSON types, how often and when each was seen.

    Feeds send few different shapes of objects.  Objects are counted by shape
    first, and only one sample of each shape is taken apart, level by level.  Of a
    field that an object repeats, the last counts.
    """
    ensure_checkpoint_dir(spark)
    with _repeated_fields_allowed(spark):
        level = _object_shapes(spark, tables_dir)
    seen = ["n", "first_seen", "last_seen"]
    fields = None
    while fields is None or not level.isEmpty():
        members = level.withColumnRenamed("value", "whole").lateralJoin(spark.tvf.variant_explode(F.col("whole").outer()))
        members = members.select(
            "feed", "section", F.concat("parent", "key").alias("field"), _json_type("value").alias("json_type"), *seen, "value"
        )
        found = members.drop("value")
        fields = found if fields is None else fields.unionByName(found)
        level = members.where(F.col("json_type") == "object").select(
            "feed", "section", F.concat("field", F.lit(".")).alias("parent"), *seen, "value"
        )
    return fields.groupBy("feed", "section", "field", "json_type").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
