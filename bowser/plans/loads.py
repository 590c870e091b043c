"""Loading landed documents into the stored tables.

The stored tables are keyed: stations by (station_code, lat, lon), prices by
(station_code, last_updated, fuel_type) and daily averages by (date, fuel_type).
A document is loaded only if it passes the load check (see
``sources.feed.parse_documents``); rejected documents are quarantined with
their reason and change nothing.  Accepted documents are applied in load order
(fetch stamp, then file name): per key, the latest document's row wins, even
with a NULL price, and nothing is ever deleted.

Applying documents one by one in that order equals, per key, taking the row of
the latest carrying document - a grouped ``max`` that Spark aggregates
partially - and merging it into the table with ``operators.keyed``.  That is how
both the one-shot load and every incremental batch run, so results do not
depend on batch boundaries, landing order or re-runs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bowser.functions.timefmt import parse_day_first
from bowser.functions.values import clean_price
from bowser.operators.keyed import SRC, KeyedTable, key_match, latest_per_key, path_exists, replace_rows
from bowser.operators.prices import current_prices as current_prices_of
from bowser.operators.series import with_previous
from bowser.plans.averages import snapshot_means
from bowser.plans.runlog import append_run_events
from bowser.session import new_work_dir, written_once
from bowser.sources.feed import dealt_out, document_prices, document_stations, parse_documents
from bowser.sources.tables import TABLE_SCHEMAS, read_table, table_path

PRICE_SCHEMA = "station_code BIGINT, last_updated STRING, fuel_type STRING, price DOUBLE, state STRING, date DATE"
PRICE_KEYS = ["station_code", "last_updated", "fuel_type"]
PRICE_COLUMNS = ["station_code", "last_updated", "fuel_type", "price", "state"]
STATION_SCHEMA = TABLE_SCHEMAS["station"]
STATION_KEYS = ["station_code", "lat", "lon"]
STATION_COLUMNS = ["station_code", "lat", "lon", "name", "brand", "address", "state"]
AVERAGE_SCHEMA = TABLE_SCHEMAS["average_fuel_prices"]
AVERAGE_KEYS = ["date", "fuel_type"]
LOAD_JOB = "fuel_snapshot_load"
APPEND_YEAR = 2025


def _src():
    return F.struct(F.col("fetched_at"), F.col("file_name"))


def stored_prices_with_date(prices: DataFrame) -> DataFrame:
    """Stored price rows with NaN as NULL and the observation date (NULL when unreadable)."""
    return prices.select(
        "station_code", "last_updated", "fuel_type", clean_price("price").alias("price"), "state",
        F.to_date(parse_day_first("last_updated")).alias("date"),
    )


def document_price_rows(accepted: DataFrame) -> DataFrame:
    """Price rows of accepted documents with their load order ``_src`` and observation date."""
    rows = document_prices(accepted, keep=["file_name", "fetched_at"])
    return rows.select(*PRICE_COLUMNS, F.to_date("obs_time").alias("date"), _src().alias(SRC))


def document_station_rows(accepted: DataFrame) -> DataFrame:
    """Station rows of accepted documents with their load order ``_src``."""
    rows = document_stations(accepted, keep=["file_name", "fetched_at"])
    return rows.select(*STATION_COLUMNS, _src().alias(SRC))


def document_average_rows(accepted: DataFrame) -> DataFrame:
    """Per accepted document, day and fuel: the unrounded mean of its prices, with ``_src``."""
    means = snapshot_means(accepted)
    return means.select("date", "fuel_type", "average_price", _src().alias(SRC))


class FuelStore:
    """The stored tables of one deployment, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.prices = KeyedTable(spark, os.path.join(root, "fuel_prices"), PRICE_SCHEMA, PRICE_KEYS, "date")
        self.station = KeyedTable(spark, os.path.join(root, "station"), STATION_SCHEMA, STATION_KEYS)
        self.averages = KeyedTable(spark, os.path.join(root, "average_fuel_prices"), AVERAGE_SCHEMA, AVERAGE_KEYS)
        self.run_log = os.path.join(root, "run_logs")
        self.quarantine = os.path.join(root, "quarantine")
        self.loaded_files = os.path.join(root, "loaded_files")
        self.staging = os.path.join(root, "_staging")

    def initialize(self, tables_dir: str, tables: tuple[str, ...] = ("fuel_prices", "station", "average_fuel_prices")) -> None:
        """Start from the stored tables in ``tables_dir``; one that does not exist yet starts empty."""
        for name, table in (("fuel_prices", self.prices), ("station", self.station), ("average_fuel_prices", self.averages)):
            if name in tables and path_exists(self.spark, table_path(tables_dir, name)):
                rows = read_table(self.spark, tables_dir, name)
                table.create(stored_prices_with_date(rows) if table is self.prices else rows)
            elif name in tables:
                table.ensure()
        if "run_logs" in tables:
            read_table(self.spark, tables_dir, "run_logs").write.parquet(self.run_log)

    def quarantine_rejects(self, parsed: DataFrame) -> None:
        """Keep rejected file names and reasons apart from loaded data (append-only)."""
        rejects = parsed.where(~F.col("accepted")).select(
            "file_name", F.col("load_reason").alias("reason"), "landed_at"
        ).dropDuplicates(["file_name"])
        rejects.write.mode("append").parquet(self.quarantine)

    def load_prices(self, accepted: DataFrame) -> None:
        rows = document_price_rows(accepted)
        self.prices.merge(latest_per_key(rows, PRICE_KEYS + ["date"], ["price", "state"]))

    def load_stations(self, accepted: DataFrame) -> None:
        rows = document_station_rows(accepted)
        self.station.merge(latest_per_key(rows, STATION_KEYS, ["name", "brand", "address", "state"]))

    def load_averages(self, accepted: DataFrame) -> None:
        rows = document_average_rows(accepted)
        self.averages.merge(latest_per_key(rows, AVERAGE_KEYS, ["average_price"]))

    def refresh_averages(self, touched: DataFrame) -> None:
        """Recompute the averages of the days and fuels in ``touched`` (date, fuel_type) from the price history of these days."""
        touched = touched.select(*AVERAGE_KEYS).distinct()
        days = [r[0] for r in touched.select("date").distinct().collect()]  # a short calendar list
        means = self.prices.read_partitions(days).groupBy(*AVERAGE_KEYS).agg(F.avg("price").alias("average_price")).alias("m")
        stored, touched = self.averages.read(), touched.alias("t")
        untouched = stored.alias("s").join(touched, key_match(AVERAGE_KEYS, "s", "t"), "left_anti")
        fresh = touched.join(means, key_match(AVERAGE_KEYS, "t", "m"), "left").select("t.*", "m.average_price")
        replace_rows(untouched.unionByName(fresh, allowMissingColumns=True).select(*stored.columns), self.averages.path)

    def record_loaded(self, parsed: DataFrame, batch: str) -> None:
        """Remember which files were handled (loaded or quarantined), after the batch committed."""
        parsed.select("file_name", F.lit(batch).alias("batch")).dropDuplicates(["file_name"]).write.mode(
            "append"
        ).parquet(self.loaded_files)

    def unloaded(self, docs: DataFrame) -> DataFrame:
        """Landed rows whose file has not been handled yet."""
        if not path_exists(self.spark, self.loaded_files):
            return docs
        done = self.spark.read.schema("file_name STRING, batch STRING").parquet(self.loaded_files)
        return docs.join(done.select("file_name"), "file_name", "left_anti")

    def price_history(self) -> DataFrame:
        return self.prices.content().select(*PRICE_COLUMNS)


def _persisted_parse(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Parse once and keep the parse as written files, so each table load reads it back."""
    parse_documents(dealt_out(docs)).write.parquet(folder)
    return spark.read.parquet(folder)


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed documents into stations, prices and daily averages; return the final prices.

    Steps: open a run in the run log, parse and check every document, quarantine
    rejects with their reason, upsert the three tables, and close the run with
    ``success`` (or ``fail`` and re-raise).  Re-running with the same documents
    changes nothing.
    """
    from bowser.plans.runlog import start_events

    store = FuelStore(spark, new_work_dir(spark, "snapshot-load"))
    store.initialize(tables_dir, ("fuel_prices", "station", "average_fuel_prices", "run_logs"))
    log = spark.read.schema(TABLE_SCHEMAS["run_logs"]).parquet(store.run_log)
    staged_start = os.path.join(store.root, "_run_start")
    start_events(log.where(F.col("pipeline_name") == LOAD_JOB), [LOAD_JOB], "1970-01-01 00:00:00", '{"source": "feed_docs"}').withColumn(
        "timestamp", F.localtimestamp()
    ).write.parquet(staged_start)
    start = spark.read.schema(TABLE_SCHEMAS["run_logs"]).parquet(staged_start)
    append_run_events(spark, start, store.run_log)
    try:
        parsed = _persisted_parse(spark, read_table(spark, tables_dir, "feed_docs"), os.path.join(store.root, "_parsed"))
        store.quarantine_rejects(parsed)
        accepted = parsed.where("accepted")
        store.load_stations(accepted)
        store.load_prices(accepted)
        store.load_averages(accepted)
        status, note = "success", "loaded all accepted documents"
    except Exception as exc:
        status, note = "fail", f"{type(exc).__name__}: {exc}"
        raise
    finally:
        end = start.select(
            "pipeline_name", "run_id", F.localtimestamp().alias("timestamp"), F.lit(status).alias("status"),
            "config", F.lit(note).alias("logs"),
        )
        append_run_events(spark, end, store.run_log)
    return store.price_history()


def station_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored stations after upserting the station objects of every accepted document, in order."""
    store = FuelStore(spark, new_work_dir(spark, "station-upsert"))
    store.initialize(tables_dir, ("station",))
    parsed = _persisted_parse(spark, read_table(spark, tables_dir, "feed_docs"), os.path.join(store.root, "_parsed"))
    store.load_stations(parsed.where("accepted"))
    return store.station.content().select(*STATION_COLUMNS)


def daily_avg_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily averages after each accepted document upserts its own per-day, per-fuel means."""
    store = FuelStore(spark, new_work_dir(spark, "average-upsert"))
    store.initialize(tables_dir, ("average_fuel_prices",))
    parsed = _persisted_parse(spark, read_table(spark, tables_dir, "feed_docs"), os.path.join(store.root, "_parsed"))
    store.load_averages(parsed.where("accepted"))
    return store.averages.content().select("date", "fuel_type", "average_price")


def daily_avg_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily averages after loading all documents, recomputed from the whole history where one touched them.

    A few late prices thus never replace a full day's mean, as they do in ``daily_avg_upsert``.
    """
    store = FuelStore(spark, new_work_dir(spark, "average-refresh"))
    store.initialize(tables_dir, ("fuel_prices", "average_fuel_prices"))
    parsed = _persisted_parse(spark, read_table(spark, tables_dir, "feed_docs"), os.path.join(store.root, "_parsed"))
    store.load_prices(parsed.where("accepted"))
    store.refresh_averages(document_price_rows(parsed.where("accepted")))
    return store.averages.content().select("date", "fuel_type", "average_price")


def price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price recorded for each key, in ``_src`` order: the stored one (NULL), then those of accepted documents."""
    stored = stored_prices_with_date(read_table(spark, tables_dir, "fuel_prices"))
    accepted = parse_documents(read_table(spark, tables_dir, "feed_docs")).where("accepted")
    return document_price_rows(accepted).unionByName(stored, allowMissingColumns=True)


def prices_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history as loading all documents leaves it, without writing the table."""
    return latest_per_key(price_versions(spark, tables_dir), PRICE_KEYS, ["price", "state"]).select(*PRICE_COLUMNS)


def withdrawal_changes(versions: DataFrame, withdrawn: Column) -> DataFrame:
    """What the price history loses when the versions marked by ``withdrawn`` are taken out of ``versions``.

    One row per key that disappears or gets back another price, with the price before and after.
    Only keys with a withdrawn version are looked at.
    """
    touched = versions.where(withdrawn).select(*PRICE_KEYS).distinct()
    version = F.struct(SRC, "price", "date")
    same = key_match(PRICE_KEYS, "v", "t")
    both = versions.alias("v").join(touched.alias("t"), same, "left_semi").groupBy(*PRICE_KEYS).agg(
        F.max(version).alias("with"), F.max(F.when(~withdrawn, version)).alias("without")
    )
    removed = F.col("without").isNull()
    before, after = clean_price("with.price"), clean_price("without.price")
    return both.where(removed | ~before.eqNullSafe(after)).select(
        *PRICE_KEYS, F.when(removed, "removed").otherwise("restored").alias("action"),
        before.alias("withdrawn_price"), after.alias("restored_price"), F.col("with.date").alias("date"),
    )


def feed_withdrawal(
    spark: SparkSession, tables_dir: str, first_day: str = "2025-01-06", last_day: str = "2025-01-12"
) -> DataFrame:
    """Undo the documents fetched from ``first_day`` to ``last_day``, and tell which prices that changed.

    Writes the price history as the other documents leave it, and recomputes the stored
    averages of the days and fuels whose prices changed.  The history follows from the documents
    that remain, so withdrawing the same ones again changes nothing.
    """
    store = FuelStore(spark, new_work_dir(spark, "withdrawal"))
    store.initialize(tables_dir, ("average_fuel_prices",))
    versions = written_once(price_versions(spark, tables_dir), "versions")
    fetched_on = F.to_date(F.col(SRC)["fetched_at"])
    withdrawn = F.coalesce(fetched_on.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")), F.lit(False))
    changes = written_once(withdrawal_changes(versions, withdrawn), "changes")
    store.prices.write_new(latest_per_key(versions.where(~withdrawn), PRICE_KEYS, ["price", "state", "date"]))
    store.refresh_averages(changes)
    return changes.drop("date")


def price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded prices that a later document changed, with the first and the last price.

    A document carries a key once at most, so the versions of one key stay few.
    Copies of a document follow one another with equal prices and revise nothing.
    """
    in_order = Window.partitionBy(*PRICE_KEYS).orderBy(SRC)
    before = F.lag(F.struct("price")).over(in_order)
    versions = price_versions(spark, tables_dir).withColumn("before", before).withColumn(
        "revised", F.col("before").isNotNull() & ~F.col("price").eqNullSafe(F.col("before.price"))
    )
    version = F.struct(SRC, "price")
    return versions.groupBy(*PRICE_KEYS).agg(
        F.count_if("revised").alias("n_revisions"),
        F.min(version)["price"].alias("first_price"),
        F.max(version)["price"].alias("last_price"),
        F.max(F.when(F.col("revised"), F.col(SRC)))["fetched_at"].alias("last_revised_at"),
    ).where(F.col("n_revisions") > 0)


def ingest_batch(
    store: FuelStore, docs: DataFrame, batch: str, follow_up: Callable[[DataFrame], None] | None = None
) -> None:
    """Load one batch of landed rows: skip handled files, quarantine rejects, merge prices, record files.

    ``follow_up`` gets the accepted documents once their prices are merged.  Files
    are recorded last, so that a batch stopped anywhere is handled again in full.
    """
    spark = store.spark
    pending = store.unloaded(docs)
    parsed_dir = os.path.join(store.root, "_parsed", f"{batch}-{uuid.uuid4().hex[:8]}")
    parsed = _persisted_parse(spark, pending, parsed_dir)
    store.quarantine_rejects(parsed)
    store.load_prices(parsed.where("accepted"))
    if follow_up:
        follow_up(parsed.where("accepted"))
    store.record_loaded(parsed, batch)


def landing_weeks(docs: DataFrame) -> list:
    """Distinct landing weeks (Monday dates), oldest first: the batches of an incremental run.

    Only this short list of dates reaches the driver, never document rows.
    """
    week = F.to_date(F.date_trunc("week", "landed_at"))
    return [r[0] for r in docs.select(week.alias("w")).distinct().orderBy("w").collect()]


def _week_of(docs: DataFrame, week) -> DataFrame:
    return docs.where(F.to_date(F.date_trunc("week", "landed_at")) == F.lit(week))


def incremental_ingest(spark: SparkSession, tables_dir: str, stop_after: int | None = None) -> DataFrame:
    """Build the price history from landed documents in weekly batches, resumable after a stop.

    Batches are landing weeks, each committed (prices merged, file names
    recorded) before the next.  The job stops after ``stop_after`` batches
    (half by default), then a fresh run over the same store resumes from the
    files not yet recorded.
    """
    store = FuelStore(spark, new_work_dir(spark, "incremental-ingest"))
    store.initialize(tables_dir, ("fuel_prices",))
    docs = read_table(spark, tables_dir, "feed_docs")
    weeks = landing_weeks(docs)
    stop_after = len(weeks) // 2 if stop_after is None else stop_after
    for week in weeks[:stop_after]:
        ingest_batch(store, _week_of(docs, week), f"week-{week}")

    resumed = FuelStore(spark, store.root)
    for week in landing_weeks(resumed.unloaded(docs)):
        ingest_batch(resumed, _week_of(docs, week), f"week-{week}")
    return resumed.price_history()


def table_append(spark: SparkSession, tables_dir: str, year: int = APPEND_YEAR) -> DataFrame:
    """Strictly insert ``year``'s observations from landed documents into the price history.

    Incoming rows are the distinct price rows of structurally valid documents
    with a whole-number station code, a readable time in ``year``, and a numeric
    or NULL price.  Keys are checked before writing: a NULL key part, a key
    repeated among incoming rows, or a key already stored fails the job and
    leaves the table unchanged.
    """
    store = FuelStore(spark, new_work_dir(spark, "append"))
    store.initialize(tables_dir, ("fuel_prices",))
    parsed = parse_documents(read_table(spark, tables_dir, "feed_docs")).where(F.col("reason").isNull())
    rows = document_prices(parsed, keep=["file_name"]).where(
        F.col("station_code").isNotNull() & (F.year("obs_time") == year) & F.col("price_ok")
    )
    incoming = rows.select(*PRICE_COLUMNS, F.to_date("obs_time").alias("date")).distinct().withColumn(
        SRC, F.lit(None).cast("struct<fetched_at: timestamp_ntz, file_name: string>")
    )
    store.prices.append_strict(incoming, store.staging)
    return store.price_history()


def replace_table(df: DataFrame, path: str) -> None:
    """Drop and rebuild the table at ``path`` from ``df`` (``df`` must not read ``path``)."""
    df.write.mode("overwrite").parquet(path)


def table_replace_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored table ``current_fuel_prices`` from the current-price query, replacing it."""
    path = os.path.join(new_work_dir(spark, "tables"), "current_fuel_prices")
    current = current_prices_of(read_table(spark, tables_dir, "fuel_prices")).select(
        "station_code", "fuel_type", "price", "last_updated", "obs_time", "state"
    )
    replace_table(current, path)
    return spark.read.parquet(path)


def sql_text(name: str) -> str:
    """The SQL file shipped for table ``name``."""
    return resources.files("bowser.sql").joinpath(f"{name}.sql").read_text()


def sql_transform(spark: SparkSession, name: str, inputs: dict[str, DataFrame], path: str) -> DataFrame:
    """Rebuild table ``name`` at ``path`` from its SQL file, replacing the previous content."""
    for view, df in inputs.items():
        df.createOrReplaceTempView(view)
    replace_table(spark.sql(sql_text(name)), path)
    return spark.read.parquet(path)


def sql_transform_rebuild(spark: SparkSession, tables_dir: str, name: str = "fuel_price_insight") -> DataFrame:
    """Rebuild the table defined by ``bowser/sql/<name>.sql`` over the stored prices and stations."""
    path = os.path.join(new_work_dir(spark, "sql-transform"), name)
    inputs = {"fuel_prices": read_table(spark, tables_dir, "fuel_prices"), "station": read_table(spark, tables_dir, "station")}
    return sql_transform(spark, name, inputs, path)


def price_history_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price history partitioned by observation date, then rewrite a subset of dates.

    The rewrite uses dynamic partition overwrite, so only the dates it carries
    are replaced; the table read back holds every input row exactly once.
    """
    store = FuelStore(spark, new_work_dir(spark, "partitioned-history"))
    store.initialize(tables_dir, ("fuel_prices",))
    rows = stored_prices_with_date(read_table(spark, tables_dir, "fuel_prices"))
    december = rows.where(F.month("date") == 12).withColumn(
        SRC, F.lit(None).cast("struct<fetched_at: timestamp_ntz, file_name: string>")
    )
    december.select(*PRICE_COLUMNS, SRC, "date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date").parquet(store.prices.path)
    return store.prices.content().select(*PRICE_COLUMNS, "date")


def station_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station code: its details in the latest accepted document listing it."""
    parsed = parse_documents(read_table(spark, tables_dir, "feed_docs")).where("accepted")
    rows = document_stations(parsed, keep=["file_name", "fetched_at"])
    best = rows.groupBy("station_code").agg(
        F.max(F.struct("fetched_at", "file_name", "pos", "name", "brand", "address", "state", "lat", "lon")).alias("b")
    )
    return best.select(
        "station_code", "b.name", "b.brand", "b.address", "b.state", "b.lat", "b.lon", F.col("b.file_name").alias("file_name")
    )


def station_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned station details from the accepted documents, one row per unchanged stretch.

    Each document listing a code gives a version (its last listing of the code);
    consecutive equal versions (NULLs equal) merge.  Only the rows that start a
    stretch are numbered, so even a station listed in most documents yields a
    small table for the final window.
    """
    parsed = parse_documents(read_table(spark, tables_dir, "feed_docs")).where("accepted")
    rows = document_stations(parsed, keep=["file_name", "fetched_at"])
    detail = ["name", "brand", "address", "state", "lat", "lon"]
    per_doc = rows.groupBy("station_code", "file_name", "fetched_at").agg(
        F.max(F.struct("pos", *detail)).alias("v")
    ).select("station_code", "file_name", "fetched_at", *[F.col(f"v.{c}").alias(c) for c in detail])
    per_doc = written_once(per_doc, "station-versions")
    per_doc = per_doc.withColumn("version", F.struct(*detail)).withColumn("day", F.to_date("fetched_at"))
    flagged = with_previous(per_doc, ["station_code"], ["fetched_at", "file_name"], "day", ["version"])
    starts = flagged.where(F.col("prev_version").isNull() | ~F.col("version").eqNullSafe(F.col("prev_version")))
    w = Window.partitionBy("station_code").orderBy("fetched_at", "file_name")
    return starts.select(
        "station_code",
        F.row_number().over(w).cast("int").alias("version_no"),
        *detail,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
    ).select("station_code", "version_no", "name", "brand", "address", "state", "lat", "lon", "valid_from", "valid_to")
