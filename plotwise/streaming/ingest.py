"""Streamed daily ingest: new raw rows are parsed once and kept as typed rows, with a
table of how often their values occur. The outlier limits are global; they follow
from the added-up tables, and typed rows within them are merged into the listings
table. Districts keep the id that the first batch with them gave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotwise.operators import cleaning, loading
from plotwise.sources.schemas import LISTINGS_COLUMNS, RAW_LISTING_SCHEMA
from plotwise.streaming.common import append_attempt, append_to_sink, read_attempts, read_sink, run_stream


def _listing_version(spark: SparkSession, sink: str, before_batch: int, initial: DataFrame) -> DataFrame:
    versions = read_sink(spark, f"{sink}/listings", initial.select(*LISTINGS_COLUMNS).schema, before_batch=before_batch)
    latest = versions.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return initial.select(*LISTINGS_COLUMNS)
    return versions.where(F.col("batch_id") == latest).dropDuplicates(["url_id"]).select(*LISTINGS_COLUMNS)


def district_dictionary(spark: SparkSession, sink: str, initial: DataFrame, before_batch: int = 1 << 62) -> DataFrame:
    """`initial` and the districts that batches before `before_batch` added."""
    initial = initial.select(F.col("district_id").cast("int"), "district_name")
    added = read_sink(spark, f"{sink}/new_districts", initial.schema, before_batch=before_batch)
    return initial.unionByName(added.select("district_id", "district_name").distinct())


def stream_ingest(
    spark: SparkSession,
    landing: str,
    ledger: DataFrame,
    district_names: DataFrame,
    listings: DataFrame,
    sink: str,
    checkpoint: str,
    now: dt.datetime,
) -> None:
    """Run the ingest stream over everything landed so far."""
    catalog = loading.url_catalog(ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = cleaning.filter_valid(cleaning.normalize_listings(batch.select(*RAW_LISTING_SCHEMA.fieldNames())))
        append_attempt(valid, f"{sink}/valid_rows", batch_id)
        history = read_attempts(spark, f"{sink}/valid_rows", valid.schema, batch_id)
        counts = cleaning.trim_counts(history.where(F.col("batch_id") == batch_id))
        append_attempt(counts, f"{sink}/trim_counts", batch_id)
        counts = read_attempts(spark, f"{sink}/trim_counts", counts.schema, batch_id)
        clean, districts, trimmed = cleaning.clean_valid(history.drop("batch_id"), district_dictionary(spark, sink, district_names, batch_id), counts)
        append_to_sink(districts.where("is_new").select("district_id", "district_name"), f"{sink}/new_districts", batch_id)
        prepared = loading.conform_reasons(loading.prepare_load(clean, catalog, now))
        loadable = prepared.where(F.col("reason").isNull()).select(*LISTINGS_COLUMNS)
        current = _listing_version(spark, sink, batch_id, listings)
        merged = loading.upsert_listings(current, loadable)
        append_to_sink(merged, f"{sink}/listings", batch_id)
        districts.unpersist()
        trimmed.release()

    run_stream(spark, landing, RAW_LISTING_SCHEMA, checkpoint, handle)


def latest_listings(spark: SparkSession, sink: str, initial: DataFrame) -> DataFrame:
    """The listings table after the last processed batch."""
    return _listing_version(spark, sink, 1 << 62, initial)
