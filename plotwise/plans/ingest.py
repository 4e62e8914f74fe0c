"""Ingest jobs: parse raw listing text, clean it, and load it into the
listings table. Each job reads the tables it needs from `tables_dir` and writes
its outputs under a fresh run folder in the shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.functions import (
    classify_legal,
    direction_mask,
    listing_id_from_url,
    normalize_id,
    property_type_of_title,
    room_count,
    split_address,
    vn_area,
    vn_price,
    vn_width,
)
from plotwise.operators import cleaning, loading
from plotwise.plans.common import DEFAULT_RUN_TIME, write_report
from plotwise.sources import (
    LISTINGS_COLUMNS,
    RAW_LISTING_SCHEMA,
    new_run_dir,
    read_dictionary,
    read_table,
    read_tsv,
    write_dictionary,
    write_snapshot,
    write_tsv,
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


# ---------------------------------------------------------------- parsing views


def parse_listing_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area (m²) and frontage width (m) of each raw listing row."""
    raw = _raw(spark, tables_dir)
    return raw.select("seq", "url_id", vn_area(F.col("area")).alias("area"), vn_width(F.col("width")).alias("width"))


def parse_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text of each raw listing row in billion VND."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "seq", "url_id", F.col("price").alias("price_text"), vn_price(F.col("price"), vn_area(F.col("area"))).alias("price")
    )


def parse_room_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedroom and toilet counts of each raw listing row; 0 when unreadable."""
    raw = _raw(spark, tables_dir)
    return raw.select(
        "seq",
        "url_id",
        room_count(F.col("number_of_bedrooms")).alias("number_of_bedrooms"),
        room_count(F.col("number_of_toilets")).alias("number_of_toilets"),
    )


def classify_legal_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-status code of each raw listing row."""
    raw = _raw(spark, tables_dir)
    return raw.select("seq", "url_id", F.col("legal").alias("legal_text"), classify_legal(F.col("legal")).alias("legal"))


def encode_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compass mask of each raw listing's house direction."""
    raw = _raw(spark, tables_dir)
    return raw.select("seq", "url_id", "direction", direction_mask(F.col("direction")).alias("direction_mask"))


def infer_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property type label and id of each raw listing, from its title."""
    raw = _raw(spark, tables_dir)
    label, code = property_type_of_title(F.col("title"))
    return raw.select("seq", "url_id", label.alias("property_type"), code.alias("property_type_id"))


def split_listing_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District and province of beta raw listings, read from their address."""
    raw = _raw(spark, tables_dir).where(F.col("source") == "beta")
    district, province = split_address(F.col("address"))
    return raw.select("seq", "url_id", district.alias("district"), province.alias("province"))


def listing_ids_from_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing id derived from each crawl-ledger URL, checked against the id
    the ledger recorded."""
    ledger = read_table(spark, tables_dir, "crawl_ledger")
    derived = listing_id_from_url(F.col("url"), loading.ledger_source(F.col("source_id")))
    return ledger.select(
        "seq",
        derived.alias("id_from_url"),
        F.coalesce(derived == normalize_id(F.col("id")), F.lit(False)).alias("matches"),
    )


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listing ids per (source, raw district text), with
    exact row counts. HyperLogLog++ sketches merge map-side, so a hot group
    costs no more than a small one."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("source", "district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("url_id", 0.01).cast("double").alias("distinct_ids"),
    )


def listing_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings scraped more than once with a readable price: the number of those
    scrapes, the first and latest price (by arrival) and the change, to follow
    price drops. Scrapes without a readable price say nothing about it.

    Exact copies of a row (equal seq) count once. Two aggregation levels,
    each combined map-side, so a listing re-scraped very often costs no more
    than any other.
    """
    raw = _raw(spark, tables_dir).where(F.col("url_id").isNotNull())
    priced = raw.select(
        "source", "url_id", "seq", vn_price(F.col("price"), vn_area(F.col("area"))).alias("price")
    )
    per_row = priced.where("price > 0").groupBy("source", "url_id", "seq").agg(F.first("price").alias("price"))
    per_listing = per_row.groupBy("source", "url_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
    )
    return per_listing.where(F.col("scrapes") > 1).withColumns(
        {
            "price_change": F.col("last_price") - F.col("first_price"),
            "change_share": F.try_divide(F.col("last_price") - F.col("first_price"), F.col("first_price")),
        }
    )


# ---------------------------------------------------------------- cleaning stage


def normalize_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw listings, one table per source (written partitioned by source)."""
    out = new_run_dir(spark, "normalize_raw_listings")
    normalized = cleaning.normalize_listings(_raw(spark, tables_dir))
    return write_snapshot(normalized, f"{out}/normalized", partition_by=["source"])


def filter_valid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized listings with rooms, price, area and coordinates."""
    return cleaning.filter_valid(cleaning.normalize_listings(_raw(spark, tables_dir)))


def _trim(spark, tables_dir, approximate=False):
    valid = cleaning.filter_valid(cleaning.normalize_listings(_raw(spark, tables_dir)))
    return cleaning.trim_outliers(valid, approximate=approximate)


def trim_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listings left after the sequential price, bedroom and toilet
    limits; the limits and row counts are reported."""
    survivors, report = _trim(spark, tables_dir)
    write_report(spark, new_run_dir(spark, "trim_outliers"), "trim_limits", {"steps": report.steps})
    return survivors.select("seq", "source", "url_id", "price", "number_of_bedrooms", "number_of_toilets")


def approx_trim_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier limits from approximate quantiles, for inputs too large for
    exact ones, with the rows left after each step."""
    _, report = _trim(spark, tables_dir, approximate=True)
    return spark.createDataFrame(report.as_rows(), "step int, column_name string, limit double, rows_after bigint")


def _dictionary_inputs(spark, tables_dir):
    survivors, report = _trim(spark, tables_dir)
    existing = read_table(spark, tables_dir, "district_names")
    return survivors, existing, report


def build_district_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district dictionary extended with names first seen in cleaned rows,
    also written as `id: name` lines."""
    survivors, existing, _ = _dictionary_inputs(spark, tables_dir)
    out = new_run_dir(spark, "build_district_dictionary")
    dictionary = write_snapshot(cleaning.build_district_dictionary(survivors, existing), f"{out}/dictionary")
    write_dictionary(dictionary, f"{out}/district_mapping")
    return dictionary


def district_dictionary_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the extended dictionary as `id: name` lines and read it back."""
    survivors, existing, _ = _dictionary_inputs(spark, tables_dir)
    out = new_run_dir(spark, "district_dictionary_round_trip")
    write_dictionary(cleaning.build_district_dictionary(survivors, existing), f"{out}/district_mapping")
    return read_dictionary(spark, f"{out}/district_mapping")


def _clean_stage(spark, tables_dir, out):
    """Run the cleaning stage and write its clean table and dictionary."""
    raw = _raw(spark, tables_dir)
    existing = read_table(spark, tables_dir, "district_names")
    clean, dictionary, report = cleaning.clean_listings(raw, existing)
    clean = write_snapshot(clean, f"{out}/clean")
    dictionary = write_snapshot(dictionary, f"{out}/dictionary")
    write_dictionary(dictionary, f"{out}/district_mapping")
    write_report(spark, out, "trim_limits", {"steps": report.steps})
    return clean, dictionary


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning stage: normalize both sources, filter, trim outliers, type
    by title and number districts. Writes the clean table and dictionary."""
    clean, _ = _clean_stage(spark, tables_dir, new_run_dir(spark, "clean_listings"))
    return clean


# ---------------------------------------------------------------- load stage


def url_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing id to URL per site, from the crawl ledger, last crawl winning."""
    return loading.url_catalog(read_table(spark, tables_dir, "crawl_ledger"))


def _clean_and_catalog(spark, tables_dir, job):
    out = new_run_dir(spark, job)
    clean, _ = _clean_stage(spark, tables_dir, out)
    catalog = loading.url_catalog(read_table(spark, tables_dir, "crawl_ledger"))
    return out, clean, catalog


def orphan_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with no crawl-ledger entry; the load drops them."""
    _, clean, catalog = _clean_and_catalog(spark, tables_dir, "orphan_listings")
    return loading.orphan_listings(clean, catalog).select("seq", "source", "url_id")


def prepare_load(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Cleaned listings in the stored table's shape, one row per listing."""
    _, clean, catalog = _clean_and_catalog(spark, tables_dir, "prepare_load")
    return loading.prepare_load(clean, catalog, now)


def conform_listings(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Prepared rows checked against the table constraints: valid rows are
    written, rejects quarantined with their reason."""
    out, clean, catalog = _clean_and_catalog(spark, tables_dir, "conform_listings")
    checked = write_snapshot(loading.conform_reasons(loading.prepare_load(clean, catalog, now)), f"{out}/checked")
    write_snapshot(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/valid")
    write_snapshot(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked.select("url_id", "reason")


def merge_into_listings(current: DataFrame, batch: DataFrame, out: str) -> DataFrame:
    """Upsert `batch` into `current` and write the result as a new snapshot."""
    return write_snapshot(loading.upsert_listings(current, batch), f"{out}/listings")


def load_listings(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The daily load: clean, prepare, check, quarantine rejects, and upsert
    the valid rows into a new listings snapshot."""
    out, clean, catalog = _clean_and_catalog(spark, tables_dir, "load_listings")
    checked = write_snapshot(loading.conform_reasons(loading.prepare_load(clean, catalog, now)), f"{out}/checked")
    batch = checked.where(F.col("reason").isNull()).select(*LISTINGS_COLUMNS)
    rejects = write_snapshot(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    current = read_table(spark, tables_dir, "listings")
    result = merge_into_listings(current, batch, out)
    write_report(
        spark,
        out,
        "load_counts",
        {
            "clean_rows": clean.count(),
            "batch_rows": batch.count(),
            "rejected": rejects.count(),
            "listings_before": current.count(),
            "listings_after": result.count(),
        },
    )
    return result


def load_audit(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Row counts through the load by id shape and URL presence."""
    _, clean, catalog = _clean_and_catalog(spark, tables_dir, "load_audit")
    return loading.load_audit(clean, catalog, loading.prepare_load(clean, catalog, now))


def local_dry_run_summary(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """A dry-run load: the prepared rows are written to files instead of the
    table, and summarised as one JSON object."""
    out, clean, catalog = _clean_and_catalog(spark, tables_dir, "local_dry_run_summary")
    loaded = write_snapshot(loading.prepare_load(clean, catalog, now), f"{out}/loaded")
    summary = loading.load_summary(loaded)
    summary.write.mode("errorifexists").json(f"{out}/summary")
    return spark.read.schema(summary.schema).json(f"{out}/summary")


def raw_listing_tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw listings as headed tab-separated text and read them back
    under the declared schema."""
    out = new_run_dir(spark, "raw_listing_tsv_round_trip")
    raw = _raw(spark, tables_dir).select(*RAW_LISTING_SCHEMA.fieldNames())
    write_tsv(raw, f"{out}/raw_listings")
    return read_tsv(spark, f"{out}/raw_listings", RAW_LISTING_SCHEMA)


__all__ = [
    "parse_listing_areas", "parse_listing_prices", "parse_room_counts", "classify_legal_status",
    "encode_directions", "infer_property_types", "split_listing_addresses", "listing_ids_from_urls",
    "approx_distinct_listings", "listing_price_revisions", "normalize_raw_listings", "filter_valid_listings", "trim_outliers",
    "approx_trim_limits", "build_district_dictionary", "district_dictionary_round_trip",
    "clean_listings", "url_catalog", "orphan_listings", "prepare_load", "conform_listings",
    "merge_into_listings", "load_listings", "load_audit", "local_dry_run_summary",
    "raw_listing_tsv_round_trip",
]
