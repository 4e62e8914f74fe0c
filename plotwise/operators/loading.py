"""The load stage: cleaned rows to the stored listings table.

Cleaned rows get their URL from the crawl-ledger catalogue, are reduced to the
last row per listing, checked against the table's constraints and merged into
the current snapshot. Every per-key reduction is an aggregate (`max_by`), which
combines map-side, so one listing id holding a large share of the rows does not
land in a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.functions import id_kind, normalize_id
from plotwise.operators.common import ntz, source_rank
from plotwise.sources.schemas import LISTINGS_COLUMNS, LISTINGS_TEXT_LIMITS, URL_ID_MAX_LENGTH

# Ledger source ids of the two sites.
LEDGER_SOURCES = {1: "alpha", 3: "beta"}

_DOUBLE_COLUMNS = ["area", "price", "lat", "lon"]
_INT_COLUMNS = ["number_of_bedrooms", "number_of_toilets", "legal", "property_type_id", "district_id"]


def ledger_source(source_id):
    out = None
    for sid, name in LEDGER_SOURCES.items():
        out = F.when(source_id == sid, F.lit(name)) if out is None else out.when(source_id == sid, F.lit(name))
    return out


def url_catalog(ledger: DataFrame) -> DataFrame:
    """(source, url_id, url): the URL of the latest crawl (largest seq) of each
    listing id per site. Ids are normalised; status does not matter."""
    tagged = ledger.select(
        ledger_source(F.col("source_id")).alias("source"),
        normalize_id(F.col("id")).alias("url_id"),
        "url",
        "seq",
    ).where(F.col("source").isNotNull())
    return tagged.groupBy("source", "url_id").agg(F.max_by("url", "seq").alias("url"))


def catalog_by_id(catalog: DataFrame) -> DataFrame:
    """One catalogue row per url_id; should both sites hold an id, the later
    site in load order (beta) wins."""
    return (
        catalog.groupBy("url_id")
        .agg(F.max_by(F.struct("source", "url"), source_rank(F.col("source"))).alias("c"))
        .select("url_id", F.col("c.source").alias("source"), F.col("c.url").alias("url"))
    )


def orphan_listings(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean rows whose url_id has no catalogue row (the load drops them)."""
    return clean.join(catalog.select("url_id"), "url_id", "left_anti")


def dedup_keep_last(df: DataFrame, key: str, order) -> DataFrame:
    """The last row per `key` by `order` (a column or struct), nulls included.

    An aggregate rather than a window, so partial results combine before the
    shuffle and a hot key costs no more than any other.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), order).alias("_last"))
        .select(key, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Null or NaN numbers become the -1 sentinel."""
    fixes = {}
    for c in _DOUBLE_COLUMNS:
        if c in df.columns:
            fixes[c] = F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(-1.0)).otherwise(F.col(c))
    for c in _INT_COLUMNS:
        if c in df.columns:
            fixes[c] = F.coalesce(F.col(c), F.lit(-1))
    return df.withColumns(fixes)


def prepare_load(clean: DataFrame, catalog: DataFrame, now: dt.datetime) -> DataFrame:
    """Clean rows in the stored table's shape: last row per listing (alpha
    before beta, then seq), URL and source from the catalogue, rows without a
    catalogue entry dropped, available, stamped `now`."""
    last = dedup_keep_last(
        clean.withColumn("_order", F.struct(source_rank(F.col("source")).alias("r"), F.col("seq").alias("s"))),
        "url_id",
        F.col("_order"),
    ).drop("_order", "source")
    joined = last.join(catalog_by_id(catalog), "url_id", "inner")
    stamped = coerce_numeric(joined).withColumns(
        {
            "district_name": F.col("district"),
            "is_available": F.lit(True),
            "created_at": ntz(now),
            "updated_at": ntz(now),
        }
    )
    return stamped.select(*LISTINGS_COLUMNS)


def conform_reasons(prepared: DataFrame) -> DataFrame:
    """Prepared rows with `reason`: the first stored-table constraint they
    break, or null. Lengths count characters as stored."""
    repeated = (
        prepared.where(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .count()
        .where(F.col("count") > 1)
        .select("url_id", F.lit(True).alias("_repeated"))
    )
    flagged = prepared.join(repeated, "url_id", "left")
    reason = (
        F.when(F.col("url_id").isNull(), F.lit("url_id_null"))
        .when(F.length("url_id") > URL_ID_MAX_LENGTH, F.lit("url_id_too_long"))
        .when(F.col("_repeated"), F.lit("url_id_repeated"))
    )
    for column, limit, code in LISTINGS_TEXT_LIMITS:
        reason = reason.when(F.length(column) > limit, F.lit(code))
    return flagged.withColumn("reason", reason).drop("_repeated")


def upsert_listings(current: DataFrame, batch: DataFrame, keep_current: tuple[str, ...] = ("url",)) -> DataFrame:
    """Merge `batch` into `current` by url_id.

    New keys are inserted; existing keys take every batch column, nulls
    included, except those in `keep_current`, which keep the stored value
    (even a null). Keys absent from the batch are unchanged. Idempotent.
    A presence flag, not a null test, tells which side holds a key, because
    an incoming null must overwrite.
    """
    cols = [c for c in LISTINGS_COLUMNS if c != "url_id"]
    c = current.select("url_id", *[F.col(x).alias(f"c__{x}") for x in cols], F.lit(True).alias("_in_c"))
    b = batch.select("url_id", *[F.col(x).alias(f"b__{x}") for x in cols], F.lit(True).alias("_in_b"))
    merged = c.join(b, "url_id", "full_outer")
    out = [F.col("url_id")]
    for x in cols:
        if x in keep_current:
            out.append(F.when(F.col("_in_c"), F.col(f"c__{x}")).otherwise(F.col(f"b__{x}")).alias(x))
        else:
            out.append(F.when(F.col("_in_b"), F.col(f"b__{x}")).otherwise(F.col(f"c__{x}")).alias(x))
    return merged.select(*out)


def load_audit(clean: DataFrame, catalog: DataFrame, prepared: DataFrame) -> DataFrame:
    """Row counts by stage ('clean', 'joined', 'deduped') and id shape."""
    per_id = clean.groupBy("url_id").agg(F.count(F.lit(1)).alias("n"))
    clean_counts = per_id.groupBy(id_kind(F.col("url_id")).alias("id_kind")).agg(
        F.sum("n").alias("rows"), F.lit(0).cast("bigint").alias("with_url")
    )
    joined = per_id.join(catalog_by_id(catalog), "url_id", "inner")
    joined_counts = joined.groupBy(id_kind(F.col("url_id")).alias("id_kind")).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("url").isNotNull(), F.col("n")).otherwise(0)).alias("with_url")
    )
    deduped_counts = prepared.groupBy(id_kind(F.col("url_id")).alias("id_kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("url").alias("with_url")
    )
    parts = [("clean", clean_counts), ("joined", joined_counts), ("deduped", deduped_counts)]
    out = None
    for stage, df in parts:
        tagged = df.select(
            F.lit(stage).alias("stage"), "id_kind", F.col("rows").cast("bigint"), F.col("with_url").cast("bigint")
        )
        out = tagged if out is None else out.unionByName(tagged)
    return out


def load_summary(loaded: DataFrame) -> DataFrame:
    """One row: listing count, distinct districts and types, mean price and
    area, and rows per source as a map.

    Each figure is a row of its own that the last step puts together; distinct names
    are counted over tasks and never gathered.
    """
    distinct = lambda column, name: loaded.select(column).distinct().agg(F.count(column).alias(name))
    per_source = loaded.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    entries = F.collect_list(F.struct(F.coalesce(F.col("source"), F.lit("null")), F.col("n").cast("bigint")))
    parts = [
        loaded.agg(F.count(F.lit(1)).alias("total_listings"), F.avg("price").alias("avg_price"), F.avg("area").alias("avg_area")),
        distinct("district_name", "unique_districts"),
        distinct("property_type", "unique_property_types"),
        per_source.agg(F.map_from_entries(entries).alias("by_source")),
    ]
    together = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    columns = ["total_listings", "unique_districts", "unique_property_types", "avg_price", "avg_area", "by_source"]
    return together.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def latest_checks(classified: DataFrame) -> DataFrame:
    """The check with the largest seq per url_id: (url_id, status, is_available)."""
    return (
        classified.groupBy("url_id")
        .agg(F.max_by(F.struct("status", "is_available"), "seq").alias("c"))
        .select("url_id", F.col("c.status").alias("status"), F.col("c.is_available").alias("check_available"))
    )


def apply_availability(current: DataFrame, classified: DataFrame, now: dt.datetime) -> DataFrame:
    """Listings marked available that have a check take the latest check's
    availability and `updated_at = now`; every other row is unchanged.
    Checks of unknown ids are ignored."""
    latest = latest_checks(classified)
    joined = current.join(latest, "url_id", "left")
    hit = (F.col("is_available") == F.lit(True)) & F.col("status").isNotNull()
    return joined.withColumns(
        {
            "is_available": F.when(hit, F.col("check_available")).otherwise(F.col("is_available")),
            "updated_at": F.when(hit, ntz(now)).otherwise(F.col("updated_at")),
            "_checked": hit,
        }
    ).select(*LISTINGS_COLUMNS, "_checked")
