"""The cleaning stage: raw scraped text to typed, filtered, trimmed listings.

normalize -> union of sources -> filter_valid -> trim_outliers -> property type
-> district numbering. Quantile limits are global and sequential, and are taken
before listings are deduplicated, so repeated rows weigh in them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.functions import (
    classify_legal,
    direction_mask,
    lenient_double,
    property_type_of_title,
    room_count,
    vn_area,
    vn_price,
    vn_width,
)
from plotwise.operators.common import consecutive_ids, first_scalar, sized, source_rank
from plotwise.operators.quantiles import exact_quantiles

NORMALIZED_COLUMNS = [
    "seq", "source", "url_id", "title", "area", "width", "price", "number_of_bedrooms",
    "number_of_toilets", "legal", "direction", "furniture", "lat", "lon", "address",
    "district", "province",
]
VALID_COLUMNS = [
    "seq", "source", "url_id", "title", "area", "price", "number_of_bedrooms",
    "number_of_toilets", "legal", "lat", "lon", "district", "province",
]
CLEAN_COLUMNS = VALID_COLUMNS + ["property_type", "property_type_id", "district_id"]

# Outlier steps of the cleaning stage: (column, quantile), applied in order.
TRIM_STEPS = [("price", 0.90), ("number_of_bedrooms", 0.95), ("number_of_toilets", 0.95)]


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Typed area, width, price, room counts, legal code and direction mask.
    No row is dropped; the other columns pass through as text."""
    # Area is computed in its own projection: the price rule reads it twice,
    # and Catalyst keeps a projection separate rather than duplicate it.
    with_area = raw.withColumn("area", vn_area(F.col("area")))
    return with_area.select(
        "seq", "source", "url_id", "title", "area",
        vn_width(F.col("width")).alias("width"),
        vn_price(F.col("price"), F.col("area")).alias("price"),
        room_count(F.col("number_of_bedrooms")).alias("number_of_bedrooms"),
        room_count(F.col("number_of_toilets")).alias("number_of_toilets"),
        classify_legal(F.col("legal")).alias("legal"),
        direction_mask(F.col("direction")).alias("direction"),
        "furniture", "lat", "lon", "address", "district", "province",
    )


def filter_valid(normalized: DataFrame) -> DataFrame:
    """Rows with non-zero rooms, price and area and readable coordinates; the
    columns not used downstream are dropped."""
    typed = normalized.withColumns(
        {"lat": lenient_double(F.col("lat")), "lon": lenient_double(F.col("lon"))}
    )
    return typed.where(
        (F.col("number_of_bedrooms") != 0)
        & (F.col("number_of_toilets") != 0)
        & (F.col("price") != 0)
        & (F.col("area") != 0)
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).select(*VALID_COLUMNS)


@dataclass
class TrimReport:
    """Limits and surviving row counts of the outlier steps."""

    steps: list[dict] = field(default_factory=list)
    cached: DataFrame | None = None

    def release(self) -> None:
        """Free the rows cached for trimming, once its results are written."""
        if self.cached is not None:
            self.cached.unpersist()

    def as_rows(self) -> list[tuple]:
        return [(i + 1, s["column"], s["limit"], s["rows_after"]) for i, s in enumerate(self.steps)]


def trim_counts(valid: DataFrame) -> DataFrame:
    """`price, number_of_bedrooms, number_of_toilets, listings`: how many rows have the
    same values. All limits follow from it, and tables of separate batches add up."""
    return valid.groupBy(*[column for column, _ in TRIM_STEPS]).agg(F.count(F.lit(1)).alias("listings"))


def trim_outliers(
    valid: DataFrame,
    steps: list[tuple[str, float]] | None = None,
    approximate: bool = False,
    accuracy: int = 100_000,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, TrimReport]:
    """Keep rows at or below each step's quantile limit, step by step.

    Each limit is the linearly interpolated quantile over the previous step's
    survivors. Limits come from one table of counts (see `trim_counts`, made here
    unless given), so the rows are read once for all of them; with
    `approximate=True` they come from `percentile_approx` (a rank error of at most
    1/accuracy) on the rows themselves.

    Only the scalar limits reach the driver; they filter as literals.
    """
    steps = steps or TRIM_STEPS
    current = valid.persist(StorageLevel.MEMORY_AND_DISK)
    report = TrimReport(cached=current)
    if not approximate:
        counts = (trim_counts(current) if counts is None else counts).persist(StorageLevel.MEMORY_AND_DISK)
    left = counts
    for column, q in steps:
        if approximate:
            limit = first_scalar(current.agg(F.percentile_approx(F.col(column), q, accuracy).cast("double")))
        else:
            limit = first_scalar(exact_quantiles(left, column, [q], weight="listings").select("value"))
        within = F.col(column) <= F.lit(limit) if limit is not None else F.lit(False)
        current = current.where(within)
        if approximate:
            rows_after = current.count()
        else:
            left = left.where(within)
            rows_after = first_scalar(left.agg(F.coalesce(F.sum("listings"), F.lit(0))))
        report.steps.append({"column": column, "quantile": q, "limit": limit, "rows_after": rows_after})
    if counts is not None:
        counts.unpersist()
    return current, report


def build_district_dictionary(survivors: DataFrame, existing: DataFrame) -> DataFrame:
    """Existing entries keep their ids; district texts not yet present get the
    next ids in order of first appearance (alpha before beta, then seq).

    Names compare exactly. Null districts get no entry. New names are
    numbered by a distributed range sort, not a single-partition window.
    """
    firsts = (
        survivors.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.min(F.struct(source_rank(F.col("source")).alias("r"), F.col("seq").alias("s"))).alias("first_seen"))
    )
    known = existing.select(F.col("district_name").alias("district"))
    new = firsts.join(sized(known), "district", "left_anti")
    top = first_scalar(existing.agg(F.max("district_id")))
    start = 0 if top is None else int(top) + 1
    numbered = consecutive_ids(new, ["first_seen", "district"], start, "district_id").select(
        F.col("district_id").cast("int"),
        F.col("district").alias("district_name"),
        F.lit(True).alias("is_new"),
    )
    return existing.select(
        F.col("district_id").cast("int"), "district_name", F.lit(False).alias("is_new")
    ).unionByName(numbered)


def type_and_number(survivors: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the property type from the title and the district id (-1 for null)."""
    label, code = property_type_of_title(F.col("title"))
    dim = dictionary.select(F.col("district_name").alias("district"), F.col("district_id"))
    typed = survivors.withColumns({"property_type": label, "property_type_id": code})
    joined = typed.join(sized(dim), "district", "left")
    return joined.withColumn("district_id", F.coalesce(F.col("district_id"), F.lit(-1))).select(*CLEAN_COLUMNS)


def clean_valid(valid: DataFrame, existing_dictionary: DataFrame, counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, TrimReport]:
    """The cleaning of rows that are typed and valid already: (clean rows, extended
    dictionary, trim report)."""
    survivors, report = trim_outliers(valid, counts=counts)
    dictionary = build_district_dictionary(survivors, existing_dictionary).persist()
    return type_and_number(survivors, dictionary), dictionary, report


def clean_listings(raw: DataFrame, existing_dictionary: DataFrame) -> tuple[DataFrame, DataFrame, TrimReport]:
    """The whole cleaning stage: (clean rows, extended dictionary, trim report)."""
    return clean_valid(filter_valid(normalize_listings(raw)), existing_dictionary)
