"""Market-report datasets over the listings table.

All reports start from one base of usable rows (`report_base`), which callers
persist once and share. Every dataset is an aggregate whose output is bounded
by the number of districts, types, legal codes or bins, except the row-level
point series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotwise.functions import legal_report_label, merge_district_halves, normalize_id, price_per_area
from plotwise.operators.common import sized
from plotwise.operators.loading import ledger_source
from plotwise.operators.quantiles import exact_quantiles

REPORT_REQUIRED = ["area", "price", "lat", "lon", "district_name", "property_type", "property_type_id"]
REPORT_COLUMNS = [
    "url_id", "title", "area", "price", "legal", "lat", "lon", "district_name", "property_type", "property_type_id",
]
HISTOGRAM_BINS = 50
PROPERTY_TYPE_IDS = [0, 1, 2, 3, 4]


class ReportInputError(ValueError):
    """The listings table cannot feed the reports."""


def report_base(listings: DataFrame, check_rows: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows usable for reports: required columns present and non-null;
    sentinels and unavailable listings stay; district halves merged. `extra`
    names further columns to keep."""
    missing = [c for c in REPORT_REQUIRED if c not in listings.columns]
    if missing:
        raise ReportInputError(f"listings lack columns {missing}")
    present = F.lit(True)
    for c in REPORT_REQUIRED:
        present = present & F.col(c).isNotNull()
    base = listings.where(present).withColumn(
        "district_name", merge_district_halves(F.col("district_name"))
    )
    base = base.select(*REPORT_COLUMNS, *extra)
    if check_rows and base.isEmpty():
        raise ReportInputError("no listing rows usable for reports")
    return base


def category_distribution(base: DataFrame) -> DataFrame:
    """Count, share and rank of each value of property type, district and
    legal label. One scan: each row contributes one (dimension, value) pair per
    dimension, and the grouping output is as small as the value sets."""
    pairs = base.select(
        F.inline(
            F.array(
                F.struct(F.lit("property_type").alias("dimension"), F.col("property_type").alias("value")),
                F.struct(F.lit("district").alias("dimension"), F.col("district_name").alias("value")),
                F.struct(F.lit("legal").alias("dimension"), legal_report_label(F.col("legal")).alias("value")),
            )
        )
    )
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    by_dim = Window.partitionBy("dimension")
    ranked = Window.partitionBy("dimension").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "dimension",
        "value",
        "count",
        (F.col("count") / F.sum("count").over(by_dim)).alias("share"),
        F.row_number().over(ranked).alias("position"),
    )


def _measures(base: DataFrame) -> DataFrame:
    return base.select(
        F.inline(
            F.array(
                F.struct(F.lit("price").alias("measure"), F.col("price").alias("v")),
                F.struct(F.lit("area").alias("measure"), F.col("area").alias("v")),
                F.struct(
                    F.lit("price_per_area").alias("measure"),
                    price_per_area(F.col("price"), F.col("area")).alias("v"),
                ),
            )
        )
    ).where(F.col("v").isNotNull())


def value_histograms(base: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over [min, max] per measure with counts and shares.

    Bin i holds min + i*w <= v < min + (i+1)*w; the last bin also holds max.
    A measure whose min equals max gets one bin. Per-measure bounds are a
    three-row table joined back by measure (broadcast), not a cross product.
    """
    values = _measures(base)
    stats = values.groupBy("measure").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    joined = values.join(F.broadcast(stats), "measure")
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    # Settle the floating-point edge cases against the bin definition itself.
    adjusted = (
        F.when(F.col("v") < F.col("lo") + guess * F.col("w"), guess - 1)
        .when(F.col("v") >= F.col("lo") + (guess + 1) * F.col("w"), guess + 1)
        .otherwise(guess)
    )
    binned = joined.select(
        "measure",
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(adjusted, F.lit(0)), F.lit(bins - 1))).alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    frame = stats.select(
        "measure", "lo", "w", "n",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    return frame.join(counts, ["measure", "bin"], "left").select(
        "measure",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("n")).alias("share"),
    )


def posting_dates(ledger: DataFrame) -> DataFrame:
    """`source, url_id, posted_date`: each listing's date from its latest crawl that
    has one."""
    crawls = ledger.where(F.col("posted_date").isNotNull()).select(
        ledger_source(F.col("source_id")).alias("source"), normalize_id(F.col("id")).alias("url_id"), "posted_date", "seq"
    )
    return crawls.groupBy("source", "url_id").agg(F.max_by("posted_date", "seq").alias("posted_date"))


def district_price_trend(base: DataFrame, dates: DataFrame) -> DataFrame:
    """Listings and their exact median price per m² (million VND) by district and
    month of posting. `base` has `source`; listings without a posting date or a
    positive, finite price and area are left out."""
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("price", "area")]
    priced = base.where(usable[0] & usable[1]).join(dates, ["source", "url_id"]).select(
        "district_name", F.trunc("posted_date", "month").alias("month"), (F.col("price") * 1000 / F.col("area")).alias("per_m2")
    )
    medians = exact_quantiles(priced, "per_m2", [0.5], ["district_name", "month"])
    counts = priced.groupBy("district_name", "month").agg(F.count(F.lit(1)).alias("listings"))
    return counts.join(medians, ["district_name", "month"]).select(
        "district_name", "month", "listings", F.col("value").alias("median_price_per_m2")
    )


def avg_price_by_district(base: DataFrame, allowed: DataFrame) -> DataFrame:
    """Mean price and row count of each district on the allow-list."""
    names = allowed.select(F.col("district_name")).distinct()
    kept = base.join(sized(names), "district_name", "left_semi")
    return kept.groupBy("district_name").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listings")
    )


def price_per_area_pivot(base: DataFrame) -> DataFrame:
    """District x property type: mean of the row-level price per m² (million
    VND), 0 for empty cells, rounded half-to-even to 2 decimals, sorted by
    district."""
    ratios = base.where(F.col("area") != 0).withColumn("r", price_per_area(F.col("price"), F.col("area")))
    pivot = ratios.groupBy("district_name").pivot("property_type_id", PROPERTY_TYPE_IDS).agg(F.avg("r"))
    return pivot.select(
        "district_name",
        *[F.bround(F.coalesce(F.col(str(t)), F.lit(0.0)), 2).alias(f"type_{t}") for t in PROPERTY_TYPE_IDS],
    ).orderBy("district_name")


def point_series(base: DataFrame) -> DataFrame:
    """Row-level points for the price-area scatter and the listing map."""
    return base.select("url_id", "property_type", "area", "price", "lat", "lon", "title", "district_name")


# ---------------------------------------------------------------- boundaries

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def read_boundaries(shapes: DataFrame) -> DataFrame:
    """One row per boundary feature, with its position in the file."""
    exploded = shapes.select("shape_file", F.posexplode("features").alias("position", "f"))
    return exploded.select(
        "shape_file",
        F.col("position").cast("int"),
        F.col("f.properties.Ten_Tinh").alias("province"),
        F.col("f.properties.Ten_Huyen").alias("district_ascii"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def select_boundaries(features: DataFrame, points: DataFrame, province: str) -> DataFrame:
    """Features of one province, their ASCII names title-cased and mapped to
    the accented district names of the allow-list."""
    kept = features.where(F.col("province") == province).withColumn("title_name", F.initcap("district_ascii"))
    aliases = points.select(F.col("ascii_name").alias("title_name"), "district_name")
    return kept.join(sized(aliases), "title_name", "left")


def boundary_centroids(selected: DataFrame) -> DataFrame:
    """Label point of each feature: the mean vertex of its first outer ring
    (closing vertex included). Other geometry types give no row."""
    ring = (
        F.when(F.col("geometry_type") == "Polygon", F.from_json("coordinates", _POLYGON)[0])
        .when(F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", _MULTIPOLYGON)[0][0])
    )
    with_ring = selected.withColumn("ring", ring).where(F.col("ring").isNotNull() & (F.size("ring") > 0))
    return with_ring.select(
        "shape_file", "position", "district_name", _ring_mean(0).alias("label_lon"), _ring_mean(1).alias("label_lat")
    )


def _ring_mean(i: int):
    """Mean of coordinate `i` over the vertices of column `ring`."""
    return F.aggregate("ring", F.lit(0.0), lambda acc, p: acc + p[i]) / F.size("ring")


def district_choropleth(selected: DataFrame, averages: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every selected feature with its district's mean price and label point."""
    avg = averages.select("district_name", "avg_price", "listings")
    labels = centroids.select("shape_file", "position", "label_lon", "label_lat")
    # The averages hold at most one row per allow-listed district.
    return (
        selected.join(F.broadcast(avg), "district_name", "left")
        .join(labels, ["shape_file", "position"], "left")
        .select(
            "shape_file", "position", "district_name", "geometry_type", "avg_price", "listings", "label_lon", "label_lat"
        )
    )
