"""Market-report jobs over the stored listings table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.operators import places, reports
from plotwise.sources import new_run_dir, read_table, write_snapshot

# Province whose boundary features the district map draws.
REPORT_PROVINCE = "Ha Noi"


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_base(read_table(spark, tables_dir, "listings"))


def report_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows usable for market reports, district halves merged."""
    return _base(spark, tables_dir)


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of listings per property type, district and legal label."""
    return reports.category_distribution(_base(spark, tables_dir))


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin histograms of price, area and price per m²."""
    return reports.value_histograms(_base(spark, tables_dir))


def avg_price_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listing price of each allow-listed district."""
    return reports.avg_price_by_district(_base(spark, tables_dir), read_table(spark, tables_dir, "district_points"))


def district_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median price per m² of each district, by posting date."""
    base = reports.report_base(read_table(spark, tables_dir, "listings"), extra=("source",))
    return reports.district_price_trend(base, reports.posting_dates(read_table(spark, tables_dir, "crawl_ledger")))


def price_per_area_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District by property-type table of mean price per m²."""
    return reports.price_per_area_pivot(_base(spark, tables_dir))


def point_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level scatter and map points, written partitioned by property type."""
    out = new_run_dir(spark, "point_series")
    points = reports.point_series(_base(spark, tables_dir))
    return write_snapshot(points, f"{out}/points", partition_by=["property_type"])


def read_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of the stored boundary file."""
    return reports.read_boundaries(read_table(spark, tables_dir, "district_shapes"))


def _selected(spark, tables_dir, province):
    features = reports.read_boundaries(read_table(spark, tables_dir, "district_shapes"))
    return reports.select_boundaries(features, read_table(spark, tables_dir, "district_points"), province)


def select_boundaries(spark: SparkSession, tables_dir: str, province: str = REPORT_PROVINCE) -> DataFrame:
    """Boundary features of one province with accented district names."""
    return _selected(spark, tables_dir, province).select(
        "shape_file", "position", "title_name", "district_name", "geometry_type"
    )


def boundary_centroids(spark: SparkSession, tables_dir: str, province: str = REPORT_PROVINCE) -> DataFrame:
    """Label point of each selected boundary feature."""
    return reports.boundary_centroids(_selected(spark, tables_dir, province))


def district_choropleth(spark: SparkSession, tables_dir: str, province: str = REPORT_PROVINCE) -> DataFrame:
    """Mean listing price and label point per boundary feature."""
    selected = _selected(spark, tables_dir, province)
    averages = reports.avg_price_by_district(_base(spark, tables_dir), read_table(spark, tables_dir, "district_points"))
    return reports.district_choropleth(selected, averages, reports.boundary_centroids(selected))


def verify_listing_districts(spark: SparkSession, tables_dir: str, province: str = REPORT_PROVINCE) -> DataFrame:
    """The district each listing is filed under beside the one its point lies in."""
    listings, names = read_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "district_names")
    return places.locate_listings(listings, names, _selected(spark, tables_dir, province))


def listing_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing map summed up in tiles, written partitioned by zoom level."""
    tiles = places.map_tiles(reports.point_series(_base(spark, tables_dir)))
    return write_snapshot(tiles, f"{new_run_dir(spark, 'listing_map_tiles')}/tiles", partition_by=["zoom"])


def market_report(spark: SparkSession, tables_dir: str, province: str = REPORT_PROVINCE) -> DataFrame:
    """The report endpoint: all ten datasets from one persisted base, each
    written under the run folder. Returns the manifest: one row per dataset
    with its row count and path."""
    out = new_run_dir(spark, "market_report")
    base = _base(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    points_table = read_table(spark, tables_dir, "district_points")
    distribution = reports.category_distribution(base).persist()
    histograms = reports.value_histograms(base).persist()
    averages = reports.avg_price_by_district(base, points_table).persist()
    selected = _selected(spark, tables_dir, province)
    datasets = {
        "type_distribution": distribution.where(F.col("dimension") == "property_type"),
        "district_distribution": distribution.where(F.col("dimension") == "district"),
        "legal_distribution": distribution.where(F.col("dimension") == "legal"),
        "price_histogram": histograms.where(F.col("measure") == "price"),
        "area_histogram": histograms.where(F.col("measure") == "area"),
        "price_per_area_histogram": histograms.where(F.col("measure") == "price_per_area"),
        "avg_price_by_district": averages,
        "price_per_area_pivot": reports.price_per_area_pivot(base),
        "points": reports.point_series(base),
        "choropleth": reports.district_choropleth(selected, averages, reports.boundary_centroids(selected)),
    }
    manifest = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        if name == "points":
            df.write.partitionBy("property_type").parquet(path)
        else:
            df.write.parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    base.unpersist()
    return spark.createDataFrame(manifest, "dataset string, rows bigint, path string")
