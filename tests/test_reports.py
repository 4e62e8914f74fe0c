"""Report and table jobs against their reference SQL, plus worked cases."""

import os

import pytest
from pyspark.sql import functions as F

from plotwise.operators import reports
from plotwise.plans import reports as report_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_market_report_writes_ten_datasets(spark, folder):
    manifest = report_jobs.market_report(spark, folder).collect()
    assert len(manifest) == 10
    by_name = {r.dataset: r.rows for r in manifest}
    assert by_name["price_histogram"] == 50
    assert by_name["points"] == report_jobs.report_base(spark, folder).count()


def test_histogram_closes_last_bin(spark):
    base = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "price double").select(
        F.col("price"), F.col("price").alias("area")
    )
    hist = reports.value_histograms(base.withColumn("area", F.lit(1.0)), bins=2)
    got = {r.bin: r["count"] for r in hist.where("measure = 'price'").collect()}
    assert got == {0: 1, 1: 2}


def test_pivot_is_mean_of_ratios(spark):
    rows = [("D", 2.0, 20.0, 1), ("D", 3.0, 60.0, 1)]
    base = spark.createDataFrame(rows, "district_name string, price double, area double, property_type_id int")
    row = reports.price_per_area_pivot(base).collect()[0]
    assert row.type_1 == pytest.approx(75.0)
    assert row.type_0 == 0.0


def test_centroid_counts_closing_vertex(spark):
    df = spark.createDataFrame(
        [("f", 0, "X", "Polygon", "[[[0,0],[2,0],[2,2],[0,2],[0,0]]]"), ("f", 1, "Y", "Point", "[1,2]")],
        "shape_file string, position int, district_name string, geometry_type string, coordinates string",
    )
    got = reports.boundary_centroids(df).collect()
    assert len(got) == 1
    assert (got[0].label_lon, got[0].label_lat) == pytest.approx((0.8, 0.8))


def test_report_base_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1.0,)], "area double")
    with pytest.raises(reports.ReportInputError):
        reports.report_base(df)
