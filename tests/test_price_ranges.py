"""Price ranges hold about four prices in five and depend on nothing they shouldn't."""

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from plotwise.operators import price_ranges


@pytest.fixture(scope="module")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_unknown_kinds_of_listings_get_the_range_of_all(spark):
    rows = spark.range(300).select(
        F.lit(1).alias("district"), F.lit(1).alias("property_type_id"), F.lit(10.0).alias("area"), (F.col("id") + 1.0).alias("price")
    )
    ranges = price_ranges.fit_price_ranges(rows)
    asked = spark.createDataFrame([(1, 1, 10.0), (9, None, 10.0), (None, 1, 20.0)], "district int, property_type_id int, area double")
    found = [(round(r.low, 6), round(r.high, 6)) for r in price_ranges.price_ranges(asked, ranges).orderBy("area").collect()]
    assert found == [(30.9, 270.1), (30.9, 270.1), (61.8, 540.2)]
