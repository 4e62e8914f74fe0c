"""Testing a price model on listings newer than those it learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.operators.common import ntz
from plotwise.operators.quantiles import exact_quantiles

FEATURES = ["log_area", "number_of_bedrooms", "number_of_toilets", "legal", "lat", "lon", "property_type_id", "log_rate"]
# A price further than this factor from its district's usual one is as good as mistyped.
LARGEST_FACTOR = 8.0


def usual_rates(rows: DataFrame) -> tuple[DataFrame, float]:
    """The median price per area of each district (`district, rate`) and of all rows."""
    ratios = rows.select("district", (F.col("price") / F.col("area")).alias("ratio"))
    overall = exact_quantiles(ratios, "ratio", [0.5]).first()
    if overall is None:
        raise ValueError("no listing is older than the cut-off, so there is nothing to learn from")
    return exact_quantiles(ratios, "ratio", [0.5], ["district"]).select("district", F.col("value").alias("rate")), overall["value"]


def estimates_after(rows: DataFrame, cut_off: dt.datetime, seed: int = 42) -> DataFrame:
    """`url_id, month, price, predicted_price, usual_price` of the listings created from
    `cut_off` on, by a model fitted on the older ones alone.

    A random forest learns by which factor a listing differs from its area times its
    district's median price per area, which is also its `usual_price`. The factor is
    bounded, so that mistyped prices count as dear or cheap ones only.
    """
    older = rows.where(F.col("created_at") < ntz(cut_off))
    rates, overall = usual_rates(older)

    def described(some: DataFrame) -> DataFrame:
        rated = some.join(rates, "district", "left").withColumn("rate", F.coalesce("rate", F.lit(overall)))
        rated = rated.withColumns({"log_area": F.log("area"), "log_rate": F.log("rate"), "usual_price": F.col("area") * F.col("rate")})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)

    bound = F.log(F.lit(LARGEST_FACTOR))
    factor = F.greatest(-bound, F.least(bound, F.log(F.col("price") / F.col("usual_price"))))
    forest = RandomForestRegressor(labelCol="factor", numTrees=40, maxDepth=8, minInstancesPerNode=5, subsamplingRate=0.7, seed=seed)
    model = forest.fit(described(older).withColumn("factor", factor))
    return model.transform(described(rows.where(F.col("created_at") >= ntz(cut_off)))).select(
        "url_id", F.trunc("created_at", "month").alias("month"), "price",
        (F.col("usual_price") * F.exp("prediction")).alias("predicted_price"), "usual_price",
    )


def monthly_errors(estimates: DataFrame) -> DataFrame:
    """`month, listings, median_error`, the error as a share of the price."""
    errors = estimates.withColumn("error", F.abs(F.col("predicted_price") - F.col("price")) / F.col("price"))
    medians = exact_quantiles(errors, "error", [0.5], ["month"]).select("month", F.col("value").alias("median_error"))
    return errors.groupBy("month").agg(F.count("error").alias("listings")).join(medians, "month")
