"""How far new listings have moved from those that a price model learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.operators.common import ntz
from plotwise.operators.quantiles import value_ranks

BINNED = ["area", "lat", "lon", "price"]
COUNTED = ["number_of_bedrooms", "number_of_toilets", "legal", "district", "property_type_id"]
BINS = 10
LEAST_SHARE = 0.0001


def _bin_edges(past: DataFrame) -> DataFrame:
    """`feature, edges`: for each k below ten, the smallest value with k tenths of the rows
    at or below it."""
    ranks = value_ranks(past.where(F.col("feature").isin(BINNED)), "value", ["feature"], weight="n")
    reached = (F.col("below") + F.col("same")) * BINS
    edges = [F.min(F.when(reached >= F.col("rows") * k, F.col("value"))) for k in range(1, BINS)]
    return ranks.groupBy("feature").agg(F.array(*edges).alias("edges"))


def feature_drift(rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """`month, feature, listings, drift`: the population stability index of each feature in
    each month from `cutoff` on, against all rows created before. `rows` are training rows
    with `created_at`; those without one are left out, and without past rows there is no
    result. All work after the first count is on distinct values."""
    month = F.when(F.col("created_at") >= ntz(cutoff), F.trunc(F.to_date("created_at"), "month"))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in [*BINNED, *COUNTED]]
    counts = (
        rows.where("created_at is not null")
        .select(month.alias("month"), F.explode(F.array(*values)).alias("v"))
        .groupBy("month", "v.feature", "v.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # one row for each of the few binned features
    edges = F.broadcast(_bin_edges(counts.where("month is null")))
    bin_of = F.when(F.col("edges").isNotNull(), F.size(F.filter("edges", lambda e: e < F.col("value"))).cast("double")).otherwise(F.col("value"))
    bins = counts.join(edges, "feature", "left").groupBy("month", "feature", bin_of.alias("bin")).agg(F.sum("n").alias("n"))
    past, new = bins.where("month is null").drop("month"), bins.where("month is not null")
    past_rows = past.groupBy("feature").agg(F.sum("n").alias("past_rows"))
    months = new.groupBy("feature", "month").agg(F.sum("n").alias("listings")).join(past_rows, "feature")
    none = F.lit(0).cast("bigint")
    both = months.join(past, "feature").select("month", "feature", "bin", F.col("n").alias("before"), none.alias("now")).unionByName(
        new.select("month", "feature", "bin", none.alias("before"), F.col("n").alias("now"))
    )
    shares = both.groupBy("month", "feature", "bin").agg(F.sum("before").alias("before"), F.sum("now").alias("now")).join(months, ["month", "feature"])
    p = F.greatest(F.col("before") / F.col("past_rows"), F.lit(LEAST_SHARE))
    q = F.greatest(F.col("now") / F.col("listings"), F.lit(LEAST_SHARE))
    return shares.groupBy("month", "feature", "listings").agg(F.sum((q - p) * F.log(q / p)).alias("drift"))
