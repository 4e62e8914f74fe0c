"""Table profiles: null counts, column statistics, previews and per-district
market summaries. Each is a single aggregation pass over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.functions import price_per_area
from plotwise.operators.common import sized
from plotwise.operators.quantiles import exact_quantiles

DESCRIBED_COLUMNS = ["area", "price", "number_of_bedrooms", "number_of_toilets", "legal", "lat", "lon"]


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: all rows and null rows (NaN and
    sentinels are values, not nulls). One aggregate computes every count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    long = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("nulls"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )
    return long.orderBy("ordinal").drop("ordinal")


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns
    over their non-null values. Quartiles are exact, linearly interpolated."""
    columns = columns or DESCRIBED_COLUMNS
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("v").isNotNull())
    stats = long.groupBy("ordinal", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = (
        exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["ordinal", "column_name"])
        .groupBy("ordinal", "column_name")
        .pivot("qi", [0, 1, 2])
        .agg(F.first("value"))
    )
    return stats.join(quartiles, ["ordinal", "column_name"], "left").select(
        "column_name", "count", "mean", "std", "min",
        F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75"), "max",
        "ordinal",
    ).orderBy("ordinal").drop("ordinal")


def table_preview(df: DataFrame, name: str, key: str, numeric_key: bool = False, n: int = 5) -> DataFrame:
    """Row count, column names and Spark types, and the `n` smallest keys as
    text. The keys come from a distributed top-n; only n values are sorted
    in the final step."""
    rows = df.count()
    smallest = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).orderBy("k").limit(n)
    keys = smallest.agg(F.array_sort(F.collect_list("k")).alias("keys"))
    return keys.select(
        F.lit(name).alias("table_name"),
        F.lit(rows).cast("bigint").alias("row_count"),
        F.array(*[F.lit(c) for c, _ in df.dtypes]).alias("column_names"),
        F.array(*[F.lit(t) for _, t in df.dtypes]).alias("column_types"),
        F.transform("keys", lambda k: k.cast("string")).alias("preview_keys"),
    )


def district_market_summary(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Per district: stored and available listings, available share, and over
    available rows with positive price and area, the mean price and median
    price per m²."""
    priced = (F.col("is_available") == F.lit(True)) & (F.col("price") > 0) & (F.col("area") > 0)
    per = listings.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("is_available") == F.lit(True)).alias("available"),
        F.avg(F.when(priced, F.col("price"))).alias("mean_price"),
    )
    ratios = listings.where(priced).select("district_id", price_per_area(F.col("price"), F.col("area")).alias("ppa"))
    medians = exact_quantiles(ratios, "ppa", [0.5], by=["district_id"]).select(
        F.col("district_id").alias("_d"), F.col("value").alias("median_price_per_m2")
    )
    per = per.join(medians, per["district_id"].eqNullSafe(medians["_d"]), "left").drop("_d")
    dim = names.select("district_id", "district_name")
    return per.join(sized(dim), "district_id", "left").select(
        "district_id", "district_name", "listings", "available",
        (F.col("available") / F.col("listings")).alias("available_share"),
        "mean_price", "median_price_per_m2",
    )


def latest_model_run(runs: DataFrame) -> DataFrame:
    """Per model name: the latest run (highest version, then later start, then
    larger run id) and the production run chosen the same way among runs in
    stage Production. Exact repeats of a run count once."""
    distinct = runs.dropDuplicates(["run_id"])
    order = F.struct("version", "started_at", "run_id")
    prod = F.col("stage") == "Production"
    per = distinct.groupBy("name").agg(
        F.max_by(F.struct("run_id", "version"), order).alias("latest"),
        F.max_by(
            F.when(prod, F.struct("run_id", "version", "model_path", F.try_element_at("metrics", F.lit("mae")).alias("mae"))),
            F.when(prod, order),
        ).alias("production"),
    )
    return per.select(
        "name",
        F.col("latest.run_id").alias("latest_run_id"),
        F.col("latest.version").alias("latest_version"),
        F.col("production.run_id").alias("production_run_id"),
        F.col("production.version").alias("production_version"),
        F.col("production.model_path").alias("production_model_path"),
        F.col("production.mae").alias("production_mae"),
    )
