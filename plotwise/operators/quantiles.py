"""Exact ranks and quantiles within groups, spread over tasks.

Equal values are counted first. The distinct values are then sorted in ranges, a
range per task, and each range adds up its own counts; how many rows lie in the
ranges before it is one number per range and group. So a group of any size, even
one that holds most rows, is ranked by many tasks, and the method is the same for
all sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotwise.sources.tables import work_root


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on `keys` where a null key matches a null key (a null group
    is a group like any other)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    matches = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, matches).drop(*[f"_r_{k}" for k in keys])


def value_ranks(df: DataFrame, column: str, by: list[str], weight: str | None = None) -> DataFrame:
    """`by..., column, same, below, rows`: for each distinct value of a group, how many
    rows have it, how many have a smaller one, and how many the group has. With
    `weight`, a row stands for so many rows."""
    work_root(df.sparkSession)
    counts = df.groupBy(*by, column).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("same"))
    # kept, as sampling the ranges anew could move their ends
    ranges = counts.repartitionByRange(*by, column).withColumn("_range", F.spark_partition_id()).checkpoint()
    in_range = Window.partitionBy("_range", *by).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range", *by).agg(F.sum("same").alias("_total"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_range", *by, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"), F.sum("_total").over(group).alias("rows")
    )
    ranked = ranges.withColumn("below", F.coalesce(F.sum("same").over(in_range), F.lit(0)))
    return _join(ranked, totals, ["_range", *by]).select(*by, column, "same", (F.col("below") + F.col("_before")).alias("below"), "rows")


def quantiles_of_ranks(ranks: DataFrame, column: str, qs: list[float], by: list[str]) -> DataFrame:
    """`by..., qi, q, value`: the linearly interpolated quantiles of ranked values."""
    ends = []
    for i, q in enumerate(qs):
        place = (F.col("rows") - 1) * F.lit(q)
        for name, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            held = (F.col("below") <= rank) & (rank < F.col("below") + F.col("same"))
            ends.append(F.max(F.when(held, F.col(column))).alias(f"_{name}{i}"))
        ends.append(F.max(place - F.floor(place)).alias(f"_part{i}"))
    found = ranks.groupBy(*by).agg(*ends)
    value = lambda i: F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))
    rows = [F.struct(F.lit(i).alias("qi"), F.lit(q).alias("q"), value(i).alias("value")) for i, q in enumerate(qs)]
    return found.select(*by, F.explode(F.array(*rows)).alias("r")).select(*by, "r.qi", "r.q", "r.value").where("value is not null")


def exact_quantiles(df: DataFrame, column: str, qs: list[float], by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """`by..., qi, q, value`: exact quantiles of `column` per group over its values
    that are neither null nor NaN. Groups with no values give no rows."""
    by = list(by or [])
    values = df.select(*by, F.col(column).cast("double").alias("_v"), *([weight] if weight else []))
    return quantiles_of_ranks(value_ranks(values.where(F.col("_v").isNotNull() & ~F.isnan("_v")), "_v", by, weight), "_v", qs, by)
