"""Ranges that hold a listing's price four times in five."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.operators.quantiles import quantiles_of_ranks, value_ranks

TAILS = [0.1, 0.9]
# Kinds of listings, the closest first. One needs this many rows to speak for itself.
KINDS = [["district", "property_type_id"], ["district"], []]
LEAST_ROWS = 100


def fit_price_ranges(rows: DataFrame) -> list[DataFrame]:
    """For each of KINDS its columns and `low_rate, high_rate`: between these prices per
    area lie four fifths of the `rows` of that kind. Kinds with few rows have none, but
    all rows together always do."""
    rate = F.col("price") / F.col("area")
    rates = rows.select("district", "property_type_id", rate.alias("rate")).where((rate > 0) & (rate < float("inf")))
    found = []
    for kind in KINDS:
        ranks = value_ranks(rates, "rate", kind)
        enough = ranks.where(F.col("rows") >= LEAST_ROWS) if kind else ranks
        ends = [F.max(F.when(F.col("qi") == i, F.col("value"))).alias(name) for i, name in enumerate(("low_rate", "high_rate"))]
        found.append(quantiles_of_ranks(enough, "rate", TAILS, kind).groupBy(*kind).agg(*ends))
    return found


def price_ranges(rows: DataFrame, ranges: list[DataFrame]) -> DataFrame:
    """`rows` with `low` and `high`, by the closest kind that has a range. They need an
    area, a district and a property type; other features and prices have no influence."""
    lows, highs = [], []
    for i, (kind, table) in enumerate(zip(KINDS, ranges)):
        lows.append(f"_low{i}")
        highs.append(f"_high{i}")
        table = table.withColumnsRenamed({"low_rate": lows[-1], "high_rate": highs[-1]})
        # the table without a kind is a single row
        rows = rows.join(table, kind, "left") if kind else rows.join(F.broadcast(table), F.lit(True), "left")
    return rows.withColumns({"low": F.col("area") * F.coalesce(*lows), "high": F.col("area") * F.coalesce(*highs)}).drop(*lows, *highs)
