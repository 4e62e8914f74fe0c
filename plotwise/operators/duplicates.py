"""Listings of the two sites that advertise the same property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.operators.components import connected_components

# How far an alpha and a beta listing of one property may be apart.
MAX_DEGREES = 0.0003
MAX_AREA_SHARE = 0.02
MAX_PRICE_SHARE = 0.05
ROUNDING = 1e-9
# Cells are this many times as wide as the largest difference, so that few listings
# lie close enough to an edge to be looked up in a second cell.
CELL_WIDTHS = 8
_PLACE = ["district_id", "lat", "lon", "area", "price"]


def _finite_positive(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def _finite_coordinate(c: str) -> Column:
    return (F.abs(c) < float("inf")) & (F.col(c) != -1)


def comparable_listings(listings: DataFrame) -> DataFrame:
    """Listings with everything that tells properties apart."""
    known = F.col("source").isin("alpha", "beta") & (F.col("district_id") != -1)
    return listings.where(known & _finite_positive("price") & _finite_positive("area") & _finite_coordinate("lat") & _finite_coordinate("lon"))


def _cells() -> dict[str, tuple[Column, float]]:
    """Each measure on a scale where the largest difference is the same everywhere,
    and that difference."""
    share = lambda s: -F.log(F.lit(1 - s))
    return {
        "lat": (F.col("lat"), F.lit(MAX_DEGREES)),
        "lon": (F.col("lon"), F.lit(MAX_DEGREES)),
        "area": (F.log("area"), share(MAX_AREA_SHARE)),
        "price": (F.log("price"), share(MAX_PRICE_SHARE)),
    }


def _near(c: str, largest: Column | float) -> Column:
    return F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= largest + ROUNDING


def duplicate_groups(listings: DataFrame) -> DataFrame:
    """`url_id, source, group_id, listings`: every listing that is linked with one of the
    other site, directly or through others; groups are named by their smallest url_id.

    Listings with equal values are looked at once. Each of the rest is filed in a cell
    by place, area and price together, so that a tower with thousands of flats at one
    point is dealt out by their sizes and prices.
    """
    rows = comparable_listings(listings).select("url_id", "source", *_PLACE)
    same = ["source", *_PLACE]
    kinds = rows.groupBy(*same).agg(F.min("url_id").alias("node"))
    cell = lambda value, largest: F.floor(value / (largest * CELL_WIDTHS))
    slack = lambda value, largest, sign: cell(value + sign * (largest * 1.001 + ROUNDING), largest)
    filed = kinds.where("source = 'beta'").select("*", *[cell(v, m).alias(f"cell_{c}") for c, (v, m) in _cells().items()])
    looking = kinds.where("source = 'alpha'")
    for c, (value, largest) in _cells().items():
        looking = looking.withColumn(f"cell_{c}", F.explode(F.sequence(slack(value, largest, -1), slack(value, largest, 1))))
    keys = ["district_id", *[f"cell_{c}" for c in _cells()]]
    larger = lambda c: F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}"))
    links = looking.alias("a").join(
        filed.alias("b"),
        [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
        + [_near("lat", MAX_DEGREES), _near("lon", MAX_DEGREES)]
        + [_near("area", larger("area") * MAX_AREA_SHARE), _near("price", larger("price") * MAX_PRICE_SHARE)],
    )
    groups = connected_components(links.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    members = rows.join(kinds, same).join(groups, "node").select("url_id", "source", F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count("url_id").alias("listings"))
    return members.join(sizes, "group_id").select("url_id", "source", "group_id", "listings")


def one_per_property(listings: DataFrame, groups: DataFrame) -> DataFrame:
    """`listings` with only the one that names its group, and all that are in none."""
    others = groups.where("url_id != group_id").select("url_id")
    return listings.join(others, "url_id", "left_anti").select(*listings.columns)
