"""How long listings stay on offer, and how their prices compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotwise.operators.quantiles import quantiles_of_ranks, value_ranks

ENDED = ["expired", "not_found"]


def days_on_offer(listings: DataFrame, posted: DataFrame, checks: DataFrame) -> DataFrame:
    """`district_id, days, ended`: from posting until a check found a listing gone, or
    until it was last seen. `checks` has `source, url_id, status, checked_at`; listings
    without a posting date, a usable check from then on, or a district are left out."""
    day, gone = F.to_date("checked_at"), F.col("status").isin(*ENDED)
    seen = checks.where(F.col("status").isin("available", *ENDED)).select("source", "url_id", gone.alias("gone"), day.alias("day")).distinct()
    spans = (
        seen.join(posted, ["source", "url_id"])
        .where("day >= posted_date")
        .groupBy("source", "url_id", "posted_date")
        .agg(F.min(F.when(F.col("gone"), F.col("day"))).alias("end"), F.max("day").alias("last_seen"))
    )
    known = listings.where("district_id is not null").select("source", "url_id", "district_id")
    return known.join(spans, ["source", "url_id"]).select(
        "district_id", F.datediff(F.coalesce("end", "last_seen"), "posted_date").alias("days"), F.col("end").isNotNull().alias("ended")
    )


def time_on_market(spans: DataFrame) -> DataFrame:
    """`district_id, days, at_risk, ended, share_left`: the product-limit estimate of the
    share of listings still on offer after so many days, for each day count at which
    one ends. Listings last seen on offer count for as long as they were seen."""
    by_day = spans.groupBy("district_id", "days").agg(F.count("days").alias("_left"), F.count_if("ended").alias("ended"))
    # one row per district and day count, so a district never has many
    longest_first = Window.partitionBy("district_id").orderBy(F.desc("days"))
    up_to = Window.partitionBy("district_id").orderBy("days")
    risk = by_day.withColumn("at_risk", F.sum("_left").over(longest_first)).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to)
    return risk.withColumn("share_left", left).select("district_id", "days", "at_risk", "ended", "share_left")


def asking_price_ratings(listings: DataFrame) -> DataFrame:
    """Each available listing's price per m² (million VND) beside those of its district
    and property type: `peers` (itself included), their median, the ratio to it, and how
    many are cheaper. Prices equal to nine decimals are equal offers."""
    usable = F.col("is_available") & (F.col("district_id") != -1) & F.col("property_type_id").isNotNull()
    for c in ("price", "area"):
        usable = usable & (F.col(c) > 0) & (F.col(c) < float("inf"))
    kind = ["district_id", "property_type_id"]
    offers = listings.where(usable).select("url_id", *kind, (F.col("price") * 1000 / F.col("area")).alias("price_per_m2"))
    ranks = value_ranks(offers, "price_per_m2", kind)
    medians = quantiles_of_ranks(ranks, "price_per_m2", [0.5], kind).select(*kind, F.col("value").alias("peer_median"))
    rounded = F.round("price_per_m2", 9).alias("rounded")
    cheaper = ranks.groupBy(*kind, rounded).agg(F.min("below").alias("cheaper"), F.first("rows").alias("peers"))
    rated = cheaper.join(medians, kind)
    return offers.withColumn("rounded", F.round("price_per_m2", 9)).join(rated, [*kind, "rounded"]).select(
        "url_id", *kind, "price_per_m2", "peers", "peer_median", (F.col("price_per_m2") / F.col("peer_median")).alias("ratio"), "cheaper"
    )
