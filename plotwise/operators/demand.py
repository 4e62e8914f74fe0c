"""What buyers ask for beside what is on offer.

A wish names a district, a property type, a legal status, ranges of price and area
and the rooms needed at least. Wishes and listings meet in cells: prices and areas
are put into classes that double in size, a listing lies in one cell, and a wish
looks into those that its ranges touch. So a district with most of the listings is
dealt out over many keys, and no wish is compared with listings far from its ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import classify_legal, search_type_code

KIND = ["district_id", "property_type_id", "legal"]
CELL = [*KIND, "price_class", "area_class"]
LAND = 4
# Classes beyond these hold all smaller and all larger values.
_SMALLEST, _LARGEST = -4, 24


def _class_of(value: Column) -> Column:
    """The doubling class of a price or area; it never falls as values rise."""
    doubling = F.floor(F.log2(F.when(value > 0, value)))
    return F.least(F.greatest(F.coalesce(doubling, F.lit(_SMALLEST)), F.lit(_SMALLEST)), F.lit(_LARGEST)).cast("int")


def request_wishes(validated: DataFrame) -> DataFrame:
    """One wish per valid request and district it names, a repeated district once."""
    return validated.where("error is null").select(
        "request_id",
        F.explode(F.array_distinct("requested_ids")).alias("district_id"),
        search_type_code(F.col("property_type")).cast("int").alias("property_type_id"),
        classify_legal(F.col("legal_status")).cast("int").alias("legal"),
        "price_range.min_price", "price_range.max_price", "area_range.min_area", "area_range.max_area",
        F.col("num_bedrooms").alias("min_bedrooms"), F.col("num_toilets").alias("min_toilets"),
    )


def subscription_wishes(subscriptions: DataFrame, district_lists: DataFrame) -> DataFrame:
    """One wish per subscription and district; `district_lists` has `id, district_id_list`."""
    return subscriptions.join(district_lists, "id").select(
        "id", "user_type", "user_id", F.col("created_at").alias("since"),
        F.explode(F.array_distinct("district_id_list")).alias("district_id"),
        "property_type_id", F.col("legal_status_id").alias("legal"), "min_price", "max_price", "min_area", "max_area",
        F.col("num_bedrooms").alias("min_bedrooms"), F.col("num_toilets").alias("min_toilets"),
    )


def _usable(*columns: str) -> Column:
    """Neither null nor NaN, which would pass as a number above all others."""
    found = F.lit(True)
    for c in columns:
        found = found & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return found


def wishes_in_cells(wishes: DataFrame) -> DataFrame:
    """`wishes` once for each cell that their ranges touch. Wishes that nothing can meet,
    as a limit is missing or a minimum lies above its maximum, are left out."""
    limits = _usable("min_price", "max_price", "min_area", "max_area")
    possible = wishes.where(limits & (F.col("min_price") <= F.col("max_price")) & (F.col("min_area") <= F.col("max_area")))
    for what in ("price", "area"):
        touched = F.sequence(_class_of(F.col(f"min_{what}")), _class_of(F.col(f"max_{what}")))
        possible = possible.withColumn(f"{what}_class", F.explode(touched))
    return possible


def offers_in_cells(listings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Available listings with what wishes ask about, their cell, and `extra` columns."""
    rooms = [F.col("number_of_bedrooms").alias("bedrooms"), F.col("number_of_toilets").alias("toilets")]
    classes = [_class_of(F.col(c)).alias(f"{c}_class") for c in ("price", "area")]
    return listings.where(F.col("is_available") & _usable("price", "area")).select(*KIND, "price", "area", *rooms, *classes, *extra)


def _fits(wish, offer) -> Column:
    """Whether an offer of the wish's cell meets it. `wish` and `offer` give the column of
    a name. Rooms don't matter for land."""
    ranges = [offer(c).between(wish(f"min_{c}"), wish(f"max_{c}")) for c in ("price", "area")]
    rooms = (offer("bedrooms") >= wish("min_bedrooms")) & (offer("toilets") >= wish("min_toilets"))
    return ranges[0] & ranges[1] & ((offer("property_type_id") == LAND) | rooms)


def meet(wishes: DataFrame, offers: DataFrame, how: str = "inner") -> DataFrame:
    """Join wishes with the offers that meet them; both come in cells."""
    w, o = (lambda c: F.col(f"w.{c}")), (lambda c: F.col(f"o.{c}"))
    fits = _fits(w, o)
    for c in CELL:
        fits = fits & (w(c) == o(c))
    return wishes.alias("w").join(offers.alias("o"), fits, how)


def unmet_demand(wishes: DataFrame, listings: DataFrame) -> DataFrame:
    """`district_id, property_type_id, wishes, unmet, on_offer`: how many wishes there are,
    how many of them no available listing meets, and how many listings are available."""
    place = ["district_id", "property_type_id"]
    # equal offers meet the same wishes, so one of them will do
    offers = offers_in_cells(listings).distinct()
    met = meet(wishes_in_cells(wishes), offers, "left_semi").select("request_id", *place).distinct()
    asked = wishes.groupBy(*place).agg(F.count(F.lit(1)).alias("wishes"))
    satisfied = met.groupBy(*place).agg(F.count(F.lit(1)).alias("met"))
    stock = listings.where("is_available").groupBy(*place).agg(F.count(F.lit(1)).alias("on_offer"))
    return asked.join(satisfied, place, "left").join(stock, place, "left").select(
        *place, "wishes", (F.col("wishes") - F.coalesce("met", F.lit(0))).alias("unmet"), F.coalesce("on_offer", F.lit(0)).alias("on_offer")
    )


def listing_alerts(wishes: DataFrame, listings: DataFrame) -> DataFrame:
    """`user_type, user_id, url_id, subscriptions`: listings created since a user subscribed
    that meet at least one of the user's subscriptions, and how many they meet."""
    user, lowest, highest = ["user_type", "user_id"], ["since", "min_price", "min_area", "min_bedrooms", "min_toilets"], ["max_price", "max_area"]
    # A listing lies in one cell, so it meets all wishes that a user has there in one row,
    # and the alerts, far more than listings and wishes, needn't be brought together.
    # The loosest limits of those wishes rule out most listings.
    of_users = wishes_in_cells(wishes).groupBy(*CELL, *user).agg(
        *[F.min(c).alias(c) for c in lowest], *[F.max(c).alias(c) for c in highest], F.collect_list(F.struct(*lowest, *highest)).alias("wishes")
    )
    pairs = meet(of_users, offers_in_cells(listings, ("url_id", "created_at"))).where("created_at >= since")
    met = F.filter("wishes", lambda wish: _fits(lambda c: wish[c], lambda c: F.col(f"o.{c}")) & (F.col("created_at") >= wish["since"]))
    subscriptions = F.when(F.size("wishes") == 1, 1).otherwise(F.size(met)).cast("bigint")
    return pairs.select(*user, "url_id", subscriptions.alias("subscriptions")).where("subscriptions > 0")
