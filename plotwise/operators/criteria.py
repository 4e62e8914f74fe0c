"""Search and subscription requests: validation, district resolution and
query vectors.

The district dictionary grows with the districts that cleaning meets, so lists
of districts are looked up with joins. Requests repeat the same lists, and each
distinct list is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.functions import classify_legal, search_type_code
from plotwise.functions.labels import SEARCH_TYPE_CODES, USER_TYPES

VECTOR_COLUMNS = ["price", "area", "number_of_bedrooms", "number_of_toilets", "legal", "district_id", "property_type_id"]


def ids_by_name(names: DataFrame) -> DataFrame:
    """`entry, value`: the id of each district name (the smallest if it has several)."""
    known = names.where(F.col("district_name").isNotNull() & F.col("district_id").isNotNull())
    return known.groupBy(F.col("district_name").alias("entry")).agg(F.min("district_id").cast("int").alias("value"))


def look_up_lists(rows: DataFrame, column: str, dictionary: DataFrame, name: str) -> DataFrame:
    """`rows` with `name`: for each entry of the array `column`, in order, its value
    in `dictionary` (`entry, value`; one row per entry), or null if it has none.
    A null array stays null."""
    lists = rows.select(F.col(column).alias("_list")).where(F.size("_list") > 0).distinct()
    entries = lists.select("_list", F.posexplode("_list").alias("_at", "_entry"))
    found = (
        entries.join(dictionary, F.col("_entry") == F.col("entry"), "left")
        .groupBy("_list")
        .agg(F.sort_array(F.collect_list(F.struct("_at", "value"))).alias("_found"))
        .select("_list", F.col("_found.value").alias(name))
    )
    empty = F.when(F.size(column) == 0, F.array().cast("array<int>"))
    return rows.join(found, F.col(column) == F.col("_list"), "left").drop("_list").withColumn(name, F.coalesce(name, empty))


def _without_value(entries: str, values: str) -> Column:
    """The entries of a list whose looked-up value is null."""
    return F.filter(entries, lambda entry, i: F.get(F.col(values), i).isNull())


def validate_criteria(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Requests with `error`, the first failing rule or null when valid, and
    `requested_ids`, the ids of the requested districts in order.

    Both modes: missing fields, min above max for price and area, negative
    room counts. Search then checks legal label, property type, a non-empty
    district list and known districts; subscribe checks the channel, the
    district list, known districts, legal label and property type.
    """
    requests = look_up_lists(requests, "districts", ids_by_name(names), "requested_ids")
    subscribe = F.col("mode") == "subscribe"
    search = F.col("mode") == "search"
    missing = F.lit(False)
    for c in ["price_range", "area_range", "num_bedrooms", "num_toilets", "districts", "legal_status", "property_type"]:
        missing = missing | F.col(c).isNull()
    missing = missing | (subscribe & (F.col("user_name").isNull() | F.col("user_id").isNull() | F.col("user_type").isNull()))
    bad_legal = classify_legal(F.col("legal_status")) == -1
    bad_type = ~F.col("property_type").isin(*SEARCH_TYPE_CODES.keys())
    no_districts = F.size("districts") == 0
    unknown = F.exists("requested_ids", lambda i: i.isNull())
    bad_channel = ~F.col("user_type").isin(*USER_TYPES)
    error = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("price_range.min_price") > F.col("price_range.max_price"), F.lit("min_price_above_max"))
        .when(F.col("area_range.min_area") > F.col("area_range.max_area"), F.lit("min_area_above_max"))
        .when((F.col("num_bedrooms") < 0) | (F.col("num_toilets") < 0), F.lit("negative_rooms"))
        .when(search & bad_legal, F.lit("invalid_legal_status"))
        .when(search & bad_type, F.lit("invalid_property_type"))
        .when(search & no_districts, F.lit("no_districts"))
        .when(search & unknown, F.lit("unknown_district"))
        .when(subscribe & bad_channel, F.lit("invalid_user_type"))
        .when(subscribe & no_districts, F.lit("no_districts"))
        .when(subscribe & unknown, F.lit("unknown_district"))
        .when(subscribe & bad_legal, F.lit("invalid_legal_status"))
        .when(subscribe & bad_type, F.lit("invalid_property_type"))
    )
    return requests.withColumn("error", error)


def resolve_districts(requests: DataFrame, names: DataFrame) -> DataFrame:
    """District names to the ordered id list; names not found are listed."""
    listed = look_up_lists(requests.where(F.col("districts").isNotNull()), "districts", ids_by_name(names), "requested_ids")
    unknown = _without_value("districts", "requested_ids")
    return listed.select(
        "request_id",
        F.filter("requested_ids", lambda i: i.isNotNull()).alias("district_ids"),
        unknown.alias("unknown"),
        (F.size(unknown) == 0).alias("resolved"),
    )


def criteria_vectors(validated: DataFrame) -> DataFrame:
    """One query vector per valid request and position in its district list.
    Ranges contribute their midpoints only."""
    valid = validated.where(F.col("error").isNull())
    exploded = valid.select("*", F.posexplode("requested_ids").alias("position", "district_id"))
    return exploded.select(
        "request_id",
        "mode",
        F.col("position").cast("int"),
        "district_id",
        ((F.col("price_range.min_price") + F.col("price_range.max_price")) / 2).alias("price"),
        ((F.col("area_range.min_area") + F.col("area_range.max_area")) / 2).alias("area"),
        F.col("num_bedrooms").alias("number_of_bedrooms"),
        F.col("num_toilets").alias("number_of_toilets"),
        classify_legal(F.col("legal_status")).alias("legal"),
        search_type_code(F.col("property_type")).cast("int").alias("property_type_id"),
    )


def unpack_district_ids(subscriptions: DataFrame, names: DataFrame) -> DataFrame:
    """Comma-separated district ids as an ordered integer list; unreadable
    parts are dropped and ids missing from the dictionary listed."""
    parts = F.transform(F.split(F.col("district_ids"), ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", "").try_cast("int"))
    listed = subscriptions.select("id", F.filter(parts, lambda x: x.isNotNull()).alias("district_id_list"))
    known = names.select(F.col("district_id").cast("int").alias("entry"), F.col("district_id").cast("int").alias("value"))
    found = look_up_lists(listed, "district_id_list", known.dropna().distinct(), "known")
    return found.select("id", "district_id_list", _without_value("district_id_list", "known").alias("unknown_ids"))
