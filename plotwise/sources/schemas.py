"""Declared schemas. Files are never read with schema inference."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

RAW_TEXT_FIELDS = [
    "title", "url_id", "area", "width", "price", "direction", "number_of_bedrooms",
    "number_of_toilets", "furniture", "legal", "lat", "lon", "address", "district",
    "province", "source",
]

# Raw listing rows as scraped: all text, plus arrival order.
RAW_LISTING_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in RAW_TEXT_FIELDS]
    + [StructField("seq", LongType(), True)]
)

# Columns of the stored listings table, in table order.
LISTINGS_COLUMNS = [
    "url_id", "title", "area", "price", "number_of_bedrooms", "number_of_toilets", "legal",
    "property_type", "property_type_id", "district_id", "district_name", "province",
    "is_available", "lat", "lon", "source", "url", "created_at", "updated_at",
]

# Stored-table limits: maximum text length per column (in characters).
LISTINGS_TEXT_LIMITS = [
    ("title", 255, "title_too_long"),
    ("property_type", 50, "property_type_too_long"),
    ("district_name", 50, "district_name_too_long"),
    ("province", 50, "province_too_long"),
    ("source", 50, "source_too_long"),
    ("url", 512, "url_too_long"),
]
URL_ID_MAX_LENGTH = 30
