"""Availability responses applied to the listings table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotwise.functions import availability_status
from plotwise.sources.schemas import LISTINGS_COLUMNS
from plotwise.streaming.common import append_to_sink, read_sink, run_stream

APPLIED_SCHEMA = (
    StructType()
    .add("url_id", "string")
    .add("seq", "long")
    .add("status", "string")
    .add("is_available", "boolean")
    .add("checked_at", "timestamp_ntz")
)


def stream_availability(
    spark: SparkSession, landing: str, schema: StructType, listings: DataFrame, sink: str, checkpoint: str
) -> None:
    """Apply each arriving check to its listing while the listing is still
    available: a check applies when its listing was available at the start
    and no earlier applied check was negative; within a batch, a listing's
    checks apply in seq order up to and including its first negative one.
    Applied checks are appended to the sink; an unavailable listing is never
    revisited."""
    open_listings = listings.where(F.col("is_available") == F.lit(True)).select("url_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checks = batch.dropDuplicates(["seq"]).select(
            "url_id", "seq", "checked_at",
            availability_status(F.col("source"), F.col("http_status"), F.col("body"), F.col("error")).alias("status"),
        ).withColumn("is_available", F.col("status") == "available")
        earlier = read_sink(spark, sink, APPLIED_SCHEMA, before_batch=batch_id)
        closed = earlier.where(~F.col("is_available")).select("url_id").distinct()
        live = checks.join(open_listings, "url_id", "left_semi").join(closed, "url_id", "left_anti")
        first_negative = live.where(~F.col("is_available")).groupBy("url_id").agg(F.min("seq").alias("stop_seq"))
        applied = live.join(first_negative, "url_id", "left").where(
            F.col("stop_seq").isNull() | (F.col("seq") <= F.col("stop_seq"))
        )
        append_to_sink(applied.select(*APPLIED_SCHEMA.fieldNames()), sink, batch_id)

    run_stream(spark, landing, schema, checkpoint, handle)


def listings_with_updates(listings: DataFrame, applied: DataFrame) -> DataFrame:
    """Listings with their last applied check: availability from its status
    and `updated_at` from its check time; other rows unchanged."""
    last = applied.dropDuplicates(["url_id", "seq"]).groupBy("url_id").agg(
        F.max_by(F.struct("is_available", "checked_at"), "seq").alias("c")
    )
    joined = listings.join(last, "url_id", "left")
    return joined.withColumns(
        {
            "is_available": F.when(F.col("c").isNotNull(), F.col("c.is_available")).otherwise(F.col("is_available")),
            "updated_at": F.when(F.col("c").isNotNull(), F.col("c.checked_at")).otherwise(F.col("updated_at")),
        }
    ).select(*LISTINGS_COLUMNS)


def applied_checks(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, APPLIED_SCHEMA)
