"""Alerts to subscribers as soon as a fitting listing arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plotwise.functions.labels import USER_TYPES
from plotwise.operators.demand import listing_alerts
from plotwise.streaming.common import append_attempt, read_attempts, run_stream

ALERTS_SCHEMA = StructType().add("user_type", "string").add("user_id", "string").add("url_id", "string").add("subscriptions", "long")


def stream_listing_alerts(spark: SparkSession, landing: str, schema: StructType, wishes: DataFrame, outbox: str, checkpoint: str) -> None:
    """Append to `outbox` an alert for each user and newly arrived listing that meets one of
    the user's subscriptions (`wishes`). The ids of judged listings are the stream's
    state, so a listing that arrives again alerts nobody."""
    reachable = wishes.where(wishes.user_type.isin(*USER_TYPES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_attempt(listing_alerts(reachable, batch), outbox, batch_id)

    run_stream(spark, landing, schema, checkpoint, handle, prepare=lambda listings: listings.dropDuplicates(["url_id"]))


def sent_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    """Every alert once: a batch that ran again after a failure wrote its alerts again."""
    return read_attempts(spark, outbox, ALERTS_SCHEMA).drop("batch_id")
