"""Which listings each subscriber has been sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.operators.common import ntz

RECIPIENT = ["user_type", "user_id"]


def sent_listings(sends: DataFrame) -> DataFrame:
    """`user_type, user_id, url_id, first_sent_at, last_sent_at, digests` from the send
    log. Failed digests don't count, and one that was logged twice counts once."""
    digests = sends.where("status = 'sent'").dropDuplicates(["send_id"])
    listings = digests.select(*RECIPIENT, "sent_at", F.explode(F.array_distinct("url_ids")).alias("url_id")).where("url_id is not null")
    return listings.groupBy(*RECIPIENT, "url_id").agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"), F.count("url_id").alias("digests")
    )


def new_matches(matches: DataFrame, recipients: DataFrame, sent: DataFrame) -> DataFrame:
    """The matches of each recipient's subscription that the recipient hasn't been sent."""
    own = matches.join(recipients.select("subscription_id", *RECIPIENT), "subscription_id")
    return own.join(sent, [*RECIPIENT, "url_id"], "left_anti")


def send_id(user_type: Column, user_id: Column, now: dt.datetime) -> Column:
    """The number of a recipient's digest of the run at `now`, the same if it is repeated."""
    return F.shiftrightunsigned(F.xxhash64(user_type, user_id, F.lit(now.isoformat())), 1)


def send_log(new: DataFrame, now: dt.datetime) -> DataFrame:
    """The send log's rows for digests of `new` matches."""
    digests = new.groupBy(*RECIPIENT).agg(F.sort_array(F.collect_set("url_id")).alias("url_ids"))
    return digests.select(
        send_id(F.col("user_type"), F.col("user_id"), now).alias("send_id"), *RECIPIENT, "url_ids", F.lit("sent").alias("status"), ntz(now).alias("sent_at")
    )


def match_history(sent: DataFrame, new: DataFrame, now: dt.datetime) -> DataFrame:
    """`sent` listings and those of `new` matches, told apart by `is_new`."""
    today = new.select(*RECIPIENT, "url_id").distinct().withColumns(
        {"first_sent_at": ntz(now), "last_sent_at": ntz(now), "digests": F.lit(1).cast("bigint"), "is_new": F.lit(True)}
    )
    return sent.withColumn("is_new", F.lit(False)).unionByName(today)
