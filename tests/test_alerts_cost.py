"""Alerts are found without bringing them together again."""

import datetime as dt

from pyspark.sql import functions as F

from plotwise.operators import demand
from plotwise.streaming.alerts import ALERTS_SCHEMA, sent_alerts
from plotwise.streaming.common import append_attempt


def test_alerts_are_not_shuffled(spark):
    # Users and listings are made up for the test: each listing meets every wish.
    day = F.lit(dt.datetime(2025, 5, 1))
    place = [F.lit(1).alias(c) for c in demand.KIND]
    limits = [F.lit(v).alias(c) for c, v in {"min_price": 1.0, "max_price": 9.0, "min_area": 10.0, "max_area": 90.0, "min_bedrooms": 1, "min_toilets": 1}.items()]
    wishes = spark.range(300).select(F.lit("email").alias("user_type"), F.concat(F.lit("u"), F.col("id") % 100).alias("user_id"), day.alias("since"), *place, *limits)
    rooms = [F.lit(2).alias("number_of_bedrooms"), F.lit(2).alias("number_of_toilets")]
    listings = spark.range(200).select(F.col("id").cast("string").alias("url_id"), F.lit(True).alias("is_available"), F.lit(5.0).alias("price"), F.lit(50.0).alias("area"), day.alias("created_at"), *place, *rooms)
    alerts = demand.listing_alerts(wishes, listings)
    assert alerts.count() == 100 * 200 and alerts.where("subscriptions != 3").count() == 0
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]


def test_alerts_of_a_repeated_batch_count_once(spark, tmp_path):
    # The alerts are made up for the test.
    alerts = spark.createDataFrame([("email", "u", "1", 1), ("email", "u", "2", 1)], ALERTS_SCHEMA)
    for batch in (0, 0, 1):
        append_attempt(alerts.where(F.col("url_id") == str(batch + 1)), f"{tmp_path}/outbox", batch)
    assert sorted(r.url_id for r in sent_alerts(spark, f"{tmp_path}/outbox").collect()) == ["1", "2"]
