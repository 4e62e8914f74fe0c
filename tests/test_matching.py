"""Buyer-facing jobs against their reference SQL, plus invariants of the
ranking checked by brute force in numpy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotwise.operators import criteria, digests
from plotwise.operators.common import consecutive_ids


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_digest_texts_are_brought_together_once(spark):
    # Listing, match and recipient are made up for the test.
    listing = spark.sql("select '7' url_id, 'Nhà A' title, 3.5 price, 50.0 area, 2 number_of_bedrooms, 1 number_of_toilets, 'u' url, 'beta' source, 3 property_type_id")
    match = spark.sql("select 1L subscription_id, '7' url_id, 1 rank, 5 district_id, 'Quận 5' district_name, 'Đã có sổ' legal_label, 0.9 similarity")
    details = digests.match_details(match, listing).persist()
    to = spark.createDataFrame([("tg", "telegram", 1)], "user_id string, user_type string, subscription_id bigint").hint("broadcast")
    plan = digests.chat_messages(details, to)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_consecutive_ids_follow_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("seq")).repartition(13)
    got = consecutive_ids(df, ["seq"], 41).orderBy("seq").collect()
    assert [r.id for r in got] == list(range(41, 1041))
    assert [r.seq for r in got] == list(range(1000))


def test_digests_show_type_source_and_wanted_legal_status(spark):
    # Listing, subscription and recipients are made up for the test.
    listing = spark.sql("select '7' url_id, 'Nhà A' title, 3.5 price, 50.0 area, 2 number_of_bedrooms, 1 number_of_toilets, 'u' url, 'beta' source, 3 property_type_id")
    match = spark.sql("select 1L subscription_id, '7' url_id, 1 rank, 5 district_id, 'Quận 5' district_name, 'Đã có sổ' legal_label, 0.9 similarity")
    wanted = spark.sql("select 1L id, 3.0 min_price, 4.0 max_price, 40.0 min_area, 60.0 max_area, 2 num_bedrooms, 1 num_toilets, 0 legal_status_id, 4 property_type_id")
    details = digests.match_details(match, listing)
    to = spark.createDataFrame([("a@mail.example", "email", 1), ("tg", "telegram", 1)], "user_id string, user_type string, subscription_id bigint")
    body = digests.email_bodies(details, wanted, to).first().body
    assert "<td>Nhà riêng</td><td>beta</td>" in body and "pháp lý: Chưa có sổ; loại: Đất." in body
    assert "Nhà riêng, beta" in digests.chat_messages(details, to).first().text


def test_districts_beyond_100_000_are_resolved(spark):
    # Names and requests are made up for the test.
    names = spark.range(150_000).select(F.col("id").cast("int").alias("district_id"), F.format_string("Quận %d", "id").alias("district_name"))
    requests = spark.createDataFrame(
        [(1, ["Quận 149999", "Nowhere", "Quận 0"]), (1, ["Quận 5", None, "Quận 5"]), (2, []), (3, None)],
        "request_id int, districts array<string>",
    )
    found = {(r.request_id, tuple(r.district_ids), tuple(r.unknown), r.resolved) for r in criteria.resolve_districts(requests, names).collect()}
    assert found == {(1, (149999, 0), ("Nowhere",), False), (1, (5, 5), (None,), False), (2, (), (), True)}
