"""What subscribers have been sent, and answers to searches."""

import datetime as dt
import os

import pytest

from plotwise.operators import history
from plotwise.sources import work_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


MATCH = "subscription_id bigint, url_id string"
SEND = "send_id bigint, user_type string, user_id string, url_ids array<string>, status string, sent_at timestamp_ntz"
DAY = dt.datetime(2026, 1, 1)


def test_a_second_run_finds_nothing_new_even_if_the_first_was_logged_twice(spark):
    recipients = spark.createDataFrame([(7, "email", "u"), (8, "telegram", "u")], "subscription_id bigint, user_type string, user_id string")
    matches = spark.createDataFrame([(7, "a"), (7, "b"), (7, "b"), (8, "a")], MATCH)
    log = spark.createDataFrame([(1, "email", "u", ["a", "a", None], "sent", DAY), (2, "email", "u", ["b"], "failed", DAY), (3, "email", "u", None, "sent", DAY)], SEND)
    new = history.new_matches(matches, recipients, history.sent_listings(log))
    assert {(r.user_type, r.url_id) for r in new.collect()} == {("email", "b"), ("telegram", "a")}
    today = history.send_log(new, DAY)
    after = history.sent_listings(log.unionByName(today).unionByName(today))
    assert history.new_matches(matches, recipients, after).count() == 0
    assert {(r.user_type, r.url_id, r.digests) for r in after.collect()} == {("email", "a", 1), ("email", "b", 1), ("telegram", "a", 1)}
