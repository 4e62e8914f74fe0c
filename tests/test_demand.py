"""Wishes and the listings that meet them, against comparing every pair."""

import datetime as dt
import math
import random

from plotwise.operators import demand

NAN = float("nan")
WISH = ("request_id bigint, district_id int, property_type_id int, legal int, min_price double, max_price double, "
        "min_area double, max_area double, min_bedrooms int, min_toilets int")
LISTING = ("url_id string, district_id int, property_type_id int, legal int, price double, area double, "
           "number_of_bedrooms int, number_of_toilets int, is_available boolean, created_at timestamp")


def made_up_rows(day):
    rng = random.Random(3)
    some = lambda *odd: rng.choice([*odd, 0.0, rng.uniform(0.01, 0.1), rng.uniform(1, 9), rng.uniform(1, 9), 4.0, 8.0, 1e12])
    wishes = [
        (i, rng.choice([1, 1, 2]), rng.choice([1, 4]), 2, some(None, NAN), some(None, NAN, float("inf")), 0.0, some(NAN) * 20, rng.randint(0, 3), 1)
        for i in range(400)
    ]
    offers = [
        (str(i), rng.choice([1, 1, 2, None]), rng.choice([1, 4]), rng.choice([2, 2, None]), some(None, NAN, -1.0), some(None) and 50.0,
         rng.choice([None, 1, 2]), rng.choice([1, 2]), rng.choice([True, True, None, False]), day)
        for i in range(60)
    ]
    return wishes, offers


def is_met(w, o):
    numbers = [w[4], w[5], w[6], w[7], o[4], o[5]]
    if not o[8] or any(v is None or math.isnan(v) for v in numbers) or w[4] > w[5] or w[6] > w[7]:
        return False
    rooms = w[2] == 4 or (o[6] is not None and o[6] >= w[8] and o[7] >= w[9])
    return w[1:4] == o[1:4] and w[4] <= o[4] <= w[5] and w[6] <= o[5] <= w[7] and rooms


def test_unmet_wishes_equal_those_found_by_comparing_every_pair(spark):
    wishes, offers = made_up_rows(dt.datetime(2025, 5, 1))
    found = demand.unmet_demand(spark.createDataFrame(wishes, WISH), spark.createDataFrame(offers, LISTING)).collect()
    expected = {}
    for w in wishes:
        asked, unmet = expected.get(w[1:3], (0, 0))
        expected[w[1:3]] = (asked + 1, unmet + (not any(is_met(w, o) for o in offers)))
    assert {(r.district_id, r.property_type_id): (r.wishes, r.unmet) for r in found} == expected
    assert all(r.on_offer == sum(bool(o[8]) and o[1:3] == (r.district_id, r.property_type_id) for o in offers) for r in found)
    assert any(0 < unmet < asked for asked, unmet in expected.values())


def test_alerts_count_the_subscriptions_met_by_newer_listings(spark):
    wishes, offers = made_up_rows(dt.datetime(2025, 5, 1))
    since = {w[0]: dt.datetime(2025, 4 + w[0] % 2 * 2, 1) for w in wishes}
    rows = spark.createDataFrame([(*w, "email", f"u{w[0] % 5}", since[w[0]]) for w in wishes], WISH + ", user_type string, user_id string, since timestamp")
    expected = {}
    for w in wishes:
        for o in offers:
            if is_met(w, o) and o[9] >= since[w[0]]:
                expected[f"u{w[0] % 5}", o[0]] = expected.get((f"u{w[0] % 5}", o[0]), 0) + 1
    found = demand.listing_alerts(rows, spark.createDataFrame(offers, LISTING)).collect()
    assert expected and {(r.user_id, r.url_id): r.subscriptions for r in found} == expected
