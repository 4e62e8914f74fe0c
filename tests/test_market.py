"""Market jobs against their reference SQL and against small worked examples."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from plotwise.operators import duplicates
from plotwise.operators import market as ops
from plotwise.plans import market, market_sql
from tests.oracle import assert_same, duck

CASES = [
    (market.duplicate_listing_groups, market_sql.DUPLICATE_GROUPS),
    (market.time_on_market, market_sql.TIME_ON_MARKET),
    (market.asking_price_ratings, market_sql.ASKING_PRICE_RATINGS),
    (market.unmet_demand, market_sql.UNMET_DEMAND),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    con = duck(folder)
    found = job(spark, folder)
    assert found.columns == [d[0] for d in con.sql(sql).description]
    assert_same(found, con, sql)


LISTING = "url_id string, source string, district_id int, lat double, lon double, area double, price double"


def test_a_tower_is_grouped_as_by_comparing_every_pair(spark):
    rng = random.Random(5)
    rows = [
        (f"{'pr' if i % 2 else ''}{i}", "alpha" if i % 2 else "beta", 1, 21.0, 105.8, round(rng.uniform(40, 90), 1), round(rng.uniform(2, 9), 2))
        for i in range(700)
    ]
    group = {r[0]: r[0] for r in rows}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in (r for r in rows if r[1] == "alpha"):
        for b in (r for r in rows if r[1] == "beta"):
            if abs(a[5] - b[5]) <= 0.02 * max(a[5], b[5]) + 1e-9 and abs(a[6] - b[6]) <= 0.05 * max(a[6], b[6]) + 1e-9:
                low, high = sorted((top(a[0]), top(b[0])))
                group[high] = low
    names = {n: top(n) for n in group}
    sizes = {n: list(names.values()).count(n) for n in names.values()}
    df = spark.createDataFrame(rows, LISTING)
    found = duplicates.duplicate_groups(df)
    assert {(r.url_id, r.group_id, r.listings) for r in found.collect()} == {(n, g, sizes[g]) for n, g in names.items() if sizes[g] > 1}
    assert duplicates.one_per_property(df, found).count() == len(set(names.values()))


def test_share_left_of_a_worked_example(spark):
    # five listings: gone after 2, 4 and 4 days, still seen on day 3 and 6
    spans = spark.createDataFrame([(1, 2, True), (1, 4, True), (1, 4, True), (1, 3, False), (1, 6, False)], "district_id int, days int, ended boolean")
    rows = {r.days: (r.at_risk, r.ended, round(r.share_left, 9)) for r in ops.time_on_market(spans).collect()}
    assert rows == {2: (5, 1, 0.8), 4: (3, 2, round(0.8 / 3, 9))}


def test_repeated_checks_change_nothing(spark):
    day = lambda d: dt.datetime(2025, 3, d, 12)
    listings = spark.createDataFrame([("a", "alpha", 3)], "url_id string, source string, district_id int")
    posted = spark.createDataFrame([("alpha", "a", dt.date(2025, 3, 2))], "source string, url_id string, posted_date date")
    checks = [("alpha", "a", "expired", day(1)), ("alpha", "a", "available", day(4)), ("alpha", "a", "expired", day(9)), ("alpha", "a", "error_500", day(3))]
    df = spark.createDataFrame(checks + checks, "source string, url_id string, status string, checked_at timestamp")
    assert [tuple(r) for r in ops.days_on_offer(listings, posted, df).collect()] == [(3, 7, True)]


def test_one_district_with_most_offers_is_rated_exactly(spark):
    rows = [(str(i), i % 3 > 0, 5, 1, float(1 + i * 7 % 900), 50.0) for i in range(6000)]
    df = spark.createDataFrame(rows, "url_id string, is_available boolean, district_id int, property_type_id int, price double, area double")
    prices = sorted(r[4] for r in rows if r[1])
    found = ops.asking_price_ratings(df).withColumn("price", F.col("price_per_m2") / 20).collect()
    assert len(found) == len(prices)
    assert all(r.peers == len(prices) and r.cheaper == sum(p < r.price - 1e-6 for p in prices) for r in random.Random(1).sample(found, 200))
