"""Ingest jobs against their reference SQL, on the generated tables and on the
small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from plotwise.operators import cleaning
from plotwise.plans import ingest, ingest_sql
from tests.oracle import assert_same, duck

CASES = [
    (ingest.parse_listing_areas, ingest_sql.PARSED_AREAS),
    (ingest.parse_listing_prices, ingest_sql.PARSED_PRICES),
    (ingest.parse_room_counts, ingest_sql.PARSED_ROOM_COUNTS),
    (ingest.classify_legal_status, ingest_sql.LEGAL_CODES),
    (ingest.encode_directions, ingest_sql.DIRECTION_MASKS),
    (ingest.infer_property_types, ingest_sql.PROPERTY_TYPES),
    (ingest.split_listing_addresses, ingest_sql.ADDRESS_PARTS),
    (ingest.listing_ids_from_urls, ingest_sql.LEDGER_URL_IDS),
    (ingest.normalize_raw_listings, ingest_sql.NORMALIZED_ROWS),
    (ingest.filter_valid_listings, ingest_sql.VALID_ROWS),
    (ingest.trim_outliers, ingest_sql.TRIMMED_ROWS),
    (ingest.build_district_dictionary, ingest_sql.DISTRICT_DICTIONARY),
    (ingest.district_dictionary_round_trip, ingest_sql.DISTRICT_DICTIONARY_READ_BACK),
    (ingest.clean_listings, ingest_sql.CLEAN_ROWS),
    (ingest.url_catalog, ingest_sql.URL_CATALOG),
    (ingest.orphan_listings, ingest_sql.ORPHAN_ROWS),
    (ingest.prepare_load, ingest_sql.PREPARED_ROWS),
    (ingest.conform_listings, ingest_sql.CONFORM_REASONS),
    (ingest.load_listings, ingest_sql.LOADED_LISTINGS),
    (ingest.load_audit, ingest_sql.LOAD_AUDIT),
    (ingest.raw_listing_tsv_round_trip, ingest_sql.RAW_READ_BACK),
    (ingest.listing_price_revisions, ingest_sql.PRICE_REVISIONS),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    con = duck(folder)
    df = job(spark, folder)
    cols = [d[0] for d in con.sql(sql).description]
    assert df.columns == cols
    assert_same(df, con, sql)


def test_trim_steps_are_sequential(spark):
    # (price, bedrooms, toilets) rows from the worked example: limits 7.9, 2.9, 1.
    rows = [(1.0, 1, 1), (2.0, 2, 1), (3.0, 3, 1), (10.0, 9, 1)]
    df = spark.createDataFrame(rows, "price double, number_of_bedrooms int, number_of_toilets int")
    survivors, report = cleaning.trim_outliers(df)
    assert [s["limit"] for s in report.steps] == pytest.approx([7.9, 2.9, 1.0])
    assert survivors.count() == 2


def test_dictionary_numbers_new_names_by_first_appearance(spark):
    rows = [("beta", 1, "B"), ("alpha", 5, "A"), ("beta", 0, "B"), ("alpha", 9, None), ("beta", 7, "C")]
    survivors = spark.createDataFrame(rows, "source string, seq bigint, district string")
    existing = spark.createDataFrame([], "district_id int, district_name string")
    got = {r.district_name: r.district_id for r in cleaning.build_district_dictionary(survivors, existing).collect()}
    assert got == {"A": 0, "B": 1, "C": 2}


def test_approx_trim_limits_close_to_exact(spark, folder):
    exact = ingest._trim(spark, folder)[1].steps
    approx = ingest.approx_trim_limits(spark, folder).orderBy("step").collect()
    assert [r.column_name for r in approx] == ["price", "number_of_bedrooms", "number_of_toilets"]
    assert approx[1].rows_after <= approx[0].rows_after
    assert abs(approx[0].limit - exact[0]["limit"]) <= 0.05 * max(1.0, abs(exact[0]["limit"]))


def test_approx_distinct_within_five_percent(spark, folder):
    got = ingest.approx_distinct_listings(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_listings.parquet")
    exact = raw.groupBy("source", "district").agg(F.count_distinct("url_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    cond = got.source.eqNullSafe(exact.source) & got.district.eqNullSafe(exact.district)
    joined = got.join(exact, cond, "full_outer").collect()
    for r in joined:
        assert r.rows == r.n
        assert abs(r.distinct_ids - r.exact) <= 0.05 * max(r.exact, 1)


def test_summary_counts(spark, folder):
    row = ingest.local_dry_run_summary(spark, folder).collect()[0]
    prepared = ingest.prepare_load(spark, folder)
    assert row.total_listings == prepared.count()
    assert sum(row.by_source.values()) == row.total_listings
