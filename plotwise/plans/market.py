"""Jobs on the market as a whole: properties advertised twice, time on offer and
how asking prices compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotwise.operators import criteria, demand, duplicates, market, reports
from plotwise.plans.tables import classify_checks
from plotwise.sources import new_run_dir, read_table, write_snapshot


def duplicate_listing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listings that advertise one property. Also writes the listings table
    with one listing per property."""
    out = new_run_dir(spark, "duplicate_listing_groups")
    stored, bulk = read_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "bulk_listings")
    listings = stored.unionByName(bulk.join(stored, "url_id", "left_anti").select(*stored.columns))
    groups = write_snapshot(duplicates.duplicate_groups(listings), f"{out}/groups")
    write_snapshot(duplicates.one_per_property(listings, groups), f"{out}/listings")
    return groups


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each district's listings still on offer by days since posting."""
    posted = reports.posting_dates(read_table(spark, tables_dir, "crawl_ledger"))
    checks = classify_checks(read_table(spark, tables_dir, "availability_checks"))
    return market.time_on_market(market.days_on_offer(read_table(spark, tables_dir, "listings"), posted, checks))


def asking_price_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each available listing's price per m² against its district and property type."""
    return market.asking_price_ratings(read_table(spark, tables_dir, "listings"))


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers ask for in each district and property type, how much of it nothing on
    offer meets, and how much is on offer."""
    validated = criteria.validate_criteria(read_table(spark, tables_dir, "criteria_requests"), read_table(spark, tables_dir, "district_names"))
    return demand.unmet_demand(demand.request_wishes(validated), read_table(spark, tables_dir, "listings"))
