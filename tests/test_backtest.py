"""The price model's test on newer listings."""

import datetime as dt

import pytest
from plotwise.plans import pricing as jobs

CUT_OFF = dt.datetime(2025, 10, 1)


def test_job_columns(spark, tables_small):
    found = jobs.backtest_price_model(spark, tables_small)
    assert dict(found.dtypes) == {"url_id": "string", "month": "date", "price": "double", "predicted_price": "double"}
    assert found.where("predicted_price is null or not predicted_price < double('inf')").count() == 0
