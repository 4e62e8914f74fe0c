"""Rules that earlier data never put to the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plotwise.functions import lenient_double
from plotwise.plans import pricing as plans
from plotwise.sources import tables


def test_only_decimal_text_is_a_coordinate(spark):
    texts = {"21.0": 21.0, " -105.5 ": -105.5, "1e2": 100.0, ".5": 0.5, "21.0d": None, "Infinity": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_double(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts


def test_the_run_registered_last_is_found(spark):
    record = {"name": "two_runs", "data_key": "k", "model_path": "", "started_at": dt.datetime(2025, 1, 1), "promoted": False, "metrics": {}}
    for run_id in ("b", "a", "c", "b2"):
        plans._register(spark, record | {"run_id": run_id})
    assert plans.latest_run(spark, "two_runs", "k")["run_id"] == "b2"
    assert plans.latest_run(spark, "two_runs", "other") is None


def test_a_session_without_a_shared_folder_is_told_so():
    class Session:  # stands in for a session with no such setting
        conf = sparkContext = type("", (), {"get": lambda *a: None, "getCheckpointDir": lambda *a: None})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.work_root(Session())
