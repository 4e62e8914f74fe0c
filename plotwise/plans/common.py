"""Settings shared by the jobs."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import SparkSession


log = logging.getLogger("plotwise")

# Logical run time of the batch jobs when the caller gives none: the close of
# the 2025 data period. Schedulers pass the run's own logical time.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1)


def write_report(spark: SparkSession, path: str, name: str, payload: dict) -> None:
    """Log a small job report and store it as one JSON line next to the outputs."""
    text = json.dumps(payload, default=str, ensure_ascii=False)
    log.info("%s: %s", name, text)
    spark.createDataFrame([(name, text)], "report string, body string").write.mode("errorifexists").json(
        f"{path}/_reports/{name}"
    )
