"""Daily counts of detail pages that failed or lost their content, as pages arrive."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotwise.operators.html_pages import page_outcome
from plotwise.streaming.common import append_to_sink, read_sink, run_stream

OUTCOMES = ["failed", "unusable", "untitled", "parsed"]
COUNTS_SCHEMA = StructType().add("source", "string").add("day", "date").add("pages", "long")
for _outcome in OUTCOMES:
    COUNTS_SCHEMA.add(_outcome, "long")


def page_health(pages: DataFrame) -> DataFrame:
    """`source, day, pages` and how many of them `failed`, were `unusable`, `untitled` or
    `parsed`, by the day a page was fetched. Works on tables and streams."""

    @F.pandas_udf("string")
    def outcome(sources: pd.Series, bodies: pd.Series) -> pd.Series:
        return pd.Series([page_outcome(s, b) for s, b in zip(sources, bodies)], dtype=object)

    failed = F.col("error").isNotNull() | ~F.col("http_status").eqNullSafe(200)
    details = pages.where((F.col("page_kind") == "detail") & F.col("source").isin("alpha", "beta"))
    judged = details.select(
        "source", F.to_date("fetched_at").alias("day"),
        F.when(failed, "failed").otherwise(outcome("source", F.when(~failed, F.col("body")))).alias("outcome"),
    )
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    return judged.groupBy("source", "day").agg(F.count("outcome").alias("pages"), *counts)


def stream_crawl_health(spark: SparkSession, landing: str, schema: StructType, sink: str, checkpoint: str) -> None:
    """Count what has landed since the last run. The counts so far are the stream's state,
    kept with its checkpoint; a day stays open however late its pages arrive. Each batch
    appends the days that it changed, so the latest row of a day holds."""
    run_stream(spark, landing, schema, checkpoint, lambda batch, batch_id: append_to_sink(batch, sink, batch_id), prepare=page_health)


def crawl_health(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of all days so far."""
    rows = read_sink(spark, sink, COUNTS_SCHEMA)
    latest = rows.groupBy("source", "day").agg(F.max_by(F.struct("pages", *OUTCOMES), "batch_id").alias("counts"))
    return latest.select("source", "day", "counts.*")
