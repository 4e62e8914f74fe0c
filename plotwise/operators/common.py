"""Helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.sources.tables import work_root

# Dimension tables up to this many rows are broadcast to every task; larger
# ones are joined by a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000

# Sources in load order: alpha rows come before beta rows.
SOURCE_ORDER = {"alpha": 0, "beta": 1}


def source_rank(source: Column) -> Column:
    """Sort rank of a source: alpha 0, beta 1, anything else 2."""
    rank = F.lit(2)
    for name, r in reversed(list(SOURCE_ORDER.items())):
        rank = F.when(source == name, F.lit(r)).otherwise(rank)
    return rank


def sized(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint when its row count is within `max_rows`.

    The count is taken, so callers pass small or already-persisted frames.
    Beyond the bound the frame is returned unchanged and the join shuffles
    (adaptive execution may still pick a broadcast from measured sizes).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def first_scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def ntz(ts: dt.datetime) -> Column:
    """A timestamp literal without zone, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def consecutive_ids(df: DataFrame, order_cols: list, start: int, name: str = "id") -> DataFrame:
    """Number rows start, start + 1, ... in the order of `order_cols`.

    The rows are range-sorted across tasks; each task's rows keep their sort
    position, and only a per-task count (one row per partition) is combined
    to offset the tasks. No task holds more than its own partition. The sorted
    frame is checkpointed first, so recomputation after a lost executor cannot
    re-sample the ranges and renumber rows.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one offset row per partition of the sort
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    ).drop("_mid", "_part", "_n", "_first", "_offset")


def spread(df: DataFrame) -> DataFrame:
    """`df` over at least the cluster's default parallelism. A table stored in
    a few files would otherwise run a heavy per-row step (page parsing, pair
    scoring) in a few tasks; tables with more partitions are left as they are,
    so large inputs pay no extra shuffle, and so are streams."""
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
