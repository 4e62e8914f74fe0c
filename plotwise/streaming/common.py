"""Pieces shared by the streaming jobs.

Every stream reads a landing folder of Parquet files and handles what arrived
since its last run in `foreachBatch`. Its
outputs go to an append-only sink table partitioned by `batch_id`. A
micro-batch that is replayed after a failure reads only the sink rows of
earlier batches, so it recomputes exactly the rows it wrote before; readers
drop such exact repeats. Source progress lives in the checkpoint folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plotwise.sources.tables import read_if_present


def read_sink(spark: SparkSession, path: str, schema: StructType, before_batch: int | None = None) -> DataFrame:
    """Rows of a sink table (optionally only of batches before `before_batch`);
    an empty frame when nothing has been written yet."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    df = read_if_present(spark, path, full)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df


def append_to_sink(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)


def append_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's rows as one attempt, for outputs that can't be told apart from
    an exact repeat. See `read_attempts`."""
    rows = df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(time.time_ns())})
    rows.write.mode("append").partitionBy("batch_id", "attempt").parquet(path)


def read_attempts(spark: SparkSession, path: str, schema: StructType, upto_batch: int | None = None) -> DataFrame:
    """Rows of all batches or of those up to `upto_batch`, with `batch_id`. Of a batch that was replayed
    after a failure only the last attempt counts."""
    full = StructType([*schema.fields, StructField("batch_id", LongType()), StructField("attempt", LongType())])
    rows = read_if_present(spark, path, full)
    if upto_batch is not None:
        rows = rows.where(F.col("batch_id") <= upto_batch)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    handle_batch,
    name: str | None = None,
    prepare=None,
) -> None:
    """Process everything that has landed so far as one batch, then stop (a
    restartable `availableNow` run). With `prepare`, a function that aggregates the
    stream, `handle_batch` gets the groups that changed. The batch is put in order by its rows'
    `seq`, so it doesn't matter in which files of an arrival they lie."""
    stream = spark.readStream.schema(schema).parquet(landing)
    if prepare:
        stream = prepare(stream)
    writer = stream.writeStream.outputMode("update" if prepare else "append").foreachBatch(handle_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
