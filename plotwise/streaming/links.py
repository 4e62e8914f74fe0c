"""Stream of detail links that emits each listing id once ever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotwise.operators import extract
from plotwise.streaming.common import append_to_sink, read_sink, run_stream

EMITTED_SCHEMA = StructType().add("source", "string").add("url_id", "string").add("url", "string").add("seq", "long")


def first_links(pages: DataFrame) -> DataFrame:
    """`source, url_id, first, since, until` for every id on a stream of index pages: its
    smallest `(seq, url)`, and the times of the batches that first and last had it."""
    links = extract.index_links(pages).where("url_id is not null").withColumn("_batch", F.current_timestamp())
    return links.groupBy("source", "url_id").agg(
        F.min(F.struct("seq", "url")).alias("first"), F.min("_batch").alias("since"), F.max("_batch").alias("until")
    )


def stream_new_links(
    spark: SparkSession, landing: str, schema: StructType, ledger: DataFrame, sink: str, checkpoint: str
) -> None:
    """Read fetched index pages as they land and append links whose listing
    id is neither in the crawl ledger nor seen before. Within a batch the
    url of an id is that of its smallest-seq page (then the smaller url). The ids
    seen are the stream's state, so earlier output is never read again."""
    known = extract.ledger_ids(ledger).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the time of a batch is kept with the checkpoint, so a repeated batch has the same
        new = batch.where("since = until").select("source", "url_id", "first.url", "first.seq")
        append_to_sink(new.join(known, ["source", "url_id"], "left_anti"), sink, batch_id)

    run_stream(spark, landing, schema, checkpoint, handle, prepare=first_links)


def emitted_links(spark: SparkSession, sink: str) -> DataFrame:
    """Every emitted link once: (source, url_id, url)."""
    rows = read_sink(spark, sink, EMITTED_SCHEMA)
    return rows.dropDuplicates(["source", "url_id", "url", "seq"]).select("source", "url_id", "url")
