"""Passages that repeat across documents, by content-defined chunks.

A rolling hash over the last bytes of a text decides where chunks end, so equal
passages are cut alike wherever they stand, and text inserted before them moves
no cut. Stretches of adjacent chunks that are long enough to be a passage are
compared as a whole: single chunks are a few words and recur by chance. Equal
digests are copies, and copied stretches that overlap or touch make passages; the
document where a stretch comes first keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.llm.tasks import ship_with_tasks
from plotwise.sources.tables import new_run_dir, write_snapshot

REACH = 16  # bytes that decide whether a chunk ends
LEAST = 8  # cuts closer than this to the one before are dropped
# One random 64-bit number per byte value.
_GEAR = np.random.default_rng(20_240_501).integers(0, 2**64, size=256, dtype=np.uint64)


def chunk_ends(raw: np.ndarray, mean_chunk: int = 24) -> np.ndarray:
    """Where the chunks of a text (its bytes) end.

    The gear hash adds a number per byte and shifts the sum by one bit for every
    further byte, so its lowest 16 bits depend on the last 16 bytes. It is computed
    for all places at once, by doubling the reach.
    Which cuts are too close also depends on nearby bytes only.
    """
    gear = _GEAR[raw]
    reach = 1
    while reach < REACH:
        gear[reach:] += gear[:-reach] << np.uint64(reach)
        reach *= 2
    cuts = np.flatnonzero((gear & np.uint64((1 << REACH) - 1)) % np.uint64(mean_chunk) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=-LEAST) >= LEAST]
    return cuts if len(cuts) and cuts[-1] == len(raw) else np.append(cuts, len(raw))


def stretches(before: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest stretches of at least `least_words` words from every chunk on
    and up to every chunk, as cuts where they begin and end; `before` has the
    number of words before each cut. Together they cover all chunks of any longer
    stretch without leaving it."""
    cuts = np.arange(len(before))
    ends = np.maximum(np.searchsorted(before, before + least_words), cuts + 1)
    begins = np.minimum(np.searchsorted(before, before - least_words, side="right") - 1, cuts - 1)
    onward, back = ends < len(before), begins >= 0
    both = np.concatenate([cuts[onward] * len(before) + ends[onward], begins[back] * len(before) + cuts[back]])
    return np.divmod(np.unique(both), len(before))


def chunks_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mean_chunk: int = 24, least_words: int = 0) -> DataFrame:
    """`doc, place, digest, first, last, before, words`: the chunks of every whole
    text, or its shortest stretches of chunks with `least_words` words, as bytes
    [first, last) of its UTF-8 form with white space evened out, how many words
    end before each and how many in it. Null, empty and blank texts have none."""

    def joined(parts: list[tuple]) -> pd.DataFrame:
        columns = ["doc", "place", "digest", "first", "last", "before", "words"]
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, rows = [], 0  # a frame per document would take longer than the cutting
            for doc, text in zip(batch["doc"], batch["text"]):
                data = b" ".join(text.encode("utf-8", "surrogatepass").split()) + b" "
                if data == b" ":
                    continue
                raw = np.frombuffer(data, dtype=np.uint8)
                cuts = np.concatenate([[0], chunk_ends(raw, mean_chunk)])
                before = np.concatenate([[0], np.cumsum(raw == 32)])[cuts]
                begin, end = stretches(before, least_words)
                if not len(begin):
                    continue
                first, last = cuts[begin], cuts[end]
                digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), last.tolist())]
                parts.append((
                    np.full(len(begin), doc), begin.astype(np.int32), np.array(digests, dtype=np.uint64).view(np.int64),
                    first, last, before[begin], (before[end] - before[begin]).astype(np.int32),
                ))
                rows += len(begin)
                if rows >= 50_000:
                    yield joined(parts)
                    parts, rows = [], 0
            if parts:
                yield joined(parts)

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    return rows.mapInPandas(cut, "doc bigint, place int, digest bigint, first bigint, last bigint, before bigint, words int")


def repeated_passages(docs: DataFrame, least_words: int = 14, id_col: str = "doc_id", text_col: str = "text", mean_chunk: int = 24) -> DataFrame:
    """`doc, first, last, words, first_docs, removable`: passages of documents all of
    whose text stands in other documents too, in stretches of `least_words` or more.

    The ends of a passage fall into chunks that it shares with the text around
    it, about a chunk each, and aren't reported. So that passages of 50 words are
    found all the same, `least_words` is far below that. `first_docs` are the
    documents (smallest id) that have the passage's stretches first, `removable`
    the words that another document has first. Rows that share an id count as one
    document. Rows without an id or text, and empty tables, have no passages.
    """
    folder = new_run_dir(docs.sparkSession, "repeated_passages")
    chunks = write_snapshot(chunks_of(docs, id_col, text_col, mean_chunk, least_words), f"{folder}/chunks")
    holders = chunks.groupBy("digest").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    copied = write_snapshot(holders.where("first_doc < last_doc").select(F.col("digest").alias("of"), "first_doc"), f"{folder}/copied")
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    until = F.col("before") + F.col("words")
    known_elsewhere = F.col("first_doc") < F.col("doc")

    def added(reached: Column) -> Column:
        """Words of a stretch past those that earlier ones have reached."""
        return F.greatest(until - F.greatest("before", F.coalesce(reached, F.lit(0))), F.lit(0))

    return (
        chunks.join(copied, chunks.digest == copied.of)
        .select("doc", "first", "last", "before", "words", "first_doc")
        .withColumn("reached", F.max("last").over(earlier))
        .withColumn("new_words", added(F.max(until).over(earlier)))
        .withColumn("new_removable", F.when(known_elsewhere, added(F.max(F.when(known_elsewhere, until)).over(earlier))).otherwise(0))
        .withColumn("run", F.count(F.when(F.col("reached").isNull() | (F.col("first") > F.col("reached")), 1)).over(in_order))
        .groupBy("doc", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("new_words").alias("words"),
            F.sort_array(F.collect_set("first_doc")).alias("first_docs"),
            F.sum("new_removable").alias("removable"),
        )
        .drop("run")
    )


ship_with_tasks(__name__)
