"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are stored in blocks, dimension by dimension. For every anchor a block is
read one dimension after the other, the anchor's largest components first. What the
dimensions still to come can add at least and at most follows from their smallest
and largest value in the block, so most rows are ruled out before all dimensions
are read (branch and bound on decomposed data). The rest have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.llm.tasks import ship_with_tasks
from plotwise.sources.tables import new_run_dir, write_snapshot

BLOCK_ROWS = 8192
ANCHORS = 2048  # anchors that go to a block at once
STEP = 8  # dimensions between two looks at the bounds
_BLOCK = "ids binary, labels binary, columns binary, positives binary"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """`rows` (`id, label, vector`, and `scores` of positives if there) in blocks of up
    to `size`, each column as one binary value. Shorter vectors end in zeros."""
    scores = F.col("scores") if "scores" in rows.columns else F.array().cast("array<bigint>")

    def table(lists: list[np.ndarray], fill: int) -> np.ndarray:
        out = np.full((max(map(len, lists)), len(lists)), fill, dtype=np.int64)
        for place, values in enumerate(lists):
            out[: len(values), place] = values
        return out

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= size:
                yield one(held[:size])
                held = held[size:]
        if len(held):
            yield one(held)

    def one(part: pd.DataFrame) -> pd.DataFrame:
        parts = (part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), table(list(part["vector"]), 0), table(list(part["scores"]), -1))
        return pd.DataFrame([[p.tobytes() for p in parts]], columns=["ids", "labels", "columns", "positives"])

    return rows.select("id", F.col("label").cast("bigint").alias("label"), "vector", scores.alias("scores")).mapInPandas(pack, _BLOCK)


def bounded_scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the rows that no bound rules out.

    `columns` has a row per dimension, `candidates` is a bitmap of the block's rows.
    `keep(low, high)` tells which rows are still wanted when their scores are
    known to lie between `low` and `high`.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * columns.min(axis=1), anchor * columns.max(axis=1)
    least, most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
    places = np.flatnonzero(candidates)
    scores = np.zeros(len(places), dtype=np.int64)
    for start in range(0, len(order), STEP):
        for dim in order[start : start + STEP]:
            scores += anchor[dim] * columns[dim][places]
        done = min(start + STEP, len(order))
        wanted = keep(scores + least[done], scores + most[done])
        places, scores = places[wanted], scores[wanted]
    return places, scores


def _nth(values: np.ndarray, n: int) -> int:
    """The nth largest value, or less than any if there are fewer."""
    return np.partition(values, -n)[-n] if len(values) >= n else np.iinfo(np.int64).min


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _meet(blocks: DataFrame, anchors: DataFrame, scan: Callable, columns: list[str]) -> DataFrame:
    """The rows that `scan` finds for each anchor in each block, with one block and
    `ANCHORS` anchors per step of a task."""
    parts, groups = blocks.count(), anchors.count()
    if not parts or not groups:
        return blocks.sparkSession.createDataFrame([], ", ".join(f"{c} bigint" for c in columns))
    numbered = lambda df, name: df.select(F.struct("*").alias(name), F.monotonically_increasing_id().alias(f"{name}_id"))
    window = lambda name: (F.row_number().over(Window.orderBy(f"{name}_id")) - 1).alias(f"{name}_no")
    # a number per block, not per row, so this sorts very little
    places = {name: numbered(df, name).select(f"{name}_id").select(f"{name}_id", window(name)) for name, df in (("block", blocks), ("anchor", anchors))}
    left = numbered(blocks, "block").join(places["block"], "block_id").withColumn("anchor_no", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = numbered(anchors, "anchor").join(places["anchor"], "anchor_id").withColumn("block_no", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    tasks = min(parts * groups, 50_000)
    keys = ["block_no", "anchor_no"]
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)

    def arrays(prefix: str, row) -> tuple[np.ndarray, ...]:
        ids, labels, table, positives = (np.frombuffer(getattr(row, f"{prefix}_{c}"), np.int64) for c in ("ids", "labels", "columns", "positives"))
        return ids, labels, table.reshape(-1, len(ids)), positives.reshape(-1, len(ids))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels, table, _ = arrays("block", row)
                own_ids, own_labels, vectors, positives = arrays("anchor", row)
                dims = min(len(table), len(vectors))
                found = []
                for k in range(len(own_ids)):
                    found += scan(ids, labels, table[:dims], own_ids[k], own_labels[k], vectors[:dims, k], positives[:, k])
                if found:
                    yield pd.DataFrame(np.concatenate([np.column_stack(f) for f in found]), columns=columns)

    fields = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("block", "anchor") for c in ("ids", "labels", "columns", "positives")]
    return pairs.select(*fields).mapInPandas(run, ", ".join(f"{c} bigint" for c in columns))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    `vectors` has `id, label` and a `vector` of integers; scores are inner products.
    An anchor's positives are the best `positives` other rows of its label. For each,
    the best `negatives` rows of other labels that reach `least_percent` of its score
    but no more than the score itself are returned, ties by the smaller id.

    Rows with a null anywhere take no part, nor do empty vectors. Missing dimensions
    count as zero. Rows with the anchor's own id are never its positives. A positive
    with a score below zero has no such negatives. An empty table gives no rows.
    """
    folder = new_run_dir(vectors.sparkSession, "hard_negatives")
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(whole)
    blocks = write_snapshot(_blocks(rows.select("id", "label", "vector"), BLOCK_ROWS), f"{folder}/blocks")
    anchors = write_snapshot(rows.where(is_anchor).select("id", "label", "vector").dropDuplicates(["id"]), f"{folder}/anchors")
    groups = anchors.count() // ANCHORS + 1

    def same_label(ids, labels, table, own_id, own_label, vector, _):
        keep = lambda low, high: high >= _nth(low, positives)
        places, scores = bounded_scan(table, vector, (labels == own_label) & (ids != own_id), keep)
        best = _best(ids[places], scores, positives)
        return [(np.full(len(best), own_id), ids[places][best], scores[best])]

    near = _meet(blocks, write_snapshot(_blocks(anchors.repartition(groups, "id"), ANCHORS), f"{folder}/anchor_blocks"), same_label, ["anchor_id", "positive_id", "score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = write_snapshot(chosen, f"{folder}/positives")

    scores = chosen.groupBy("anchor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("scores"))
    with_scores = anchors.join(scores, anchors.id == scores.anchor_id).select("id", "label", "vector", "scores")

    def other_labels(ids, labels, table, own_id, own_label, vector, limits):
        limits = [(place, score) for place, score in enumerate(limits.tolist(), 1) if score >= 0]

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            wanted = np.zeros(len(low), dtype=bool)
            for _, score in limits:
                certain = (100 * low >= least_percent * score) & (high <= score)
                wanted |= (100 * high >= least_percent * score) & (low <= score) & (high >= _nth(low[certain], negatives))
            return wanted

        places, found = bounded_scan(table, vector, labels != own_label, keep)
        rows = []
        for place, score in limits:
            inside = np.flatnonzero((100 * found >= least_percent * score) & (found <= score))
            best = inside[_best(ids[places][inside], found[inside], negatives)]
            rows.append((np.full(len(best), own_id), np.full(len(best), place), ids[places][best], found[best]))
        return rows

    anchor_blocks = write_snapshot(_blocks(with_scores.repartition(groups, "id"), ANCHORS), f"{folder}/scored_anchor_blocks")
    hard = _meet(blocks, anchor_blocks, other_labels, ["anchor_id", "place", "negative_id", "negative_score"])
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.join(chosen.withColumn("place", F.col("place").cast("bigint")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )


ship_with_tasks(__name__)
