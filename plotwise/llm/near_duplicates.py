"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints are linked when they differ in at most `max_distance` bits.
To find the links without comparing everything, the 64 bits are dealt into
partitions, correlated bits together, and each partition gets a threshold of
its own. When the thresholds add up to `max_distance - partitions + 1`, any two
linked fingerprints lie within the threshold of at least one partition (the
generalised pigeonhole principle). The thresholds are the ones with the fewest
estimated candidates. Each fingerprint is then filed under its bits of a
partition and looks up all values within that partition's threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.operators.components import connected_components
from plotwise.llm.tasks import ship_with_tasks
from plotwise.sources.tables import work_root

BITS = 64
# Fingerprints compared in one task at once; fuller buckets are split in blocks
# and every pair of blocks is compared in a task of its own.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of `text`, repeats included, as a signed
    64-bit integer. Words are separated by ASCII white space and A-Z count as
    a-z. A text shorter than a shingle is one shingle; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype="<u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 65_536):  # bounds the unpacked bits of a very long text
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """`id, fp`: the fingerprint of every row of `docs`."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def _bit_counts(fps: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints; the
    diagonal counts single bits."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy("int64").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    cells = fps.select("fp").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 4,096 rows at any input size
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def group_bits(counts: np.ndarray, rows: int, partitions: int) -> list[list[int]]:
    """The 64 bits in `partitions` groups of about equal size, each grown from
    its first free bit by the bit most correlated with the group."""
    p = np.diag(counts) / max(rows, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tie = np.abs(counts / max(rows, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(partitions):
        group = [free.pop(0)]
        while len(group) < (BITS * (k + 1)) // partitions - (BITS * k) // partitions:
            best = max(free, key=lambda b: tie[b, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def choose_thresholds(groups: list[list[int]], share: np.ndarray, rows: int, max_distance: int) -> list[int]:
    """A threshold per group of bits (-1: the group isn't looked at), adding up
    to `max_distance - groups + 1`, with the least work expected: lookups plus
    candidates. `share` has the share of fingerprints that set each bit.

    Dynamic programming over the groups: `best[s]` is the cheapest choice for
    the groups so far whose thresholds add up to s.
    """
    differ = 2 * share * (1 - share)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(max_distance + 1)  # chance that two fingerprints differ in so many bits here
        within[0] = 1.0
        for bit in group:
            within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
            within[0] *= 1 - differ[bit]
        costs = {-1: 0.0}
        for t in range(max_distance + 1):
            lookups = 1 + sum(comb(len(group), k) for k in range(1, t + 1)) / 2
            costs[t] = rows * lookups + rows**2 / 2 * within[: t + 1].sum()
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in costs.items():
                if total + t not in grown or cost + more < grown[total + t][0]:
                    grown[total + t] = (cost + more, [*chosen, t])
        best = grown
    return best[max_distance - len(groups) + 1][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_rows(fps: DataFrame, groups: list[list[int]], thresholds: list[int]) -> DataFrame:
    """`part, key, fp, filed`: each fingerprint filed under its own bits of every
    partition, and looking up the values near them. Of two fingerprints that
    differ in a set of bits, the one with a zero in the lowest looks up the
    other, so each pair meets once."""
    looks = []
    for part, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        whole = _signed(sum(1 << b for b in group))
        flips = [(sum(1 << b for b in bits), 1 << min(bits)) for k in range(1, threshold + 1) for bits in combinations(group, k)]
        own = fps.select(F.lit(part).alias("part"), F.col("fp").bitwiseAND(F.lit(whole)).alias("key"), "fp", F.lit(1).alias("filed"))
        looks.append(own)
        if flips:
            pairs = ", ".join(f"struct(bigint('{_signed(flip)}') as flip, bigint('{_signed(low)}') as low)" for flip, low in flips)
            looks.append(
                own.withColumn("near", F.explode(F.expr(f"array({pairs})")))
                .where(F.col("fp").bitwiseAND(F.col("near.low")) == 0)
                .select("part", F.col("key").bitwiseXOR(F.col("near.flip")).alias("key"), "fp", F.lit(0).alias("filed"))
            )
    rows = looks[0]
    for more in looks[1:]:
        rows = rows.unionByName(more)
    return rows


def local_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join every group of `values` connected by steps of at most
    `max_distance` bits to the group's smallest value; not all its pairs."""
    left, links = np.sort(values), []
    while len(left):
        root, edge, left = left[0], [left[0]], left[1:]
        while edge and len(left):
            near = np.bitwise_count((left ^ edge.pop()).view(np.uint64)) <= max_distance
            edge.extend(left[near])
            links.extend((int(v), int(root)) for v in left[near])
            left = left[~near]
    return links


def linked_fingerprints(fps: DataFrame, max_distance: int = 3, partitions: int = 2, block: int = BLOCK) -> DataFrame:
    """`a, b`: enough links between the distinct fingerprints `fps.fp` to
    connect all that are within `max_distance` bits of each other, directly or
    by way of others.

    A bucket with many members is never gathered whole: it is cut into blocks
    of about `block`, and each pair of blocks is compared by itself.
    """
    rows = fps.count()
    counts = _bit_counts(fps)
    groups = group_bits(counts, rows, partitions)
    thresholds = choose_thresholds(groups, np.diag(counts) / max(rows, 1), rows, max_distance)
    looks = _bucket_rows(fps, groups, thresholds)
    shared = (
        looks.groupBy("part", "key")
        .agg(F.count("fp").alias("n"), F.sum("filed").alias("filed"))
        .where("n > 1 and filed > 0")
        .select("part", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
        .checkpoint()
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    blocks = (
        looks.join(shared, ["part", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("members"))
    )

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def compare(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in local_links(np.asarray(m, dtype=np.int64), max_distance)] for m in members])

    return blocks.select(F.explode(compare("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 3,
    partitions: int = 2,
) -> DataFrame:
    """`id, fp, component_id` for every row of `docs`: its fingerprint and the
    smallest id reachable over links of at most `max_distance` bits.

    Texts without words (null, empty, white space) share fingerprint zero and
    are grouped like any others. Repeated rows each get a row. A null id is
    never the smallest of a group unless all its ids are null. An empty table
    gives no rows. Equal fingerprints are folded before any comparison, so
    exact copies cost nothing beyond their fingerprint.
    """
    work_root(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    found = connected_components(linked_fingerprints(distinct.select("fp"), max_distance, partitions)).checkpoint()
    named = distinct.join(found, distinct.fp == found.node, "left").select(
        distinct.fp.alias("of"), "first_id", F.coalesce("component", distinct.fp).alias("component")
    ).checkpoint()
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    labels = named.join(smallest, "component").select("of", "component_id").checkpoint()
    return rows.join(labels, rows.fp == labels.of).select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """`docs` with the smallest id of each near-duplicate group only, all columns
    kept. Of repeated rows with that id one stays; different texts that share an id
    all stay with it. Rows without an id can't be told apart by it and
    all stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_distance)
    kept = groups.where("id = component_id").select("id").distinct()
    return (
        docs.join(kept, docs[id_col] == kept.id, "left_semi")
        .withColumn("_same_text", F.xxhash64(text_col))
        .dropDuplicates([id_col, "_same_text"])
        .drop("_same_text")
        .unionByName(docs.where(F.col(id_col).isNull()))
    )


ship_with_tasks(__name__)
