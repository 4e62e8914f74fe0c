"""Documents with nearly the same word shingles, by a size-aware join of sets.

Two documents are linked when their sets of shingles have a Jaccard similarity of
at least `PERCENT` / 100. Equal sets are one class. Shingles that only one class
has can't be common to two, so they are counted but never compared; classes with
too many of them have no partner at all and leave early, and with them the
passages and lines that otherwise different documents share.

The rest is split by size. Small sets list all subsets that a partner must have in
common with them: whoever has the same subset is linked, without comparing. Large
sets scan inverted lists of their rarest shingles and are compared with whom they
meet there. The boundary between both is where the expected work is least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from plotwise.llm.tasks import ship_with_tasks
from plotwise.operators.components import connected_components
from plotwise.sources.tables import new_run_dir, write_snapshot

PERCENT = 80  # least similarity; the fractions of sizes below follow from it
SMALL = 24  # sets above this size are never small: they have too many subsets
SEVERAL = 0  # stands for "more than one class" where a shingle's owner is named
_STEPS = np.random.default_rng(5).integers(2**62, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle: int = 5) -> np.ndarray:
    """The distinct word shingles of `text` as sorted 48-bit hashes. Words are
    separated by ASCII white space and A-Z count as a-z. A text shorter than a
    shingle is one shingle; without words the set is empty."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    length = min(shingle, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - length + 1
    mixed = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        mixed += hashes[k : k + count] * _STEPS[k]
    mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * _STEPS[-1]) >> np.uint64(16)).astype(np.int64)


def _class_of(elements: np.ndarray) -> int:
    """A number for a set, the same for equal sets; never `SEVERAL`."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64)) or 1


def set_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5) -> DataFrame:
    """`id, n, cls` for every row: its set's size and class, null for empty sets."""

    @F.pandas_udf("n bigint, cls bigint")
    def of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, shingle) for t in texts]
        classes = [_class_of(s) if len(s) else None for s in sets]
        return pd.DataFrame({"n": [len(s) for s in sets], "cls": pd.array(classes, dtype="Int64")})

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("found")).select("id", "found.n", "found.cls")


def _pack(elements: np.ndarray) -> bytes:
    return np.ascontiguousarray(elements.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).view("<i8").ravel()


def shared_shingles(docs: DataFrame, buckets: int, text_col: str = "text", shingle: int = 5, held: int = 1_000_000) -> DataFrame:
    """`cls, elements`: the shingles of each class that another class has too, in
    one or more rows per class.

    Tasks gather texts with about `held` shingles and send each bucket of hashes
    one row. What two classes of the same task have is known to be shared at once
    and only announced to its bucket, so that a shingle of very many documents
    costs its bucket one entry per `held` shingles.
    """
    columns = ["bucket", "known", "classes", "counts", "elements"]

    def rows_of(sets: dict[int, np.ndarray], turn: int) -> pd.DataFrame:
        classes = np.fromiter(sets, dtype=np.int64, count=len(sets))
        sizes = [len(s) for s in sets.values()]
        elements, owners = np.concatenate(list(sets.values())), np.repeat(classes, sizes)
        order = np.argsort(elements, kind="stable")
        ordered = elements[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        starts = np.flatnonzero(new)
        several = np.diff(np.append(starts, len(ordered))) > 1
        shared = np.zeros(len(ordered), dtype=bool)
        shared[order] = several[np.cumsum(new) - 1]
        announced = ordered[starts[several]]
        rows = []
        for known, e, o in (
            (True, elements[shared], owners[shared]),
            (False, np.concatenate([elements[~shared], announced]), np.concatenate([owners[~shared], np.full(len(announced), SEVERAL)])),
        ):
            places = e % buckets if not known else np.full(len(e), turn % buckets)
            by_owner = np.argsort(places, kind="stable")
            e, o, places = e[by_owner], o[by_owner], places[by_owner]
            cuts = np.flatnonzero(np.diff(places)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(e)]):
                if first < last:
                    runs = np.concatenate([[first], np.flatnonzero(np.diff(o[first:last])) + first + 1, [last]])
                    rows.append((places[first], known, o[runs[:-1]].tobytes(), np.diff(runs).astype("<u4").tobytes(), _pack(e[first:last])))
        return pd.DataFrame(rows, columns=columns)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, size, turn = {}, 0, 0
        for batch in batches:
            for text in batch["text"]:
                elements = shingle_set(text, shingle)
                if len(elements) and (cls := _class_of(elements)) not in sets:
                    sets[cls], size = elements, size + len(elements)
                    turn ^= cls & 0xFFFFFF
                if size >= held:
                    yield rows_of(sets, turn)
                    sets, size = {}, 0
        if sets:
            yield rows_of(sets, turn)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for known in (True, False):
            some = rows[rows["known"] == known]
            if not len(some):
                continue
            elements = np.concatenate([_unpack(x) for x in some["elements"]])
            classes = np.concatenate([np.frombuffer(x, np.int64) for x in some["classes"]])
            owners = np.repeat(classes, np.concatenate([np.frombuffer(x, "<u4") for x in some["counts"]]))
            if not known:
                order = np.argsort(elements, kind="stable")
                elements, owners = elements[order], owners[order]
                starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
                low, high = np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)
                met = np.repeat(low != high, np.diff(np.append(starts, len(elements)))) & (owners != SEVERAL)
                elements, owners = elements[met], owners[met]
            parts.append((elements, owners))
        elements, owners = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(owners, kind="stable")
        elements, owners = elements[order], owners[order]
        cuts = np.flatnonzero(np.diff(owners)) + 1
        firsts = np.concatenate([[0], cuts])[: len(owners)]
        lists = np.split(elements, cuts) if len(owners) else []
        return pd.DataFrame({"cls": owners[firsts], "elements": pd.Series(lists, dtype=object)})

    dealt = docs.select(F.col(text_col).alias("text")).mapInPandas(
        deal, "bucket bigint, known boolean, classes binary, counts binary, elements binary"
    )
    return dealt.groupBy("bucket").applyInPandas(meet, "cls bigint, elements array<bigint>")


def _similar(size: Column, other: Column, common: Column) -> Column:
    """Whether sets of these sizes with so many common elements are linked."""
    return (100 + PERCENT) * common >= PERCENT * (size + other)


def subset_links(small: DataFrame) -> DataFrame:
    """`a, b`: links that connect all linked classes among `small` (`cls, n, elements`).

    Every set is filed under each of its subsets that are large enough to be what it
    has in common with a partner. The smallest set of a subset is linked with all
    others there whose size allows it; two that are linked with each other both are.
    """

    def list_subsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for cls, n, elements in zip(batch["cls"], batch["n"], batch["elements"]):
                values = [int(e) * 0x9E3779B97F4A7C15 for e in elements]
                total = sum(values)
                for gone in range(len(values) - (PERCENT * n + 99) // 100 + 1):
                    rows += [(cls, n, len(values) - gone, (total - sum(left)) % 2**63) for left in combinations(values, gone)]
            yield pd.DataFrame(rows, columns=["cls", "n", "size", "subset"])

    filed = small.mapInPandas(list_subsets, "cls bigint, n bigint, size bigint, subset bigint")
    first = filed.groupBy("size", "subset").agg(F.min(F.struct("n", "cls")).alias("first"), F.count("cls").alias("sets")).where("sets > 1")
    met = filed.join(first, ["size", "subset"]).where(F.col("cls") != F.col("first.cls"))
    return met.where(_similar(F.col("n"), F.col("first.n"), F.col("size"))).select(F.col("cls").alias("a"), F.col("first.cls").alias("b")).distinct()


def size_boundary(sets: DataFrame, postings: DataFrame) -> int:
    """The size up to which listing subsets costs less than scanning lists."""
    subsets, scans = [0] * (SMALL + 1), [0] * (SMALL + 1)
    for n, shared, count in sets.where(F.col("n") <= SMALL).groupBy("n", F.size("elements").alias("shared")).count().collect():
        subsets[n] += count * sum(comb(shared, gone) for gone in range(shared - (PERCENT * n + 99) // 100 + 1))
    for n, met in postings.where(F.col("n") <= SMALL).groupBy("n").agg(F.sum("holders")).collect():
        scans[n] = met
    return min(range(SMALL + 1), key=lambda x: sum(subsets[: x + 1]) + sum(scans[x + 1 :]))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs `a, b` whose whole sets are similar enough."""
    of = lambda name: sets.select(F.col("cls").alias(name), F.col("n").alias(f"n_{name}"), F.col("elements").alias(f"elements_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.where(_similar(F.col("n_a"), F.col("n_b"), F.size(F.array_intersect("elements_a", "elements_b")))).select("a", "b")


def list_links(sets: DataFrame, postings: DataFrame, known: DataFrame, boundary: int, folder: str) -> DataFrame:
    """`a, b`: links that, with the `known` ones, connect all linked classes where
    the larger is above `boundary`.

    First every class is compared with one other of each list, the one with the
    fewest shingles of its own, which the copies of a text are closest to. What
    that connects needs no further comparing, so a large group of near copies never
    becomes all its pairs; only classes not yet connected are compared one by one.
    """
    centre = F.min(F.struct("own", "n", "cls")).alias("centre")
    centres = postings.where(F.col("place") <= F.floor(F.col("n") / 9)).groupBy("element").agg(centre)
    fits = lambda n, m: 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)
    near = postings.join(centres, "element").where((F.col("cls") != F.col("centre.cls")) & fits(F.col("n"), F.col("centre.n")))
    first = write_snapshot(_compared(near.select(F.col("cls").alias("a"), F.col("centre.cls").alias("b")).distinct(), sets), f"{folder}/first_links")
    groups = connected_components(first.unionByName(known))
    named = postings.join(groups, postings.cls == groups.node, "left").withColumn("group", F.coalesce("component", "cls")).drop("node", "component")
    named = write_snapshot(named, f"{folder}/grouped_postings")
    open_lists = named.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("element")
    left = named.join(open_lists, "element")
    large = left.where(F.col("n") > boundary).alias("x")
    other = left.where(F.col("place") <= F.floor(F.col("n") / 9)).alias("y")
    reach = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))  # no more can be common from here on
    met = large.join(
        other,
        (F.col("x.element") == F.col("y.element"))
        & (F.col("x.group") != F.col("y.group"))
        & (F.struct("x.n", "x.cls") > F.struct("y.n", "y.cls"))
        & fits(F.col("x.n"), F.col("y.n"))
        & _similar(F.col("x.n"), F.col("y.n"), reach),
    )
    rest = _compared(met.select(F.col("x.cls").alias("a"), F.col("y.cls").alias("b")).distinct(), sets)
    return first.unionByName(rest)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5) -> DataFrame:
    """`id, n_shingles, component_id` for every row of `docs`: the size of its set
    and the smallest id reachable over links, its own included.

    Null, empty and blank texts have no shingles and no links. Repeated rows each
    get a row. A null id is never the smallest unless all ids of its group are
    null. An empty table gives no rows. Two different sets may be taken for one, or
    a shingle for another, where 64-bit or 48-bit hashes collide.
    """
    folder = new_run_dir(docs.sparkSession, "similar_sets")
    rows = write_snapshot(set_classes(docs, id_col, text_col, shingle), f"{folder}/rows")
    classes = rows.where("cls is not null").groupBy("cls").agg(F.first("n").alias("n"), F.min("id").alias("first_id"))
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = shared_shingles(docs, 64 + total // 2_000_000, text_col, shingle)
    shared = shared.groupBy("cls").agg(F.array_distinct(F.flatten(F.collect_list("elements"))).alias("elements"))
    possible = 100 * F.size("elements") >= PERCENT * F.col("n")
    sets = write_snapshot(shared.join(classes, "cls").where(possible).select("cls", "n", "elements"), f"{folder}/sets")

    entries = sets.select("cls", "n", F.explode("elements").alias("element"))
    holders = entries.groupBy("element").agg(F.count("cls").alias("holders")).where("holders > 1")
    own_set = Window.partitionBy("cls")
    own = F.col("n") - F.count("element").over(own_set)  # they come first in the order of rarity
    place = own + F.row_number().over(own_set.orderBy("holders", "element")) - 1
    placed = entries.join(holders, "element").withColumn("own", own).withColumn("place", place)
    postings = write_snapshot(placed.where(F.col("place") <= F.floor(F.col("n") / 5)), f"{folder}/postings")

    boundary = size_boundary(sets, postings)
    by_subset = write_snapshot(subset_links(sets.where(F.col("n") <= boundary)), f"{folder}/subset_links")
    links = reduce(DataFrame.unionByName, [by_subset, list_links(sets, postings, by_subset, boundary, folder)])
    groups = connected_components(links)
    named = classes.join(groups, classes.cls == groups.node, "left").select("cls", "first_id", F.coalesce("component", "cls").alias("group"))
    named = write_snapshot(named, f"{folder}/groups")
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "group").select(F.col("cls").alias("of"), "component_id")
    return rows.join(labels, rows.cls == labels.of, "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("cls").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


ship_with_tasks(__name__)
