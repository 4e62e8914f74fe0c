"""The prefix trie of conversations: which ones begin alike, and what that saves.

A node is a distinct sequence of first turns. Different conversations are sorted,
so the members of every node stand side by side. How many first turns each has in
common with the one before is kept in a sparse table for range minima; with it, the
left and right end of any prefix's members are found by binary search, for each
prefix by itself. Everything else about a node is a difference of running sums.

Sorted conversations are dealt out in ranges. Figures of a node that reaches over
an end of a range add up, once what both sides counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotwise.llm.tasks import ship_with_tasks
from plotwise.sources.tables import new_run_dir, write_snapshot

HELD_TURNS = 1_000_000  # turns of different conversations that a task looks at together
IDS_TOGETHER = 4096  # ids of equal conversations that are gathered in one row
_FIGURES = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_NODE = f"depth bigint, node_a bigint, node_b bigint, parent_a bigint, parent_b bigint, conv_id bigint, {_FIGURES}, ends_sha256 string"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """`conv_id, keys, chars`: each conversation's turns in order, nulls first, as a
    64-bit hash of role and text and the number of characters of the text. Null roles
    and texts are empty ones; rows without a `conv_id` belong to no conversation. Of
    turns with the same number, any fixed order is used."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("key"), F.char_length(text).alias("chars"))
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return paths.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars"))


def prefix_keys(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for every prefix of every sequence, the empty one first;
    equal prefixes have equal ones."""
    out = np.zeros((int(lengths.sum()) + len(lengths), 2), dtype=np.uint64)
    places = starts + np.arange(len(starts))  # one more entry per sequence than it has turns
    state, active = np.zeros((len(starts), 2), dtype=np.uint64), np.arange(len(starts))
    for depth in range(int(lengths.max(initial=0))):
        active = active[lengths[active] > depth]
        mixed = (state[active] ^ keys[starts[active] + depth].view(np.uint64)[:, None]) * _MIX
        state[active] = mixed ^ (mixed >> np.uint64(31))
        out[places[active] + depth + 1] = state[active]
    return out.view(np.int64)


def common_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence has in common with the one before; -1 for
    the first."""
    common = np.zeros(len(starts), dtype=np.int64)
    common[0] = -1
    active = np.arange(1, len(starts))
    while len(active):
        depth = common[active]
        active = active[(lengths[active] > depth) & (lengths[active - 1] > depth)]
        depth = common[active]
        active = active[keys[starts[active] + depth] == keys[starts[active - 1] + depth]]
        common[active] += 1
    return common


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """The sparse table: row k has the minimum of every 2**k values in a row."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def minimum_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of values [first, last], from two entries of the table."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    out = np.empty(len(first), dtype=np.int64)
    for k in np.unique(level):
        some = level == k
        out[some] = np.minimum(table[k][first[some]], table[k][last[some] - 2**k + 1])
    return out


def left_ends(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first sequence that has the first `depth` turns of sequence `at`."""
    left = at.copy()
    for k in reversed(range(len(table))):
        entry = left - 2**k + 1  # covers the steps from left - 2**k up to left
        on = (entry >= 1) & (table[k][np.clip(entry, 0, len(table[k]) - 1)] >= depth)
        left[on] -= 2**k
    return left


def right_ends(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last sequence that has the first `depth` turns of sequence `at`."""
    right = at.copy()
    for k in reversed(range(len(table))):
        entry = right + 1
        on = (entry < len(table[k])) & (table[k][np.clip(entry, 0, len(table[k]) - 1)] >= depth)
        right[on] += 2**k
    return right


def range_nodes(paths: list[tuple]) -> pd.DataFrame:
    """The nodes of sorted, different conversations `(keys, chars, members, smallest
    id, digest of the ids)`, as far as these go."""
    all_keys, all_chars, members, ids, digests = zip(*paths)
    lengths = np.array([len(k) for k in all_keys], dtype=np.int64)
    keys, chars = np.concatenate(all_keys).astype(np.int64), np.concatenate(all_chars).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    count = np.arange(len(paths))
    common = common_turns(keys, starts, lengths)
    table = range_minima(common)

    at = np.repeat(count, lengths + 1)
    depth = np.arange(len(at)) - (starts + count)[at]
    firsts = left_ends(table, at, depth) == at  # each prefix once, where it comes first
    named = prefix_keys(keys, starts, lengths)
    own, parent = named[firsts], named[np.flatnonzero(firsts) - (depth[firsts] > 0)]
    left, depth = at[firsts], depth[firsts]
    right = right_ends(table, left, depth)

    def between(values: np.ndarray) -> np.ndarray:
        """Sums of `values` over the members but the first."""
        sums = np.cumsum(values)
        return sums[right] - sums[left]

    before = np.concatenate([[0], np.cumsum(chars)])  # characters before each turn
    up_to = lambda i, d: before[starts[i] + np.maximum(d, 0)] - before[starts[i]]
    whole = up_to(count, lengths)
    weights = np.array(members, dtype=np.int64)
    n_convs = between(weights) + weights[left]
    above = up_to(left, depth - 1)
    everywhere = between(weights * whole) + (weights * whole)[left] - n_convs * above
    once = between(whole - up_to(count, common)) + whole[left] - above
    extends_last = np.concatenate([[False], common[1:] == lengths[:-1]])
    steps = np.sort(common * (len(paths) + 1) + count)
    branches = lambda i: np.searchsorted(steps, depth * (len(paths) + 1) + i + 1)
    ends_here = lengths[left] == depth
    return pd.DataFrame(
        {
            "depth": depth, "node_a": own[:, 0], "node_b": own[:, 1], "parent_a": parent[:, 0], "parent_b": parent[:, 1],
            "conv_id": minimum_between(range_minima(np.array(ids, dtype=np.int64)), left, right),
            "n_convs": n_convs,
            "n_children": branches(right) - branches(left) + ~ends_here,
            "n_leaves": right - left + 1 - between(extends_last),
            "saved_tokens": everywhere - once,
            "ends_sha256": np.where(ends_here, np.array(digests, dtype=object)[left], None),
        }
    )


def counted_twice(last_keys: np.ndarray, keys: np.ndarray, chars: np.ndarray) -> pd.DataFrame:
    """What to add to the nodes that both the last conversation of a range and the
    first of the next belong to, so that their two parts add up."""
    both = np.concatenate([last_keys, keys]).astype(np.int64)
    lengths = np.array([len(last_keys), len(keys)])
    starts = np.array([0, len(last_keys)])
    common = int(common_turns(both, starts, lengths)[1])
    named = prefix_keys(both, starts, lengths)[len(last_keys) + 1 :][: common + 1]
    depth = np.arange(common + 1)
    after = np.append(np.cumsum(chars[:common][::-1])[::-1], 0).astype(np.int64)  # from each common turn on
    return pd.DataFrame(
        {
            "depth": depth, "node_a": named[:, 0], "node_b": named[:, 1], "n_convs": 0,
            "n_children": -(depth < common).astype(np.int64),
            "n_leaves": -int(common == len(last_keys)),
            "saved_tokens": after[np.maximum(depth - 1, 0)],
        }
    )


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _filled(rows: pd.DataFrame, schema: str) -> pd.DataFrame:
    """`rows` with all columns of `schema`, those it lacks all null."""
    return rows.assign(**{c: None for c in _names(schema) if c not in rows.columns})[_names(schema)]


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of `paths` (`conv_id, keys, chars`, see
    `conversation_paths`): `conv_id` (smallest member), `depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256`.

    `saved_tokens` is the number of characters that the node and those below it needn't
    repeat when equal beginnings are stored once; `ends_sha256` the SHA-256 of the
    ascending ids, comma-joined, of conversations that end here. Conversations without
    turns are members of the root. No conversations, no nodes. A conversation's turns
    stand in one row, at 12 bytes each; equal conversations are gathered in pieces.
    """
    folder = new_run_dir(paths.sparkSession, "conversation_trie")
    piece = F.floor(F.col("conv_id") / IDS_TOGETHER)
    equal = paths.groupBy("keys", piece.alias("piece")).agg(
        F.first("chars").alias("chars"),
        F.count("conv_id").alias("members"),
        F.min("conv_id").alias("first_id"),
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"),
    )
    in_order = equal.repartitionByRange("keys").sortWithinPartitions("keys", "piece")
    ends = "place bigint, first_keys array<bigint>, first_chars array<bigint>, last_keys array<bigint>"

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, turns, current = TaskContext.get().partitionId() << 32, [], 0, None

        def done() -> Iterator[pd.DataFrame]:
            yield _filled(range_nodes([(k, c, n, i, h.hexdigest()) for k, c, n, i, h in held]), schema)
            edge = {"place": place, "first_keys": held[0][0], "first_chars": held[0][1], "last_keys": held[-1][0]}
            yield _filled(pd.DataFrame([edge]), schema)

        for batch in batches:
            for keys, chars, members, first_id, ids in zip(*(batch[c] for c in ("keys", "chars", "members", "first_id", "ids"))):
                if held and np.array_equal(held[-1][0], keys):
                    held[-1][2] += members
                    held[-1][4].update(b"," + ids.encode())
                    continue
                if turns >= HELD_TURNS:
                    yield from done()
                    place, held, turns = place + 1, [], 0
                held.append([keys, chars, members, first_id, hashlib.sha256(ids.encode())])
                turns += len(keys) + 1
        if held:
            yield from done()

    schema = f"{_NODE}, {ends}"
    parts = write_snapshot(in_order.select("keys", "chars", "members", "first_id", "ids").mapInPandas(walk, schema), f"{folder}/parts")

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for last, keys, chars in zip(batch["before"], batch["first_keys"], batch["first_chars"]):
                yield _filled(counted_twice(last, keys, chars), _NODE)

    # one row per range
    meeting = parts.where("place is not null").withColumn("before", F.lag("last_keys").over(Window.orderBy("place"))).where("before is not null")
    nodes = parts.where("depth is not null").select(*_names(_NODE)).unionByName(meeting.select("before", "first_keys", "first_chars").mapInPandas(correct, _NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    others = [F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256")]
    nodes = write_snapshot(nodes.groupBy("depth", "node_a", "node_b").agg(*sums, *others), f"{folder}/nodes")
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


ship_with_tasks(__name__)
