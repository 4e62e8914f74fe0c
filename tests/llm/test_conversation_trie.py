import hashlib
import random
from collections import defaultdict

import pytest

from plotwise.llm import conversation_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, keys string, depth int"


def slow(conversations):
    """Every prefix of every conversation, by dictionaries."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else -1
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out)


@pytest.fixture(scope="module")
def invented():
    rng = random.Random(2)
    turns = [("user", ""), ("user", "é\U0001f600"), ("bot", "a" * 7), ("", "bb"), ("user", "a")]
    found = {i * 37 % 5000: [rng.choice(turns[: rng.choice([1, 2, 5])]) for _ in range(rng.randint(1, 5))] for i in range(150)}
    found |= {10_000 + i: [turns[1], turns[2]] for i in range(60)}
    return found | {20_000: [turns[0]] * 70}


@pytest.mark.parametrize("held, together", [(1_000_000, 4096), (7, 16)])
def test_nodes_match_listing_every_prefix(spark, invented, held, together, monkeypatch):
    monkeypatch.setattr(conversation_trie, "HELD_TURNS", held)
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", together)
    rows = [(c, n, role or None, text or None, "x", 1) for c, turns in invented.items() for n, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x", 1))
    paths = conversation_trie.conversation_paths(spark.createDataFrame(rows, COLUMNS))
    paths = paths.unionByName(spark.sql("select bigint(-5) conv_id, array(bigint(0)) keys, array(0) chars").selectExpr("conv_id", "slice(keys, 1, 0) keys", "slice(chars, 1, 0) chars"))
    found = conversation_trie.trie_nodes(paths).fillna(-1, "parent_conv_id")
    # the parent of a root is -1 here; the turnless conversation is the root's smallest
    assert sorted(map(tuple, found.collect())) == slow(invented | {-5: []})


def test_no_conversations_no_nodes(spark):
    assert conversation_trie.trie_nodes(conversation_trie.conversation_paths(spark.createDataFrame([], COLUMNS))).count() == 0


def test_the_turn_order_puts_null_first(spark):
    rows = [(1, 2, "a", "x"), (1, None, "a", "y"), (1, 1, "a", "zz")]
    path = conversation_trie.conversation_paths(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).first()
    assert path.chars == [1, 2, 1]
