import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from plotwise.llm import near_duplicates
from plotwise.operators import components


def slow_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_groups_match_comparing_every_pair(odd_docs):
    found = [(r.id, r.fp % 2**64, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_docs).collect()]
    rows = odd_docs.select("doc_id", "text").collect()
    prints = [(r.doc_id, slow_fingerprint(r.text)) for r in rows]
    links = [(a, b) for (a, x), (b, y) in combinations(prints, 2) if (x ^ y).bit_count() <= 3]
    component = slow_components(links, {i for i, _ in prints})
    assert sorted(found) == sorted((i, x, component[i]) for i, x in prints)


def test_every_close_pair_is_connected_for_any_plan(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = set(base)
    for _ in range(400):  # long chains and one dense cluster
        flips = rng.sample(range(12), 2) if rng.random() < 0.5 else rng.sample(range(64), rng.randint(1, 4))
        values.add(rng.choice([base[0], *sorted(values)[-20:]]) ^ sum(1 << b for b in flips))
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    expected = slow_components(links, values)
    fps = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for partitions, block in ((2, 2048), (2, 16), (3, 50), (4, 50)):
        found = components.connected_components(near_duplicates.linked_fingerprints(fps, 3, partitions, block))
        got = {r.node: r.component for r in found.collect()}
        assert {v: got.get(v, v) for v in values} == expected, (partitions, block)


def test_thresholds_cover_the_distance_and_avoid_a_constant_group():
    groups = [list(range(32)), list(range(32, 64))]
    even = near_duplicates.choose_thresholds(groups, np.full(64, 0.5), 10**9, 3)
    assert sum(even) == 2
    constant = np.concatenate([np.zeros(32), np.full(32, 0.5)])
    assert near_duplicates.choose_thresholds(groups, constant, 10**6, 3) == [-1, 3]


def test_correlated_bits_share_a_group():
    counts = np.full((64, 64), 250.0)
    counts[::2, ::2] = 450
    np.fill_diagonal(counts, 500)
    groups = near_duplicates.group_bits(counts, 1000, 2)
    assert groups == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_one_document_of_a_group_stays(odd_docs):
    kept = near_duplicates.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    groups = near_duplicates.near_duplicate_groups(odd_docs)
    assert set(ids) == {r.component_id for r in groups.collect()}
    no_id = odd_docs.limit(2).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert near_duplicates.keep_one_per_group(no_id).count() == 2


def test_different_texts_with_one_id_are_not_lost(spark):
    texts = ["one text about a river and its banks", "quite another text about the price of bread", "one text about a river and its banks"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
    assert sorted(r.text for r in near_duplicates.keep_one_per_group(docs).collect()) == sorted(set(texts))


def test_an_empty_table_has_no_groups(no_docs):
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert near_duplicates.keep_one_per_group(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(1, 200)] + [(7, 7), (3, 2), (2, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i < 500 else 500 for i in [*range(101), *range(500, 700)]}
    assert len(found) == 301
