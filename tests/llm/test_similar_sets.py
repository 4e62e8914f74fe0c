import random
import re
from itertools import combinations

import pytest

from plotwise.llm import similar_sets
from tests.llm.test_near_duplicates import slow_components


def slow_set(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [(i, slow_set(t)) for i, t in rows]
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and 100 * len(x & y) >= 80 * len(x | y)]
    component = slow_components(links, {i for i, _ in sets})
    return sorted((i, len(s), component[i]) for i, s in sets)


def found(docs):
    return sorted((r.id, r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect())


def test_odd_rows_match_comparing_every_pair(odd_docs, no_docs):
    assert found(odd_docs) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found(no_docs) == []


@pytest.fixture(scope="module")
def edited_texts():
    """Texts of all sizes with copies that have a few words changed, added or cut,
    and a passage that many otherwise different texts share."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage = [word() for _ in range(40)]
    texts = []
    for size in [*range(5, 30), 45, 60, 90, 150, 400]:
        base = [word() for _ in range(size)]
        texts.append(base)
        for _ in range(9):
            copy = list(rng.choice(texts[-5:]))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
            copy = copy[rng.randint(0, 1) :] or [word()]
            texts.append(copy)
        texts.append([*base[: size // 3], *passage])
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_edited_copies_match_comparing_every_pair(spark, edited_texts):
    want = expected(edited_texts)
    assert len({c for _, _, c in want}) < 0.8 * len(want)
    assert found(spark.createDataFrame(edited_texts, "doc_id bigint, text string").repartition(3)) == want


@pytest.mark.parametrize("boundary", [0, 12, similar_sets.SMALL])
def test_any_boundary_gives_the_same_groups(spark, edited_texts, boundary, monkeypatch):
    monkeypatch.setattr(similar_sets, "size_boundary", lambda sets, postings: boundary)
    some = edited_texts[:120]
    assert found(spark.createDataFrame(some, "doc_id bigint, text string")) == expected(some)
