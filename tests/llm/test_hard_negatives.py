import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotwise.llm import hard_negatives

COLUMNS = "id bigint, label int, vector array<bigint>, place int, scores string"


def slow(rows):
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and v and None not in v]
    score = lambda v, w: sum(a * b for a, b in zip(v, w))
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        same = sorted((-score(v, w), j) for j, other, w in rows if other == label and j != i)[:5]
        different = sorted((-score(v, w), j) for j, other, w in rows if other != label)
        for minus, positive in same:
            hard = [(j, -s) for s, j in different if 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            out += [(i, positive, rank, j, -minus, s) for rank, (j, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def invented_rows():
    """Vectors around a few centres, with equal ones, nulls, and odd lengths."""
    rng = random.Random(4)
    centres = [[rng.randint(-60, 60) for _ in range(24)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.randint(-30, 30) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[20][2]) for i in range(30)]
    rows += [(400, None, rows[1][2]), (401, 1, None), (402, 1, [1, None, 3]), (403, 1, []), (410, 2, rows[7][2][:9]), (420, 77, rows[8][2]), (None, 1, rows[3][2])]
    return rows


def test_matches_scoring_every_row(spark, invented_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    df = spark.createDataFrame([(*r, 1, "x") for r in invented_rows], COLUMNS)
    found = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0)
    want = slow(invented_rows)
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_bounds_rule_rows_out_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    columns = rng.integers(-5, 6, size=(64, 5000))
    anchor = np.where(np.arange(64) < 8, 200, 1)
    looked_at = []

    def keep(low, high):
        looked_at.append(len(low))
        return high >= np.sort(low)[-5]

    places, scores = hard_negatives.bounded_scan(columns, anchor, np.ones(5000, dtype=bool), keep)
    exact = anchor @ columns
    assert set(np.argsort(-exact, kind="stable")[:5]) <= set(places)
    assert (exact[places] == scores).all()
    assert looked_at[1] < 1000


def test_an_empty_table_has_none(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
