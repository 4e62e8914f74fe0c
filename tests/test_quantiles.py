"""Exact ranks and quantiles against numpy, with ties, outliers and a null group key."""

import numpy as np
import pytest

from plotwise.operators.quantiles import exact_quantiles, value_ranks

QS = [0.0, 0.25, 0.5, 0.9, 0.95, 1.0]


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(5, 2, 20000), rng.integers(0, 5, 10000), [5000.0] * 30])
    groups = rng.integers(0, 3, len(vals))
    rows = [(None if g == 2 else int(g), float(v)) for g, v in zip(groups, vals)]
    return spark.createDataFrame(rows, "g int, v double"), vals, groups


@pytest.mark.parametrize("grouped", [False, True], ids=["global", "grouped"])
def test_matches_numpy(sample, grouped):
    df, vals, groups = sample
    by = ["g"] if grouped else []
    got = exact_quantiles(df, "v", QS, by).collect()
    assert len(got) == len(QS) * (3 if grouped else 1)
    for r in got:
        if grouped:
            sel = vals[groups == (2 if r.g is None else r.g)]
        else:
            sel = vals
        assert r.value == pytest.approx(float(np.quantile(sel, r.q)), abs=1e-9)


def test_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [0.9]).first().value == pytest.approx(7.9)


def test_ranks_count_smaller_values_and_spread_a_large_group(spark):
    rows = [("big", float(i % 5000)) for i in range(20_000)] + [("small", 2.0), ("small", 2.0), ("small", 7.0)]
    ranks = value_ranks(spark.createDataFrame(rows, "g string, v double").repartition(4), "v", ["g"]).collect()
    assert {(r.v, r.same, r.below, r.rows) for r in ranks if r.g == "small"} == {(2.0, 2, 0, 3), (7.0, 1, 2, 3)}
    assert {(r.v, r.same, r.below, r.rows) for r in ranks if r.g == "big"} == {(float(i), 4, 4 * i, 20_000) for i in range(5000)}


def test_weights_stand_for_repeated_rows(spark):
    counts = spark.createDataFrame([(1.0, 3), (9.0, 1)], "v double, times bigint")
    assert exact_quantiles(counts, "v", [0.9], weight="times").first().value == pytest.approx(np.quantile([1, 1, 1, 9], 0.9))
