"""Price models: reference SQL for the deterministic jobs, invariants of
splits, folds and encodings, and acceptance of the trained models."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from plotwise.plans import pricing, pricing_sql
from plotwise.sources import work_root
from tests.oracle import assert_same, duck

CASES = [
    (pricing.training_rows, pricing_sql.TRAINING_ROWS),
    (pricing.district_baseline_metrics, pricing_sql.DISTRICT_BASELINE),
    (pricing.validate_price_requests, pricing_sql.PRICE_REQUEST_ERRORS),
    (pricing.price_request_features, pricing_sql.PRICE_REQUEST_FEATURES),
    (pricing.price_feature_drift, pricing_sql.FEATURE_DRIFT),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    con = duck(folder)
    df = job(spark, folder)
    assert df.columns == [d[0] for d in con.sql(sql).description]
    assert_same(df, con, sql)


def test_encoding_is_fitted_on_fit_side(spark, tables_mid):
    enc = pricing.encode_price_features(spark, tables_mid)
    fit = enc.where(~F.col("is_holdout"))
    width = len(fit.first().features)
    means = fit.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(5)]).first()
    assert all(abs(v) < 1e-9 for v in means)
    assert all(len(r.features) == width for r in enc.collect())


def test_stack_runs_and_is_reused(spark, tables_small):
    holdout = pricing.train_price_stack(spark, tables_small)
    run = pricing.stack_run(spark, tables_small)
    assert run["metrics"]["mae"] < run["metrics"]["mean_predictor_mae"]
    oof = pricing.out_of_fold_predictions(spark, tables_small)
    fit_n = pricing.train_test_split(spark, tables_small).where(~F.col("is_holdout")).count()
    assert oof.count() == 4 * fit_n
    assert oof.groupBy("url_id", "learner").count().where("count > 1").count() == 0
    assert holdout.count() == pricing.train_stack_fold_average(spark, tables_small).count()
    cmp = pricing.compare_models(spark, tables_small).first()
    assert cmp.promoted == (cmp.challenger_mae < cmp.champion_mae)
    runs_dirs = sorted(glob.glob(f"{work_root(spark)}/compare_models/*/model_runs"))
    runs = spark.read.parquet(runs_dirs[-1]).where(F.col("name") == pricing.STACK_NAME)
    production = runs.where(F.col("stage") == "Production").collect()
    if cmp.promoted:
        assert [r.run_id for r in production] == [run["run_id"]]
    a = pricing.predict_prices(spark, tables_small).orderBy("request_id").collect()
    b = pricing.predict_prices(spark, tables_small).orderBy("request_id").collect()
    assert [r.predicted_price for r in a] == [r.predicted_price for r in b]
    assert all(r.predicted_price is not None and r.predicted_price > 0 for r in a)
