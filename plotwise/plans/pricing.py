"""Price-model jobs: training data, splits, encodings, baselines, the stacked
production model, variants, model comparison and price estimates.

Trained stacks are registered: each run writes its models, out-of-fold
predictions and holdout predictions under the shared work folder and appends
one row to the registry's runs table. Jobs that consume a model (comparison,
variants, price estimates) take the latest registered run trained on the same
listings data (a checksum of the table), and train one only when none exists.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
import zlib

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.functions import merge_district_halves, price_legal_code, price_type_code
from plotwise.functions.labels import PRICE_LEGAL_CODES, PRICE_TYPE_CODES
from plotwise.operators import backtest, drift, price_ranges, pricing
from plotwise.operators.common import first_scalar, ntz, sized
from plotwise.operators.criteria import ids_by_name
from plotwise.plans.common import DEFAULT_RUN_TIME, write_report
from plotwise.sources import new_run_dir, read_table, work_root, write_snapshot
from plotwise.sources.tables import read_if_present

STACK_NAME = "price_stack"
BOOSTER_NAME = "price_booster"
LEARNER_NAMES = ["booster_1", "booster_2", "booster_3", "forest"]
_MODEL_TYPES = {"booster_1": GBTRegressionModel, "booster_2": GBTRegressionModel, "booster_3": GBTRegressionModel,
                "forest": RandomForestRegressionModel}
_REGISTRY_LOCK = threading.Lock()


# ---------------------------------------------------------------- training data views


def _rows(spark, tables_dir):
    return pricing.training_rows(read_table(spark, tables_dir, "listings"))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight features and the price label of every priced listing."""
    return _rows(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = pricing.STACK_SEED) -> DataFrame:
    """Seeded 80/20 split of the training rows by listing id."""
    return pricing.split(_rows(spark, tables_dir), seed).select("url_id", "is_holdout")


def _encoded(spark, tables_dir, seed=pricing.STACK_SEED):
    rows = pricing.split(_rows(spark, tables_dir), seed).persist(StorageLevel.MEMORY_AND_DISK)
    enc = pricing.fit_encoder(rows.where(~F.col("is_holdout")))
    return pricing.encode(rows, enc), enc


def encode_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised numeric features and one-hot codes, fitted on the fit side."""
    encoded, _ = _encoded(spark, tables_dir)
    return encoded.select("url_id", "is_holdout", "features", "price")


def district_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of predicting area x the district's price per m²."""
    rows = _rows(spark, tables_dir)
    m = pricing.regression_metrics(pricing.baseline_predictions(rows, rows))
    return spark.createDataFrame(
        [(m["rows"], m["mae"], m["mse"], m["rmse"], m["r2"], m["mape"])],
        "rows bigint, mae double, mse double, rmse double, r2 double, mape double",
    )


# ---------------------------------------------------------------- price requests


def validated_price_requests(requests: DataFrame, names: DataFrame) -> DataFrame:
    ids = ids_by_name(names)
    requests = requests.join(ids, requests.district == ids.entry, "left").drop("entry").withColumnRenamed("value", "district_id")
    missing = F.lit(False)
    for c in ["area", "number_of_bedrooms", "number_of_toilets", "legal", "district", "property_type"]:
        missing = missing | F.col(c).isNull()
    error = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("area") <= 0, F.lit("non_positive_area"))
        .when((F.col("number_of_bedrooms") < 0) | (F.col("number_of_toilets") < 0), F.lit("negative_rooms"))
        .when(F.col("district_id").isNull(), F.lit("unknown_district"))
        .when(~F.col("legal").isin(*PRICE_LEGAL_CODES.keys()), F.lit("invalid_legal"))
        .when(~F.col("property_type").isin(*PRICE_TYPE_CODES.keys()), F.lit("invalid_property_type"))
    )
    return requests.withColumn("error", error)


def validate_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing rule of each price-estimate request, or null."""
    v = validated_price_requests(read_table(spark, tables_dir, "price_requests"), read_table(spark, tables_dir, "district_names"))
    return v.select("request_id", "error")


def _request_features(spark, tables_dir):
    v = validated_price_requests(read_table(spark, tables_dir, "price_requests"), read_table(spark, tables_dir, "district_names"))
    points = read_table(spark, tables_dir, "district_points").select(
        F.col("district_name").alias("_point_name"), F.col("lat"), F.col("lon")
    )
    valid = v.where(F.col("error").isNull()).withColumn("_point_name", merge_district_halves(F.col("district")))
    joined = valid.join(sized(points), "_point_name", "left")
    return joined.select(
        "request_id", "area", "number_of_bedrooms", "number_of_toilets",
        price_legal_code(F.col("legal")).cast("int").alias("legal"),
        "lat", "lon",
        F.col("district_id").cast("int").alias("district"),
        price_type_code(F.col("property_type")).cast("int").alias("property_type_id"),
    )


def price_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid price requests as the eight model features."""
    return _request_features(spark, tables_dir)


# ---------------------------------------------------------------- registry


def data_key(spark: SparkSession, tables_dir: str) -> str:
    """What a stored model depends on: the listings table (row count and sum of
    row hashes) and the learners' settings."""
    settings = {n: sorted((p.name, str(v)) for p, v in e.extractParamMap().items()) for n, e in pricing.stack_learners().items()}
    listings = read_table(spark, tables_dir, "listings")
    row = listings.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*listings.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}-{zlib.crc32(json.dumps(settings).encode())}"


def _registry(spark) -> str:
    return f"{work_root(spark)}/model_registry"


_RUNS = (
    "run_id string, name string, data_key string, model_path string, started_at timestamp_ntz, "
    "promoted boolean, metrics string, registered_ns bigint"
)


def _register(spark, record: dict) -> None:
    row = [(record["run_id"], record["name"], record["data_key"], record["model_path"], record["started_at"],
            record["promoted"], json.dumps(record["metrics"]), time.time_ns())]
    with _REGISTRY_LOCK:
        spark.createDataFrame(row, _RUNS).write.mode("append").parquet(f"{_registry(spark)}/runs")


def latest_run(spark: SparkSession, name: str, key: str) -> dict | None:
    """The run of that name and key that was registered last, if any."""
    runs = read_if_present(spark, f"{_registry(spark)}/runs", _RUNS)
    row = runs.where((F.col("name") == name) & (F.col("data_key") == key)).orderBy(F.col("registered_ns").desc_nulls_last()).first()
    return None if row is None else row.asDict()


def _runs_snapshot(spark, tables_dir, out, name, run_id, version_params, metrics, model_path, promoted, now):
    """The tracked-runs table with the new run appended; when promoted, the
    new version becomes the only production version of its name."""
    runs = read_table(spark, tables_dir, "model_runs").dropDuplicates(["run_id"])
    version = (first_scalar(runs.where(F.col("name") == name).agg(F.max("version"))) or 0) + 1
    if promoted:
        runs = runs.withColumn(
            "stage",
            F.when((F.col("name") == name) & (F.col("stage") == "Production"), F.lit("Archived")).otherwise(F.col("stage")),
        )
    new = spark.createDataFrame(
        [(run_id, name, version, "Production" if promoted else "None", {k: str(v) for k, v in version_params.items()},
          {k: float(v) for k, v in metrics.items() if v is not None}, model_path)],
        "run_id string, name string, version int, stage string, params map<string,string>, "
        "metrics map<string,double>, model_path string",
    ).withColumn("started_at", ntz(now))
    write_snapshot(runs.unionByName(new.select(*runs.columns)), f"{out}/model_runs")
    return version


# ---------------------------------------------------------------- the stack


def train_stack(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> dict:
    """Train, score, compare and register a stack. Returns the run record."""
    work_root(spark)
    run_id = uuid.uuid4().hex
    out = f"{_registry(spark)}/{STACK_NAME}/{run_id}"
    key = data_key(spark, tables_dir)
    encoded, enc = _encoded(spark, tables_dir)
    encoded = pricing.with_label(pricing.with_vector(encoded))
    fit = pricing.sized_for_fitting(pricing.assign_folds(encoded.where(~F.col("is_holdout"))), fits=pricing.FIT_PARALLELISM)
    holdout = encoded.where(F.col("is_holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    learners = pricing.stack_learners()
    tasks, keys = [], []
    for name, est in learners.items():
        for fold in range(pricing.FOLDS):
            tasks.append((est, fit.where(F.col("fold") != fold)))
            keys.append((name, fold))
        tasks.append((est, fit))
        keys.append((name, None))
    models = dict(zip(keys, pricing.fit_all(tasks)))

    oof_parts = []
    for name in learners:
        for fold in range(pricing.FOLDS):
            scored = models[(name, fold)].transform(fit.where(F.col("fold") == fold))
            oof_parts.append(
                scored.select("url_id", F.lit(name).alias("learner"), "fold", "prediction", "price", pricing.LABEL)
            )
    oof = oof_parts[0]
    for part in oof_parts[1:]:
        oof = oof.unionByName(part)
    oof = write_snapshot(oof, f"{out}/oof")
    wide = oof.groupBy("url_id", "price", pricing.LABEL).pivot("learner", LEARNER_NAMES).agg(F.first("prediction"))
    meta = pricing.meta_learner().fit(pricing.meta_features(wide, LEARNER_NAMES))

    refit_scores = holdout.select("url_id", "price", "fvec")
    fold_avg = holdout.select("url_id", "price", "fvec")
    for name in learners:
        refit_scores = models[(name, None)].transform(refit_scores).withColumnRenamed("prediction", name)
        fold_cols = []
        for fold in range(pricing.FOLDS):
            col = f"{name}__{fold}"
            fold_avg = models[(name, fold)].transform(fold_avg).withColumnRenamed("prediction", col)
            fold_cols.append(F.col(col))
        fold_avg = fold_avg.withColumn(name, sum(fold_cols[1:], fold_cols[0]) / pricing.FOLDS)
    stacked = _priced(meta.transform(pricing.meta_features(refit_scores, LEARNER_NAMES)))
    averaged = _priced(meta.transform(pricing.meta_features(fold_avg, LEARNER_NAMES)))
    holdout_pred = write_snapshot(stacked.select("url_id", "price", "predicted_price"), f"{out}/holdout")
    write_snapshot(averaged.select("url_id", "price", "predicted_price"), f"{out}/holdout_fold_average")

    for name in learners:
        models[(name, None)].write().overwrite().save(f"{out}/learners/{name}")
    meta.write().overwrite().save(f"{out}/meta")
    spark.createDataFrame([(enc.to_json(),)], "encoder string").write.mode("overwrite").json(f"{out}/encoder")

    metrics = pricing.regression_metrics(holdout_pred, prediction="predicted_price")
    fit_rows = encoded.where(~F.col("is_holdout"))
    baseline = pricing.regression_metrics(pricing.baseline_predictions(holdout, fit_rows))
    training = pricing.regression_metrics(
        _priced(meta.transform(pricing.meta_features(wide, LEARNER_NAMES))), prediction="predicted_price"
    )
    promoted = baseline["mae"] is None or metrics["mae"] < baseline["mae"]
    run_metrics = {k: metrics[k] for k in ["mae", "r2", "mape", "mse", "rmse"]}
    run_metrics["training_mae"] = training["mae"]
    run_metrics["baseline_mae"] = baseline["mae"]
    run_metrics["mean_predictor_mae"] = pricing.mean_predictor_mae(fit_rows, holdout)
    params = {"learners": ",".join(LEARNER_NAMES), "folds": pricing.FOLDS, "seed": pricing.STACK_SEED,
              "booster_rounds": 200, "forest_trees": 100}
    version = _runs_snapshot(spark, tables_dir, out, STACK_NAME, run_id, params, run_metrics, out, promoted, now)
    record = {"run_id": run_id, "name": STACK_NAME, "data_key": key, "model_path": out, "started_at": now,
              "promoted": promoted, "metrics": run_metrics, "version": version}
    _register(spark, record)
    write_report(spark, out, "stack_run", record)
    holdout.unpersist()
    return record


def _priced(scored: DataFrame) -> DataFrame:
    """Meta-model output (log price) back in billion VND."""
    return scored.withColumn("predicted_price", pricing.to_price(F.col("log_predicted")))


def stack_run(spark: SparkSession, tables_dir: str) -> dict:
    """The latest registered stack for this listings data, trained if none."""
    run = latest_run(spark, STACK_NAME, data_key(spark, tables_dir))
    if run is None:
        run = train_stack(spark, tables_dir)
    if isinstance(run.get("metrics"), str):
        run["metrics"] = json.loads(run["metrics"])
    return run


def train_price_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, score, compare and register the production stack; returns its
    holdout predictions."""
    run = train_stack(spark, tables_dir)
    return spark.read.parquet(f"{run['model_path']}/holdout")


def out_of_fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fit-side row's prediction from each learner fitted without its fold."""
    run = stack_run(spark, tables_dir)
    oof = spark.read.parquet(f"{run['model_path']}/oof")
    return oof.select(
        "url_id", "learner", F.col("fold").cast("int"), pricing.to_price(F.col("prediction")).alias("prediction")
    )


def train_stack_fold_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of the stack variant that averages each learner's
    five fold models instead of refitting it."""
    run = stack_run(spark, tables_dir)
    return spark.read.parquet(f"{run['model_path']}/holdout_fold_average")


def compare_models(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Champion (district baseline, fit-side rates) against the registered
    stack on the new holdout; promote the stack on strictly lower MAE. The
    tracked-runs table is written with the stack's run added; when promoted it
    is the only production version of the stack."""
    run = stack_run(spark, tables_dir)
    holdout = spark.read.parquet(f"{run['model_path']}/holdout")
    challenger = pricing.regression_metrics(holdout, prediction="predicted_price")["mae"]
    rows = pricing.split(_rows(spark, tables_dir), pricing.STACK_SEED)
    champion = pricing.regression_metrics(
        pricing.baseline_predictions(rows.where(F.col("is_holdout")), rows.where(~F.col("is_holdout")))
    )["mae"]
    promoted = champion is None or challenger < champion
    out = new_run_dir(spark, "compare_models")
    metrics = {k: v for k, v in run["metrics"].items() if isinstance(v, (int, float))}
    version = _runs_snapshot(
        spark, tables_dir, out, STACK_NAME, run["run_id"], {"compared_with": "district_baseline"}, metrics,
        run["model_path"], promoted, now,
    )
    write_report(spark, out, "comparison", {"run_id": run["run_id"], "version": version, "promoted": promoted})
    return spark.createDataFrame(
        [(float(champion) if champion is not None else None, float(challenger), bool(promoted))],
        "champion_mae double, challenger_mae double, promoted boolean",
    )


def load_stack(path: str):
    spark = SparkSession.getActiveSession()
    enc = pricing.Encoder.from_json(spark.read.json(f"{path}/encoder").first()["encoder"])
    learners = {n: _MODEL_TYPES[n].load(f"{path}/learners/{n}") for n in LEARNER_NAMES}
    return enc, learners, LinearRegressionModel.load(f"{path}/meta")


def score_with_stack(rows: DataFrame, path: str) -> DataFrame:
    """Predicted price of each row of model features, with a saved stack."""
    enc, learners, meta = load_stack(path)
    scored = pricing.with_vector(pricing.encode(rows, enc))
    for name, model in learners.items():
        scored = model.transform(scored).withColumnRenamed("prediction", name)
    return _priced(meta.transform(pricing.meta_features(scored, LEARNER_NAMES)))


def predict_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price estimates of valid requests with the registered production stack."""
    run = stack_run(spark, tables_dir)
    scored = score_with_stack(_request_features(spark, tables_dir), run["model_path"])
    return scored.select(
        "request_id", "area", "number_of_bedrooms", "number_of_toilets", "legal", "district", "property_type_id",
        "predicted_price",
    )


# ---------------------------------------------------------------- single learners


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stack's forest learner trained alone on the fit side."""
    encoded, _ = _encoded(spark, tables_dir)
    encoded = pricing.with_label(pricing.with_vector(encoded))
    model = pricing.stack_learners()["forest"].fit(pricing.sized_for_fitting(encoded.where(~F.col("is_holdout"))))
    scored = model.transform(encoded.where(F.col("is_holdout")))
    return scored.select("url_id", "price", pricing.to_price(F.col("prediction")).alias("predicted_price"))


def train_single_booster(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One boosted-tree regressor (100 rounds, depth 6, step 0.3) on seven
    unscaled features with the seed-128 split; saved, registered, and
    promoted only when it beats the district baseline."""
    out = new_run_dir(spark, "train_single_booster")
    rows = pricing.split(_rows(spark, tables_dir), pricing.BOOSTER_SEED)
    features = [c for c in pricing.RAW_FEATURES if c != "property_type_id"]
    assembled = pricing.with_label(VectorAssembler(inputCols=features, outputCol="fvec").transform(rows)).persist()
    fit, holdout = pricing.sized_for_fitting(assembled.where(~F.col("is_holdout"))), assembled.where(F.col("is_holdout"))
    model = GBTRegressor(featuresCol="fvec", labelCol=pricing.LABEL, maxIter=100, maxDepth=6, stepSize=0.3,
                         checkpointInterval=10, seed=pricing.BOOSTER_SEED).fit(fit)
    model.write().overwrite().save(f"{out}/model")
    pred = write_snapshot(
        model.transform(holdout).select("url_id", "price", pricing.to_price(F.col("prediction")).alias("predicted_price")),
        f"{out}/holdout",
    )
    metrics = pricing.regression_metrics(pred, prediction="predicted_price")
    baseline = pricing.regression_metrics(pricing.baseline_predictions(holdout, fit))
    promoted = baseline["mae"] is None or metrics["mae"] < baseline["mae"]
    run_metrics = {k: metrics[k] for k in ["mae", "r2", "mape", "mse", "rmse"]}
    _runs_snapshot(spark, tables_dir, out, BOOSTER_NAME, uuid.uuid4().hex,
                   {"rounds": 100, "depth": 6, "step": 0.3, "seed": pricing.BOOSTER_SEED}, run_metrics,
                   f"{out}/model", promoted, now)
    assembled.unpersist()
    return pred


def train_boosted_early_stop(spark: SparkSession, tables_dir: str, max_rounds: int = 1000, patience: int = 50,
                             first_rounds: int = 300) -> DataFrame:
    """Boosted trees at step 0.05 with district and legal as categorical
    features, stopped once holdout RMSE has not improved for `patience`
    rounds; predicts with the best round, which is reported.

    Boosting is deterministic here (no subsampling), so a model of k rounds
    equals the first k rounds of a longer one: rounds are grown in doubling
    chunks until `patience` rounds in a row bring nothing, then the model
    is refitted at the best round.
    """
    out = new_run_dir(spark, "train_boosted_early_stop")
    rows = pricing.split(_rows(spark, tables_dir), pricing.STACK_SEED)
    indexer = StringIndexer(inputCols=["district", "legal"], outputCols=["district_ix", "legal_ix"],
                            handleInvalid="keep").fit(rows.where(~F.col("is_holdout")))
    bins = max(128, *(len(labels) + 1 for labels in indexer.labelsArray))  # one for each category and one for unseen ones
    indexed = indexer.transform(rows)
    cols = ["area", "number_of_bedrooms", "number_of_toilets", "district_ix", "legal_ix", "lat", "lon", "property_type_id"]
    assembled = pricing.with_label(VectorAssembler(inputCols=cols, outputCol="fvec").transform(indexed)).persist()
    fit = pricing.sized_for_fitting(assembled.where(~F.col("is_holdout")))
    holdout = pricing.sized_for_fitting(assembled.where(F.col("is_holdout")))
    rounds = min(first_rounds, max_rounds)
    while True:
        model = pricing.early_stop_booster(max_rounds=rounds, max_bins=bins).fit(fit)
        errors = model.evaluateEachIteration(holdout, "squared")
        best, stalled = pricing.best_round(errors, patience)
        if stalled or rounds >= max_rounds:
            break
        rounds = min(max_rounds, rounds * 2)
    final = model if best == rounds else pricing.early_stop_booster(max_rounds=best, max_bins=bins).fit(fit)
    pred = final.transform(holdout).select(
        "url_id", "price", pricing.to_price(F.col("prediction")).alias("predicted_price")
    )
    pred = write_snapshot(pred, f"{out}/holdout")
    write_report(spark, out, "early_stop", {"best_round": best, "rounds_trained": rounds,
                                            "best_rmse": errors[best - 1] ** 0.5})
    assembled.unpersist()
    return pred


def backtest_price_model(spark: SparkSession, tables_dir: str, cut_off: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """Estimates for listings created from `cut_off` on by a model that knows only older
    ones. Also writes the median error and number of listings of each month."""
    out = new_run_dir(spark, "backtest_price_model")
    rows = pricing.training_rows(read_table(spark, tables_dir, "listings"), extra=("created_at",)).where("created_at is not null")
    estimates = write_snapshot(backtest.estimates_after(rows, cut_off), f"{out}/estimates")
    write_snapshot(backtest.monthly_errors(estimates), f"{out}/monthly_errors")
    return estimates.drop("usual_price")


def price_feature_drift(spark: SparkSession, tables_dir: str, cut_off: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """How far the listings of each month from `cut_off` on have moved from older ones,
    feature by feature."""
    return drift.feature_drift(pricing.training_rows(read_table(spark, tables_dir, "listings"), extra=("created_at",)), cut_off)


def price_range_estimates(spark: SparkSession, tables_dir: str, seed: int = pricing.STACK_SEED) -> DataFrame:
    """Holdout listings with the range that their price should lie in. Also writes a range
    for every valid price request, and reports the share of holdout prices in theirs."""
    out = new_run_dir(spark, "price_range_estimates")
    rows = pricing.split(_rows(spark, tables_dir), seed)
    ranges = [write_snapshot(table, f"{out}/model/{i}") for i, table in enumerate(price_ranges.fit_price_ranges(rows.where("not is_holdout")))]
    requested = price_ranges.price_ranges(_request_features(spark, tables_dir), ranges)
    write_snapshot(requested.select("request_id", "low", "high"), f"{out}/requests")
    held_out = price_ranges.price_ranges(rows.where("is_holdout"), ranges).select("url_id", "price", "low", "high")
    held_out = write_snapshot(held_out, f"{out}/holdout")
    inside = held_out.agg(F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("int")))
    write_report(spark, out, "price_range_estimates", {"share_in_range": first_scalar(inside)})
    return held_out
