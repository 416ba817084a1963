"""Model-training jobs: one per task, each holding out whole vehicles."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.modeling import neighbors, prep, regressors
from voltlake.operators import evaluation, features
from voltlake.plans import clean, inputs
from voltlake.plans import features as feature_plans
from voltlake.session import checkpoint_root, cut_lineage
from voltlake.sources.feeds import feed_path
from voltlake.sources.landing import fresh_folder, is_complete


def _clip(col, lo=None, hi=None):
    out = col
    if lo is not None:
        out = F.greatest(F.lit(lo), out)
    if hi is not None:
        out = F.least(F.lit(hi), out)
    return out


# Per task: training table, split key, features, target, prediction bounds.
def task_spec(spark: SparkSession, base_dir: str, task: str) -> dict:
    if task == "soc":
        table = feature_plans.soc_table(spark, base_dir)
        feats = [c for c in features.SOC_FEATURES if c != "voltage_deviation"]
        return dict(table=table, key="vehicle_no", features=feats, target="soc",
                    keys=["chassis_no", "timestamp"], lo=0.0, hi=100.0)
    if task == "soh":
        table = feature_plans.soh_table(spark, base_dir)
        feats = [c for c in features.SOH_COLUMNS if c not in ("chassis_no", "timestamp", "soh")]
        return dict(table=table, key="chassis_no", features=feats, target="soh",
                    keys=["chassis_no", "timestamp"], lo=50.0, hi=100.0)
    if task == "rul":
        table = feature_plans.rul_table(spark, base_dir)
        denied = ("chassis_no", "timestamp", "rul_proxy", "charge_frequency", "charge_cycle_count")
        feats = [c for c in features.RUL_COLUMNS if c not in denied]
        return dict(table=table, key="chassis_no", features=feats, target="rul_proxy",
                    keys=["chassis_no", "timestamp"], lo=0.0, hi=2000.0)
    if task == "range":
        table = feature_plans.range_training_table(spark, base_dir)
        feats = [c for c in features.RANGE_COLUMNS
                 if c not in ("vehicle_no", "timestamp", "mileage_per_charge")]
        return dict(table=table, key="vehicle_no", features=feats, target="mileage_per_charge",
                    keys=["vehicle_no", "timestamp"], lo=10.0, hi=None)
    raise ValueError(task)


def train_task(spark: SparkSession, base_dir: str, task: str,
               models=regressors.DEFAULT_MODELS, out_dir: str | None = None,
               score_splits=("train", "test")):
    """Fit every model of a task on training vehicles; return the fitted task,
    the long prediction table over the rows of ``score_splits``, and the task's
    specification with its stored table and ``split``. With ``out_dir``, a new
    folder, models, rows and predictions are written there."""
    spec = task_spec(spark, base_dir, task)
    table = cut_lineage(prep.vehicle_split(
        spec["table"].filter(F.col(spec["target"]).isNotNull()), spec["key"]))
    train = table.filter(F.col("split") == "train")
    fitted = regressors.fit_task(train, spec["features"], spec["target"], models)
    scored = table.filter(F.col("split").isin(list(score_splits)))
    pred = regressors.predict_task(fitted, scored, spec["keys"] + ["split"])
    pred = pred.withColumn("y_hat", _clip(F.col("y_hat"), spec["lo"], spec["hi"]))
    if out_dir:
        fitted.save(os.path.join(out_dir, "models"))
        table.write.parquet(os.path.join(out_dir, "rows"))
        pred.write.parquet(os.path.join(out_dir, "predictions"))
        pred = spark.read.parquet(os.path.join(out_dir, "predictions"))
    return fitted, pred, spec | {"table": table}


def _test_predictions(spark, base_dir, task, out_dir):
    """Predictions for test vehicles; ``out_dir``, a new folder, gets models, scaler
    and the metrics of both splits."""
    splits = ("train", "test") if out_dir else ("test",)
    _, pred, spec = train_task(spark, base_dir, task, out_dir=out_dir, score_splits=splits)
    if out_dir:
        evaluation.regression_metrics(pred, by=("model", "split")).write.parquet(
            os.path.join(out_dir, "metrics"))
        pred = pred.where("split = 'test'")
    return pred.select(
        "model", *spec["keys"], F.col("y").alias(spec["target"]),
        F.col("y_hat").alias("prediction"))


def scale_features_train_only(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """SOH training features imputed and standardised with statistics of the
    training vehicles, one row per feature; ``out_dir`` keeps the statistics."""
    spec = task_spec(spark, base_dir, "soh")
    names = spec["features"]
    table = cut_lineage(prep.vehicle_split(spec["table"], spec["key"]))
    stats = cut_lineage(prep.fit_scaler(table.filter(F.col("split") == "train"), names))
    if out_dir:
        stats.write.parquet(os.path.join(out_dir, "scaler"))
    return (prep.apply_scaler(table, stats, names)
            .unpivot(["chassis_no", "timestamp", "split"], names, "feature", "value"))


def train_soc_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-vehicle SOC predictions of every regressor."""
    return _test_predictions(spark, base_dir, "soc", out_dir)


def train_soh_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-vehicle SOH predictions of every regressor."""
    return _test_predictions(spark, base_dir, "soh", out_dir)


def train_rul_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-vehicle remaining-life-proxy predictions of every regressor."""
    return _test_predictions(spark, base_dir, "rul", out_dir)


def train_range_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-vehicle range-per-charge predictions of every regressor."""
    return _test_predictions(spark, base_dir, "range", out_dir)


KNN_FEATURES = ["battery_voltage", "battery_temp", "battery_current", "odometer"]


def knn_soc_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOC of test telemetry from its nearest training rows (exact search)."""
    table = cut_lineage(prep.vehicle_split(feature_plans.soc_table(spark, base_dir),
                                           "vehicle_no"))
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    stats = prep.fit_scaler(train, KNN_FEATURES)
    tr = prep.apply_scaler(train, stats, KNN_FEATURES)
    te = prep.apply_scaler(test, stats, KNN_FEATURES).withColumn(
        "__row", F.col("record_id"))
    near = neighbors.knn_regress(tr.select(*KNN_FEATURES, "soc", "chassis_no", "timestamp",
                                           "record_id"),
                                 te.select("__row", *KNN_FEATURES), KNN_FEATURES, ["__row"],
                                 ["chassis_no", "timestamp", "record_id"], "soc")
    return te.join(near, "__row").select("chassis_no", "timestamp", "prediction",
                                         "weighted_prediction")


TASKS = ("soc", "soh", "rul", "range")


def run_batch_retrain(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Clean the feeds, fit all regressors of the four tasks and write tables,
    models and metrics to ``out_dir``. The champion of a task has the best
    test R² (ties by name); ``folder`` is where the task's models lie.

    A run on the ``out_dir`` of a stopped one repeats only unfinished work:
    feeds whose clean table is there and tasks whose metrics are there stay.
    """
    clean.clean_feeds_job(spark, base_dir, out_dir)

    def retrain(task: str) -> DataFrame:
        done = os.path.join(out_dir, "metrics", task)
        if not is_complete(spark, done):
            folder = fresh_folder(os.path.join(out_dir, "tasks"), task)
            _, pred, _ = train_task(spark, out_dir, task, out_dir=folder)
            metrics = evaluation.regression_metrics(pred, by=("model", "split"))
            # Two rows per model, in one file that is there as a whole or not at all.
            (metrics.select(F.lit(task).alias("task"), "*", F.lit(folder).alias("folder"))
             .coalesce(1).write.mode("append").parquet(done))
        return spark.read.parquet(done)

    metrics = reduce(DataFrame.unionByName, regressors.side_by_side(retrain, TASKS))
    best = (metrics.filter(F.col("split") == "test")
            .groupBy("task").agg(F.min_by("model", F.struct(-F.col("r2"), F.col("model")))
                                 .alias("__champion")))
    return metrics.join(best, "task", "left").select(
        "task", "model", "split", "rows", "rmse", "mae", "r2", "mape",
        (F.col("model") == F.col("__champion")).alias("champion"), "folder")


# Retrain runs of this process, by application, feed folder and state of its
# files, so the jobs that read a retrain's models or metrics share one run.
_RETRAINED: dict[tuple, str] = {}


def retrained_models(spark: SparkSession, base_dir: str) -> str:
    """Folder of this session's retrain of ``base_dir``, run once for each
    state of the feeds into a new folder below the checkpoint root."""
    feeds = [spark.read.parquet(feed_path(base_dir, feed)).select("_metadata.*")
             for feed in inputs.TRAINING_FEEDS]
    state = reduce(DataFrame.unionByName, feeds).agg(
        F.max("file_modification_time"), F.count(F.lit(1))).first()
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir), *state)
    if key not in _RETRAINED:
        path = fresh_folder(checkpoint_root(spark), "retrain")
        run_batch_retrain(spark, base_dir, path).write.parquet(
            os.path.join(path, "metrics_table"))
        _RETRAINED[key] = path
    return _RETRAINED[key]


def batch_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole retrain: clean feeds, four task tables, six regressors per task,
    metrics per task, model and split, and the recorded champion per task."""
    return spark.read.parquet(
        os.path.join(retrained_models(spark, base_dir), "metrics_table")).drop("folder")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test R² comparison of the retrain's models, with fit flags."""
    return evaluation.compare_models(batch_retrain(spark, base_dir))
