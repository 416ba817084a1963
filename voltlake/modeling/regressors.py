"""Regressors fitted with MLlib on a vehicle split, scored as one long
prediction table ``(model, keys..., y, y_hat)``.

Ridge and lasso use the library's own penalties: Spark scales the label by
its standard deviation inside the solver, so the ridge penalty ``alpha`` on
the summed squared error becomes ``regParam = alpha·std(y)/n`` and the lasso
penalty on the mean squared error stays ``alpha``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.modeling import neighbors, prep
from voltlake.modeling.forest import DeepForestRegressor
from voltlake.session import cut_lineage

DEFAULT_MODELS = ("ridge", "lasso", "decision_tree", "random_forest", "boosted_trees", "knn_7")


def estimator(kind: str, n_rows: int, label_std: float, seed: int = 42, **overrides):
    """An MLlib estimator reading ``features`` and writing ``y_hat``."""
    common = dict(featuresCol="features", labelCol="label", predictionCol="y_hat")
    std = label_std if label_std and label_std > 0 else 1.0
    if kind == "ridge":
        alpha = overrides.get("alpha", 1.0)
        return LinearRegression(regParam=alpha * std / max(n_rows, 1), elasticNetParam=0.0,
                                standardization=False, solver="normal", **common)
    if kind == "lasso":
        return LinearRegression(regParam=overrides.get("alpha", 0.01), elasticNetParam=1.0,
                                standardization=False, maxIter=200, tol=1e-8, **common)
    if kind == "decision_tree":
        return DecisionTreeRegressor(maxDepth=overrides.get("depth", 10), seed=seed, **common)
    if kind == "random_forest":
        return DeepForestRegressor(numTrees=overrides.get("trees", 100),
                                   maxDepth=overrides.get("depth", 15),
                                   minInstancesPerNode=overrides.get("leaf", 5),
                                   featureSubsetStrategy="sqrt",
                                   subsamplingRate=overrides.get("subsample", 0.5),
                                   seed=seed, **common)
    if kind == "boosted_trees":
        return GBTRegressor(maxIter=overrides.get("rounds", 100),
                            stepSize=overrides.get("rate", 0.1),
                            maxDepth=overrides.get("depth", 5),
                            subsamplingRate=overrides.get("subsample", 0.8), seed=seed, **common)
    raise ValueError(f"unknown model kind {kind!r}")


def fit_partitions(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Repartition a training set to about ``rows_per_partition`` rows per
    task. Iterative learners run one job per tree level or boosting round,
    so on small tables fewer partitions cut scheduling overhead, while large
    tables keep one task per slice of rows."""
    return df.repartition(max(1, -(-df.count() // rows_per_partition)))


def label_stats(train: DataFrame, label: str = "label") -> tuple[int, float]:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).collect()[0]
    return int(row["n"]), float(row["s"] or 0.0)


class FittedTask:
    """Preprocessing statistics plus fitted models of one task."""

    def __init__(self, features: Sequence[str], stats: DataFrame, models: dict,
                 train: DataFrame, target: str):
        self.features = list(features)
        self.stats = stats
        self.models = models
        self.train = train
        self.target = target

    def prepare(self, df: DataFrame) -> DataFrame:
        return prep.prepare(df, self.stats, self.features)

    def save(self, path: str) -> None:
        """Save every fitted model and the scaler statistics under ``path``."""
        self.stats.write.parquet(os.path.join(path, "scaler"))
        for name, model in self.models.items():
            model.save(os.path.join(path, name))


def fit_task(train: DataFrame, features: Sequence[str], target: str,
             models: Sequence[str] = DEFAULT_MODELS, seed: int = 42) -> FittedTask:
    """Fit imputation, scaling and each model on training rows. Models are
    fitted side by side, since one learner's short jobs leave cores idle."""
    stats = prep.fit_scaler(train, features)
    stats = cut_lineage(stats)
    ready = cut_lineage(fit_partitions(
        prep.prepare(train, stats, features)
        .withColumn("label", F.col(target).cast("double"))))
    n, std = label_stats(ready)
    order = [c for c in ("chassis_no", "vehicle_no", "timestamp", "record_id")
             if c in ready.columns]

    def fit(kind: str):
        if kind.startswith("knn_"):
            return neighbors.NeighbourModel(ready, order, int(kind.split("_")[1]))
        return Pipeline(stages=[estimator(kind, n, std, seed)]).fit(ready)

    return FittedTask(features, stats, dict(zip(models, side_by_side(fit, models))), ready,
                      target)


def side_by_side(work: Callable, items: Sequence, at_once: int | None = None) -> list:
    """Results of ``work`` for each item, run as concurrent Spark jobs, at most
    ``at_once`` at a time."""
    with ThreadPool(max(1, min(len(items), at_once or len(items)))) as pool:
        return pool.map(inheritable_thread_target(SparkSession.active())(work), items, chunksize=1)


def predict_task(task: FittedTask, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long prediction table of every model on ``rows``."""
    ready = task.prepare(rows).withColumn("y", F.col(task.target).cast("double"))
    parts = [model.transform(ready).select(F.lit(name).alias("model"), *keys, "y", "y_hat")
             for name, model in task.models.items()]
    return reduce(DataFrame.unionByName, parts)


def polynomial_ridge(train: DataFrame, features: Sequence[str], degree: int = 2):
    """Degree-2 polynomial expansion of (scaled) features followed by ridge."""
    n, std = label_stats(train)
    poly = PolynomialExpansion(degree=degree, inputCol="features", outputCol="poly")
    ridge = estimator("ridge", n, std)
    ridge.setFeaturesCol("poly")
    return Pipeline(stages=[poly, ridge]).fit(train)


def load_model(spark: SparkSession, path: str, name: str):
    """A model saved by :meth:`FittedTask.save`, ready to ``transform``."""
    if name.startswith("knn_"):
        return neighbors.NeighbourModel.load(spark, os.path.join(path, name),
                                             int(name.split("_")[1]))
    return PipelineModel.load(os.path.join(path, name))
