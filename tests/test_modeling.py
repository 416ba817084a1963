import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltlake.modeling import isolation, prep, regressors
from voltlake.operators.series import (ewm_adjusted, ewm_recursive, ewm_horizon,
                                       polynomial_hat_matrix)
from voltlake.plans import models, training
from voltlake.plans.models import nnls


def test_nnls_optimality():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(60, 5))
    b = a @ np.array([0.5, 0.0, 1.5, 0.0, 0.2]) + rng.normal(0, 0.01, 60) - a[:, 1] * 0.3
    x = nnls(a.T @ a, a.T @ b)
    grad = a.T @ (b - a @ x)
    assert (x >= 0).all()
    assert np.allclose(grad[x > 1e-9], 0, atol=1e-6)
    assert (grad[x <= 1e-9] <= 1e-6).all()


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(500, 2))
    pts[:5] = [[8, 8], [-9, 7], [10, -10], [-8, -9], [12, 0]]
    df = spark.createDataFrame([(f"r{i:04d}", float(x), float(z)) for i, (x, z) in enumerate(pts)],
                               "rid string, x double, z double")
    nodes = isolation.fit(df, ["x", "z"], "rid", trees=50, sample_size=128)
    scored = isolation.score(df, nodes, ["x", "z"], sample_size=128).toPandas()
    top = set(scored.sort_values("score", ascending=False).rid.head(5))
    assert top == {f"r{i:04d}" for i in range(5)}
    assert scored.score.between(0, 1).all()


def test_savgol_coefficients():
    hat = np.array(polynomial_hat_matrix(5, 2))
    assert np.allclose(hat[2], np.array([-3, 12, 17, 12, -3]) / 35.0)
    assert np.allclose(hat.sum(axis=1), 1.0)


def test_exponential_means_match_pandas(spark):
    values = [1.0, 3.0, 2.0, 5.0, 4.0, 4.5, 0.5]
    df = spark.createDataFrame([(values,)], "v array<double>")
    a = 2.0 / 11.0
    got = df.select(ewm_recursive(F.col("v"), a).alias("r"),
                    ewm_adjusted(F.col("v"), 1.0 / 3.0).alias("j")).collect()[0]
    s = pd.Series(values)
    assert abs(got.r - s.ewm(alpha=a, adjust=False).mean().iloc[-1]) < 1e-12
    assert abs(got.j - s.ewm(alpha=1.0 / 3.0, adjust=True).mean().iloc[-1]) < 1e-12
    assert ewm_horizon(a) > 150


def test_champion_is_tested_on_the_rows_stored_for_training(spark, monkeypatch):
    table = spark.createDataFrame([(f"v{k % 10}", k, float(k), k / 2) for k in range(100)],
                                  "vehicle_no string, timestamp long, x double, soc double")
    monkeypatch.setattr(training, "task_spec", lambda *_: dict(
        table=table, key="vehicle_no", features=["x"], target="soc",
        keys=["vehicle_no", "timestamp"], lo=0.0, hi=100.0))
    fit, split, splits = regressors.fit_task, prep.vehicle_split, []
    monkeypatch.setattr(regressors, "fit_task", lambda *given: fit(*given[:3], ["ridge"]))
    monkeypatch.setattr(prep, "vehicle_split", lambda *given: splits.append(1) or split(*given))
    _, best, test, _ = models.soc_champion(spark, "")
    assert best == "ridge" and len(splits) == 1
    assert {r["vehicle_no"] for r in test.collect()} == {"v4", "v9"}


def test_kernel_regressor_stores_no_expanded_features(spark, monkeypatch):
    table = spark.range(400).selectExpr(
        "concat('v', id % 10) chassis_no", "timestamp_seconds(id) timestamp",
        "70.0 + id % 17 soh", "double(id % 17) a", "double(id % 5) b")
    monkeypatch.setattr(training, "task_spec", lambda *_: {"table": table, "features": ["a", "b"]})
    stored, cut = [], models.cut_lineage
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(df.columns) or cut(df))
    found = models.fit_kernel_regressor(spark, "", components=8)
    assert found.count() == 2 * 80
    assert stored and not any("rbf" in columns for columns in stored)
