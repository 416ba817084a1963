"""Error reports on a few rows, against numbers worked out with numpy."""

import numpy as np
import pytest

from voltlake.operators.evaluation import error_analysis, error_by_range
from voltlake.plans import analysis

Y = [1.0, 5.0, 12.0, 18.0, 40.0, 41.0, None]
Y_HAT = [2.0, 5.1, 9.0, 18.0, 30.0, 60.0, 3.0]


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("m", y, p) for y, p in zip(Y, Y_HAT, strict=True)] + [("one", 2.0, 1.0), ("none", 1.0, None)]
    return spark.createDataFrame(rows, "model string, y double, y_hat double")


def test_residuals(predictions):
    found = {r["model"]: r for r in error_analysis(predictions).collect()}
    residual = np.array(Y[:-1]) - np.array(Y_HAT[:-1])
    m = found["m"]
    assert m["mean_residual"] == pytest.approx(residual.mean())
    assert m["std_residual"] == pytest.approx(residual.std())
    assert m["max_abs"] == 19 and m["within_5pct"] == pytest.approx(2 / 6)
    assert m["p95_abs"] == pytest.approx(np.quantile(np.abs(residual), 0.95))
    assert [m[q] for q in ("q10", "q25", "q50", "q75", "q90")] == pytest.approx(
        np.quantile(residual, [0.1, 0.25, 0.5, 0.75, 0.9]))
    assert set(found) == {"m", "one"} and found["one"]["q10"] == 1


def test_error_by_range(predictions):
    found = {r["bin"]: r for r in error_by_range(predictions.where("model = 'm'")).collect()}
    assert (found["[0,10]"]["count"], found["(10,20]"]["count"], found["(30,50]"]["count"]) == (2, 2, 2)
    assert found["[0,10]"]["median_pe"] == pytest.approx((100 + 2) / 2, rel=1e-5)
    assert found["(50,80]"]["count"] == 0 and found["(50,80]"]["median_pe"] is None
    assert found["y>30"]["rmse"] == pytest.approx(np.sqrt((10**2 + 19**2) / 2))


def test_report_of_the_stand_in_models(spark, small_dir):
    assert {r["model"] for r in analysis.error_analysis(spark, small_dir).collect()} == {"first", "previous"}
