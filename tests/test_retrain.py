import pytest
from pyspark.sql import functions as F

from voltlake.modeling import prep
from voltlake.plans import inputs, training


def test_stopped_retrain_resumes_with_unfinished_tasks(spark, tmp_path, monkeypatch):
    fitted, broken = [], {"rul"}

    def fit(session, base_dir, task, out_dir):
        if task in broken:
            raise RuntimeError("executors lost")
        fitted.append(task)
        rows = [(m, s, float(y), y + e) for m, e in (("lasso", 0.5), ("ridge", 0.1))
                for s in ("train", "test") for y in (1, 2, 4)]
        return None, session.createDataFrame(
            rows, "model string, split string, y double, y_hat double"), None

    monkeypatch.setattr(training.clean, "clean_feeds_job", lambda *args: {})
    monkeypatch.setattr(training, "train_task", fit)
    with pytest.raises(RuntimeError):
        training.run_batch_retrain(spark, "feeds", str(tmp_path))
    broken.clear()
    found = training.run_batch_retrain(spark, "feeds", str(tmp_path)).collect()
    assert sorted(fitted) == sorted(training.TASKS)
    assert len(found) == 16
    assert {(r.task, r.model) for r in found if r.champion} == {
        (task, "ridge") for task in training.TASKS}


def test_unscaling_gives_back_the_imputed_values(spark):
    train = spark.createDataFrame([(1.0, 5.0), (None, 5.0), (4.0, 5.0), (9.0, None)],
                                  "a double, b double")
    stats = prep.fit_scaler(train, ["a", "b"])
    scaled = prep.apply_scaler(train, stats, ["a", "b"])
    moments = scaled.agg(F.avg("a"), F.stddev_pop("a"), F.max(F.abs("b"))).first()
    assert tuple(moments) == pytest.approx((0.0, 1.0, 0.0), abs=1e-12)
    values = sorted(tuple(r) for r in prep.unscale(scaled, stats, ["a", "b"]).collect())
    assert [v for row in values for v in row] == pytest.approx([1, 5, 4, 5, 4, 5, 9, 5])
