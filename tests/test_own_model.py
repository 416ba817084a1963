"""Models from outside Spark are applied by column name."""

from types import SimpleNamespace

import pytest

from voltlake.modeling.own_model import save_own_model, score_with


@pytest.fixture
def model(spark, tmp_path):
    path = f"file://{tmp_path}/model.pkl"
    save_own_model(spark, SimpleNamespace(inputs=["b", "a"], predict=lambda rows: rows["a"] * 10 + rows["b"]), path)
    return path


def test_order_and_other_columns_change_nothing(spark, model):
    rows = spark.createDataFrame([(1, 2, "x"), (3, None, "y"), (5, 6, None)], "a int, b long, c string")
    wanted = {1: 12.0, 3: None, 5: 56.0}
    for table in (rows, rows.select("c", "b", "a").repartition(3), rows.selectExpr("b", "a", "a as z")):
        assert {r["a"]: r["prediction"] for r in score_with(table, model).collect()} == wanted
    assert score_with(rows.limit(0), model).collect() == []


def test_missing_input_is_named(spark, model):
    with pytest.raises(ValueError, match="model: b$"):
        score_with(spark.createDataFrame([(1,)], "a int"), model)


def test_a_file_is_never_overwritten(spark, model):
    with pytest.raises(Exception, match="exists"):
        save_own_model(spark, SimpleNamespace(inputs=[]), model)
