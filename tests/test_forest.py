"""Random forests with deep trees."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from voltlake.modeling import forest

SETTINGS = dict(labelCol="label", predictionCol="y_hat", numTrees=10, maxDepth=9, minInstancesPerNode=2,
                featureSubsetStrategy="sqrt", subsamplingRate=0.5, seed=5)


def _rows(spark, n=4000):
    x = [F.rand(k) * 10 for k in range(4)]
    rows = spark.range(n, numPartitions=2).select("id", F.array(*x).alias("x"))
    label = F.sin(F.col("x")[0]) * 5 + F.col("x")[1] * F.when(F.col("x")[2] > 5, 2).otherwise(-1) + 1000
    return rows.select("id", array_to_vector("x").alias("features"), label.alias("label")).cache()


def _rmse(model, rows):
    return rows.sparkSession.createDataFrame(model.transform(rows).toPandas()[["label", "y_hat"]]).agg(
        F.sqrt(F.avg((F.col("label") - F.col("y_hat")) ** 2))).first()[0]


def test_lower_levels_grow_beside_their_rows(spark, monkeypatch, tmp_path):
    rows = _rows(spark)
    train, test = rows.where("id % 4 > 0"), rows.where("id % 4 = 0")
    usual = RandomForestRegressor(**SETTINGS).fit(train)
    monkeypatch.setattr(forest, "WHOLE_ROWS", 100)
    monkeypatch.setattr(forest, "NODE_ROWS", 800)
    depths = []
    fit = RandomForestRegressor._fit
    monkeypatch.setattr(RandomForestRegressor, "_fit",
                        lambda self, data: depths.append(self.getMaxDepth()) or fit(self, data))
    deep = forest.DeepForestRegressor(**SETTINGS).fit(train)
    assert depths == [2]  # only the upper levels send statistics of every node
    assert max(tree.depth for tree in deep.trees) == 9 and deep.getNumTrees == 10
    assert deep.getMaxDepth() == 9
    assert _rmse(deep, test) < 1.1 * _rmse(usual, test)
    assert np.allclose(deep.featureImportances.toArray(), usual.featureImportances.toArray(), atol=0.1)
    deep.save(str(tmp_path / "model"))
    loaded = RandomForestRegressionModel.load(str(tmp_path / "model"))
    assert loaded.totalNumNodes == deep.totalNumNodes
    assert loaded.transform(test).select("y_hat").collect() == deep.transform(test).select("y_hat").collect()


def test_subtree_splits_where_labels_differ():
    bins = np.array([[0, 1], [1, 1], [2, 1], [3, 1]], np.uint8)
    nodes = forest.grow_subtree(bins, np.array([1.0, 1.0, 7.0, 7.0]), np.ones(4), [np.array([0.5, 1.5, 2.5])] * 2,
                                depth=3, least=1, tried=2, rng=np.random.default_rng(1))
    assert nodes[["left", "right", "feature"]].values.tolist() == [[1, 2, 0], [-1, -1, -1], [-1, -1, -1]]
    assert nodes["threshold"][0] == 1.5 and nodes["prediction"].tolist() == [4.0, 1.0, 7.0]
    assert nodes["stats"][2].tolist() == [2.0, 14.0, 98.0]
