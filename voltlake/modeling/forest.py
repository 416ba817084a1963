"""Random forests whose lower levels are grown where their rows are.

MLlib sends the statistics of every open node from every partition, at every
level. That suits the upper levels, which have few nodes. Deep trees have far
more nodes, with few rows each. So the upper levels come from MLlib; then the
rows of each node below are brought together once, and its subtree is grown
there. The result is an MLlib model like any other.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import stage_path

WHOLE_ROWS = 50_000  # up to so many rows, MLlib grows the trees to the end
NODE_ROWS = 500_000  # about so many rows lie below each node where it stops
SAMPLE_ROWS = 20_000  # that the places to split at are taken from
GROWN = ("tree int, leaf int, id int, left int, right int, prediction double, impurity double, "
         "gain double, feature int, threshold double, stats array<double>")


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 thresholds that cut the values into equal shares."""
    distinct = np.unique(values[np.isfinite(values)])
    if len(distinct) > bins:
        return np.unique(np.quantile(values[np.isfinite(values)], np.arange(1, bins) / bins))
    return (distinct[1:] + distinct[:-1]) / 2


def grow_subtree(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, cuts: Sequence[np.ndarray], depth: int,
                 least: int, tried: int, rng: np.random.Generator) -> pd.DataFrame:
    """The nodes of a regression tree over binned rows, level by level. ``id`` 0 is
    the root and children have larger ids than their parent; leaves have -1 there.
    Each node tries ``tried`` random features and keeps ``least`` rows on both sides."""
    width = max(len(cut) for cut in cuts) + 1
    weight, centre = weight.astype(float), np.average(y, weights=weight)
    y = y - centre  # sums of squares stay exact enough for labels far from 0
    node, size, first, levels = np.zeros(len(y), int), 1, 0, []
    noise = 1e-12 * np.average(y * y, weights=weight)
    for level in range(depth + 1):
        count, total, square = (np.bincount(node, x, size) for x in (weight, weight * y, weight * y * y))
        impurity = np.maximum(square / count - (total / count) ** 2, 0.0)
        gain, feature, at = np.zeros(size), np.full(size, -1), np.zeros(size, int)
        if level < depth:
            chosen = np.argsort(rng.random((size, bins.shape[1])), axis=1)[:, :tried]
            for column in chosen.T:
                place = node * width + bins[np.arange(len(y)), column[node]]
                n, s = (np.bincount(place, x, size * width).reshape(size, width).cumsum(axis=1)[:, :-1]
                        for x in (weight, weight * y))
                rest = count[:, None] - n
                fits = (n >= least) & (rest >= least)
                parts = s ** 2 / np.maximum(n, 1) + (total[:, None] - s) ** 2 / np.maximum(rest, 1)
                gains = np.where(fits, (parts - (total ** 2 / count)[:, None]) / count[:, None], 0.0)
                best = gains.argmax(axis=1) if width > 1 else np.zeros(size, int)
                value = gains[np.arange(size), best] if width > 1 else np.zeros(size)
                better = value > np.maximum(gain, noise)
                gain[better], feature[better], at[better] = value[better], column[better], best[better]
        split = feature >= 0
        child = first + size + 2 * (np.cumsum(split) - 1)
        threshold = [float(cuts[f][b]) if f >= 0 else 0.0 for f, b in zip(feature, at)]
        stats = np.stack([count, total + count * centre, square + 2 * centre * total + count * centre ** 2], axis=1)
        levels.append(pd.DataFrame({
            "id": first + np.arange(size), "left": np.where(split, child, -1), "right": np.where(split, child + 1, -1),
            "prediction": total / count + centre, "impurity": impurity, "gain": np.where(split, gain, -1.0),
            "feature": feature, "threshold": threshold, "stats": list(stats)}))
        if not split.any():
            break
        inside = split[node]
        node, bins, y, weight = node[inside], bins[inside], y[inside], weight[inside]
        right = bins[np.arange(len(y)), feature[node]] > at[node]
        node, first, size = child[node] - first - size + right, first + size, 2 * int(split.sum())
    return pd.concat(levels, ignore_index=True)


class DeepForestRegressor(RandomForestRegressor):
    """MLlib's random forest, also for deep trees over many rows. The levels
    below the upper ones see a bootstrap sample of their own."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        n = dataset.count()
        upper = max(1, math.ceil(math.log2(max(n, 1) / NODE_ROWS)))
        if (n <= WHOLE_ROWS or upper >= self.getMaxDepth() or self.isSet(self.weightCol)
                or not self.getBootstrap()):
            return super()._fit(dataset)
        top = super(DeepForestRegressor, self.copy({self.maxDepth: upper}))._fit(dataset)
        path = stage_path(dataset.sparkSession, f"forest-{uuid.uuid4().hex}")
        top.save(os.path.join(path, "top"))
        nodes = dataset.sparkSession.read.parquet(os.path.join(path, "top", "data"))
        leaves = _open_leaves(nodes, upper)
        self._grown(dataset, top, leaves, n, upper).write.parquet(os.path.join(path, "grown"))
        return self._joined(path, nodes, leaves)

    def _grown(self, dataset: DataFrame, top: RandomForestRegressionModel, leaves: list[tuple[int, int, int]],
               n: int, upper: int) -> DataFrame:
        """The nodes below each open leaf of the upper levels."""
        x = vector_to_array(self.getFeaturesCol())
        sample = np.stack(dataset.select(x.alias("x")).sample(min(1.0, SAMPLE_ROWS / n), seed=self.getSeed())
                          .toPandas()["x"].to_numpy())
        cuts = [split_points(column, self.getMaxBins()) for column in sample.T]
        trees, rate, seed = self.getNumTrees(), self.getSubsamplingRate(), self.getSeed() % 2**32
        depth, least, dim = self.getMaxDepth() - upper, self.getMinInstancesPerNode(), len(cuts)
        tried = {"sqrt": math.ceil(math.sqrt(dim)), "onethird": math.ceil(dim / 3), "auto": math.ceil(dim / 3),
                 "log2": max(1, math.ceil(math.log2(dim)))}.get(self.getFeatureSubsetStrategy(), dim)
        bin_type = "u1" if self.getMaxBins() <= 256 else "<u4"
        row = np.dtype([("bins", bin_type, (dim,)), ("weight", "u1"), ("label", "<f8")])
        is_open = np.zeros((trees, 2 ** upper), bool)
        for tree, leaf, _ in leaves:
            is_open[tree, leaf] = True

        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for frame in frames:
                if frame.empty:
                    continue
                values, at = np.stack(frame["x"].to_numpy()), np.stack(frame["leaves"].to_numpy()).astype(int)
                rows = np.empty(len(frame), row)
                rows["label"] = frame["label"]
                for i, cut in enumerate(cuts):
                    rows["bins"][:, i] = np.searchsorted(cut, values[:, i])
                out = []
                for tree in range(trees):
                    weight = rng.poisson(rate, len(rows))
                    drawn = np.flatnonzero((weight > 0) & is_open[tree, at[:, tree]])
                    drawn = drawn[np.argsort(at[drawn, tree], kind="stable")]
                    mine = rows[drawn]
                    mine["weight"] = weight[drawn]
                    leaf, start = np.unique(at[drawn, tree], return_index=True)
                    out += [(tree, int(name), part.tobytes())
                            for name, part in zip(leaf, np.split(mine, start[1:]))]
                yield pd.DataFrame(out, columns=["tree", "leaf", "rows"])

        def grow(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            rows = np.frombuffer(b"".join(sorted(frame["rows"])), row)
            nodes = grow_subtree(rows["bins"], rows["label"], rows["weight"], cuts, depth, least, tried,
                                 np.random.default_rng([seed, *map(int, key)]))
            nodes.insert(0, "tree", key[0])
            nodes.insert(1, "leaf", key[1])
            return nodes

        placed = top.setLeafCol("__leaves").transform(dataset.select(self.getFeaturesCol(), self.getLabelCol()))
        return (placed.select(x.alias("x"), vector_to_array("__leaves", "float32").alias("leaves"),
                              F.col(self.getLabelCol()).cast("double").alias("label"))
                .mapInPandas(deal, "tree int, leaf int, rows binary")
                .groupBy("tree", "leaf").applyInPandas(grow, GROWN))

    def _joined(self, path: str, nodes: DataFrame,
                open_leaves: list[tuple[int, int, int]]) -> RandomForestRegressionModel:
        """The model with the grown nodes in place of the leaves they start from."""
        spark = nodes.sparkSession
        grown = spark.read.parquet(os.path.join(path, "grown"))
        leaves = spark.createDataFrame(open_leaves, "tree int, leaf int, top int")
        before = Window.partitionBy("tree").orderBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
        starts = (grown.groupBy("tree", "leaf").agg((F.count(F.lit(1)) - 1).alias("more"))
                  .withColumn("before", F.coalesce(F.sum("more").over(before), F.lit(0)))
                  .join(nodes.groupBy(F.col("treeID").alias("tree")).agg(F.count(F.lit(1)).alias("upper")), "tree")
                  .join(leaves, ["tree", "leaf"])
                  .select("tree", "leaf", "top", (F.col("upper") + F.col("before") - 1).alias("shift")))

        def number(name: str):
            return F.when(F.col(name) > 0, F.col(name) + F.col("shift")).otherwise(F.lit(-1))

        threshold = F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
        values = {
            "id": F.when(F.col("id") == 0, F.col("top")).otherwise(F.col("id") + F.col("shift")),
            "prediction": F.col("prediction"), "impurity": F.col("impurity"), "impurityStats": F.col("stats"),
            "rawCount": F.col("stats")[0], "gain": F.col("gain"), "leftChild": number("left"),
            "rightChild": number("right"),
            "split": F.struct(F.col("feature").alias("featureIndex"),
                              threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))}
        kind = nodes.schema["nodeData"].dataType
        below = grown.join(F.broadcast(starts), ["tree", "leaf"]).select(
            F.col("tree").alias("treeID"),
            F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in kind]).alias("nodeData"))
        replaced = starts.select(F.col("tree").alias("treeID"), F.col("top").alias("id"))
        kept = nodes.join(F.broadcast(replaced), (nodes["treeID"] == replaced["treeID"])
                          & (nodes["nodeData.id"] == replaced["id"]), "left_anti")
        whole = os.path.join(path, "whole")
        kept.unionByName(below).write.parquet(os.path.join(whole, "data"))
        spark.read.text(os.path.join(path, "top", "metadata")).coalesce(1).write.text(os.path.join(whole, "metadata"))
        spark.read.parquet(os.path.join(path, "top", "treesMetadata")).write.parquet(
            os.path.join(whole, "treesMetadata"))
        model = RandomForestRegressionModel.load(whole)
        return model._set(maxDepth=self.getMaxDepth(), leafCol="")


def _open_leaves(nodes: DataFrame, upper: int) -> list[tuple[int, int, int]]:
    """Tree, number among the tree's leaves and node id of the leaves at the last of the
    upper levels whose labels still differ. The upper levels have few nodes."""
    rows = nodes.select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild",
                        "nodeData.impurity").orderBy("treeID", "id").collect()
    depth, leaf, found = {}, {}, []
    for r in rows:
        level = depth.setdefault((r.treeID, r.id), 0)
        if r.leftChild >= 0:
            depth[r.treeID, r.leftChild] = depth[r.treeID, r.rightChild] = level + 1
            continue
        number = leaf[r.treeID] = leaf.get(r.treeID, -1) + 1
        if level == upper and r.impurity > 0:
            found.append((r.treeID, number, r.id))
    return found
