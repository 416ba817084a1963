"""Isolation forest (Liu, Ting and Zhou, 2008) grown and scored on Spark.

Each tree's 256-row sample is drawn by a seeded hash per (tree, row), so
sampling is one pass with no shuffle of the full table; trees are grown in
parallel, one group per tree, and their node tables (bounded by the tree
count and sample size, not by the data) are broadcast to score every row in
Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

NODE_SCHEMA = ("tree int, node int, feature int, split double, left int, right int, "
               "size int, depth int")

# Draws have whole millionths and, for very large tables, finer steps below them.
STEPS = 2**31
HASH_RANGE = 1_000_000 * STEPS


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of n."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(sample: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        x = sample[idx]
        if depth >= limit or len(idx) <= 1:
            nodes[node_id] = (node_id, -1, 0.0, -1, -1, len(idx), depth)
            return node_id
        lo, hi = x.min(axis=0), x.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node_id] = (node_id, -1, 0.0, -1, -1, len(idx), depth)
            return node_id
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left = build(idx[x[:, f] < split], depth + 1)
        right = build(idx[x[:, f] >= split], depth + 1)
        nodes[node_id] = (node_id, f, split, left, right, len(idx), depth)
        return node_id

    build(np.arange(len(sample)), 0)
    return nodes


def sampling_threshold(rows: int, take: int) -> int:
    """Hash values below which a row becomes a candidate of a tree, so that
    three times ``take`` rows are expected whatever the size of the table."""
    return min(HASH_RANGE, -(-3 * take * HASH_RANGE // max(rows, 1)))


def fit(df: DataFrame, cols: Sequence[str], key: str, trees: int = 100,
        sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Node table of ``trees`` isolation trees on scaled ``cols``."""
    n = df.count()
    take = min(sample_size, n)
    threshold = sampling_threshold(n, take)

    def draw(tree):
        whole = F.pmod(F.xxhash64(F.lit(seed), tree, F.col(key)), F.lit(1_000_000))
        return whole * F.lit(STEPS) + F.pmod(F.xxhash64(F.lit(seed + 2), tree, F.col(key)), F.lit(STEPS))

    tree_ids = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < threshold)
    candidates = df.select(key, *cols, F.explode(tree_ids).alias("tree"))
    order = F.xxhash64(F.lit(seed + 1), F.col("tree"), F.col(key))
    w = Window.partitionBy("tree").orderBy(order, key)
    samples = candidates.withColumn("__rn", F.row_number().over(w)).filter(
        F.col("__rn") <= take).drop("__rn")
    limit = int(math.ceil(math.log2(max(take, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(pdf[list(cols)].to_numpy(dtype=float), rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size",
                                           "depth"])
        out.insert(0, "tree", tree)
        return out

    return samples.groupBy("tree").applyInPandas(grow, schema=NODE_SCHEMA)


def score(df: DataFrame, nodes: DataFrame, cols: Sequence[str], sample_size: int = 256) -> DataFrame:
    """Anomaly score 2^(-E[h(x)]/c(psi)) of every row, in Arrow batches."""
    table = nodes.toPandas()
    spark = df.sparkSession
    packed = spark.sparkContext.broadcast(table)
    c_psi = average_path(sample_size)
    out_schema = StructType(list(df.schema.fields) + [StructField("score", DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = packed.value
        by_tree = {k: g.set_index("node").sort_index() for k, g in t.groupby("tree")}
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for g in by_tree.values():
                feat = g["feature"].to_numpy()
                split = g["split"].to_numpy()
                left = g["left"].to_numpy()
                right = g["right"].to_numpy()
                size = g["size"].to_numpy()
                depth = g["depth"].to_numpy()
                node = np.zeros(len(pdf), dtype=int)
                while True:
                    f = feat[node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    idx = np.flatnonzero(inner)
                    go_left = x[idx, f[idx]] < split[node[idx]]
                    node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
                adj = np.array([average_path(s) for s in size[node]])
                total += depth[node] + adj
            mean_path = total / max(len(by_tree), 1)
            pdf = pdf.copy()
            pdf["score"] = np.power(2.0, -mean_path / c_psi) if c_psi > 0 else 0.5
            yield pdf

    return df.mapInPandas(run, schema=out_schema)
