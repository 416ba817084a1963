"""Seeded sampling, splits and folds.

Randomness comes from a seeded hash of each row's key, so results are
reproducible across runs and independent of partitioning; no row is ever
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import cut_lineage


def hash_rank(cols: Sequence[Column | str], seed: int) -> Column:
    """A seeded pseudo-random 64-bit key per row (xxHash64)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, for an ``n`` that may grow with the table:
    rows are numbered where they are sorted, and none are gathered in one task."""
    return with_row_index(df, order).where(F.col("position") < n).drop("position")


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """At most ``n`` distinct rows, each equally likely: the first ``n`` in a uniform
    random order by seeded hash. Only rows whose hash is small enough to be among
    them are sorted."""
    hashed = df.withColumn("__h", hash_rank(key, seed))
    share = (n + 6 * n ** 0.5 + 40) / max(df.count(), 1)
    if share < 1:
        low = cut_lineage(hashed.where(F.col("__h") < int((share - 0.5) * 2**64)))
        hashed = low if low.count() >= n else hashed
    return first_rows(hashed, [F.col("__h"), *map(F.col, key)], n).drop("__h")


def sample_evenly(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Rows at positions floor(j·(n-1)/(k-1)) of the sorted table.

    Row positions come from a distributed sort plus per-partition offsets
    (``zipWithIndex``-style), so the table is never funnelled through one
    task.
    """
    indexed = with_row_index(df, order)
    n = indexed.agg(F.count(F.lit(1)).alias("__n"))
    p = F.col("position")
    # Smallest j whose position reaches p, in exact integer arithmetic.
    j = F.expr(f"(position * {k - 1} + (__n - 2)) div (__n - 1)")
    hit = F.when(F.col("__n") <= k, F.lit(True)).otherwise(
        F.expr(f"(({j._jc.toString()}) * (__n - 1)) div {k - 1}") == p)
    return indexed.crossJoin(F.broadcast(n)).filter(hit).drop("__n")


def with_row_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """0-based global position in ``order`` via a range-partitioned sort and
    per-partition counts; each partition is numbered independently.

    The sorted rows are materialised once. Two runs of a range sort can cut
    the partitions differently, and counts of one would not fit the rows of
    the other."""
    staged = cut_lineage(df.orderBy(*order).withColumns({
        "__pid": F.spark_partition_id(), "__local": F.monotonically_increasing_id()}))
    counts = staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"),
                                         F.min("__local").alias("__first"))
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__cnt").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (staged.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
            .withColumn("position", (F.col("__offset") + F.col("__local") - F.col("__first"))
                        .cast("bigint"))
            .drop("__pid", "__local", "__offset", "__first"))


def split_rows(df: DataFrame, test_share: float, seed: int, key: Sequence[str],
               stratify: str | None = None) -> DataFrame:
    """Random train/test split. Stratified splits rank rows by seeded hash
    within each class and send the first round(share·class rows) to test."""
    h = hash_rank(key, seed)
    if stratify is None:
        u = (F.abs(h) % 1_000_000) / 1_000_000.0
        return df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))
    w = Window.partitionBy(stratify).orderBy("__h", *key)
    n = F.count(F.lit(1)).over(Window.partitionBy(stratify))
    return (df.withColumn("__h", h)
            .withColumn("split", F.when(F.row_number().over(w) <= F.round(n * test_share, 0),
                                        "test").otherwise("train"))
            .drop("__h"))


def split_groups(df: DataFrame, key: str, fractions: Sequence[float], names: Sequence[str],
                 seed: int) -> DataFrame:
    """Whole groups to splits: groups in seeded random order, the first
    floor(f1·G) to the first split, the next floor(f2·G) to the second, the
    rest to the last. One row per group with its row count."""
    groups = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = with_row_index(groups.withColumn("__h", hash_rank([key], seed)),
                            [F.col("__h"), F.col(key)])
    ranked = ranked.crossJoin(F.broadcast(groups.agg(F.count(F.lit(1)).alias("__g"))))
    g = F.col("__g")
    pos = F.col("position")
    bounds = []
    acc = None
    for f in fractions[:-1]:
        term = F.floor(g * f)
        acc = term if acc is None else acc + term
        bounds.append(acc)
    cases = None
    for b, name in zip(bounds, names[:-1]):
        cases = F.when(pos < b, name) if cases is None else cases.when(pos < b, name)
    split = cases.otherwise(names[-1]) if cases is not None else F.lit(names[-1])
    return ranked.select(key, "rows", split.alias("split"))


def rank_mod_split(df: DataFrame, key: str, test_mod: int = 4, val_mod: int | None = None,
                   modulus: int = 5) -> DataFrame:
    """Vehicle split by 0-based code-point rank of the key: rank mod 5 = 4 is
    test (and = 3 validation when asked), the rest (rows without a key
    included) train."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    ranked = with_row_index(keys, [F.col(key)]).withColumnRenamed("position", "__rank")
    m = F.col("__rank") % modulus
    split = F.when(m == test_mod, "test")
    if val_mod is not None:
        split = split.when(m == val_mod, "validation")
    split = split.otherwise("train")
    labelled = df.join(ranked.select(key, split.alias("split")), key, "left")
    return labelled.withColumn("split", F.coalesce(F.col("split"), F.lit("train")))
