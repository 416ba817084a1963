"""Metrics over prediction tables: one grouped aggregate per report.

A prediction table has a ``model`` column, the truth ``y`` and the
prediction ``y_hat``; every report groups by model, so all models are
scored in one pass over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.quantiles import exact_percentiles

EPS = 1e-6


def regression_metrics(pred: DataFrame, by: Sequence[str] = ("model",),
                       digits: int = 4) -> DataFrame:
    """rows, RMSE, MAE, R² (null when the truth is constant) and MAPE over
    non-zero truths."""
    y, yh = F.col("y"), F.col("y_hat")
    both = pred.filter(y.isNotNull() & yh.isNotNull())
    sse = F.sum((y - yh) * (y - yh))
    agg = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(sse / F.count(F.lit(1))).alias("rmse"),
        F.avg(F.abs(y - yh)).alias("mae"),
        sse.alias("__sse"), F.var_pop(y).alias("__var"),
        F.avg(F.when(y != 0, F.abs(y - yh) / F.abs(y) * 100.0)).alias("mape"))
    r2 = F.when(F.col("__var") > 0, 1.0 - F.col("__sse") / (F.col("__var") * F.col("rows")))
    return agg.select(*by, "rows", F.bround("rmse", digits).alias("rmse"),
                      F.bround("mae", digits).alias("mae"), F.bround(r2, digits).alias("r2"),
                      F.bround("mape", 2).alias("mape"))


def error_analysis(pred: DataFrame) -> DataFrame:
    """Residual bias, spread, extreme and quantile errors per model."""
    res = F.col("y") - F.col("y_hat")
    both = pred.filter(F.col("y").isNotNull() & F.col("y_hat").isNotNull()) \
        .withColumns({"__r": res, "__abs": F.abs(res)})
    r = F.col("__r")
    ranks = exact_percentiles(both, ["__r", "__abs"], [0.1, 0.25, 0.5, 0.75, 0.9, 0.95], by=["model"])
    agg = both.groupBy("model").agg(
        F.avg(r).alias("mean_residual"), F.stddev_pop(r).alias("std_residual"),
        F.max("__abs").alias("max_abs"),
        F.avg(F.when(F.col("__abs") <= 0.05 * F.abs(F.col("y")), 1.0).otherwise(0.0))
        .alias("within_5pct"))
    return agg.join(ranks, "model").select(
        "model", "mean_residual", "std_residual", "max_abs", F.col("__abs")[5].alias("p95_abs"),
        "within_5pct",
        *[F.col("__r")[i].alias(n) for i, n in enumerate(("q10", "q25", "q50", "q75", "q90"))])


def percent_error(y: Column, y_hat: Column) -> Column:
    return F.abs(y_hat - y) / (F.abs(y) + EPS) * 100.0


def accuracy_bands(pred: DataFrame) -> DataFrame:
    """Bias, shares under percent-error thresholds and disjoint band counts."""
    pe = percent_error(F.col("y"), F.col("y_hat"))
    both = pred.filter(F.col("y").isNotNull() & F.col("y_hat").isNotNull()).withColumn("__pe", pe)
    p = F.col("__pe")

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return both.groupBy("model").agg(
        F.avg(F.col("y_hat") - F.col("y")).alias("bias"),
        share(p < 5).alias("share_lt_5"), share(p < 15).alias("share_lt_15"),
        share(p > 30).alias("share_gt_30"),
        F.count_if(p < 5).alias("excellent"), F.count_if((p >= 5) & (p < 15)).alias("good"),
        F.count_if((p >= 15) & (p <= 30)).alias("fair"), F.count_if(p > 30).alias("poor"))


# Right-closed ranges of the true value for the error breakdown.
RANGE_EDGES = [0, 10, 20, 30, 50, 80, 200]


def error_by_range(pred: DataFrame, edges: Sequence[float] = RANGE_EDGES,
                   split_at: float = 30.0) -> DataFrame:
    """Percent error by right-closed truth ranges, and RMSE either side of
    ``split_at``; empty ranges are reported with count 0."""
    y = F.col("y")
    labels = []
    cases = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        label = f"[{lo},{hi}]" if i == 0 else f"({lo},{hi}]"
        labels.append(label)
        cond = (y >= lo) & (y <= hi) if i == 0 else (y > lo) & (y <= hi)
        cases = F.when(cond, F.lit(label)) if cases is None else cases.when(cond, F.lit(label))
    both = pred.filter(y.isNotNull() & F.col("y_hat").isNotNull()).withColumns(
        {"bin": cases, "__pe": percent_error(y, F.col("y_hat"))})
    spark = pred.sparkSession
    all_bins = spark.createDataFrame([(lbl, i) for i, lbl in enumerate(labels)],
                                     "bin string, __order int")
    known = both.filter(F.col("bin").isNotNull())
    medians = exact_percentiles(known, ["__pe"], [0.5], by=["bin"]).select(
        "bin", F.col("__pe")[0].alias("median_pe"))
    per_bin = (known.groupBy("bin").agg(F.count(F.lit(1)).alias("count"), F.avg("__pe").alias("mean_pe"))
               .join(medians, "bin"))
    binned = (all_bins.join(per_bin, "bin", "left")
              .select("bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean_pe", "median_pe", F.lit(None).cast("double").alias("rmse"),
                      "__order"))
    err2 = (y - F.col("y_hat")) * (y - F.col("y_hat"))
    sides = both.agg(
        F.count_if(y > split_at).alias("n_hi"),
        F.sqrt(F.avg(F.when(y > split_at, err2))).alias("r_hi"),
        F.count_if(y <= split_at).alias("n_lo"),
        F.sqrt(F.avg(F.when(y <= split_at, err2))).alias("r_lo"))
    hi_label, lo_label = f"y>{split_at:g}", f"y<={split_at:g}"
    split_rows = sides.select(F.explode(F.array(
        F.struct(F.lit(hi_label).alias("bin"), F.col("n_hi").alias("count"),
                 F.col("r_hi").alias("rmse"), F.lit(100).alias("__order")),
        F.struct(F.lit(lo_label).alias("bin"), F.col("n_lo").alias("count"),
                 F.col("r_lo").alias("rmse"), F.lit(101).alias("__order")))).alias("s"))
    split_rows = split_rows.select(
        "s.bin", F.col("s.count").cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("mean_pe"), F.lit(None).cast("double").alias("median_pe"),
        "s.rmse", "s.__order")
    return binned.unionByName(split_rows).orderBy("__order").drop("__order")


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Confusion counts, accuracy, binary and support-weighted precision,
    recall and F1 (each 0 when its divisor is 0)."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                    F.count_if((y == 0) & (p == 1)).alias("fp"),
                    F.count_if((y == 0) & (p == 0)).alias("tn"),
                    F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(0.0)

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(0.0)

    n = tp + fp + tn + fn
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    return counts.select(
        "tp", "fp", "tn", "fn", div(tp + tn, n).alias("accuracy"), p1.alias("precision"),
        r1.alias("recall"), f1(p1, r1).alias("f1"),
        div(p1 * s1 + p0 * s0, n).alias("weighted_precision"),
        div(r1 * s1 + r0 * s0, n).alias("weighted_recall"),
        div(f1(p1, r1) * s1 + f1(p0, r0) * s0, n).alias("weighted_f1"))


def best_models(metrics: DataFrame, k: int = 1) -> DataFrame:
    """Top ``k`` models per task by R² (higher first) and by RMSE (lower
    first); model name breaks ties."""
    by_r2 = Window.partitionBy("task").orderBy(F.col("r2").desc_nulls_last(), "model")
    by_rmse = Window.partitionBy("task").orderBy(F.col("rmse").asc_nulls_last(), "model")
    r2 = metrics.select("task", F.lit("r2").alias("criterion"),
                        F.row_number().over(by_r2).alias("rank"), "model")
    rmse = metrics.select("task", F.lit("rmse").alias("criterion"),
                          F.row_number().over(by_rmse).alias("rank"), "model")
    return r2.unionByName(rmse).filter(F.col("rank") <= k)


def compare_models(metrics: DataFrame) -> DataFrame:
    """Train/test R² gap, fit flag and a min-max score within each task's
    top five models by test R²."""
    train = metrics.filter(F.col("split") == "train").select(
        "task", "model", F.col("r2").alias("train_r2"))
    test = metrics.filter(F.col("split") == "test").select(
        "task", "model", F.col("r2").alias("test_r2"))
    both = train.join(test, ["task", "model"])
    gap = F.col("train_r2") - F.col("test_r2")
    fit = F.when(F.col("train_r2") < 0.5, "underfit").when(gap > 0.15, "overfit").otherwise("good")
    w = Window.partitionBy("task").orderBy(F.col("test_r2").desc_nulls_last(), "model")
    ranked = both.withColumn("__rank", F.row_number().over(w))
    top = Window.partitionBy("task")
    in_top = F.col("__rank") <= 5
    hi = F.max(F.when(in_top, F.col("test_r2"))).over(top)
    lo = F.min(F.when(in_top, F.col("test_r2"))).over(top)
    score = F.when(~in_top, F.lit(None)).when(hi == lo, 1.0).otherwise(
        (F.col("test_r2") - lo) / (hi - lo))
    return ranked.select("task", "model", "train_r2", "test_r2", gap.alias("gap"),
                         fit.alias("fit"), score.alias("score"))
