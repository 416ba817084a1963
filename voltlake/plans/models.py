"""Further model jobs: fault classification, anomaly detection, calibrated
and sequence SOH models, kernel regression, blending and model audits."""

from __future__ import annotations

import math
import os
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from voltlake.modeling import attribution, isolation, prep, regressors
from voltlake.operators import chunked, evaluation, features, sampling, scoring
from voltlake.operators.packets import thermal_assessment, valid_packets
from voltlake.plans import analysis
from voltlake.plans import features as feature_plans
from voltlake.plans import inputs
from voltlake.plans import training
from voltlake.session import cut_lineage

# ------------------------------------------------------------ fault classifier

FAULT_FEATURES = ["soc", "battery_voltage", "battery_temp", "speed"]


def balanced_alerts(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Labelled alerts with all features, as many benign as critical ones, and the
    ``split`` that holds out a fifth of each class."""
    lab = analysis.labelled_alerts(spark, base_dir).dropna(subset=FAULT_FEATURES)
    key = ["vehicle_no", "timestamp", "alert_type", "soc", "battery_voltage", "battery_temp",
           "speed", "source_file"]
    critical = lab.filter(F.col("label") == 1)
    benign = sampling.sample_rows(lab.filter(F.col("label") == 0), critical.count(), seed, key)
    balanced = critical.unionByName(benign)
    h = sampling.hash_rank(key, seed + 7)
    indexed = sampling.with_row_index(balanced.withColumn("__h", h),
                                      [F.col("label"), F.col("__h"), *[F.col(k) for k in key]])
    per_class = indexed.groupBy("label").agg(F.min("position").alias("__start"),
                                              F.count(F.lit(1)).alias("__n"))
    test = (F.col("position") - F.col("__start")) < F.round(F.col("__n") * 0.2, 0)
    return cut_lineage(indexed.join(F.broadcast(per_class), "label")
                       .withColumn("split", F.when(test, "test").otherwise("train"))
                       .drop("position", "__start", "__n", "__h"))


def fault_learners(seed: int = 42) -> dict:
    common = dict(featuresCol="features", labelCol="label_d", weightCol="w")
    return {
        "random_forest": RandomForestClassifier(numTrees=200, maxDepth=15,
                                                minInstancesPerNode=2, seed=seed, **common),
        "logistic_regression": LogisticRegression(maxIter=200, **common),
        "decision_tree": DecisionTreeClassifier(maxDepth=10, seed=seed, **common),
        "linear_svm": LinearSVC(maxIter=200, **common),
    }


class FaultModel:
    """A classifier of critical readings with the scaler it was fitted with."""

    def __init__(self, stats: DataFrame, model):
        self.stats = stats
        self.model = model

    @classmethod
    def fit(cls, train: DataFrame, learner, stats: DataFrame | None = None) -> FaultModel:
        """Fit on alerts with a ``label``; both classes weigh the same."""
        counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        half = sum(counts.values()) / 2.0
        weight = F.when(F.col("label") == 1, half / max(counts.get(1, 1), 1)) \
            .otherwise(half / max(counts.get(0, 1), 1))
        stats = cut_lineage(prep.fit_scaler(train, FAULT_FEATURES)) if stats is None else stats
        ready = prep.prepare(train, stats, FAULT_FEATURES).withColumns(
            {"w": weight, "label_d": F.col("label").cast("double")})
        return cls(stats, Pipeline(stages=[learner]).fit(ready))

    def save(self, path: str) -> None:
        """Write model and scaler to the new folder ``path``."""
        self.stats.write.parquet(os.path.join(path, "scaler"))
        self.model.save(os.path.join(path, "model"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultModel:
        return cls(spark.read.parquet(os.path.join(path, "scaler")),
                   PipelineModel.load(os.path.join(path, "model")))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and, if the model has one, ``probability``."""
        return self.model.transform(prep.prepare(rows, self.stats, FAULT_FEATURES))

    def assess(self, valid: DataFrame) -> DataFrame:
        """The thermal assessment of valid packets with the model's probability in
        place of the fixed rule; a batch and a stream get the same values."""
        readings = valid.withColumn("battery_voltage", F.col("voltage"))
        scored = self.predict(readings).withColumn("p_model", vector_to_array("probability")[1])
        return thermal_assessment(scored, p_critical="p_model")


def train_fault_classifier(spark: SparkSession, base_dir: str, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Critical-versus-benign alert classifiers on balanced, stratified rows.

    With ``out_dir``, a new folder, every classifier is saved below ``models`` and
    its accuracy, precision, recall and F1 on held-out rows are in ``metrics``.
    """
    split = balanced_alerts(spark, base_dir, seed)
    train, test = (split.filter(F.col("split") == part) for part in ("train", "test"))
    stats = cut_lineage(prep.fit_scaler(train, FAULT_FEATURES))
    parts = []
    for name, learner in fault_learners(seed).items():
        model = FaultModel.fit(train, learner, stats)
        if out_dir:
            model.save(os.path.join(out_dir, "models", name))
        p = (vector_to_array("probability")[1] if name != "linear_svm"
             else F.lit(None).cast("double"))
        parts.append(model.predict(test).select(
            F.lit(name).alias("model"), "vehicle_no", "timestamp", "alert_type", "label",
            F.col("prediction").cast("int").alias("prediction"), p.alias("p_critical")))
    out = reduce(DataFrame.unionByName, parts)
    if out_dir:
        out = cut_lineage(out)
        metrics = [evaluation.classification_metrics(out.filter(F.col("model") == name))
                   .withColumn("model", F.lit(name)) for name in fault_learners(seed)]
        reduce(DataFrame.unionByName, metrics).write.parquet(os.path.join(out_dir, "metrics"))
    return out


def diagnose_with_model(packets: DataFrame, registry: DataFrame, model: FaultModel) -> DataFrame:
    """Diagnosis of every valid packet with a trained fault classifier."""
    return scoring.diagnose(model.assess(valid_packets(packets)), registry)


# ------------------------------------------------------------ anomalies

ANOMALY_SIGNALS = ["battery_voltage", "battery_current", "battery_temp", "soc"]


def detect_sensor_anomalies(spark: SparkSession, base_dir: str, trees: int = 100,
                            contamination: float = 0.01, seed: int = 42) -> DataFrame:
    """Isolation-forest score of every complete telemetry row; the top share
    is flagged (exact count, ties by chassis and time)."""
    tel = inputs.oem_table(spark, base_dir)
    for c in ANOMALY_SIGNALS:
        tel = tel.filter(F.col(c).isNotNull())
    moments = tel.agg(*[F.avg(c).alias(f"{c}__m") for c in ANOMALY_SIGNALS],
                      *[F.stddev_pop(c).alias(f"{c}__s") for c in ANOMALY_SIGNALS])
    scaled = cut_lineage(tel.crossJoin(F.broadcast(moments)).select(
        "record_id", "chassis_no", "timestamp",
        *[((F.col(c) - F.col(f"{c}__m"))
           / F.when(F.col(f"{c}__s") > 0, F.col(f"{c}__s")).otherwise(1.0)).alias(c)
          for c in ANOMALY_SIGNALS]))
    nodes = isolation.fit(scaled, ANOMALY_SIGNALS, "record_id", trees=trees, seed=seed)
    scored = cut_lineage(isolation.score(scaled, nodes, ANOMALY_SIGNALS))
    k = math.ceil(contamination * scored.count())
    order = [F.col("score").desc(), F.col("chassis_no").asc_nulls_first(),
             F.col("timestamp").asc_nulls_first(), F.col("record_id")]
    top = sampling.first_rows(scored, order, k).select("record_id", F.lit(True).alias("__flag"))
    return scored.join(top, "record_id", "left").select(
        "chassis_no", "timestamp", "score",
        F.coalesce("__flag", F.lit(False)).alias("is_anomaly"))


# ------------------------------------------------------------ calibrated SOH

def history_feature_names() -> list[str]:
    from voltlake.operators.features import HISTORY_SIGNALS, HISTORY_WINDOWS
    names = ["initial_soh", "cycles_since_start", "charge_acceptance_rate"]
    for short in HISTORY_SIGNALS:
        for k in HISTORY_WINDOWS:
            names += [f"{short}_mean_{k}", f"{short}_std_{k}", f"{short}_slope_{k}"]
    return names


def train_calibrated_soh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and change-from-first-reading SOH models on test vehicles."""
    hist = cut_lineage(prep.vehicle_split(feature_plans.history(spark, base_dir), "chassis_no"))
    feats = history_feature_names()
    train = hist.filter(F.col("split") == "train")
    stats = cut_lineage(prep.fit_scaler(train, feats))
    tr = cut_lineage(regressors.fit_partitions(prep.prepare(train, stats, feats)))
    te = prep.prepare(hist.filter(F.col("split") == "test"), stats, feats)
    out = None
    for variant, target in (("absolute", "soh"), ("delta", "delta_soh")):
        labelled = tr.withColumn("label", F.col(target))
        n, std = regressors.label_stats(labelled)
        for learner in ("ridge", "boosted_trees"):
            model = regressors.estimator(learner, n, std).fit(labelled)
            pred = model.transform(te)
            y = F.col("y_hat") + (F.col("initial_soh") if variant == "delta" else F.lit(0.0))
            part = pred.select(F.lit(variant).alias("variant"), F.lit(learner).alias("learner"),
                               "chassis_no", "timestamp", "soh",
                               F.least(F.lit(100.0), F.greatest(F.lit(50.0), y))
                               .alias("prediction"))
            out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ sequence SOH

# Fixed scaling bounds of the sequence model's inputs: voltage, current,
# temperature and SOC.
SEQUENCE_BOUNDS = [(40.0, 120.0), (-120.0, 100.0), (-10.0, 60.0), (0.0, 100.0)]
SIGNALS = ["battery_voltage", "battery_current", "battery_temp", "soc"]


def _scaled_step(cols=SIGNALS):
    return F.array(*[F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col(c) - lo) / (hi - lo)))
                     for c, (lo, hi) in zip(cols, SEQUENCE_BOUNDS)])


def sequence_windows(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    """Scaled windows with next-row SOH targets and their time-split part."""
    tel = inputs.oem_table(spark, base_dir).filter(F.col("chassis_no").isNotNull()
                                                   & F.col("soh").isNotNull())
    for c in SIGNALS:
        tel = tel.filter(F.col(c).isNotNull())
    positioned = features.positioned(tel, "chassis_no")
    halo = chunked.with_halo(positioned, before=0, after=length,
                             chunk_rows=chunked.chunk_rows_of(tel))
    w = chunked.chunk_window("chassis_no")
    p, n = F.col("position"), F.col("series_rows")
    part = (F.when(p < F.floor(n * 0.70), "train")
            .when(p < F.floor(n * 0.85), "validation").otherwise("test"))
    staged = halo.withColumns({"__step": _scaled_step(), "__part": part})
    win = chunked.drop_halo(staged.select(
        "chassis_no", "position", "chunk", "is_halo",
        F.flatten(F.collect_list("__step").over(w.rowsBetween(0, length - 1))).alias("__flat"),
        F.lead("soh", length).over(w).alias("soh_next"),
        F.lead("timestamp", length).over(w).alias("target_timestamp"),
        F.col("__part").alias("__first_part"),
        F.lead("__part", length).over(w).alias("__target_part")))
    return (win.filter(F.col("soh_next").isNotNull()
                       & (F.col("__first_part") == F.col("__target_part")))
            .select("chassis_no", F.col("position").alias("start"), "target_timestamp",
                    F.col("soh_next").alias("soh"), F.col("__first_part").alias("part"),
                    array_to_vector("__flat").alias("features")))


def fit_sequence_model(spark: SparkSession, base_dir: str):
    windows = cut_lineage(sequence_windows(spark, base_dir))
    train = cut_lineage(regressors.fit_partitions(
        windows.filter(F.col("part") == "train").withColumn("label", F.col("soh"))))
    n, std = regressors.label_stats(train)
    return regressors.estimator("ridge", n, std).fit(train), windows


def train_sequence_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge on flattened 10-step windows; predictions on test windows."""
    model, windows = fit_sequence_model(spark, base_dir)
    return model.transform(windows.filter(F.col("part") == "test")).select(
        "chassis_no", "target_timestamp", "soh", F.col("y_hat").alias("prediction"))


def score_latest_sequences(spark: SparkSession, base_dir: str, min_steps: int = 5) -> DataFrame:
    """Current SOH of each vehicle from its latest padded sequence, graded."""
    model, _ = fit_sequence_model(spark, base_dir)
    latest = analysis.latest_sequence(spark, base_dir)
    accepted = latest.filter(F.col("real_steps") >= min_steps)
    scaled = F.flatten(F.transform("padded", lambda s: F.array(*[
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (s[i] - lo) / (hi - lo)))
        for i, (lo, hi) in enumerate(SEQUENCE_BOUNDS)])))
    pred = model.transform(accepted.withColumn("features", array_to_vector(scaled)))
    soh = F.round(F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("y_hat"))), 2)
    t = scoring.soh_tiers(F.col("soh_pct"))
    return pred.withColumn("soh_pct", soh).select(
        "chassis_no", "real_steps", "soh_pct", *[t[k].alias(k) for k in
                                                 ("tier", "band_low", "band_high",
                                                  "slope_per_100_cycles")])


def quarantined_sequences(spark: SparkSession, base_dir: str, min_steps: int = 5) -> DataFrame:
    """Latest sequences too short to score."""
    return analysis.latest_sequence(spark, base_dir).filter(F.col("real_steps") < min_steps)


# ------------------------------------------------------------ kernel regressor

def random_fourier(dim: int, components: int, gamma: float, seed: int):
    """Random Fourier features approximating exp(-gamma·|x-y|²) (Rahimi and
    Recht, 2007), as an Arrow-batched function of a feature array."""
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, components))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)

    @pandas_udf("array<double>")
    def rff(xs: pd.Series) -> pd.Series:
        x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, dim))
        z = scale * np.cos(x @ weights + offsets)
        return pd.Series(list(z))

    return rff


def fit_kernel_regressor(spark: SparkSession, base_dir: str, components: int = 256,
                         seed: int = 42) -> DataFrame:
    """Robust linear fit on random cosine features (kernel stand-in) and on
    the raw features; predictions for test vehicles."""
    spec = training.task_spec(spark, base_dir, "soh")
    table = cut_lineage(prep.vehicle_split(spec["table"], "chassis_no"))
    feats = spec["features"]
    train = table.filter(F.col("split") == "train")
    stats = cut_lineage(prep.fit_scaler(train, feats))
    rff = random_fourier(len(feats), components, 1.0 / len(feats), seed)

    def expanded(df):
        return df.withColumn("rbf", array_to_vector(rff(vector_to_array("features"))))

    # Only the few scaled features are shuffled and stored; each fit expands them.
    tr = expanded(cut_lineage(regressors.fit_partitions(
        prep.prepare(train, stats, feats).select("features", F.col("soh").alias("label")))))
    te = expanded(prep.prepare(table.filter(F.col("split") == "test"), stats, feats))
    out = None
    for variant, col in (("rbf", "rbf"), ("linear", "features")):
        model = LinearRegression(featuresCol=col, labelCol="label", predictionCol="y_hat",
                                 loss="huber", regParam=1e-4, maxIter=200).fit(tr)
        part = model.transform(te).select(
            F.lit(variant).alias("variant"), "chassis_no", "timestamp", "soh",
            F.least(F.lit(100.0), F.greatest(F.lit(50.0), F.col("y_hat"))).alias("prediction"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ blending

BLEND_MEMBERS = regressors.DEFAULT_MODELS


def nnls(gram: np.ndarray, rhs: np.ndarray, iters: int = 5000) -> np.ndarray:
    """Non-negative least squares from normal equations (Lawson and Hanson's
    active set method)."""
    m = len(rhs)
    x = np.zeros(m)
    passive = np.zeros(m, dtype=bool)
    for _ in range(iters):
        grad = rhs - gram @ x
        if passive.all() or (grad[~passive] <= 1e-12).all():
            break
        j = int(np.argmax(np.where(~passive, grad, -np.inf)))
        passive[j] = True
        while True:
            z = np.zeros(m)
            idx = np.flatnonzero(passive)
            z[idx] = np.linalg.lstsq(gram[np.ix_(idx, idx)], rhs[idx], rcond=None)[0]
            if (z[idx] > 0).all():
                x = z
                break
            neg = idx[z[idx] <= 0]
            alpha = np.min(x[neg] / (x[neg] - z[neg] + 1e-300))
            x = x + alpha * (z - x)
            passive &= x > 1e-12
    return x


def blend_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blend weights learned on validation vehicles and the blend's test RMSE."""
    spec = training.task_spec(spark, base_dir, "soh")
    table = cut_lineage(prep.vehicle_split(spec["table"], "chassis_no", test_mod=4, val_mod=3))
    fitted = regressors.fit_task(table.filter(F.col("split") == "train"), spec["features"],
                                 "soh", BLEND_MEMBERS)
    scored = table.filter(F.col("split").isin("validation", "test")).withColumn(
        "__row", F.xxhash64("chassis_no", "timestamp", "record_id"))
    pred = regressors.predict_task(fitted, scored, ["__row", "split"])
    wide = cut_lineage(pred.groupBy("__row", "split", "y").pivot("model", list(BLEND_MEMBERS))
                       .agg(F.first("y_hat")))
    val = wide.filter(F.col("split") == "validation")
    members = list(BLEND_MEMBERS)
    aggs = [F.sqrt(F.avg((F.col(m) - F.col("y")) ** 2)).alias(f"rmse_{m}") for m in members]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"g_{a}_{b}") for a in members for b in members]
    aggs += [F.sum(F.col(a) * F.col("y")).alias(f"r_{a}") for a in members]
    row = val.agg(*aggs).collect()[0]
    gram = np.array([[row[f"g_{a}_{b}"] for b in members] for a in members], dtype=float)
    rhs = np.array([row[f"r_{a}"] for a in members], dtype=float)
    inv = np.array([1.0 / (row[f"rmse_{m}"] + 1e-6) for m in members])
    nn = nnls(gram, rhs)
    methods = {"mean": np.full(len(members), 1.0 / len(members)),
               "inverse_rmse": inv / inv.sum(),
               "nnls": nn / nn.sum() if nn.sum() > 0 else np.full(len(members), 1 / len(members))}
    test = wide.filter(F.col("split") == "test")
    rows = []
    for method, weights in methods.items():
        blend = sum(F.col(m) * float(wt) for m, wt in zip(members, weights))
        rmse = test.agg(F.sqrt(F.avg((blend - F.col("y")) ** 2)).alias("r")).collect()[0]["r"]
        rows += [(method, m, float(wt), float(rmse)) for m, wt in zip(members, weights)]
    return spark.createDataFrame(rows, "method string, member string, weight double, "
                                       "test_rmse double")


# ------------------------------------------------------------ SOC model audits

def soc_champion(spark: SparkSession, base_dir: str):
    """Fit the SOC models, pick the best test R², return it with test rows."""
    fitted, pred, spec = training.train_task(spark, base_dir, "soc", score_splits=("test",))
    metrics = evaluation.regression_metrics(pred).collect()
    best = sorted(metrics, key=lambda r: (-(r["r2"] if r["r2"] is not None else -1e18),
                                          r["model"]))[0]["model"]
    return fitted, best, spec["table"].filter(F.col("split") == "test"), spec


def noise_robustness(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Test R² of the SOC champion with Gaussian noise on its scaled inputs."""
    fitted, best, test, spec = soc_champion(spark, base_dir)
    feats = fitted.features
    scaled = cut_lineage(prep.apply_scaler(test, fitted.stats, feats))
    pooled = scaled.select(F.explode(F.array(*[F.col(c) for c in feats])).alias("v")) \
        .agg(F.stddev_pop("v")).collect()[0][0] or 0.0
    model = fitted.models[best]
    rows = []
    for level in (0.0, 0.01, 0.05, 0.10):
        noisy = scaled.select("soc", *[(F.col(c) + F.randn(seed + i) * (level * pooled)).alias(c)
                                       for i, c in enumerate(feats)])
        pred = model.transform(prep.assemble(noisy, feats)).select(
            F.lit(best).alias("model"), F.col("soc").alias("y"),
            F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("y_hat"))).alias("y_hat"))
        r2 = evaluation.regression_metrics(pred, digits=10).collect()[0]["r2"]
        rows.append((best, level, r2))
    return spark.createDataFrame(rows, "model string, level double, r2 double")


def feature_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rankings per SOC model: exact linear contributions, sampled
    Shapley values for all others, and the built-in importances of trees."""
    fitted, _, test, spec = soc_champion(spark, base_dir)
    feats = fitted.features
    scaled = cut_lineage(prep.apply_scaler(test, fitted.stats, feats))
    parts = []
    background = prep.apply_scaler(fitted.train.select(*feats), fitted.stats, feats)
    for name, pipeline in fitted.models.items():
        model = getattr(pipeline, "stages", [pipeline])[-1]
        if hasattr(model, "coefficients"):
            coef = model.coefficients.toArray()
            imp = scaled.agg(*[F.avg(F.abs(F.col(c) * float(coef[i]))).alias(c)
                               for i, c in enumerate(feats)]).collect()[0]
            parts += [(name, "linear_contribution", c, float(imp[c])) for c in feats]
        else:
            shap = attribution.sampled_shapley(pipeline, scaled, background, feats).collect()
            parts += [(name, "sampled_shapley", r["feature"], float(r["importance"]))
                      for r in shap]
        if hasattr(model, "featureImportances"):
            fi = model.featureImportances.toArray()
            parts += [(name, "tree_importance", c, float(fi[i])) for i, c in enumerate(feats)]
    df = spark.createDataFrame(parts, "model string, method string, feature string, "
                                      "importance double")
    w = Window.partitionBy("model", "method").orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def audit_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of SOC champion outputs, their correlation with each input and
    the response to battery voltage swept from 40 to 120 V."""
    fitted, best, test, spec = soc_champion(spark, base_dir)
    feats = fitted.features
    model = fitted.models[best]
    scored = cut_lineage(model.transform(fitted.prepare(test)))
    spread = scored.agg(F.min("y_hat").alias("min"), F.max("y_hat").alias("max"),
                        F.stddev_pop("y_hat").alias("std"),
                        *[F.corr("y_hat", F.col(c).cast("double")).alias(f"c_{c}")
                          for c in feats]).collect()[0]
    rows = [("spread", k, float(spread[k]) if spread[k] is not None else None, None)
            for k in ("min", "max", "std")]
    for c in feats:
        v = spread[f"c_{c}"]
        rows.append(("corr", c, None if v is None or v != v else float(v), None))
    grid = spark.range(21).select((F.lit(40.0) + F.col("id") * 4.0).alias("__v"))
    swept = test.crossJoin(F.broadcast(grid)).withColumn("battery_voltage", F.col("__v"))
    means = model.transform(fitted.prepare(swept)).groupBy("__v").agg(
        F.avg("y_hat").alias("m")).collect()
    rows += [("sweep", "battery_voltage", float(r["__v"]), float(r["m"])) for r in means]
    return spark.createDataFrame(rows, "kind string, name string, value double, "
                                       "mean_prediction double")


# ------------------------------------------------------------ leave one vehicle out

LOVO_FEATURES = ["battery_voltage", "battery_temp", "battery_current", "odometer",
                 "charge_cycle_count"]


def leave_one_vehicle_out(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge SOH scores with each vehicle held out in turn.

    Each held-out fit solves the normal equations of all rows minus that
    vehicle's rows: per-vehicle Gram matrices come from one grouped
    aggregate, the fleet total from summing them, and each small system is
    solved on the executors.
    """
    table = feature_plans.soh_table(spark, base_dir).filter(F.col("chassis_no").isNotNull())
    x = [F.lit(1.0)] + [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in LOVO_FEATURES]
    rows = cut_lineage(table.select("chassis_no", F.col("soh").alias("y"),
                                    F.array(*x).alias("x")))
    p = len(LOVO_FEATURES) + 1
    gram = rows.groupBy("chassis_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(p) for j in range(p)])
        .alias("g"),
        F.array(*[F.sum(F.col("x")[i] * F.col("y")) for i in range(p)]).alias("b"))
    gram = cut_lineage(gram)
    total = gram.agg(
        F.array(*[F.sum(F.col("g")[k]) for k in range(p * p)]).alias("tg"),
        F.array(*[F.sum(F.col("b")[k]) for k in range(p)]).alias("tb"))
    systems = gram.filter(F.col("n") >= 2).crossJoin(F.broadcast(total))
    penalty = np.eye(p) * alpha
    penalty[0, 0] = 0.0

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            g = (np.asarray(r.tg) - np.asarray(r.g)).reshape(p, p) + penalty
            b = np.asarray(r.tb) - np.asarray(r.b)
            out.append((r.chassis_no, np.linalg.lstsq(g, b, rcond=None)[0].tolist()))
        return pd.DataFrame(out, columns=["chassis_no", "w"])

    weights = systems.groupBy("chassis_no").applyInPandas(
        solve, schema="chassis_no string, w array<double>")
    pred = rows.join(weights, "chassis_no").withColumn(
        "y_hat", F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0),
                             lambda acc, v: acc + v))
    err = F.col("y") - F.col("y_hat")
    per = pred.groupBy("chassis_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("__sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("__sst"))
    r2 = (F.when(F.col("__sst") <= 1e-8, F.when(F.col("__sse") <= 1e-8, 1.0).otherwise(-1.0))
          .otherwise(1.0 - F.col("__sse") / F.col("__sst")))
    per = cut_lineage(per.withColumn("r2", r2).select(
        "chassis_no", "rows", "rmse", "mae", "r2", F.lit(None).cast("double").alias("rmse_std")))
    summary = per.agg(F.sum("rows").alias("rows"), F.avg("rmse").alias("rmse"),
                      F.avg("mae").alias("mae"), F.avg("r2").alias("r2"),
                      F.stddev_pop("rmse").alias("rmse_std"),
                      F.stddev_pop("r2").alias("r2_std"))
    fleet_row = summary.select(F.lit(None).cast("string").alias("chassis_no"), "rows", "rmse",
                               "mae", "r2", "rmse_std")
    return per.unionByName(fleet_row)
