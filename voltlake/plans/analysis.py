"""Evaluation, audit, profiling, sampling, split and sequence jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.operators import (behaviour, chunked, evaluation, features, knee, profiling,
                                sampling)
from voltlake.operators.cleaning import OEM_COLUMN_MAP, OEM_MEASURES, _type_export
from voltlake.operators.features import time_order
from voltlake.operators.tables import keep_one_per_key
from voltlake.plans import features as feature_plans
from voltlake.plans import inputs
from voltlake.plans import knee as knee_plans
from voltlake.session import cut_lineage

RAW_FEEDS = ["oem_telemetry", "device_telemetry", "charge_log", "trip_reports",
             "alert_reports", "packets"]


# ---------------------------------------------------------------- predictions

def soh_stand_in_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two naive SOH predictors scored on the same rows: the previous
    reading ('previous') and the vehicle's first reading ('first')."""
    tel = inputs.oem_table(spark, base_dir).filter(
        F.col("soh").isNotNull() & F.col("chassis_no").isNotNull())
    ends = chunked.with_series_ends(features.positioned(tel, "chassis_no"), "chassis_no", ["soh"])
    halo = chunked.with_halo(ends, before=1, after=0, chunk_rows=chunked.chunk_rows_of(tel))
    staged = chunked.drop_halo(halo.withColumn(
        "previous", F.lag("soh").over(chunked.chunk_window("chassis_no"))))
    kept = staged.filter(F.col("position") > 0).select(
        "chassis_no", "timestamp", F.col("soh").alias("y"), "previous",
        F.col("soh__first").alias("first"))
    return kept.select("chassis_no", "timestamp", "y", F.explode(F.array(
        F.struct(F.lit("previous").alias("model"), F.col("previous").alias("y_hat")),
        F.struct(F.lit("first").alias("model"), F.col("first").alias("y_hat")))).alias("p")) \
        .select("p.model", "chassis_no", "timestamp", "y", "p.y_hat")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE, R² and MAPE of the naive SOH predictors."""
    return evaluation.regression_metrics(soh_stand_in_predictions(spark, base_dir))


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual distribution of the naive SOH predictors."""
    return evaluation.error_analysis(cut_lineage(soh_stand_in_predictions(spark, base_dir)))


def accuracy_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent-error bands of the naive SOH predictors."""
    return evaluation.accuracy_bands(soh_stand_in_predictions(spark, base_dir))


def skill_over_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """R² and MAE of the previous-reading model against the first-reading
    baseline, on the same rows."""
    m = evaluation.regression_metrics(soh_stand_in_predictions(spark, base_dir), digits=12)
    wide = m.groupBy().pivot("model", ["previous", "first"]).agg(
        F.first("r2").alias("r2"), F.first("mae").alias("mae"))
    return wide.select(
        F.col("previous_r2").alias("model_r2"), F.col("first_r2").alias("baseline_r2"),
        (F.col("previous_r2") - F.col("first_r2")).alias("delta_r2"),
        F.col("previous_mae").alias("model_mae"), F.col("first_mae").alias("baseline_mae"),
        (F.col("previous_mae") - F.col("first_mae")).alias("delta_mae"))


def best_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best SOH stand-in model by R² and by RMSE."""
    metrics = evaluation.regression_metrics(soh_stand_in_predictions(spark, base_dir)) \
        .withColumn("task", F.lit("soh"))
    return evaluation.best_models(metrics, k=1)


def error_by_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent error of the formula knee outlook by range of true cycles to knee."""
    pre = knee_plans.labeled(spark, base_dir).filter(F.col("is_post_knee") == 0)
    pred = pre.select(F.col("rul_to_knee").alias("y"),
                      F.greatest(F.lit(0.0), 960.0 - F.col("charge_cycle_count")).alias("y_hat"))
    return evaluation.error_by_range(pred)


# ---------------------------------------------------------------- alerts

# Alert types labelled critical (1) or benign (0), compared trimmed and
# lower-case; other types are not labelled.
CRITICAL_TYPES = ["deep discharge warning", "low soc"]
BENIGN_TYPES = ["harsh acceleration", "harsh braking", "overspeed"]


def with_criticality(alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 for critical alert types, 0 for benign ones, else null."""
    kind = F.lower(F.trim(F.col("alert_type")))
    return alerts.withColumn("label", F.when(kind.isin(CRITICAL_TYPES), 1).when(kind.isin(BENIGN_TYPES), 0))


def labelled_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = with_criticality(inputs.alerts_table(spark, base_dir))
    rule = F.coalesce((F.col("soc") < 15) | (F.col("battery_voltage") < 48), F.lit(False))
    return alerts.filter(F.col("label").isNotNull()).withColumn(
        "rule_critical", F.when(rule, 1).otherwise(0))


def label_alert_criticality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts labelled critical or benign by type, with the SOC/voltage rule."""
    return labelled_alerts(spark, base_dir).select(
        "vehicle_no", "timestamp", "alert_type", "soc", "battery_voltage", "label",
        "rule_critical")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and scores of the rule baseline against alert labels."""
    return evaluation.classification_metrics(labelled_alerts(spark, base_dir),
                                             prediction="rule_critical")


def alert_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert rows per type, make and model with share and rank."""
    alerts = inputs.alerts_table(spark, base_dir)
    counts = alerts.groupBy("alert_type", "make", "model").agg(
        F.count(F.lit(1)).alias("rows"))
    total = alerts.agg(F.count(F.lit(1)).alias("__total"))
    w = Window.orderBy(F.col("rows").desc(), F.col("alert_type").asc_nulls_first(),
                       F.col("make").asc_nulls_first(), F.col("model").asc_nulls_first())
    return (counts.crossJoin(F.broadcast(total))
            .select("alert_type", "make", "model", "rows",
                    (F.col("rows") / F.col("__total")).alias("share"),
                    F.row_number().over(w).alias("rank")))


def balance_classes(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every critical alert plus an equal-size seeded sample of benign ones."""
    lab = labelled_alerts(spark, base_dir)
    critical = lab.filter(F.col("label") == 1)
    n_critical = critical.count()
    key = ["vehicle_no", "timestamp", "alert_type", "soc", "battery_voltage", "source_file"]
    benign = sampling.sample_rows(lab.filter(F.col("label") == 0), n_critical, seed, key)
    return critical.unionByName(benign).select("vehicle_no", "timestamp", "alert_type", "label")


def split_train_test_rows(spark: SparkSession, base_dir: str, seed: int = 42,
                          test_share: float = 0.2) -> DataFrame:
    """Stratified 80/20 split of labelled alerts: per class, the first
    round(0.2·class rows) in seeded random order are test."""
    lab = labelled_alerts(spark, base_dir)
    key = ["vehicle_no", "timestamp", "alert_type", "soc", "battery_voltage", "source_file"]
    h = sampling.hash_rank(key, seed)
    indexed = sampling.with_row_index(lab.withColumn("__h", h),
                                      [F.col("label"), F.col("__h"), *[F.col(k) for k in key]])
    per_class = indexed.groupBy("label").agg(F.min("position").alias("__start"),
                                              F.count(F.lit(1)).alias("__n"))
    joined = indexed.join(F.broadcast(per_class), "label")
    test = (F.col("position") - F.col("__start")) < F.round(F.col("__n") * test_share, 0)
    return joined.select("vehicle_no", "timestamp", "label",
                         F.when(test, "test").otherwise("train").alias("split"))


# ---------------------------------------------------------------- telemetry samples

def sample_rows(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of at most n clean telemetry rows."""
    tel = inputs.oem_table(spark, base_dir)
    return sampling.sample_rows(tel, n, seed, ["record_id"]).select(
        "chassis_no", "timestamp", "soc", "soh")


def sample_evenly(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """k evenly spaced rows of clean telemetry sorted by vehicle and time."""
    tel = inputs.oem_table(spark, base_dir)
    order = [F.col("chassis_no").asc_nulls_first(), F.col("timestamp").asc_nulls_first(),
             F.col("record_id")]
    return sampling.sample_evenly(tel, order, k).select("position", "chassis_no",
                                                         "timestamp", "soh")


def split_by_vehicle(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Whole vehicles 60/20/20 to train, validation and test."""
    return sampling.split_groups(inputs.oem_table(spark, base_dir), "chassis_no",
                                 [0.6, 0.2, 0.2], ["train", "validation", "test"], seed)


def split_overlap(splits: DataFrame, key: str = "chassis_no") -> DataFrame:
    """Keys assigned to more than one split; empty for a valid split."""
    return splits.groupBy(key).agg(F.count_distinct("split").alias("splits")) \
        .filter(F.col("splits") > 1)


def split_chronological(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's time-ordered rows cut at 70% and 85%."""
    tel = inputs.oem_table(spark, base_dir).filter(F.col("chassis_no").isNotNull())
    staged = features.positioned(tel, "chassis_no", nulls_last=False)
    p, n = F.col("position"), F.col("series_rows")
    split = (F.when(p < F.floor(n * 0.70), "train")
             .when(p < F.floor(n * 0.85), "validation").otherwise("test"))
    return staged.select("chassis_no", "timestamp", p.cast("bigint").alias("position"),
                         split.alias("split"))


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contiguous, expanding-time and per-vehicle folds of the RUL table."""
    rul = feature_plans.rul_table(spark, base_dir)
    indexed = sampling.with_row_index(rul.select("chassis_no", "timestamp"),
                                      [F.col("timestamp"), F.col("chassis_no")])
    n = indexed.agg(F.count(F.lit(1)).alias("__n"))
    vehicles = sampling.with_row_index(rul.select("chassis_no").distinct(),
                                       [F.col("chassis_no")]) \
        .withColumnRenamed("position", "vehicle_fold")
    p, total = F.col("position"), F.col("__n")
    return (indexed.crossJoin(F.broadcast(n)).join(vehicles, "chassis_no", "left")
            .select("chassis_no", "timestamp",
                    F.floor(5 * p / total).cast("int").alias("contiguous_fold"),
                    F.floor(4 * p / total).cast("int").alias("time_fold"),
                    F.col("vehicle_fold").cast("int").alias("vehicle_fold")))


SEQUENCE_SIGNALS = ["battery_voltage", "battery_current", "battery_temp", "soc"]


def make_sequences(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    """Sliding windows of readings per vehicle with the next row's SOH."""
    complete = inputs.oem_table(spark, base_dir).filter(
        F.col("chassis_no").isNotNull() & F.col("soh").isNotNull())
    for c in SEQUENCE_SIGNALS:
        complete = complete.filter(F.col(c).isNotNull())
    halo = chunked.with_halo(features.positioned(complete, "chassis_no"), before=0,
                             after=length, chunk_rows=chunked.chunk_rows_of(complete))
    w = chunked.chunk_window("chassis_no")
    step = F.array(*[F.col(c) for c in SEQUENCE_SIGNALS])
    staged = chunked.drop_halo(halo.select(
        "chassis_no", "position", "chunk", "is_halo",
        F.collect_list(step).over(w.rowsBetween(0, length - 1)).alias("window"),
        F.lead("soh", length).over(w).alias("target")))
    return staged.filter(F.col("target").isNotNull()).select(
        "chassis_no", F.col("position").cast("int").alias("start"), "window", "target")


def latest_sequence(spark: SparkSession, base_dir: str, length: int = 10) -> DataFrame:
    """Each vehicle's latest readings, oldest first, rounded, left-padded."""
    tel = inputs.oem_table(spark, base_dir).filter(F.col("chassis_no").isNotNull())
    for c in SEQUENCE_SIGNALS:
        tel = tel.filter(F.col(c).isNotNull())
    w = Window.partitionBy("chassis_no").orderBy(F.col("timestamp").desc_nulls_last(),
                                                 F.col("record_id").desc())
    newest = tel.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= length)
    step = F.array(*[F.round(F.col(c), 3) for c in SEQUENCE_SIGNALS])
    grouped = newest.groupBy("chassis_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col("__rn").alias("k"),
                                             step.alias("s"))), asc=False).alias("__steps"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    steps = F.transform(F.col("__steps"), lambda x: x["s"])
    real = F.size(steps)
    pad = F.array_repeat(F.element_at(steps, 1), F.greatest(F.lit(length) - real, F.lit(0)))
    return grouped.select("chassis_no", steps.alias("steps"),
                          F.concat(pad, steps).alias("padded"),
                          real.cast("int").alias("real_steps"), "first_ts", "last_ts")


def decompose_trend(spark: SparkSession, base_dir: str, kernel: int = 25) -> DataFrame:
    """Centred moving-average SOH trend (edges repeat the end values)."""
    tel = inputs.oem_table(spark, base_dir).filter(
        F.col("soh").isNotNull() & F.col("chassis_no").isNotNull())
    half = kernel // 2
    ends = chunked.with_series_ends(features.positioned(tel, "chassis_no"), "chassis_no", ["soh"])
    halo = chunked.with_halo(ends, before=half, after=half, chunk_rows=chunked.chunk_rows_of(tel))
    w = chunked.chunk_window("chassis_no")
    staged = chunked.drop_halo(halo.withColumn("__s", F.sum("soh").over(w.rowsBetween(-half, half))))
    p, n = F.col("position"), F.col("series_rows")
    left = F.greatest(F.lit(0), F.lit(half) - p)
    right = F.greatest(F.lit(0), F.lit(half) - (n - 1 - p))
    trend = (F.col("__s") + left * F.col("soh__first") + right * F.col("soh__last")) / kernel
    return staged.select("chassis_no", "timestamp", "soh", trend.alias("trend"),
                         (F.col("soh") - trend).alias("remainder"))


def select_cohort(spark: SparkSession, base_dir: str, make: str = "arvolt",
                  min_rows: int = 500, top_k: int = 20) -> DataFrame:
    """Complete telemetry rows of one make's well-covered vehicles."""
    tel = inputs.oem_table(spark, base_dir)
    complete = tel.filter((F.lower(F.trim("oem")) == make.strip().lower())
                          & F.col("chassis_no").isNotNull())
    for c in SEQUENCE_SIGNALS:
        complete = complete.filter(F.col(c).isNotNull())
    counts = complete.groupBy("chassis_no").agg(F.count(F.lit(1)).alias("complete_rows"))
    big = counts.filter(F.col("complete_rows") > min_rows)
    # The fallback is a top-k, computed per partition before one merge.
    top = counts.orderBy(F.col("complete_rows").desc(), "chassis_no").limit(top_k)
    has_big = big.agg((F.count(F.lit(1)) > 0).alias("__has_big"))
    kept = (big.unionByName(top).distinct().crossJoin(F.broadcast(has_big))
            .join(big.select("chassis_no", F.lit(True).alias("__is_big")), "chassis_no", "left")
            .filter(F.when(F.col("__has_big"), F.coalesce("__is_big", F.lit(False)))
                    .otherwise(F.lit(True)))
            .select("chassis_no", "complete_rows"))
    return complete.join(kept, "chassis_no").select(
        "chassis_no", "timestamp", "soc", "battery_voltage", "battery_current",
        "battery_temp", "complete_rows")


def rank_match_fleets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistical pairing of knee-table and behaviour-table vehicles by rank
    of mean health; a pair is not the same vehicle."""
    lab = knee_plans.labeled(spark, base_dir)
    k_side = lab.groupBy("chassis_no").agg(F.avg("smoothed_capacity").alias("__m"),
                                           F.first("knee_cycle").alias("knee_cycle"))
    k_ranked = sampling.with_row_index(
        k_side, [F.col("__m").desc_nulls_last(), F.col("chassis_no")]) \
        .withColumn("knee_rank", F.col("position").cast("int")).drop("position")
    fp = feature_plans_fingerprint(spark, base_dir).select("vehicle_no")
    soh = inputs.oem_table(spark, base_dir).groupBy("vehicle_no").agg(F.avg("soh").alias("__s"))
    b_side = fp.join(soh, "vehicle_no", "left")
    b_ranked = sampling.with_row_index(
        b_side, [F.col("__s").desc_nulls_last(), F.col("vehicle_no")]) \
        .withColumn("behaviour_rank", F.col("position").cast("int")).drop("position")
    nk = k_side.agg(F.count(F.lit(1)).alias("__nk"))
    nb = b_side.agg(F.count(F.lit(1)).alias("__nb"))
    target = F.floor(F.col("behaviour_rank") * F.col("__nk") / F.col("__nb")).cast("int")
    staged = b_ranked.crossJoin(F.broadcast(nk)).crossJoin(F.broadcast(nb)) \
        .withColumn("__target", target)
    return staged.join(k_ranked, staged["__target"] == k_ranked["knee_rank"], "left").select(
        "vehicle_no", "behaviour_rank", "chassis_no", "knee_rank", "knee_cycle")


def feature_plans_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return behaviour.vehicle_fingerprint(inputs.alerts_table(spark, base_dir),
                                         inputs.trips_table(spark, base_dir),
                                         inputs.oem_table(spark, base_dir))


# ---------------------------------------------------------------- audits

def soh_fade_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of SOH from each vehicle's first reading, per vehicle and for
    the fleet (chassis_no null)."""
    hist = feature_plans.history(spark, base_dir)
    d = F.col("delta_soh")
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(d).alias("delta_min"),
            F.max(d).alias("delta_max"), F.avg(d).alias("delta_mean"),
            F.stddev_pop(d).alias("delta_std"), F.count_distinct(d).alias("distinct_values"),
            F.avg(F.when(F.abs(d) < 1e-4, 1.0).otherwise(0.0)).alias("share_flat")]
    per = hist.groupBy("chassis_no").agg(*aggs)
    fleet = hist.agg(*aggs).select(F.lit(None).cast("string").alias("chassis_no"), "*")
    both = per.unionByName(fleet)
    return both.withColumn("delta_range", F.col("delta_max") - F.col("delta_min"))


def target_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of each training target, empty bins included."""
    tel = inputs.oem_table(spark, base_dir)
    values = (tel.select(F.lit("soc").alias("target"), F.col("soc").alias("v"))
              .unionByName(tel.select(F.lit("soh").alias("target"), F.col("soh").alias("v")))
              .unionByName(feature_plans.rul_table(spark, base_dir).select(
                  F.lit("rul_proxy").alias("target"), F.col("rul_proxy").alias("v")))
              .unionByName(feature_plans.range_training_table(spark, base_dir).select(
                  F.lit("mileage_per_charge").alias("target"),
                  F.col("mileage_per_charge").alias("v")))
              .filter(F.col("v").isNotNull()))
    ranges = values.groupBy("target").agg(F.min("v").alias("__lo"), F.max("v").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    b = F.when(F.col("__hi") == F.col("__lo"), 1).otherwise(
        F.least(F.lit(bins), F.floor((F.col("v") - F.col("__lo")) / width).cast("int") + 1))
    counts = values.join(F.broadcast(ranges), "target").groupBy("target", b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("target", "__lo", "__hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["target", "bin"], "left")
            .select("target", F.col("bin").cast("int").alias("bin"),
                    (F.col("__lo") + (F.col("bin") - 1) * width).alias("low"),
                    (F.col("__lo") + F.col("bin") * width).alias("high"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _pair_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair-complete row count of every column pair, in one
    aggregate; long format (column_a, column_b, r, rows)."""
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            idx = len(pairs)
            aggs += [F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r{idx}"),
                     F.count_if(both).alias(f"n{idx}")]
            pairs.append((a, b))
    for c in cols:
        aggs.append(F.count(c).alias(f"c_{c}"))
    stats = df.agg(*aggs)
    rows = []
    for idx, (a, b) in enumerate(pairs):
        r = F.col(f"r{idx}")
        r = F.when((F.col(f"n{idx}") >= 2) & ~F.isnan(r), r)
        for x, y in ((a, b), (b, a)):
            rows.append(F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                                 r.alias("r"), F.col(f"n{idx}").alias("rows")))
    for c in cols:
        rows.append(F.struct(F.lit(c).alias("column_a"), F.lit(c).alias("column_b"),
                             F.lit(1.0).alias("r"), F.col(f"c_{c}").alias("rows")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


SOH_NUMERIC = ["battery_voltage", "battery_temp", "battery_current", "abs_current", "odometer",
               "odometer_diff", "charge_cycle_count", "mile_avg", "miles_per_charge",
               "days_in_service", "degradation_factor", "temp_stress_index",
               "voltage_deviation", "oem_code", "model_code", "soh"]


def feature_correlation(spark: SparkSession, base_dir: str, keep: int = 19) -> DataFrame:
    """Pairwise correlations among SOH and the columns most related to it."""
    table = feature_plans.soh_table(spark, base_dir)
    pairs = _pair_stats(table, SOH_NUMERIC)
    with_soh = pairs.filter((F.col("column_a") == "soh") & (F.col("column_b") != "soh"))
    ranked = with_soh.withColumn("__rank", F.row_number().over(
        Window.orderBy(F.abs("r").desc_nulls_last(), "column_b")))
    kept = ranked.filter(F.col("__rank") <= keep).select(F.col("column_b").alias("c")) \
        .unionByName(pairs.sparkSession.createDataFrame([("soh",)], "c string"))
    ka = kept.withColumnRenamed("c", "column_a")
    kb = kept.withColumnRenamed("c", "column_b")
    return pairs.join(F.broadcast(ka), "column_a").join(F.broadcast(kb), "column_b") \
        .select("column_a", "column_b", "r", "rows")


def leakage_audit(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    """Features that leak each task's target by correlation or by name."""
    tables = {
        "soc": (feature_plans.soc_table(spark, base_dir), "soc", features.SOC_FEATURES),
        "soh": (feature_plans.soh_table(spark, base_dir), "soh",
                [c for c in SOH_NUMERIC if c != "soh"]),
        "rul": (feature_plans.rul_table(spark, base_dir), "rul_proxy",
                [c for c in features.RUL_COLUMNS
                 if c not in ("chassis_no", "timestamp", "rul_proxy")]),
        "range": (feature_plans.range_training_table(spark, base_dir), "mileage_per_charge",
                  [c for c in features.RANGE_COLUMNS
                   if c not in ("vehicle_no", "timestamp", "mileage_per_charge")]),
    }
    parts = []
    for task, (df, target, feats) in tables.items():
        aggs = []
        for i, f in enumerate(feats):
            both = F.col(f).isNotNull() & F.col(target).isNotNull()
            aggs += [F.corr(F.when(both, F.col(f).cast("double")), F.when(both, F.col(target)))
                     .alias(f"r{i}"), F.count_if(both).alias(f"n{i}")]
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit(f).alias("feature"),
                         F.when((F.col(f"n{i}") >= min_rows) & ~F.isnan(F.col(f"r{i}")),
                                F.col(f"r{i}")).alias("r"))
                for i, f in enumerate(feats)]
        long = stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
        name_flag = (F.col("feature").contains(target) | F.col("feature").contains("rolling")
                     | F.col("feature").contains("lag"))
        level = F.when(F.abs("r") > 0.99, "leak").when(F.abs("r") > 0.9, "high").otherwise("ok")
        w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
        parts.append(long.select(F.lit(task).alias("task"), "feature", "r",
                                 level.alias("level"), name_flag.alias("name_flag"),
                                 F.row_number().over(w).alias("rank")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- profiles

def profile_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every column of the six raw feeds."""
    out = None
    for feed in RAW_FEEDS:
        p = profiling.profile_table(inputs.raw(spark, base_dir, feed), feed)
        out = p if out is None else out.unionByName(p)
    return out


def approx_feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile with sketch-based distinct counts for very large feeds."""
    out = None
    for feed in RAW_FEEDS:
        p = profiling.profile_table(inputs.raw(spark, base_dir, feed), feed, approx=True)
        p = p.select("table_name", "column_name", "rows", "null_pct", "distinct_count")
        out = p if out is None else out.unionByName(p)
    return out


def approx_capping_bounds(spark: SparkSession, base_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Capping bounds of the telemetry measures from quantile sketches."""
    typed = keep_one_per_key(_type_export(inputs.raw(spark, base_dir, "oem_telemetry"),
                                          OEM_COLUMN_MAP),
                             ["chassis_no", "timestamp"], ["record_id"])
    quart = typed.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c)
                        for c in OEM_MEASURES])
    rows = [F.struct(F.lit(c).alias("measure"), F.col(c)[0].alias("q1"),
                     F.col(c)[1].alias("q3")) for c in OEM_MEASURES]
    long = quart.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    iqr = F.col("q3") - F.col("q1")
    return long.select("measure", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("low"),
                       (F.col("q3") + 1.5 * iqr).alias("high"))



