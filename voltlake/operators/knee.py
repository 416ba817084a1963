"""Capacity-fade curves, knee detection and knee-relative features.

A vehicle's charge history is short (at most a few thousand charges), so
every operator here partitions by ``chassis_no`` and orders by cycle; all
features of one stage share a single shuffle and sort. The knee search is a
linear-time scan over prefix sums instead of refitting two lines at every
candidate split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.series import (EPS, average_rank_ratio, ewm_adjusted,
                                       ewm_horizon, ewm_recursive, gradient,
                                       savgol)
from voltlake.operators.tables import keep_one_per_key

KEY = "chassis_no"
CYCLE = "charge_cycle_count"

# Feature columns whose value depends on rows after the current one; they
# describe a curve but must not feed a model that forecasts it.
LOOKAHEAD_COLUMNS = ("capacity_percentile", "local_mean_10", "local_std_10",
                     "local_cv", "is_sudden_drop")

# Columns that restate the cycles-to-knee target; descriptive only.
KNEE_DISTANCE_COLUMNS = ("distance_norm", "knee_proximity",
                         "cycle_to_knee_ratio")


def _w(*order: str):
    return Window.partitionBy(KEY).orderBy(*order)


def _whole(w=None):
    return Window.partitionBy(KEY)


def capacity_curve(charge: DataFrame) -> DataFrame:
    """Trimmed, normalised, smoothed and non-increasing capacity by cycle.

    One row per (chassis, cycle), the latest report of that cycle. Burn-in
    rows are trimmed (30 when more than 35 rows, 10 when more than 15),
    capacity is range per charge over the vehicle's maximum, smoothed by a
    cubic 21-row Savitzky-Golay filter (or a 5-row centred mean for short
    series), then made non-increasing by a running minimum.
    """
    cycles = keep_one_per_key(
        charge.filter(F.col("miles_per_charge").isNotNull() & F.col(KEY).isNotNull())
        .select(KEY, CYCLE, "timestamp", "record_id", "miles_per_charge"),
        [KEY, CYCLE], ["timestamp", "record_id"], keep="last")
    w = _w(CYCLE)
    whole = _whole()
    n = F.count(F.lit(1)).over(whole)
    pos = F.row_number().over(w) - 1
    trimmed = (cycles.withColumns({"__n": n, "__pos": pos})
               .filter(F.when(F.col("__n") > 35, F.col("__pos") >= 30)
                       .when(F.col("__n") > 15, F.col("__pos") >= 10)
                       .otherwise(F.lit(True)))
               .drop("__n", "__pos"))
    peak = F.max("miles_per_charge").over(whole)
    staged = trimmed.withColumns({
        "capacity": F.col("miles_per_charge")
        / F.when(peak == 0, F.lit(1.0)).otherwise(peak),
        "position": F.row_number().over(w) - 1,
        "rows": F.count(F.lit(1)).over(whole),
    })
    smooth = (F.when(F.col("rows") > 21,
                     savgol("capacity", F.col("position"), F.col("rows"), w, 21, 3))
              .when(F.col("rows") >= 6,
                    F.avg("capacity").over(w.rowsBetween(-2, 2)))
              .otherwise(F.col("capacity")))
    running_min = F.min("__smooth").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (staged.withColumn("__smooth", smooth)
            .withColumn("smoothed_capacity", running_min)
            .select(KEY, CYCLE, "timestamp", "capacity", "smoothed_capacity",
                    "position", "rows"))


def detect_knee(curve: DataFrame, min_rows: int = 40, first_split: int = 20,
                tail: int = 10, tie_tolerance: float = 1e-12) -> DataFrame:
    """Two-segment least-squares knee of each vehicle's smoothed curve.

    For every split ``i`` in ``[first_split, n - tail - 1]`` the left line is
    fitted to rows ``0..i`` and the right one to rows ``i..n-1``; the loss is
    the summed squared error over ``n``. Prefix sums give every split's fit
    in one ordered pass; suffix sums are totals minus prefixes. The smallest
    loss wins, ties within ``tie_tolerance`` (relative) going to the earliest
    split. Vehicles with fewer than ``min_rows`` cycles get no knee.
    """
    w = _w(CYCLE)
    whole = _whole()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(CYCLE) - F.avg(CYCLE).over(whole)
    y = F.col("smoothed_capacity") - F.avg("smoothed_capacity").over(whole)
    base = curve.select(KEY, CYCLE, "position", "rows",
                        x.alias("x"), y.alias("y"))
    sums = {"sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"),
            "sxy": F.col("x") * F.col("y"), "syy": F.col("y") * F.col("y")}
    prefix = {f"l_{k}": F.sum(v).over(running) for k, v in sums.items()}
    totals = {f"t_{k}": F.sum(v).over(whole) for k, v in sums.items()}
    scan = base.withColumns({**prefix, **totals})

    def sse(cnt, sx, sy, sxx, sxy, syy):
        sxx_c = sxx - sx * sx / cnt
        sxy_c = sxy - sx * sy / cnt
        syy_c = syy - sy * sy / cnt
        return F.greatest(syy_c - sxy_c * sxy_c / sxx_c, F.lit(0.0))

    left_n = F.col("position") + 1
    right_n = F.col("rows") - F.col("position")
    right = {k: F.col(f"t_{k}") - F.col(f"l_{k}") + v for k, v in sums.items()}
    loss = (sse(left_n, *[F.col(f"l_{k}") for k in sums])
            + sse(right_n, *[right[k] for k in sums])) / F.col("rows")
    candidates = (scan.filter((F.col("rows") >= min_rows)
                              & (F.col("position") >= first_split)
                              & (F.col("position") <= F.col("rows") - tail - 1))
                  .select(KEY, CYCLE, "position", "rows", loss.alias("loss")))
    best = F.min("loss").over(_whole())
    near = candidates.withColumn("__best", best).filter(
        F.col("loss") <= F.col("__best") + tie_tolerance * F.abs(F.col("__best")) + 1e-15)
    return (near.groupBy(KEY).agg(F.min_by(F.struct(CYCLE, "position", "loss", "rows"),
                                           F.col("position")).alias("k"))
            .select(KEY, F.col(f"k.{CYCLE}").cast("double").alias("knee_cycle"),
                    F.col("k.position").cast("int").alias("knee_index"),
                    F.col("k.loss").alias("knee_loss"),
                    F.col("k.rows").cast("int").alias("n_cycles")))


def label_knee(curve: DataFrame, knees: DataFrame) -> DataFrame:
    """Cycles to knee, post-knee flag and descriptive distance columns.

    Vehicles without a knee are dropped. The distance columns restate the
    target and carry ``denied_model_input`` metadata.
    """
    max_cycle = F.max(CYCLE).over(_whole())
    d = F.col("knee_cycle") - F.col(CYCLE)
    denied = {"denied_model_input": True}
    return (curve.join(knees.select(KEY, "knee_cycle"), KEY, "inner")
            .select(KEY, F.col(CYCLE), "smoothed_capacity", "knee_cycle",
                    d.alias("rul_to_knee"),
                    F.when(F.col(CYCLE) >= F.col("knee_cycle"), 1).otherwise(0)
                    .alias("is_post_knee"),
                    (d / (max_cycle + 1)).alias("distance_norm", metadata=denied),
                    F.exp(-F.abs(d) / 20.0).alias("knee_proximity", metadata=denied),
                    (F.col(CYCLE) / (F.col("knee_cycle") + 1))
                    .alias("cycle_to_knee_ratio", metadata=denied)))


def knee_regimes(labeled: DataFrame, min_rows: int = 30, min_fit_rows: int = 5) -> DataFrame:
    """Line fit, mean fade rate and variance before and after each knee.

    The knee row belongs to both sides. Sides are produced by exploding at
    most two rows per input row, so the cost stays linear.
    """
    enough = labeled.withColumn("__n", F.count(F.lit(1)).over(_whole())) \
        .filter(F.col("__n") >= min_rows)
    sides = F.filter(F.array(
        F.when(F.col(CYCLE) <= F.col("knee_cycle"), F.lit("pre")),
        F.when(F.col(CYCLE) >= F.col("knee_cycle"), F.lit("post"))),
        lambda s: s.isNotNull())
    exploded = enough.select(KEY, CYCLE, "smoothed_capacity",
                             F.explode(sides).alias("side"))
    w = Window.partitionBy(KEY, "side").orderBy(CYCLE)
    s = F.col("smoothed_capacity")
    rate = (s - F.lag(s).over(w)) / (F.col(CYCLE) - F.lag(CYCLE).over(w))
    rows = F.count(F.lit(1))
    return (exploded.withColumn("__rate", rate)
            .groupBy(KEY, "side")
            .agg(rows.alias("rows"),
                 F.when(rows > min_fit_rows, F.regr_slope(s, F.col(CYCLE))).alias("slope"),
                 F.when(rows > min_fit_rows, F.regr_intercept(s, F.col(CYCLE)))
                 .alias("intercept"),
                 F.avg("__rate").alias("mean_rate"),
                 F.var_pop(s).alias("variance")))


def fade_features(curve: DataFrame) -> DataFrame:
    """Differences, rolling means and slopes, EWMA and normalised positions."""
    w = _w(CYCLE)
    whole = _whole()
    s = F.col("smoothed_capacity")
    last10 = w.rowsBetween(-9, 0)
    last20 = w.rowsBetween(-19, 0)
    horizon = ewm_horizon(2.0 / 11.0)
    step1 = curve.withColumns({
        "delta_capacity": F.coalesce(s - F.lag(s).over(w), F.lit(0.0)),
        "__prev_s": F.lag(s).over(w),
        "__hist": F.collect_list(s).over(w.rowsBetween(-horizon, 0)),
    })
    d1 = F.col("delta_capacity")
    step2 = step1.withColumn("delta2_capacity",
                             F.coalesce(d1 - F.lag(d1).over(w), F.lit(0.0)))
    d2 = F.col("delta2_capacity")
    step3 = step2.withColumn("delta3_capacity",
                             F.coalesce(d2 - F.lag(d2).over(w), F.lit(0.0)))
    rate = F.try_divide(d1, F.col("__prev_s"))
    first_s = F.first(s).over(w.rowsBetween(Window.unboundedPreceding,
                                            Window.unboundedFollowing))
    n10 = F.count(s).over(last10)
    n20 = F.count(s).over(last20)
    return step3.select(
        KEY, CYCLE, "delta_capacity", "delta2_capacity", "delta3_capacity",
        F.avg(s).over(last10).alias("rolling_mean_capacity"),
        F.avg(d1).over(last10).alias("rolling_slope"),
        F.coalesce(F.when(~F.isnan(rate) & ~F.abs(rate).eqNullSafe(float("inf")), rate),
                   F.lit(0.0)).alias("degradation_rate"),
        ewm_recursive(F.col("__hist"), 2.0 / 11.0).alias("ema_capacity"),
        F.when(n10 >= 2, F.stddev_samp(s).over(last10)).otherwise(0.0)
        .alias("capacity_variance_10"),
        F.when(n20 >= 5, F.regr_slope(s, F.col("position").cast("double")).over(last20))
        .otherwise(0.0).alias("slope_20"),
        (F.col(CYCLE) / (F.max(CYCLE).over(whole) + 1)).alias("cycle_age_ratio"),
        (s / (first_s + EPS)).alias("half_life_ratio"),
        (first_s - s).alias("cum_degradation"),
        F.log1p(F.col(CYCLE)).alias("log_cycle"),
        "smoothed_capacity", "position", "rows")


def regime_features(fade: DataFrame) -> DataFrame:
    """Rank, centred local statistics, decayed averages and sudden drops.

    Columns in :data:`LOOKAHEAD_COLUMNS` read later rows and carry
    ``look_ahead`` metadata.
    """
    w = _w(CYCLE)
    whole = _whole()
    s = F.col("smoothed_capacity")
    local = w.rowsBetween(-5, 4)
    horizon = ewm_horizon(1.0 / 3.0)
    decayed = w.rowsBetween(-horizon, 0)
    diff = s - F.lag(s).over(w)
    base = fade.withColumns({
        "__diff": diff,
        "__pct": average_rank_ratio("smoothed_capacity", _w("smoothed_capacity"),
                                    Window.partitionBy(KEY, "smoothed_capacity"),
                                    F.col("rows")),
    })
    sigma = F.stddev_samp("__diff").over(whole)
    local_n = F.count(s).over(local)
    look = {"look_ahead": True}
    mean10 = F.when(local_n == 10, F.avg(s).over(local))
    std10 = F.when(local_n == 10, F.stddev_samp(s).over(local))
    out = base.select(
        KEY, CYCLE,
        F.col("__pct").alias("capacity_percentile", metadata=look),
        mean10.alias("local_mean_10", metadata=look),
        std10.alias("local_std_10", metadata=look),
        (std10 / (mean10 + EPS)).alias("local_cv", metadata=look),
        ewm_adjusted(F.collect_list("degradation_rate").over(decayed), 1.0 / 3.0)
        .alias("tw_degradation"),
        ewm_adjusted(F.collect_list("delta_capacity").over(decayed), 1.0 / 3.0)
        .alias("tw_delta"),
        F.when(F.col("__diff").isNotNull() & sigma.isNotNull() & (sigma > 0)
               & (F.col("__diff") < -2 * sigma), 1).otherwise(0)
        .alias("is_sudden_drop", metadata=look))
    return out


def trajectory_features(curve: DataFrame) -> DataFrame:
    """Lags, rolling volatility, drop from peak, slopes and early-life fit."""
    w = _w(CYCLE)
    whole = _whole()
    s = F.col("smoothed_capacity")
    pos = F.col("position").cast("double")
    first_s = F.first(s).over(w.rowsBetween(Window.unboundedPreceding,
                                            Window.unboundedFollowing))
    last10, last20 = w.rowsBetween(-9, 0), w.rowsBetween(-19, 0)
    n10, n20 = F.count(s).over(last10), F.count(s).over(last20)
    peak = F.max(s).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = F.col("rows")
    early_n = F.when(rows <= 10, rows).otherwise(F.floor(rows * 0.3))
    staged = curve.withColumns({"__early": F.col("position") < early_n,
                                "__early_n": early_n})
    e = F.col("__early")
    early_slope = F.regr_slope(F.when(e, s), F.when(e, pos)).over(whole)
    early_mean = F.avg(F.when(e, s)).over(whole)
    initial = F.when(F.col("__early_n") > 5, first_s).otherwise(early_mean)
    out = staged.select(
        KEY, CYCLE,
        *[F.coalesce(F.lag(s, k).over(w), first_s).alias(f"lag_{k}") for k in (1, 3, 5, 10)],
        F.when(n10 >= 3, F.stddev_samp(s).over(last10)).alias("std_10"),
        F.when(n20 >= 5, F.stddev_samp(s).over(last20)).alias("std_20"),
        (peak - s).alias("drop_from_peak"),
        ((peak - s) / (peak + EPS)).alias("drop_ratio"),
        F.when(n10 >= 3, F.regr_slope(s, pos).over(last10)).otherwise(0.0).alias("slope_10"),
        F.when(n20 >= 5, F.regr_slope(s, pos).over(last20)).otherwise(0.0).alias("slope_20"),
        initial.alias("initial_capacity"),
        F.when(F.col("__early_n") > 5, early_slope).otherwise(0.0).alias("early_slope"),
        (s / (initial + EPS)).alias("retention"))
    return out


def curvature(curve: DataFrame) -> DataFrame:
    """First and second derivative of smoothed capacity in cycle, with an
    11-row centred mean of the second derivative."""
    w = _w(CYCLE)
    rows = F.col("rows")
    with_d1 = curve.withColumn("d1", gradient("smoothed_capacity", CYCLE, w, rows))
    with_d2 = with_d1.withColumn("d2", gradient("d1", CYCLE, w, rows))
    frame = w.rowsBetween(-5, 5)
    smooth = F.when(F.count("d2").over(frame) == 11, F.avg("d2").over(frame)).otherwise(0.0)
    return with_d2.select(KEY, CYCLE, "d1", "d2", smooth.alias("d2_smooth"))


def knee_summary(labeled: DataFrame) -> DataFrame:
    """Fleet-level counts and statistics of knee labelling (one row)."""
    per_vehicle = labeled.groupBy(KEY).agg(F.first("knee_cycle").alias("knee_cycle"))
    rows = labeled.agg(
        F.count_if(F.col("is_post_knee") == 0).alias("pre_rows"),
        F.count_if(F.col("is_post_knee") == 1).alias("post_rows"),
        F.avg(F.when(F.col("is_post_knee") == 0, F.col("rul_to_knee"))).alias("rul_mean"),
        F.median(F.when(F.col("is_post_knee") == 0, F.col("rul_to_knee"))).alias("rul_median"),
        F.stddev_samp(F.when(F.col("is_post_knee") == 0, F.col("rul_to_knee"))).alias("rul_std"))
    knees = per_vehicle.agg(F.count(F.lit(1)).alias("vehicles"),
                            F.avg("knee_cycle").alias("knee_mean"),
                            F.min("knee_cycle").alias("knee_min"),
                            F.max("knee_cycle").alias("knee_max"))
    return knees.crossJoin(rows).select(
        "vehicles", "pre_rows", "post_rows", "knee_mean", "knee_min", "knee_max",
        "rul_mean", "rul_median", "rul_std")
