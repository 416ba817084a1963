"""Capacity-fade and knee jobs over the charge log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators import knee
from voltlake.plans import inputs

CURVE_COLUMNS = ["chassis_no", "charge_cycle_count", "timestamp", "capacity",
                 "smoothed_capacity"]


def curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Internal curve with row position and count kept for later stages."""
    return knee.capacity_curve(inputs.charge_table(spark, base_dir))


def knees(spark: SparkSession, base_dir: str) -> DataFrame:
    return knee.detect_knee(curve(spark, base_dir))


def labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    c = curve(spark, base_dir)
    return knee.label_knee(c, knee.detect_knee(c))


def capacity_fade_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed, normalised, smoothed, non-increasing capacity per cycle."""
    return curve(spark, base_dir).select(*CURVE_COLUMNS)


def detect_capacity_knee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knee cycle of every vehicle with at least 40 curve rows."""
    return knees(spark, base_dir)


def label_knee_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curve rows of vehicles with a knee, labelled with cycles to knee."""
    return labeled(spark, base_dir)


def knee_regime_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line fits and fade statistics before and after each knee."""
    return knee.knee_regimes(labeled(spark, base_dir))


def capacity_fade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference, rolling, EWMA and slope features of each curve."""
    return knee.fade_features(curve(spark, base_dir)).drop(
        "smoothed_capacity", "position", "rows")


def capacity_regime_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, local-regime, decayed-average and sudden-drop features."""
    return knee.regime_features(knee.fade_features(curve(spark, base_dir)))


def capacity_trajectory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged, volatility, peak-drop and early-life features."""
    return knee.trajectory_features(curve(spark, base_dir))


def capacity_curvature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slope and curvature of smoothed capacity against cycle."""
    return knee.curvature(curve(spark, base_dir))


def knee_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet summary of knee labelling."""
    return knee.knee_summary(labeled(spark, base_dir))
