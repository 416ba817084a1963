"""Jobs that watch the batteries of the fleet."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.modeling import prep
from voltlake.operators import battery
from voltlake.operators.alert_days import AHEAD, FEATURES, alert_days
from voltlake.plans import analysis, inputs
from voltlake.session import checkpoint_root, cut_lineage
from voltlake.sources.landing import fresh_folder

TEST_DAYS = 28  # days whose forecasts are compared with what happened


def registry_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry values that are missing although the vehicle's telemetry has them."""
    return battery.registry_gaps(inputs.registry(spark, base_dir), inputs.oem_table(spark, base_dir))


def trip_battery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the battery measured during each trip."""
    return battery.trip_battery_load(inputs.trips_table(spark, base_dir), inputs.oem_table(spark, base_dir))


def cell_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every cell compares with the rest of its pack."""
    return battery.cell_balance(inputs.raw(spark, base_dir, "device_telemetry"))


class AlertForecast:
    """The probability that a vehicle raises a critical alert in the next days."""

    def __init__(self, stats: DataFrame, model: PipelineModel):
        self.stats = stats
        self.model = model

    @classmethod
    def fit(cls, days: DataFrame) -> AlertForecast:
        """Fit on labelled days. Without any, every forecast is 0."""
        stats = cut_lineage(prep.fit_scaler(days, FEATURES))
        if days.isEmpty():
            return cls(stats, PipelineModel([]))
        learner = LogisticRegression(labelCol="label", regParam=0.01, standardization=False)
        return cls(stats, PipelineModel([learner.fit(prep.prepare(days, stats, FEATURES))]))

    def save(self, path: str) -> None:
        """Write model and scaler to the new folder ``path``."""
        self.stats.write.parquet(os.path.join(path, "scaler"))
        self.model.save(os.path.join(path, "model"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AlertForecast:
        return cls(spark.read.parquet(os.path.join(path, "scaler")),
                   PipelineModel.load(os.path.join(path, "model")))

    def predict(self, days: DataFrame) -> DataFrame:
        """``days`` with ``p_critical``."""
        if not self.model.stages:
            return days.withColumn("p_critical", F.lit(0.0))
        scored = self.model.transform(prep.prepare(days, self.stats, FEATURES))
        return scored.select(*days.columns, vector_to_array("probability")[1].alias("p_critical"))


def forecast_critical_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of critical alerts for four weeks whose outcome is known.

    The model learns from days whose following week ends before those weeks
    begin. It is saved in ``model`` below ``out_dir``, a new folder (by default
    below the checkpoint root), beside ``forecast``: every vehicle's latest day.
    """
    out_dir = out_dir or fresh_folder(checkpoint_root(spark), "alert_forecast")
    alerts = inputs.alerts_table(spark, base_dir)
    labelled = analysis.with_criticality(alerts)
    days = cut_lineage(alert_days(inputs.oem_table(spark, base_dir), inputs.trips_table(spark, base_dir), labelled))
    latest = alerts.agg(F.to_date(F.max("timestamp")).alias("latest"))
    aged = cut_lineage(days.crossJoin(F.broadcast(latest))
                       .withColumn("age", F.date_diff("latest", "date")).drop("latest"))
    newest_test = AHEAD
    oldest_test = newest_test + TEST_DAYS - 1
    model = AlertForecast.fit(aged.where(F.col("age") > oldest_test + AHEAD))
    model.save(os.path.join(out_dir, "model"))
    newest = aged.groupBy("vehicle_no").agg(F.max("date").alias("date"))
    model.predict(aged.join(newest, ["vehicle_no", "date"])).select("vehicle_no", "date", "p_critical") \
        .write.parquet(os.path.join(out_dir, "forecast"))
    return (model.predict(aged.where(F.col("age").between(newest_test, oldest_test)))
            .select("vehicle_no", "date", "label", "p_critical"))
