"""Training-table, rollup and history-feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import features, knee, rollups
from voltlake.plans import inputs



def master(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.build_master(inputs.oem_table(spark, base_dir, codes=True),
                                 inputs.charge_table(spark, base_dir),
                                 inputs.trips_table(spark, base_dir),
                                 inputs.alerts_table(spark, base_dir))


def build_master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean telemetry joined with per-vehicle charge, trip and alert summaries
    (the summary columns; the written table keeps every telemetry column)."""
    return master(spark, base_dir).select(*features.MASTER_COLUMNS)


def build_master_table_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the full master table (all clean telemetry columns plus the
    summaries) to a new folder, partitioned by date, and return it as read back."""
    full = master(spark, base_dir).drop("__trip_rows")
    path = f"{out_dir}/master"
    full.withColumn("date", F.to_date("timestamp")).write.partitionBy("date").parquet(path)
    return spark.read.parquet(path)


def soc_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.soc_table(inputs.oem_table(spark, base_dir, codes=True))


def soc_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOC training rows with electrical, odometer-lag and calendar features."""
    return soc_table(spark, base_dir).drop("record_id")


def soh_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.soh_table(inputs.oem_table(spark, base_dir, codes=True),
                              inputs.charge_table(spark, base_dir))


def soh_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOH training rows with each vehicle's latest charge history."""
    return soh_table(spark, base_dir).drop("record_id")


def rul_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.rul_table(inputs.charge_table(spark, base_dir, codes=True),
                              inputs.oem_table(spark, base_dir))


def rul_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge cycles with rolling range means, degradation and mean SOH."""
    return rul_table(spark, base_dir).drop("record_id")


def range_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with range per charge and efficiency features."""
    return features.range_table(inputs.trips_table(spark, base_dir, codes=True))


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.soh_history(inputs.oem_table(spark, base_dir))


def soh_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """SOH rows with initial SOH, change, acceptance and rolling statistics."""
    return history(spark, base_dir).drop("record_id", "battery_voltage", "battery_current",
                                         "battery_temp", "odometer")


def proxy_training_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of SOC, RUL and range proxy targets from the master table."""
    return features.proxy_tables(master(spark, base_dir))


def daily_telemetry_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed telemetry and incremental capacity per chassis and day."""
    return rollups.daily_telemetry(inputs.oem_table(spark, base_dir))


def daily_trip_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per chassis and day, attached through the charge log."""
    return rollups.daily_trips(inputs.trips_table(spark, base_dir),
                               inputs.charge_table(spark, base_dir))


def enriched_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    charge = inputs.charge_table(spark, base_dir)
    curve = knee.capacity_curve(charge)
    return rollups.enrich_cycles(curve, rollups.daily_telemetry(inputs.oem_table(spark, base_dir)),
                                 rollups.daily_trips(inputs.trips_table(spark, base_dir), charge))


def enrich_cycles_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curve rows with the latest daily rollups on or before their date."""
    return enriched_curve(spark, base_dir)



