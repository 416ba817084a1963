"""Clean inputs shared by the jobs, built lazily from a feed folder.

A folder written by ``clean_feeds_job`` can stand in for a feed folder: its
clean tables are then read as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators import cleaning
from voltlake.sources.feeds import read_feed
from voltlake.sources.landing import is_complete

TRAINING_FEEDS = ("oem_telemetry", "device_telemetry", "charge_log", "trip_reports",
                  "alert_reports")


def raw(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    return read_feed(spark, base_dir, feed)


def clean_oem(spark: SparkSession, base_dir: str, codes: bool = True) -> cleaning.CleanResult:
    return cleaning.clean_oem_telemetry(codes=codes, raw=raw(spark, base_dir, "oem_telemetry"))


def clean_device(spark: SparkSession, base_dir: str, codes: bool = True) -> cleaning.CleanResult:
    return cleaning.clean_device_telemetry(codes=codes, raw=raw(spark, base_dir, "device_telemetry"))


def clean_charge(spark: SparkSession, base_dir: str, codes: bool = True) -> cleaning.CleanResult:
    return cleaning.clean_charge_log(codes=codes, raw=raw(spark, base_dir, "charge_log"))


def clean_trips(spark: SparkSession, base_dir: str, codes: bool = True) -> cleaning.CleanResult:
    return cleaning.clean_trip_reports(codes=codes, raw=raw(spark, base_dir, "trip_reports"))


def clean_alerts(spark: SparkSession, base_dir: str, codes: bool = True) -> cleaning.CleanResult:
    return cleaning.clean_alert_reports(codes=codes, raw=raw(spark, base_dir, "alert_reports"))


def clean_path(base_dir: str, feed: str) -> str:
    return os.path.join(base_dir, "clean", feed)


def _table(spark: SparkSession, base_dir: str, feed: str, clean, codes: bool) -> DataFrame:
    written = clean_path(base_dir, feed)
    if is_complete(spark, written):
        return spark.read.parquet(written).drop("date")
    return clean(spark, base_dir, codes).table


def oem_table(spark: SparkSession, base_dir: str, codes: bool = False) -> DataFrame:
    """Clean table; category codes only when ``codes`` is set."""
    return _table(spark, base_dir, "oem_telemetry", clean_oem, codes)


def charge_table(spark: SparkSession, base_dir: str, codes: bool = False) -> DataFrame:
    """Clean table; category codes only when ``codes`` is set."""
    return _table(spark, base_dir, "charge_log", clean_charge, codes)


def trips_table(spark: SparkSession, base_dir: str, codes: bool = False) -> DataFrame:
    """Clean table; category codes only when ``codes`` is set."""
    return _table(spark, base_dir, "trip_reports", clean_trips, codes)


def alerts_table(spark: SparkSession, base_dir: str, codes: bool = False) -> DataFrame:
    """Clean table; category codes only when ``codes`` is set."""
    return _table(spark, base_dir, "alert_reports", clean_alerts, codes)


def registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, "fleet_registry")


def packets(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw(spark, base_dir, "packets")
