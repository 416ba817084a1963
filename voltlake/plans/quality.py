"""Data-quality jobs over the raw feeds and packets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import null_sentinels, parse_iso_time, parse_report_time
from voltlake.operators import packets, quality
from voltlake.plans import inputs
from voltlake.sources.landing import JSON_FEEDS, REPORT_FEEDS

CLEANERS = {"oem_telemetry": inputs.clean_oem, "device_telemetry": inputs.clean_device,
            "charge_log": inputs.clean_charge, "trip_reports": inputs.clean_trips,
            "alert_reports": inputs.clean_alerts}


def capping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many values the quartile bounds of each feed change, and how far
    they move the mean."""
    return reduce(DataFrame.unionByName, [
        clean(spark, base_dir, codes=False).capping_report()
        .select(F.lit(feed).alias("feed"), "*") for feed, clean in CLEANERS.items()])


def reconcile_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every raw record of the five feeds went."""
    parts = []
    for feed, clean in CLEANERS.items():
        text = F.col("dts.`$date`") if feed in JSON_FEEDS else F.col(REPORT_FEEDS[feed])
        parse = parse_iso_time if feed in JSON_FEEDS else parse_report_time
        parts.append(quality.reconcile_feed(
            feed, inputs.raw(spark, base_dir, feed), text, parse(null_sentinels(text)),
            clean(spark, base_dir, codes=False)))
    return reduce(DataFrame.unionByName, parts)


def packet_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid packets per vehicle, day and failed field."""
    return quality.quarantine_summary(packets.validate_packets(inputs.packets(spark, base_dir)))
