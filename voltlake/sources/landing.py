"""Landing raw feeds as tagged, date-partitioned Parquet tables.

Landing keeps every record and every key (extended-JSON ``$oid`` and
``$date`` flattened to text; report cells stay text), so later jobs read a
splittable columnar copy instead of the original exports. A feed whose
landed folder is complete (``_SUCCESS``) is skipped, so a restarted landing
resumes where it stopped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import parse_iso_time, parse_report_time
from voltlake.sources.feeds import read_feed
from voltlake.sources.schemas import DEVICE_COLUMN_MAP

JSON_FEEDS = ("oem_telemetry", "device_telemetry", "charge_log")
REPORT_FEEDS = {"trip_reports": "start_time", "alert_reports": "date_time"}


def flatten_record(df: DataFrame, feed: str) -> DataFrame:
    """``$oid``/``$date`` objects to text, keys kept as columns; the device
    feed keeps only its allowed keys (per-cell voltages excluded)."""
    cols = []
    for f in df.schema.fields:
        if f.name == "_id":
            cols.append(F.col("_id.`$oid`").alias("_id"))
        elif f.name == "dts":
            cols.append(F.col("dts.`$date`").alias("dts"))
        elif feed == "device_telemetry" and f.name not in DEVICE_COLUMN_MAP:
            continue
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def landing_date(df: DataFrame, feed: str):
    if feed in JSON_FEEDS:
        return F.to_date(parse_iso_time(F.col("dts")))
    if feed in REPORT_FEEDS:
        return F.to_date(parse_report_time(F.col(REPORT_FEEDS[feed])))
    return F.to_date(F.col("timestamp"))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing the table at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def land_feeds(spark: SparkSession, base_dir: str, out_dir: str,
               feeds=JSON_FEEDS + tuple(REPORT_FEEDS)) -> DataFrame:
    """Land each feed under ``out_dir/<feed>`` partitioned by date and report
    rows read and rows landed per feed."""
    report = []
    for feed in feeds:
        target = os.path.join(out_dir, feed)
        source = read_feed(spark, base_dir, feed)
        rows_in = source.count()
        if not is_complete(spark, target):
            flat = flatten_record(source, feed) if feed in JSON_FEEDS else source
            (flat.withColumn("date", landing_date(flat, feed))
             .write.mode("overwrite").partitionBy("date").parquet(target))
        rows_out = spark.read.parquet(target).count()
        report.append((feed, rows_in, rows_out))
    return spark.createDataFrame(report, "feed string, rows_in bigint, rows_out bigint")


def fresh_folder(root: str, name: str) -> str:
    """A new folder name below ``root`` for one run."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
