"""Intermediate tables, and the size of the batches that Python workers get."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltlake.session import stage_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Several later steps then read only the columns they need, nothing is
    computed twice, and the rows outlive the executors that wrote them.
    """
    spark = df.sparkSession
    path = stage_path(spark, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most ``rows`` whole texts to a Python worker at once, so a run
    of very long documents fits its memory. Smaller settings stay."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
