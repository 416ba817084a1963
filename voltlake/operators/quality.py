"""Data-quality reports: what cleaning removed, and which packets fail why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import normalize_id, null_sentinels
from voltlake.functions.columns import SENTINELS
from voltlake.operators.cleaning import CleanResult
from voltlake.operators.packets import packet_checks


def reconcile_feed(feed: str, raw: DataFrame, time_text: Column, time: Column,
                   result: CleanResult) -> DataFrame:
    """One row that accounts for every raw record of a feed: repeated, dropped
    for its values, or kept; and the times that could not be read.

    Each table is counted on its own and the counts are added up, so no rows
    are joined. An empty feed gives zeros.
    """
    zero = F.lit(0).cast("bigint")
    unread = null_sentinels(time_text).isNotNull() & time.isNull()

    def counts(df: DataFrame, **columns: Column) -> DataFrame:
        names = ("rows_in", "distinct_rows", "rows_out", "unread_times", "no_vehicle")
        return df.agg(*[columns.get(n, zero).alias(n) for n in names])

    rows = F.count(F.lit(1))
    parts = [counts(raw, rows_in=rows, unread_times=F.count_if(unread)),
             counts(result.uncapped, distinct_rows=rows),
             counts(result.table, rows_out=rows,
                    no_vehicle=F.count_if(F.col("vehicle_no").isNull()))]
    total = reduce(DataFrame.unionByName, parts).groupBy(F.lit(feed).alias("feed")).agg(
        *[F.sum(c).alias(c) for c in parts[0].columns])
    return total.select("feed", "rows_in",
                        (F.col("rows_in") - F.col("distinct_rows")).alias("duplicates"),
                        (F.col("distinct_rows") - F.col("rows_out")).alias("dropped"),
                        "rows_out", "unread_times", "no_vehicle")


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Invalid packets per vehicle, day and failed field, with their share.

    ``checked`` comes from packet validation. Packets without a usable vehicle
    id are counted together under a null id. One aggregate counts all fields,
    so a very active vehicle is combined before the shuffle.
    """
    vehicle = normalize_id("vehicle_id")
    missing = vehicle.isin(sorted({s.strip().upper() for s in SENTINELS}))
    fields = [name for name, _ in packet_checks()]
    days = checked.groupBy(F.when(~missing, vehicle).alias("vehicle_id"),
                           F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.array(*[F.struct(F.lit(f).alias("field"),
                           F.count_if(F.array_contains("reasons", f)).alias("invalid_packets"))
                  for f in fields]).alias("failures"))
    return (days.select("vehicle_id", "date", "packets", F.inline("failures"))
            .where("invalid_packets > 0")
            .select("vehicle_id", "date", "field", "invalid_packets", "packets",
                    (100.0 * F.col("invalid_packets") / F.col("packets")).alias("invalid_pct")))
