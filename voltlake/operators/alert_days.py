"""One row per vehicle and day for forecasting critical battery alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AHEAD = 7  # days in which a critical alert counts
HISTORY = (7, 28)  # days that the features look back, the day itself included

# Daily values and how the days of a window are combined.
COMBINE = {"critical": F.sum, "other_alerts": F.sum, "km": F.sum, "drain": F.sum, "trips": F.sum,
           "readings": F.sum, "soc_min": F.min, "soc_mean": F.avg, "voltage_min": F.min,
           "temp_max": F.max, "soh": F.avg}
FEATURES = [f"{name}_{days}d" for days in HISTORY for name in COMBINE]
COUNTS = ("critical", "other_alerts", "km", "drain", "trips", "readings")


def alert_days(telemetry: DataFrame, trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """``vehicle_no``, ``date``, ``label`` and :data:`FEATURES` of every vehicle and
    UTC day with telemetry.

    ``alerts`` has a ``label`` of 1 where it is critical. A day's label is 1 if a
    critical alert follows within :data:`AHEAD` days; its features only use the
    day itself and earlier ones. The feeds are added up by day first, so the
    windows hold one row per day however busy a vehicle is, and repeated alert
    rows change no label.
    """
    def daily(df: DataFrame, **values) -> DataFrame:
        return (df.where("vehicle_no is not null and timestamp is not null")
                .groupBy("vehicle_no", F.to_date("timestamp").alias("date"))
                .agg(*[value.cast("double").alias(name) for name, value in values.items()]))

    critical = F.coalesce(F.col("label") == 1, F.lit(False))
    parts = [daily(telemetry, readings=F.count(F.lit(1)), soc_min=F.min("soc"), soc_mean=F.avg("soc"),
                   voltage_min=F.min("battery_voltage"), temp_max=F.max("battery_temp"), soh=F.avg("soh")),
             daily(trips, trips=F.count(F.lit(1)), km=F.sum("run_kms"), drain=F.sum("soc_drain")),
             daily(alerts, critical=F.count_if(critical), other_alerts=F.count_if(~critical))]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = every.groupBy("vehicle_no", "date").agg(*[F.max(name).alias(name) for name in COMBINE])

    in_order = Window.partitionBy("vehicle_no").orderBy(F.unix_date("date"))
    ahead = F.max(F.col("critical") > 0).over(in_order.rangeBetween(1, AHEAD))
    history = []
    for back in HISTORY:
        frame = in_order.rangeBetween(1 - back, 0)
        for name, combine in COMBINE.items():
            value = combine(name).over(frame)
            history.append((F.coalesce(value, F.lit(0.0)) if name in COUNTS else value).alias(f"{name}_{back}d"))
    return (days.select("vehicle_no", "date", "readings", F.coalesce(ahead, F.lit(False)).cast("int").alias("label"),
                        *history)
            .where("readings > 0").drop("readings"))
