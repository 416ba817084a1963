"""Battery reports: load of each trip, balance of cells, stale registry values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import finite, normalize_id, null_sentinels, parse_iso_time
from voltlake.operators.tables import keep_one_per_key

# Registry fields and the telemetry readings that can refresh them.
REFRESHABLE = {"soc": "soc", "soh": "soh", "mileage": "odometer", "battery_temp": "battery_temp",
               "motor_temp": "motor_temp", "voltage": "battery_voltage", "current": "battery_current"}


def registry_gaps(registry: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Missing registry values that the vehicle's own telemetry has, one row each.

    The newest reading counts, by time and then record id; readings without a
    time come last. Ids match in any case and spacing. All fields are reduced in
    one aggregate, so only one row per vehicle is joined.
    """
    def newest(reading: str):
        known = F.struct("timestamp", "record_id", F.col(reading).alias("value"))
        return F.max(F.when(F.col(reading).isNotNull(), known)).alias(f"{reading}__newest")

    readings = telemetry.groupBy(
        normalize_id(F.coalesce("vehicle_no", "chassis_no")).alias("vehicle")).agg(
        *[newest(r) for r in REFRESHABLE.values()])
    gaps = F.array(*[
        F.struct(F.lit(field).alias("field"), finite(F.col(field).cast("double")).isNull().alias("missing"),
                 F.col(f"{reading}__newest").alias("newest")) for field, reading in REFRESHABLE.items()])
    return (registry.join(readings, normalize_id("id") == F.col("vehicle"))
            .select("id", "fleet", F.inline(gaps)).where("missing and newest is not null")
            .select("id", "fleet", "field", F.col("newest.value").alias("value"),
                    F.col("newest.timestamp").alias("read_at")))


def trip_battery_load(trips: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Clean trips with what the battery measured from their start to their end.

    Readings are joined by vehicle and day on the first and last day of a trip
    only. The days between come from daily summaries, so a trip whose end was
    mistyped by a year does not meet a year of readings one by one.
    """
    window = ["vehicle_no", "timestamp", "end_time"]
    current, temp, volt = (F.col(f"battery_{c}") for c in ("current", "temp", "voltage"))
    measured = [F.count(F.lit(1)).alias("readings"), F.max(temp).alias("hottest"), F.min(volt).alias("lowest"),
                F.sum(F.when(current < 0, -current)).alias("discharge"),
                F.count_if(current < 0).alias("discharging")]
    combined = [F.sum("readings").alias("readings"), F.max("hottest").alias("hottest"),
                F.min("lowest").alias("lowest"), F.sum("discharge").alias("discharge"),
                F.sum("discharging").alias("discharging")]

    readings = telemetry.where("vehicle_no is not null and timestamp is not null").select(
        F.col("vehicle_no").alias("vehicle"), F.to_date("timestamp").alias("day"),
        F.col("timestamp").alias("read_at"), "battery_current", "battery_temp", "battery_voltage")
    windows = trips.select(*window).where("vehicle_no is not null and timestamp <= end_time").distinct()
    first, last = F.to_date("timestamp"), F.to_date("end_time")
    edges = windows.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("edge"))
    at_edges = (edges.join(readings, (F.col("vehicle_no") == F.col("vehicle")) & (F.col("edge") == F.col("day"))
                           & F.col("read_at").between(F.col("timestamp"), F.col("end_time")))
                .groupBy(*window).agg(*measured))
    days = readings.groupBy("vehicle", "day").agg(*measured)
    between = (windows.where(F.date_diff(last, first) > 1)
               .join(days, (F.col("vehicle_no") == F.col("vehicle")) & (F.col("day") > first) & (F.col("day") < last))
               .groupBy(*window).agg(*combined))
    load = at_edges.unionByName(between).groupBy(*window).agg(*combined)
    return trips.join(load, window, "left").select(
        *window, "run_kms", "source_file", F.coalesce("readings", F.lit(0)).alias("readings"),
        F.col("hottest").alias("battery_temp_max"), F.col("lowest").alias("voltage_min"),
        F.try_divide("discharge", "discharging").alias("discharge_current_mean"))


def cell_balance(device: DataFrame) -> DataFrame:
    """How each cell of a pack compares with the other cells of the same records.

    ``device`` is the raw device telemetry; of records re-sent for one chassis
    and instant the smallest id counts. Values that are missing or not finite
    keep their position. A record with fewer than two values compares nothing
    and is left out. Cells that are often lowest, or lie below the mean, are weak.
    """
    records = device.select(
        null_sentinels(F.col("_id.`$oid`")).alias("record_id"), null_sentinels("cn").alias("chassis_no"),
        parse_iso_time(null_sentinels(F.col("dts.`$date`"))).alias("timestamp"),
        F.transform("cv", finite).alias("cells")).where("chassis_no is not null")
    values = F.filter("cells", lambda v: v.isNotNull())
    cells = (keep_one_per_key(records, ["chassis_no", "timestamp"], ["record_id"])
             .where(F.size(values) > 1)
             .withColumns({"least": F.array_min(values),
                           "mean": F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / F.size(values)})
             .select("chassis_no", "least", "mean", F.posexplode("cells").alias("position", "value"))
             .where("value is not null"))
    return cells.groupBy("chassis_no", (F.col("position") + 1).alias("cell")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_voltage"),
        F.round(F.avg(F.col("value") - F.col("mean")), 9).alias("mean_deviation"),
        F.count_if(F.col("value") == F.col("least")).alias("times_lowest"))
