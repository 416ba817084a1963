"""Training tables and per-vehicle history features.

Per-vehicle summaries are aggregated before they are joined back to the fact
rows, and every ordered feature of a table shares one window partitioning,
so each table costs one shuffle of its fact rows plus small aggregate joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import clip
from voltlake.operators import chunked
from voltlake.operators.fleet import latest_non_null, reversed_hex

EPS = 1e-6


def time_order(ts: str = "timestamp", tie: str = "record_id") -> list[Column]:
    """Ascending time with untimed rows last, then the record id."""
    return [F.col(ts).asc_nulls_last(), F.col(tie).asc()]


def latest_key(ts: str = "timestamp", tie: str = "record_id") -> Column:
    """Order key whose maximum is the latest row (smallest id on ties)."""
    return F.struct(F.col(ts).isNotNull(), F.col(ts), reversed_hex(tie))


def charge_summary(charge: DataFrame) -> DataFrame:
    """Per chassis: latest non-null cycle count, odometer and days in service;
    mean range per charge, daily mileage and SOC at charge."""
    order = latest_key()
    return (charge.filter(F.col("chassis_no").isNotNull()).groupBy("chassis_no").agg(
        latest_non_null("charge_cycle_count", order).alias("last_cycle_count"),
        latest_non_null("odometer", order).alias("last_odometer"),
        latest_non_null("days_in_service", order).alias("last_days_in_service"),
        F.avg("mile_avg").alias("mean_mile_avg"),
        F.avg("miles_per_charge").alias("mean_miles_per_charge"),
        F.avg("soc_at_charge").alias("mean_soc_at_charge")))


def trip_summary(trips: DataFrame) -> DataFrame:
    return (trips.filter(F.col("vehicle_no").isNotNull()).groupBy("vehicle_no").agg(
        F.count("run_kms").alias("trip_count"),
        F.avg("run_kms").alias("mean_run_kms"),
        F.coalesce(F.sum("run_kms"), F.lit(0.0)).alias("total_run_kms"),
        F.avg("energy_utilized").alias("mean_energy_utilized"),
        F.avg("avg_speed").alias("mean_trip_speed"),
        F.avg("soc_drain").alias("mean_soc_drain"),
        F.count(F.lit(1)).alias("__trip_rows")))


def alert_summary(alerts: DataFrame) -> DataFrame:
    return (alerts.filter(F.col("vehicle_no").isNotNull()).groupBy("vehicle_no").agg(
        F.count("alert_type").alias("alert_count"),
        F.avg("soc").alias("mean_alert_soc"),
        F.avg("speed").alias("mean_alert_speed")))


MASTER_COLUMNS = ["chassis_no", "vehicle_no", "timestamp", "soh", "last_cycle_count",
                  "last_odometer", "last_days_in_service", "mean_mile_avg",
                  "mean_miles_per_charge", "mean_soc_at_charge", "trip_count",
                  "mean_run_kms", "total_run_kms", "mean_energy_utilized",
                  "mean_trip_speed", "mean_soc_drain", "alert_count",
                  "mean_alert_soc", "mean_alert_speed"]


def build_master(telemetry: DataFrame, charge: DataFrame, trips: DataFrame,
                 alerts: DataFrame) -> DataFrame:
    """Telemetry rows with charge, trip and alert summaries; the row count is
    unchanged because every summary has one row per key."""
    master = (telemetry.join(charge_summary(charge), "chassis_no", "left")
              .join(trip_summary(trips), "vehicle_no", "left")
              .join(alert_summary(alerts), "vehicle_no", "left"))
    rest = [c for c in telemetry.columns if c not in MASTER_COLUMNS]
    return master.select(*MASTER_COLUMNS, *rest, "__trip_rows")


def positioned(df: DataFrame, key: str, nulls_last: bool = True) -> DataFrame:
    """Rows with their position in the key's time-ordered series."""
    order = time_order() if nulls_last else [F.col("timestamp").asc_nulls_first(),
                                             F.col("record_id").asc()]
    return chunked.with_positions(df, key, order, chunked.time_bucket("timestamp", nulls_last))


def odometer_lag(df: DataFrame) -> DataFrame:
    """Previous odometer of the same registration in time order and the
    difference to it; null on a vehicle's first row."""
    halo = chunked.with_halo(positioned(df, "vehicle_no"), before=1, after=0,
                             chunk_rows=chunked.chunk_rows_of(df))
    lag = F.when(F.col("vehicle_no").isNotNull(),
                 F.lag("odometer").over(chunked.chunk_window("vehicle_no")))
    out = chunked.drop_halo(halo.withColumn("odometer_lag1", lag))
    return out.drop("position", "series_rows").withColumn(
        "odometer_diff", F.col("odometer") - F.col("odometer_lag1"))


def electrical_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "abs_current": F.abs("battery_current"),
        "is_charging": F.when(F.col("battery_current") > 0, 1).otherwise(0),
        "temp_stress_index": F.abs(F.col("battery_temp") - 25.0) / 25.0,
        "voltage_deviation": F.col("battery_voltage") - 72.0,
    })


SOC_FEATURES = ["battery_voltage", "battery_temp", "battery_current", "abs_current",
                "is_charging", "odometer", "odometer_lag1", "odometer_diff",
                "voltage_deviation", "temp_stress_index", "drive_mode_code", "oem_code",
                "model_code", "hour", "day_of_week", "month", "is_weekend", "is_peak"]


def soc_table(telemetry: DataFrame) -> DataFrame:
    """SOC training rows: target present and at least half the features."""
    feats = electrical_features(odometer_lag(telemetry))
    present = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in SOC_FEATURES)
    keep = F.col("soc").isNotNull() & (present >= len(SOC_FEATURES) // 2)
    return feats.filter(keep).select("chassis_no", "vehicle_no", "timestamp", "record_id",
                                     *SOC_FEATURES, "soc")


def degradation_factor(charge: DataFrame) -> DataFrame:
    """clip((m - mpc)/max(m, eps), -1, 1) per charge row, m the fleet mean."""
    mean = charge.agg(F.avg("miles_per_charge").alias("__m"))
    m = F.col("__m")
    return (charge.crossJoin(F.broadcast(mean))
            .withColumn("degradation_factor",
                        clip((m - F.col("miles_per_charge")) / F.greatest(m, F.lit(EPS)),
                             -1.0, 1.0))
            .drop("__m"))


SOH_COLUMNS = ["chassis_no", "timestamp", "battery_voltage", "battery_temp",
               "battery_current", "abs_current", "odometer", "odometer_diff",
               "charge_cycle_count", "mile_avg", "miles_per_charge", "days_in_service",
               "degradation_factor", "temp_stress_index", "voltage_deviation",
               "oem_code", "model_code", "soh"]


def soh_table(telemetry: DataFrame, charge: DataFrame) -> DataFrame:
    """SOH rows with each vehicle's latest charge history."""
    order = latest_key()
    history = (degradation_factor(charge).filter(F.col("chassis_no").isNotNull())
               .groupBy("chassis_no").agg(
                   *[latest_non_null(c, order).alias(c) for c in
                     ("charge_cycle_count", "mile_avg", "miles_per_charge",
                      "days_in_service", "degradation_factor")]))
    rows = electrical_features(odometer_lag(telemetry)).filter(F.col("soh").isNotNull())
    return rows.join(history, "chassis_no", "left").select(*SOH_COLUMNS, "record_id")


RUL_COLUMNS = ["chassis_no", "timestamp", "odometer", "soc_at_charge", "mile_avg",
               "miles_per_charge", "mpc_mean_3", "mpc_mean_5", "mpc_mean_10",
               "days_in_service", "degradation_factor", "charge_frequency", "soh_mean",
               "oem_code", "model_code", "charge_cycle_count", "rul_proxy"]


def rul_table(charge: DataFrame, telemetry: DataFrame, nominal_cycles: float = 1500.0) -> DataFrame:
    """Charge rows with rolling range means, degradation and mean SOH."""
    w = Window.partitionBy("chassis_no").orderBy(*time_order())
    soh = (telemetry.filter(F.col("chassis_no").isNotNull()).groupBy("chassis_no")
           .agg(F.avg("soh").alias("soh_mean")))
    days = F.col("days_in_service")
    feats = degradation_factor(charge).withColumns({
        **{f"mpc_mean_{k}": F.avg("miles_per_charge").over(w.rowsBetween(-(k - 1), 0))
           for k in (3, 5, 10)},
        "charge_frequency": F.when(days != 0, F.col("charge_cycle_count") / days),
        "rul_proxy": F.greatest(F.lit(0.0), nominal_cycles - F.col("charge_cycle_count")),
    })
    return feats.join(soh, "chassis_no", "left").select(*RUL_COLUMNS, "record_id")


RANGE_COLUMNS = ["vehicle_no", "timestamp", "run_kms", "avg_speed", "max_speed",
                 "trip_duration_hrs", "stoppage_count", "energy_utilized", "soc_drain_rate",
                 "energy_efficiency", "distance_per_soc_drop", "speed_ratio",
                 "stoppage_density", "energy_per_soc", "trip_intensity", "hour",
                 "day_of_week", "month", "is_weekend", "is_peak", "city_code", "make_code",
                 "mileage_per_charge"]


def range_table(trips: DataFrame) -> DataFrame:
    """Trips with a positive range per charge and their efficiency features."""
    drain, km = F.col("soc_drain"), F.col("run_kms")
    hrs = F.col("duration_hrs")

    def positive(num, den):
        return F.when(den > 0, num / den)

    def nonzero(num, den):
        return F.when(den != 0, num / den)

    mpc = F.when(drain > 5, F.least(F.lit(600.0), F.greatest(F.lit(0.0), km * 100.0 / drain)))
    return trips.withColumns({
        "mileage_per_charge": mpc,
        "trip_duration_hrs": hrs,
        "soc_drain_rate": positive(drain, km),
        "energy_efficiency": positive(F.col("energy_utilized"), km),
        "distance_per_soc_drop": positive(km, drain),
        "speed_ratio": nonzero(F.col("avg_speed"), F.col("max_speed")),
        "stoppage_density": nonzero(F.col("stoppage_count"), hrs),
        "energy_per_soc": nonzero(F.col("energy_utilized"), drain),
        "trip_intensity": F.col("avg_speed") * hrs,
    }).filter(F.col("mileage_per_charge") > 0).select(*RANGE_COLUMNS)


HISTORY_SIGNALS = {"v": "battery_voltage", "i": "battery_current", "t": "battery_temp"}
HISTORY_WINDOWS = (5, 10, 20)


def soh_history(telemetry: DataFrame) -> DataFrame:
    """Initial SOH, change from it, charge acceptance and rolling statistics
    and slopes of voltage, current and temperature per vehicle."""
    rows = telemetry.filter(F.col("soh").isNotNull() & F.col("chassis_no").isNotNull())
    widest = max(HISTORY_WINDOWS) - 1
    ends = chunked.with_series_ends(positioned(rows, "chassis_no"), "chassis_no", ["soh"])
    staged = chunked.with_halo(ends, before=widest, after=0,
                               chunk_rows=chunked.chunk_rows_of(rows)) \
        .withColumn("cycles_since_start", F.col("position").cast("int"))
    w = chunked.chunk_window("chassis_no")
    first_soh = F.col("soh__first")
    v = F.col("battery_voltage")
    prev_v = F.lag("battery_voltage").over(w)
    accept = F.when(F.col("position") == 0, F.lit(0.0)) \
        .otherwise((v - prev_v) / clip(F.abs(F.col("battery_current")), lo=1.0))
    x = F.col("cycles_since_start").cast("double")
    cols = {"initial_soh": first_soh, "charge_acceptance_rate": accept}
    for short, name in HISTORY_SIGNALS.items():
        c = F.col(name)
        for k in HISTORY_WINDOWS:
            frame = w.rowsBetween(-(k - 1), 0)
            n = F.count(c).over(frame)
            cols[f"{short}_mean_{k}"] = F.avg(c).over(frame)
            cols[f"{short}_std_{k}"] = F.when(n == 1, 0.0).otherwise(F.stddev_samp(c).over(frame))
            cols[f"{short}_slope_{k}"] = F.when(
                F.count(F.lit(1)).over(frame) < k, F.lit(0.0)).otherwise(
                F.coalesce(F.regr_slope(c, x).over(frame), F.lit(0.0)))
    out = chunked.drop_halo(staged.withColumns(cols)) \
        .withColumn("delta_soh", F.col("soh") - F.col("initial_soh"))
    ordered = ["chassis_no", "timestamp", "soh", "initial_soh", "delta_soh",
               "cycles_since_start", "charge_acceptance_rate"]
    for short in HISTORY_SIGNALS:
        for k in HISTORY_WINDOWS:
            ordered += [f"{short}_mean_{k}", f"{short}_std_{k}", f"{short}_slope_{k}"]
    return out.select(*ordered, "record_id", "battery_voltage", "battery_current",
                      "battery_temp", "odometer")


def proxy_tables(master: DataFrame) -> DataFrame:
    """Unscaled SOC, RUL and range proxy targets from the master table."""
    key = F.concat_ws("|", F.col("chassis_no"), F.col("timestamp").cast("string"))
    soc = master.filter(F.col("soc").isNotNull() & F.col("battery_voltage").isNotNull()
                        & F.col("battery_current").isNotNull()
                        & F.col("battery_temp").isNotNull()).select(
        F.lit("soc").alias("task"), key.alias("row_key"), F.col("soc").alias("target"),
        F.lit(False).alias("target_is_proxy"))
    cycles = F.coalesce(F.col("last_cycle_count"), F.col("odometer") / 58.0)
    rul = master.filter(cycles.isNotNull()).select(
        F.lit("rul").alias("task"), key.alias("row_key"),
        clip(1500.0 - cycles, 0.0, 1500.0).alias("target"),
        F.lit(True).alias("target_is_proxy"))
    per_vehicle = (master.filter(F.col("vehicle_no").isNotNull()
                                 & (F.col("__trip_rows") > 0))
                   .groupBy("vehicle_no").agg(
                       F.first("mean_trip_speed").alias("s"),
                       F.first("mean_energy_utilized").alias("e"),
                       F.first("mean_run_kms").alias("k")))
    formula = clip(135.0 - 0.8 * (F.col("s") - 25.0)
                   - 120.0 * (F.col("e") / F.col("k") - 0.15), 40.0, 160.0)
    rng = per_vehicle.select(
        F.lit("range").alias("task"), F.col("vehicle_no").alias("row_key"),
        F.when(F.col("k") != 0, formula).alias("target"),
        F.lit(True).alias("target_is_proxy"))
    return soc.unionByName(rul).unionByName(rng)
