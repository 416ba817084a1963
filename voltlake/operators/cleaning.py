"""Cleaning of the five raw feeds into typed, de-duplicated, capped tables.

Each ``clean_*`` function takes the raw feed as read by
:mod:`voltlake.sources.feeds` and returns a :class:`CleanResult` holding the
clean table (with the export's record id kept as ``record_id`` for ordering
ties downstream), the category dictionaries and the fitted capping bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from voltlake.functions import (calendar_columns, clip, finite, normalize_id,
                                null_sentinels, parse_duration_hours,
                                parse_gps, parse_iso_time, parse_report_time,
                                split_make_model, to_number)
from voltlake.operators.tables import (apply_bounds, capping_report,
                                       category_codes, keep_in_range,
                                       keep_one_per_key, quartile_bounds)
from voltlake.sources.schemas import (CHARGE_COLUMN_MAP, DEVICE_COLUMN_MAP,
                                      OEM_COLUMN_MAP)


@dataclass
class CleanResult:
    table: DataFrame
    dictionary: DataFrame | None
    bounds: DataFrame | None
    capped_columns: list[str]
    uncapped: DataFrame | None = None

    def capping_report(self) -> DataFrame:
        """What capping changed per column, measured on the table before it."""
        return capping_report(self.uncapped, self.capped_columns)


TELEMETRY_CODES = {"oem": "oem_code", "model": "model_code",
                   "drive_mode": "drive_mode_code",
                   "vehicle_status": "vehicle_status_code"}

OEM_MEASURES = ["odometer", "soc", "soh", "range_km", "charge_state_pct",
                "battery_voltage", "battery_current", "battery_temp",
                "cell_temp", "motor_temp", "latitude", "longitude"]

DEVICE_MEASURES = ["odometer", "soc", "soh", "battery_voltage",
                   "battery_current", "battery_temp", "cell_temp",
                   "motor_temp", "charge_state_pct", "latitude", "longitude"]

CHARGE_MEASURES = ["charge_cycle_count", "odometer", "soc_at_charge",
                   "first_service_days", "mile_avg", "miles_per_charge",
                   "days_in_service", "start_odometer_charge_cycle",
                   "start_odometer_charge_cycle_max",
                   "start_odometer_no_charge"]

TRIP_MEASURES = ["start_odometer", "end_odometer", "run_kms", "soc_at_start",
                 "soc_at_end", "soc_drain", "stoppage_count",
                 "energy_utilized", "avg_speed", "max_speed"]

ALERT_MEASURES = ["speed", "soc", "battery_voltage", "battery_temp",
                  "aux_batt_voltage"]


def _type_export(raw: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Rename short codes, null sentinels, parse ``$date``, drop NaN/inf."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    cols = [null_sentinels(F.col("_id.`$oid`")).alias("record_id")]
    for code, name in column_map.items():
        if code == "dts":
            cols.append(parse_iso_time(null_sentinels(F.col("dts.`$date`")))
                        .alias(name))
            continue
        c = F.col(f"`{code}`")
        dtype = fields[code]
        if isinstance(dtype, StringType):
            c = null_sentinels(c)
            if name == "vehicle_no":
                c = normalize_id(c)
        elif isinstance(dtype, DoubleType):
            c = finite(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def _dedupe_by_instant(df: DataFrame) -> DataFrame:
    return keep_one_per_key(df, ["chassis_no", "timestamp"], ["record_id"],
                            keep="first")


def _codes(df: DataFrame, columns: dict[str, str], wanted: bool):
    """Category codes when asked for; otherwise the table unchanged.

    Jobs that never read the codes skip the dictionary and its joins."""
    if wanted:
        return category_codes(df, columns)
    return df, None


def clean_oem_telemetry(raw: DataFrame, quantiles: str = "exact",
                        codes: bool = True) -> CleanResult:
    """OEM telemetry: typed, one row per (chassis, instant), capped, guarded."""
    typed = _dedupe_by_instant(_type_export(raw, OEM_COLUMN_MAP))
    # Codes never change row counts or measures, so bounds come from the
    # typed rows and the plan does not repeat the dictionary joins.
    bounds = quartile_bounds(typed, OEM_MEASURES, method=quantiles)
    coded, dictionary = _codes(calendar_columns(typed), TELEMETRY_CODES, codes)
    capped = apply_bounds(coded, bounds, OEM_MEASURES)
    table = (capped.withColumn("soc", clip("soc", 0.0, 100.0))
             .filter(keep_in_range("soh", 0.0, 120.0)
                     & keep_in_range("battery_voltage", 0.0, 200.0)))
    order = (["record_id"] + list(OEM_COLUMN_MAP.values())
             + ["hour", "day_of_week", "month", "is_weekend", "is_peak"]
             + (list(TELEMETRY_CODES.values()) if codes else []))
    return CleanResult(table.select(*order), dictionary, bounds, OEM_MEASURES,
                       coded)


def clean_device_telemetry(raw: DataFrame, quantiles: str = "exact",
                           codes: bool = True) -> CleanResult:
    """Device telemetry: as OEM, on the allowed keys; SOH clipped, not dropped."""
    typed = _dedupe_by_instant(_type_export(raw, DEVICE_COLUMN_MAP))
    bounds = quartile_bounds(typed, DEVICE_MEASURES, method=quantiles)
    coded, dictionary = _codes(calendar_columns(typed), TELEMETRY_CODES, codes)
    capped = apply_bounds(coded, bounds, DEVICE_MEASURES)
    table = capped.withColumns({"soc": clip("soc", 0.0, 100.0),
                                "soh": clip("soh", 0.0, 120.0)})
    order = (["record_id"] + list(DEVICE_COLUMN_MAP.values())
             + ["hour", "day_of_week", "month", "is_weekend", "is_peak"]
             + (list(TELEMETRY_CODES.values()) if codes else []))
    return CleanResult(table.select(*order), dictionary, bounds,
                       DEVICE_MEASURES, coded)


def clean_charge_log(raw: DataFrame, quantiles: str = "exact",
                     codes: bool = True) -> CleanResult:
    """Charge log: typed, one row per (chassis, instant), capped; rows with a
    missing or negative cycle count dropped. ``recorded_cycle`` keeps the cycle
    number as it was before capping."""
    typed = _dedupe_by_instant(_type_export(raw, CHARGE_COLUMN_MAP))
    bounds = quartile_bounds(typed, CHARGE_MEASURES, method=quantiles)
    coded, dictionary = _codes(typed, {"oem": "oem_code", "model": "model_code"}, codes)
    recorded = coded.withColumn("recorded_cycle", F.col("charge_cycle_count"))
    capped = apply_bounds(recorded, bounds, CHARGE_MEASURES)
    table = capped.filter(F.col("charge_cycle_count") >= 0)
    order = (["record_id", "recorded_cycle"] + list(CHARGE_COLUMN_MAP.values())
             + (["oem_code", "model_code"] if codes else []))
    return CleanResult(table.select(*order), dictionary, bounds,
                       CHARGE_MEASURES, coded)


def _report_text(raw: DataFrame) -> DataFrame:
    """Sentinel cells to null, then exact duplicate rows kept once."""
    return raw.select(*[null_sentinels(F.col(c)).alias(c)
                        for c in raw.columns]).dropDuplicates()


def clean_trip_reports(raw: DataFrame, quantiles: str = "exact",
                       codes: bool = True) -> CleanResult:
    """Trip reports: typed trips with duration, GPS, make/model and drain."""
    text = _report_text(raw)
    start_lat, start_lon = parse_gps("start_gps")
    end_lat, end_lon = parse_gps("end_gps")
    make, model = split_make_model("oem_model")
    typed = text.select(
        normalize_id("vehicle_no").alias("vehicle_no"), "new_vehicle_no",
        make.alias("make"), model.alias("model"), "city",
        parse_report_time("start_time").alias("timestamp"),
        parse_report_time("end_time").alias("end_time"),
        parse_duration_hours("duration").alias("duration_hrs"),
        *[to_number(c).alias(c) for c in TRIP_MEASURES],
        start_lat.alias("start_lat"), start_lon.alias("start_lon"),
        end_lat.alias("end_lat"), end_lon.alias("end_lon"), "source_file",
    ).withColumn("soc_drain_calc", F.col("soc_at_start") - F.col("soc_at_end"))
    bounds = quartile_bounds(typed, TRIP_MEASURES, method=quantiles)
    capped = apply_bounds(typed, bounds, TRIP_MEASURES)
    guarded = (capped.withColumns({"soc_at_start": clip("soc_at_start", 0.0, 100.0),
                                   "soc_at_end": clip("soc_at_end", 0.0, 100.0)})
               .filter(F.col("run_kms").isNull() | (F.col("run_kms") >= 0)))
    coded, dictionary = _codes(
        calendar_columns(guarded),
        {"city": "city_code", "make": "make_code", "model": "model_code"}, codes)
    order = ["vehicle_no", "new_vehicle_no", "make", "model", "city",
             "timestamp", "end_time", "duration_hrs", "start_odometer",
             "end_odometer", "run_kms", "soc_at_start", "soc_at_end",
             "soc_drain", "soc_drain_calc", "stoppage_count",
             "energy_utilized", "avg_speed", "max_speed", "start_lat",
             "start_lon", "end_lat", "end_lon", "hour", "day_of_week",
             "month", "is_weekend", "is_peak"]
    order += ["city_code", "make_code", "model_code"] if codes else []
    order += ["source_file"]
    return CleanResult(coded.select(*order), dictionary, bounds, TRIP_MEASURES,
                       typed)


def clean_alert_reports(raw: DataFrame, quantiles: str = "exact",
                        codes: bool = True) -> CleanResult:
    """Alert reports: typed alert events with GPS, make/model and codes."""
    text = _report_text(raw)
    lat, lon = parse_gps("gps")
    make, model = split_make_model("oem_model")
    typed = text.select(
        normalize_id("vehicle_no").alias("vehicle_no"), "new_vehicle_no",
        make.alias("make"), model.alias("model"),
        parse_report_time("date_time").alias("timestamp"), "alert_type",
        *[to_number(c).alias(c) for c in ALERT_MEASURES],
        lat.alias("latitude"), lon.alias("longitude"), "source_file")
    bounds = quartile_bounds(typed, ALERT_MEASURES, method=quantiles)
    coded, dictionary = _codes(
        calendar_columns(typed),
        {"alert_type": "alert_type_code", "make": "make_code",
         "model": "model_code"}, codes)
    capped = apply_bounds(coded, bounds, ALERT_MEASURES)
    table = (capped.withColumn("soc", clip("soc", 0.0, 100.0))
             .filter(keep_in_range("battery_voltage", 20.0, 150.0)))
    order = ["vehicle_no", "new_vehicle_no", "make", "model", "timestamp",
             "alert_type", *ALERT_MEASURES, "latitude", "longitude", "hour",
             "day_of_week", "month", "is_weekend", "is_peak"]
    order += ["alert_type_code", "make_code", "model_code"] if codes else []
    order += ["source_file"]
    return CleanResult(table.select(*order), dictionary, bounds,
                       ALERT_MEASURES, coded)
