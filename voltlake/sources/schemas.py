"""Explicit schemas of the raw feeds and the short-code column maps.

Every feed is read with a fixed schema, so a missing or retyped column fails
at plan time instead of silently producing nulls deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

OID = StructType([StructField("$oid", StringType())])
DATE = StructType([StructField("$date", StringType())])


def _doubles(*names: str) -> list[StructField]:
    return [StructField(n, DoubleType()) for n in names]


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


TELEMETRY_MEASURE_CODES = ("od", "soc", "soh", "dte", "csp", "vbv", "vbc",
                           "vbt", "vct", "vmt", "lt", "lng")

OEM_TELEMETRY = StructType(
    [StructField("_id", OID)]
    + _strings("rn", "cn", "oem", "mdl", "cim", "dm", "vs")
    + [StructField("dts", DATE)]
    + _doubles(*TELEMETRY_MEASURE_CODES))

DEVICE_TELEMETRY = StructType(
    [StructField("_id", OID)]
    + _strings("rn", "cn", "oem", "mdl", "imei", "dm", "vs")
    + [StructField("dts", DATE)]
    + _doubles(*TELEMETRY_MEASURE_CODES)
    + [StructField("ig", IntegerType())]
    + _doubles("gdir", "cc", "cp")
    + [StructField("cv", ArrayType(DoubleType()))])

CHARGE_LOG = StructType(
    [StructField("_id", OID)]
    + _strings("cn", "rn", "oem", "mdl")
    + [StructField("dts", DATE)]
    + _doubles("ccc", "cod", "csoc", "fsdm", "mileAvg", "mpc", "sds",
               "sodcc", "sodcmc", "sodnmc")
    + _strings("city"))

TRIP_REPORTS = StructType(_strings(
    "vehicle_no", "new_vehicle_no", "oem_model", "city", "start_time",
    "end_time", "duration", "start_odometer", "end_odometer", "run_kms",
    "soc_at_start", "soc_at_end", "soc_drain", "stoppage_count",
    "energy_utilized", "avg_speed", "max_speed", "start_gps", "end_gps",
    "source_file"))

ALERT_REPORTS = StructType(_strings(
    "vehicle_no", "new_vehicle_no", "oem_model", "date_time", "alert_type",
    "speed", "soc", "battery_voltage", "battery_temp", "gps",
    "aux_batt_voltage", "source_file"))

PACKETS = StructType(
    [StructField("packet_id", LongType())]
    + _strings("vehicle_id", "oem_model")
    + [StructField("timestamp", TimestampType()),
       StructField("received_at", TimestampType())]
    + _doubles("soc", "voltage", "current", "battery_temp", "controller_temp",
               "motor_temp", "speed", "odometer_km")
    + _strings("gps_coordinates"))

FLEET_REGISTRY = StructType(
    _strings("id", "model", "fleet", "driver", "status", "last_ping")
    + [StructField("rul", IntegerType()),
       StructField("charge_cycle_count", IntegerType())]
    + _doubles("soc", "soh", "mileage", "battery_temp", "controller_temp",
               "motor_temp", "voltage", "current", "speed")
    + [StructField("updated_at", TimestampType())])

FEED_SCHEMAS = {
    "oem_telemetry": OEM_TELEMETRY,
    "device_telemetry": DEVICE_TELEMETRY,
    "charge_log": CHARGE_LOG,
    "trip_reports": TRIP_REPORTS,
    "alert_reports": ALERT_REPORTS,
    "packets": PACKETS,
    "fleet_registry": FLEET_REGISTRY,
}

# Short export codes of the OEM telemetry feed and the clean column each
# becomes, in output order.
OEM_COLUMN_MAP = {
    "rn": "vehicle_no", "cn": "chassis_no", "oem": "oem", "mdl": "model",
    "cim": "charge_inlet_mode", "dm": "drive_mode", "vs": "vehicle_status",
    "dts": "timestamp", "od": "odometer", "soc": "soc", "soh": "soh",
    "dte": "range_km", "csp": "charge_state_pct", "vbv": "battery_voltage",
    "vbc": "battery_current", "vbt": "battery_temp", "vct": "cell_temp",
    "vmt": "motor_temp", "lt": "latitude", "lng": "longitude",
}

# Device telemetry keeps this allow-list of keys (no charge inlet, plus the
# telematics unit's own fields), mapped in output order.
DEVICE_COLUMN_MAP = {
    "rn": "vehicle_no", "cn": "chassis_no", "imei": "imei", "oem": "oem",
    "mdl": "model", "dm": "drive_mode", "vs": "vehicle_status",
    "dts": "timestamp", "od": "odometer", "soc": "soc", "soh": "soh",
    "dte": "range_km", "csp": "charge_state_pct", "vbv": "battery_voltage",
    "vbc": "battery_current", "vbt": "battery_temp", "vct": "cell_temp",
    "vmt": "motor_temp", "lt": "latitude", "lng": "longitude", "ig": "ig",
    "gdir": "gdir", "cc": "cc", "cp": "cp",
}

# Charge-cycle export codes and their clean names, in output order.
CHARGE_COLUMN_MAP = {
    "cn": "chassis_no", "rn": "vehicle_no", "oem": "oem", "mdl": "model",
    "dts": "timestamp", "ccc": "charge_cycle_count", "cod": "odometer",
    "csoc": "soc_at_charge", "fsdm": "first_service_days",
    "mileAvg": "mile_avg", "mpc": "miles_per_charge",
    "sds": "days_in_service", "sodcc": "start_odometer_charge_cycle",
    "sodcmc": "start_odometer_charge_cycle_max",
    "sodnmc": "start_odometer_no_charge", "city": "city",
}
