"""Packet validation and the rule-based thermal assessment.

Both are stateless row-wise projections, so the same functions serve a
batch DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import clip

PACKET_COLUMNS = ["packet_id", "vehicle_id", "timestamp", "soc", "voltage",
                  "current", "battery_temp", "controller_temp", "motor_temp",
                  "speed", "odometer_km"]


def _required(c: str, lo: float | None = None, hi: float | None = None) -> Column:
    col = F.col(c)
    ok = col.isNotNull()
    if lo is not None:
        ok = ok & (col >= lo)
    if hi is not None:
        ok = ok & (col <= hi)
    return ok


def _optional(c: str, lo: float | None = None, hi: float | None = None) -> Column:
    col = F.col(c)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (col >= lo)
    if hi is not None:
        ok = ok & (col <= hi)
    return col.isNull() | ok


# Packet checks: field and condition; failures are reported in this order.
# Bounds are inclusive.
def packet_checks() -> list[tuple[str, Column]]:
    vid = F.col("vehicle_id")
    return [
        ("vehicle_id", vid.isNotNull() & (F.length(F.trim(vid)) > 0)),
        ("timestamp", F.col("timestamp").isNotNull()),
        ("soc", _required("soc", 0.0, 100.0)),
        ("voltage", _required("voltage", 0.0, 150.0)),
        ("battery_temp", _required("battery_temp", -20.0, 120.0)),
        ("controller_temp", _optional("controller_temp", -20.0, 140.0)),
        ("motor_temp", _optional("motor_temp", -20.0, 160.0)),
        ("speed", _optional("speed", 0.0, 150.0)),
        ("odometer_km", _optional("odometer_km", 0.0, None)),
    ]


def validate_packets(packets: DataFrame) -> DataFrame:
    """Every packet with ``is_valid`` and the failed fields in ``reasons``.

    Null current and null speed default to 0; other fields are unchanged.
    """
    failed = F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                for name, ok in packet_checks()]),
                      lambda x: x.isNotNull())
    checked = packets.withColumn("reasons", failed)
    return checked.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ("current", "speed")
          else F.col(c) for c in PACKET_COLUMNS],
        (F.size("reasons") == 0).alias("is_valid"), "reasons")


def valid_packets(packets: DataFrame) -> DataFrame:
    return validate_packets(packets).filter("is_valid").drop("is_valid", "reasons")


def thermal_assessment(valid: DataFrame, p_critical: str | None = None) -> DataFrame:
    """Critical or safe, with hotspot and scores: by the fixed thermal rule, or at
    a probability of 0.5 if a model has written one to column ``p_critical``.

    Missing controller and motor temperatures are estimated as battery
    temperature + 8 and + 15.
    """
    vbt = F.col("battery_temp")
    vct = F.coalesce(F.col("controller_temp"), vbt + 8.0)
    vmt = F.coalesce(F.col("motor_temp"), vbt + 15.0)
    vbv = F.col("voltage")
    soc = F.col("soc")
    cells = (soc < 10) & (vbv < 48)
    if p_critical:
        critical, p = F.col(p_critical) >= 0.5, F.col(p_critical)
    else:
        critical = F.coalesce((vbt >= 48) | (vmt >= 90) | (vct >= 70) | cells, F.lit(False))
        p = F.when(critical, 0.98).otherwise(0.02)
    hotspot = (F.when(vbt >= 50, "pack").when(vmt >= 85, "motor")
               .when(vct >= 68, "inverter").when(cells, "cells")
               .when(critical, "drivetrain").otherwise("nominal"))

    def score(x: Column, hi: float) -> Column:
        return F.round(clip(x, 0.0, hi), 3)

    return valid.select(
        "packet_id", "vehicle_id", "timestamp",
        critical.alias("is_critical"),
        p.alias("p_critical"),
        hotspot.alias("hotspot"),
        score(vbt / 60.0 * 0.35, 0.6).alias("c_vbt"),
        score(vmt / 110.0 * 0.25, 0.5).alias("c_vmt"),
        score(vct / 80.0 * 0.18, 0.4).alias("c_vct"),
        score((60.0 - vbv) / 20.0 * 0.12, 0.3).alias("c_vbv"),
        score((100.0 - soc) / 100.0 * 0.10, 0.25).alias("c_soc"))
