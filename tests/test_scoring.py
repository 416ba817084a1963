import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltlake.operators import fleet, packets

PACKET_SCHEMA = ("packet_id bigint, vehicle_id string, timestamp timestamp, soc double, "
                 "voltage double, current double, battery_temp double, controller_temp double, "
                 "motor_temp double, speed double, odometer_km double")
T0 = dt.datetime(2024, 3, 1, 12, 0)


def _packets(spark, rows):
    return spark.createDataFrame(rows, PACKET_SCHEMA)


def test_thermal_rule_cases(spark):
    # vbt, vct, vmt, vbv, vbc, soc, speed
    cases = [(28, 36, 48, 78, -15, 85, 30), (30, 70, 98, 72, -60, 60, 25),
             (45, 55, 60, 44, -40, 4, 15)]
    rows = [(i, "AB12CD3456", T0, float(c[5]), float(c[3]), float(c[4]), float(c[0]),
             float(c[1]), float(c[2]), float(c[6]), 100.0) for i, c in enumerate(cases)]
    out = packets.thermal_assessment(_packets(spark, rows)).orderBy("packet_id").collect()
    assert (out[0].is_critical, out[0].p_critical, out[0].hotspot) == (False, 0.02, "nominal")
    assert (out[1].is_critical, out[1].hotspot) == (True, "motor")
    assert (out[2].is_critical, out[2].hotspot) == (True, "cells")


def test_packet_validation_reasons(spark):
    rows = [(1, "AB12", T0, 125.0, 70.0, None, 30.0, None, None, None, None),
            (2, " ", T0, -5.0, 70.0, 1.0, 30.0, 150.0, None, 10.0, -1.0),
            (3, "AB12", None, 50.0, 70.0, 1.0, 30.0, None, None, None, 10.0),
            (4, "AB12", T0, 0.0, 150.0, 2.0, -20.0, -20.0, 160.0, 150.0, 0.0)]
    out = packets.validate_packets(_packets(spark, rows)).orderBy("packet_id").collect()
    assert out[0].reasons == ["soc"] and out[0].current == 0.0 and out[0].speed == 0.0
    assert out[1].reasons == ["vehicle_id", "soc", "controller_temp", "odometer_km"]
    assert out[2].reasons == ["timestamp"]
    assert out[3].is_valid and out[3].reasons == []


REG_SCHEMA = ("id string, model string, fleet string, driver string, status string, "
              "last_ping string, rul int, charge_cycle_count int, soc double, soh double, "
              "mileage double, battery_temp double, controller_temp double, motor_temp double, "
              "voltage double, current double, speed double, updated_at timestamp")


def _registry(spark):
    rows = [("AB12CD0001", "M", "North", "DRV-1", "active", "1 h ago", 900, 1200, 20.0, 91.0,
             100.0, 47.0, None, 50.0, 70.0, 5.0, 0.0, T0),
            ("AB12CD0002", "M", "South", None, "Active ", "2 h ago", None, None, None, None,
             None, None, None, None, None, None, None, T0),
            ("XY99ZZ0003", "M", "North", "drv-a1x", "warning", "3 h ago", 100, 10, 60.0, 85.0,
             10.0, 41.0, None, 50.0, 70.0, -1.0, 0.0, T0)]
    return spark.createDataFrame(rows, REG_SCHEMA)


def test_fleet_summary_and_empty(spark):
    reg = _registry(spark)
    out = fleet.fleet_summary(reg).collect()[0]
    assert (out.total, out.active, out.warning, out.hot, out.high_cycle) == (3, 2, 1, 1, 1)
    assert out.avg_soh == 88.0
    empty = fleet.fleet_summary(reg.limit(0)).collect()[0]
    assert (empty.total, empty.avg_soc, empty.hot) == (0, 0.0, 0)


def test_triage_and_search(spark):
    reg = _registry(spark)
    alerts = spark.createDataFrame([("XY99ZZ0003",)] * 4, "vehicle_no string")
    out = {r.id: r for r in fleet.triage(reg, alerts).collect()}
    assert out["AB12CD0001"].status == "critical"
    assert out["AB12CD0002"].status == "active" and out["AB12CD0002"].rul is None
    assert out["XY99ZZ0003"].status == "warning" and out["XY99ZZ0003"].alerts == 4
    assert out["AB12CD0001"].rul == max(100, int(1600 - 1.35 * 1200))
    page = fleet.search_registry(reg, q="a1", limit=50, offset=0).collect()
    assert [r.id for r in page] == ["XY99ZZ0003"] and page[0].total == 1
    page = fleet.search_registry(reg, q="", fleet="North", limit=1, offset=1).collect()
    assert [r.id for r in page] == ["XY99ZZ0003"] and page[0].total == 2


def test_registry_merge_is_idempotent(spark):
    reg = _registry(spark)
    late = T0 + dt.timedelta(hours=1)
    pk = _packets(spark, [(1, "ab12 cd0001", late, 55.0, 71.0, None, 30.0, None, 40.0, None, None),
                          (2, "NEW00001", late, 40.0, 70.0, 1.0, 30.0, None, None, 5.0, 12.0),
                          (3, "AB12CD0002", T0 - dt.timedelta(hours=5), 10.0, 60.0, 0.0, 30.0,
                           None, None, 0.0, 1.0)])
    latest = fleet.latest_packet_state(packets.valid_packets(pk))
    once = fleet.merge_registry(reg, latest)
    twice = fleet.merge_registry(once, latest)
    a = sorted(once.collect(), key=lambda r: r.id)
    b = sorted(twice.collect(), key=lambda r: r.id)
    assert a == b
    by_id = {r.id: r for r in a}
    assert by_id["AB12CD0001"].soc == 55.0 and by_id["AB12CD0001"].motor_temp == 40.0
    assert by_id["AB12CD0001"].mileage == 100.0 and by_id["AB12CD0001"].updated_at == late
    assert by_id["AB12CD0002"].soc is None
    assert by_id["NEW00001"].soh is None and by_id["NEW00001"].mileage == 12.0
