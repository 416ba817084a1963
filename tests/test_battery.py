"""Battery reports and alert forecasts on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltlake.operators import battery
from voltlake.operators.alert_days import alert_days
from voltlake.plans import battery as jobs
from voltlake.sources import schemas

DAY = dt.datetime(2024, 3, 1, 10, 0, 0)
READINGS = ("vehicle_no string, chassis_no string, timestamp timestamp, record_id string, soc double, soh double, "
            "odometer double, battery_temp double, motor_temp double, battery_voltage double, battery_current double")


def hours(n):
    return DAY + dt.timedelta(hours=n)


def reading(vehicle, when, record="r", chassis="C", **values):
    names = [part.split()[0] for part in READINGS.split(", ")[4:]]
    return (vehicle, chassis, when, record, *[values.get(n) for n in names])


def test_registry_gaps(spark):
    def vehicle(i, **values):
        return tuple({"id": i, "fleet": "Pune", **values}.get(n) for n in schemas.FLEET_REGISTRY.names)

    registry = spark.createDataFrame(
        [vehicle("AB 1", soc=0.0, soh=math.nan, voltage=70.0), vehicle("CH9"), vehicle("NONE1")],
        schemas.FLEET_REGISTRY)
    telemetry = spark.createDataFrame(
        [reading("AB1", hours(1), "r1", soh=90.0, soc=5.0), reading("AB1", hours(1), "r2", soh=91.0),
         reading("AB1", hours(2), "r0", battery_voltage=60.0),  # newer, but without a state of health
         reading("AB1", None, "r9", soh=1.0, odometer=7.0),
         reading(None, DAY, chassis="ch 9", soc=44.0), reading("XX1", DAY, chassis="CH9", soh=3.0)], READINGS)
    rows = {(r.id, r.field): (r.value, r.read_at) for r in battery.registry_gaps(registry, telemetry).collect()}
    assert rows == {("AB 1", "soh"): (91.0, hours(1)), ("AB 1", "mileage"): (7.0, None),
                    ("CH9", "soc"): (44.0, DAY)}


def test_trip_battery_load_over_several_days(spark):
    trips = spark.createDataFrame(
        [("A", DAY, hours(100), 5.0, "f"), ("A", DAY, hours(100), 5.0, "f"), ("A", hours(1), hours(2), None, "g"),
         ("A", hours(2), DAY, 1.0, "back"), ("A", DAY, None, 1.0, "open"), (None, DAY, hours(1), 1.0, "who"),
         ("B", DAY, hours(24 * 900), 1.0, "mistyped")],
        "vehicle_no string, timestamp timestamp, end_time timestamp, run_kms double, source_file string")
    telemetry = spark.createDataFrame(
        [reading("A", hours(n), battery_temp=float(n), battery_voltage=70.0 - n, battery_current=float(5 - n))
         for n in range(-3, 130)] + [reading("B", hours(30)), reading(None, DAY), reading("A", None)], READINGS)
    rows = sorted((r.source_file, *tuple(r)[5:]) for r in battery.trip_battery_load(trips, telemetry).collect())
    mean = sum(range(1, 96)) / 95
    assert rows == [("back", 0, None, None, None), ("f", 101, 100.0, -30.0, mean), ("f", 101, 100.0, -30.0, mean),
                    ("g", 2, 2.0, 68.0, None), ("mistyped", 1, None, None, None), ("open", 0, None, None, None),
                    ("who", 0, None, None, None)]


def test_cell_balance(spark):
    def record(i, chassis, when, cells):
        values = {"_id": (i,), "cn": chassis, "dts": (when,), "cv": cells}
        return tuple(values.get(n) for n in schemas.DEVICE_TELEMETRY.names)

    noon = "2024-03-01T12:00:00Z"
    device = spark.createDataFrame(
        [record("1", "C", noon, [3.0, None, 5.0]), record("2", "C", noon, [9.0, 9.0]),  # re-sent
         record("3", "C", None, [4.0, 4.0, math.inf]), record("4", "C", "junk", [1.0, 2.0]),
         record("5", "D", noon, [4.0]), record("6", "nan", noon, [4.0, 5.0]), record("7", "E", noon, None)],
        schemas.DEVICE_TELEMETRY)
    rows = sorted(map(tuple, battery.cell_balance(device).collect()))
    assert rows == [("C", 1, 2, 3.5, -0.5, 2), ("C", 2, 1, 4.0, 0.0, 1), ("C", 3, 1, 5.0, 1.0, 0)]


@pytest.fixture(scope="module")
def days(spark):
    telemetry = spark.createDataFrame(
        [reading("A", hours(24 * n), soc=float(n)) for n in range(12)] + [reading(None, DAY), reading("B", DAY)],
        READINGS)
    trips = spark.createDataFrame([("A", hours(24), 4.0, None), ("A", hours(24 * 3), 6.0, 2.0)],
                                  "vehicle_no string, timestamp timestamp, run_kms double, soc_drain double")
    alerts = spark.createDataFrame([("A", hours(24 * 9), 1)] * 3 + [("A", DAY, 0), ("A", None, 1), ("Z", DAY, 1)],
                                   "vehicle_no string, timestamp timestamp, label int")
    return alert_days(telemetry, trips, alerts)


def test_alert_days(days):
    rows = {(r.vehicle_no, (r.date - DAY.date()).days): r for r in days.collect()}
    assert set(rows) == {("A", n) for n in range(12)} | {("B", 0)}
    assert [rows["A", n].label for n in range(12)] == [0, 0, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0]
    assert [rows["A", n].critical_7d for n in (8, 9, 11)] == [0, 3, 3]  # nothing from later days
    assert [rows["A", n].km_7d for n in (0, 1, 3, 8, 10)] == [0, 4, 10, 6, 0]
    assert rows["A", 10].soc_min_7d == 4 and rows["A", 10].soc_min_28d == 0
    assert rows["B", 0].label == 0 and rows["B", 0].soc_min_7d is None


def test_forecast_model_is_saved_and_handles_few_labels(spark, days, tmp_path):
    for name, train in {"both": days, "one": days.where("label = 0"), "none": days.where("false")}.items():
        path = str(tmp_path / name)
        model = jobs.AlertForecast.fit(train)
        model.save(path)
        want = sorted(map(tuple, model.predict(days).select("vehicle_no", "date", "p_critical").collect()))
        again = jobs.AlertForecast.load(spark, path).predict(days).select("vehicle_no", "date", "p_critical")
        assert sorted(map(tuple, again.collect())) == want
        assert all(0 <= p <= 1 for _, _, p in want)


def test_forecast_job(spark, mid_dir, tmp_path):
    out = str(tmp_path / "forecast")
    rows = jobs.forecast_critical_alerts(spark, mid_dir, out).cache()
    assert rows.groupBy("vehicle_no", "date").count().where("count > 1").isEmpty()
    means = dict(map(tuple, rows.groupBy("label").agg(F.avg("p_critical")).collect()))
    assert means[1] > means[0]
    latest = spark.read.parquet(f"{out}/forecast")
    assert latest.count() == latest.select("vehicle_no").distinct().count() > 0
