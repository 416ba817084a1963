"""Daily operation of the fleet and quality reports on small made-up rows."""

import csv
import datetime as dt

import numpy as np
import pytest

from voltlake.operators import packets, quality
from voltlake.operators.graph import connected_components
from voltlake.operators.tables import capping_report
from voltlake.plans import inputs
from voltlake.plans import quality as quality_jobs
from voltlake.sources.feeds import read_report_csv
from voltlake.sources.registry_export import REGISTRY_DEFAULTS, export_registry, load_registry
from voltlake.sources.schemas import FLEET_REGISTRY, PACKETS, TRIP_REPORTS

DAY = dt.datetime(2024, 3, 1, 10, 0, 0)


def hours(n):
    return DAY + dt.timedelta(hours=n)


def test_quarantine_summary(spark):
    def packet(i, vehicle, soc=50.0, voltage=70.0, when=DAY):
        return (i, vehicle, None, when, when, soc, voltage, 0.0, 30.0, None, None, None, None, None)

    table = spark.createDataFrame(
        [packet(1, "ab 12cd"), packet(2, "AB12CD", soc=125.0), packet(3, "ab12cd", soc=None, voltage=180.0),
         packet(4, "nan", soc=-5.0), packet(5, None), packet(6, "-"), packet(7, "OK11AA")], PACKETS)
    checked = packets.validate_packets(table)
    rows = {(r.vehicle_id, r.field): (r.invalid_packets, r.packets)
            for r in quality.quarantine_summary(checked).collect()}
    assert rows == {("AB12CD", "soc"): (2, 3), ("AB12CD", "voltage"): (1, 3),
                    (None, "soc"): (1, 3), (None, "vehicle_id"): (1, 3)}


def test_components_of_text_ids(spark):
    links = [("d", "c"), ("b", "c"), ("b", "a"), ("x", "y"), ("x", "x"), (None, "a"), ("y", "x")]
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "a"),
                                         ("x", "x"), ("y", "x")]


def _registry(spark, rows):
    names = [f.name for f in FLEET_REGISTRY.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FLEET_REGISTRY)


def test_registry_export_comes_back(spark, tmp_path):
    full = {"id": "A", "model": " Ünï\n\"x\" ", "fleet": "", "driver": "d", "status": "Active",
            "last_ping": "1 min ago", "rul": 0, "charge_cycle_count": 3, "soc": 0.1, "soh": 0.0,
            "mileage": 1e-7, "battery_temp": 1.5, "controller_temp": -2.0, "motor_temp": 3.0,
            "voltage": 70.0, "current": -0.5, "speed": 0.0,
            "updated_at": dt.datetime(2024, 1, 2, 3, 4, 5, 678901)}
    registry = _registry(spark, [full, {"id": "B", "soc": float("nan"), "soh": float("inf"),
                                        "updated_at": DAY}])
    export_registry(registry, str(tmp_path / "first"))
    loaded = load_registry(spark, str(tmp_path / "first"))
    rows = {r.id: r.asDict() for r in loaded.collect()}
    assert rows["A"] == {**full, "defaulted": []}
    assert rows["B"] == {"id": "B", "updated_at": DAY, **REGISTRY_DEFAULTS,
                         "defaulted": list(REGISTRY_DEFAULTS)}
    export_registry(loaded, str(tmp_path / "second"))
    again = load_registry(spark, str(tmp_path / "second"))
    assert again.where("size(defaulted) > 0").count() == 0
    assert again.drop("defaulted").exceptAll(loaded.drop("defaulted")).count() == 0


def test_report_files_are_merged_by_name(spark, tmp_path):
    odd = ["a,b", 'say "x"', " padded ", "two\nlines", "crlf\r\nend", "Ünï", "-", "#VALUE!"]
    names = [f.name for f in TRIP_REPORTS.fields if f.name != "source_file"]
    for name, columns in {"one": names, "two": names[::-1], "three": ["city", "vehicle_no"]}.items():
        folder = tmp_path / f"source_file={name} 1%2F2"
        folder.mkdir()
        with open(folder / "part.csv", "w", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(columns)
            for text in odd:
                out.writerow([{"vehicle_no": name, "city": text}.get(c, "") for c in columns])
    rows = read_report_csv(spark, str(tmp_path), "trip_reports").collect()
    assert sorted((r.vehicle_no, r.city, r.source_file) for r in rows) == sorted(
        (n, t, f"{n} 1/2") for n in ("one", "two", "three") for t in odd)
    assert all(r.start_time is None and r.new_vehicle_no is None for r in rows)


def test_capping_report_against_numpy(spark):
    values = [float(v) for v in [*range(20), 100, 200, -90]]
    df = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "x double, empty double")
    x, empty = capping_report(df, ["x", "empty"]).collect()
    q1, q3 = np.percentile(values, [25, 75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert tuple(x)[:8] == pytest.approx(("x", 23, q1, q3, low, high, 1, 2))
    assert tuple(x)[8:] == pytest.approx((300 / 23, np.mean(values), np.clip(values, low, high).mean()))
    assert tuple(empty) == ("empty", 0, None, None, None, None, 0, 0, None, None, None)
    assert [r["values"] for r in capping_report(df.limit(0), ["x", "empty"]).collect()] == [0, 0]


def test_every_raw_record_is_accounted_for(spark, small_dir):
    for r in quality_jobs.reconcile_cleaning(spark, small_dir).collect():
        assert r.rows_in == inputs.raw(spark, small_dir, r.feed).count()
        assert r.rows_in == r.duplicates + r.dropped + r.rows_out
        assert min(r.duplicates, r.dropped, r.unread_times, r.no_vehicle) >= 0
