import datetime as dt

from pyspark.sql import functions as F

from voltlake.functions import (calendar_columns, clip, normalize_id, null_sentinels,
                                parse_duration_hours, parse_gps, parse_iso_time,
                                parse_report_time, split_make_model, to_number)


def test_sentinels_are_exact_and_case_sensitive(spark):
    rows = [("-",), ("N/A",), ("n/a",), ("NA",), ("nan",), ("null",), ("None",), ("",), (" ",),
            ("NaN",), ("NONE",), ("  ",), ("ok",), (None,)]
    out = spark.createDataFrame(rows, "s string").select(null_sentinels("s").alias("s")).collect()
    got = [r.s for r in out]
    assert got[:9] == [None] * 9
    assert got[9:] == ["NaN", "NONE", "  ", "ok", None]


def test_normalize_id(spark):
    rows = [(" gi65 aj 8073 ",), ("AB12\tCD3456",), (None,)]
    out = spark.createDataFrame(rows, "s string").select(normalize_id("s").alias("s")).collect()
    assert [r.s for r in out] == ["GI65AJ8073", "AB12CD3456", None]


def test_report_time_formats(spark):
    rows = [("05-Feb-2024, 11:47:03",), ("5-FEB-2024 11:47:03",), ("2024-02-05 11:47:03",),
            ("5/2/2024 11:47",), ("2024-02-05T11:47:03",), ("soon",), (None,)]
    out = spark.createDataFrame(rows, "s string").select(
        parse_report_time("s").alias("t")).collect()
    want = dt.datetime(2024, 2, 5, 11, 47, 3)
    assert [r.t for r in out[:3]] == [want] * 3
    assert out[3].t == dt.datetime(2024, 2, 5, 11, 47)
    assert out[4].t == want
    assert out[5].t is None and out[6].t is None


def test_iso_time_offsets_to_utc(spark):
    rows = [("2024-01-01T00:17:07.666Z",), ("2024-01-01T05:47:07+05:30",), ("2024-01-01T00:17:07Z",)]
    out = spark.createDataFrame(rows, "s string").select(parse_iso_time("s").alias("t")).collect()
    assert out[0].t == dt.datetime(2024, 1, 1, 0, 17, 7, 666000)
    assert out[1].t == dt.datetime(2024, 1, 1, 0, 17, 7)
    assert out[2].t == dt.datetime(2024, 1, 1, 0, 17, 7)


def test_duration_hours(spark):
    rows = [("05h 32m 10s",), ("45m",), ("1h 5m",), ("junk",), (None,), ("00h 00m 00s",)]
    out = spark.createDataFrame(rows, "s string").select(
        parse_duration_hours("s").alias("h")).collect()
    got = [r.h for r in out]
    assert abs(got[0] - (5 + 32 / 60 + 10 / 3600)) < 1e-12
    assert got[1] == 0.75
    assert abs(got[2] - (1 + 5 / 60)) < 1e-12
    assert got[3] == 0.0 and got[4] is None and got[5] == 0.0


def test_gps_needs_exactly_two_numbers(spark):
    rows = [("18.5,73.8",), (" 18.5 , 73.8 ",), ("18.5",), ("1,2,3",), ("a,b",), ("nan,73",),
            (None,)]
    lat, lon = parse_gps("g")
    out = spark.createDataFrame(rows, "g string").select(lat.alias("a"), lon.alias("b")).collect()
    assert (out[0].a, out[0].b) == (18.5, 73.8)
    assert (out[1].a, out[1].b) == (18.5, 73.8)
    assert all(r.a is None and r.b is None for r in out[2:])


def test_numbers_and_clip(spark):
    rows = [(" 12.5 ",), ("1,234",), ("inf",), ("#VALUE!",), ("-3",)]
    out = spark.createDataFrame(rows, "s string").select(to_number("s").alias("x")).collect()
    assert [r.x for r in out] == [12.5, None, None, None, -3.0]
    df = spark.createDataFrame([(None,), (150.0,), (-1.0,), (50.0,)], "x double")
    got = [r.x for r in df.select(clip("x", 0.0, 100.0).alias("x")).collect()]
    assert got == [None, 100.0, 0.0, 50.0]


def test_make_model_and_calendar(spark):
    df = spark.createDataFrame([("Arvolt  Cargo 3W",), ("Solo",)], "m string")
    make, model = split_make_model("m")
    out = df.select(make.alias("a"), model.alias("b")).collect()
    assert (out[0].a, out[0].b) == ("Arvolt", "Cargo 3W")
    assert (out[1].a, out[1].b) == ("Solo", None)
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 6, 9, 0),), (None,)], "timestamp timestamp")
    cal = calendar_columns(ts).collect()
    assert (cal[0].day_of_week, cal[0].is_weekend, cal[0].is_peak, cal[0].hour) == (5, 1, 1, 9)
    assert (cal[1].is_weekend, cal[1].is_peak) == (0, 0)
