"""Global positions, tree samples, unknown values and files with other headers."""

from pyspark.sql import functions as F

from voltlake.modeling.isolation import HASH_RANGE, sampling_threshold
from voltlake.operators import fleet
from voltlake.operators.sampling import with_row_index
from voltlake.sources.feeds import read_report_csv


def test_every_position_once_on_wide_rows(spark):
    n = 400_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 200).alias("pad"))
    reuse = "spark.sql.exchange.reuse"
    for value in ("true", "false"):
        spark.conf.set(reuse, value)
        found = with_row_index(rows, [F.col("key")]).agg(
            F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(found) == (n, n, 0, n - 1)
    spark.conf.unset(reuse)


def test_tree_samples_do_not_vanish_on_large_tables():
    for rows in (10, 10**6, 10**9, 10**12):
        expected = rows * sampling_threshold(rows, 256) / HASH_RANGE
        assert min(rows, 256) <= expected <= max(770, min(rows, 770))


def test_unknown_cycles_give_no_invented_values(spark):
    registry = spark.createDataFrame(
        [("A", None, None, None, None)],
        "id string, charge_cycle_count int, mileage double, battery_temp double, current double")
    row = fleet.cold_start(registry).first().asDict()
    assert row.pop("id") == "A" and set(row.values()) == {0}


def test_report_files_line_up_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("vehicle_no,soc\nAB1,50\n")
    (tmp_path / "b.csv").write_text("soc,vehicle_no\n60,AB2\n")
    rows = read_report_csv(spark, str(tmp_path), "alert_reports").select("vehicle_no", "soc").collect()
    assert sorted(map(tuple, rows)) == [("AB1", "50"), ("AB2", "60")]
