"""Written tables: versions, reruns and stopped runs."""

import os

from pyspark.sql import functions as F

from voltlake.operators.sampling import sample_rows
from voltlake.plans import fleet


def rows(df):
    return sorted(map(str, df.collect()))


def test_registry_is_merged_in_place_once(spark, small_dir, tmp_path):
    table = str(tmp_path / "registry")
    merged = fleet.upsert_fleet_registry(spark, small_dir, table)
    assert rows(merged) == rows(fleet.upsert_fleet_registry(spark, small_dir))
    assert rows(fleet.upsert_fleet_registry(spark, small_dir, table)) == rows(merged)
    assert sorted(os.listdir(table)) == ["version-1", "version-2"]


def test_sample_equals_the_first_rows_by_hash(spark):
    table = spark.range(20_000)
    for n in (0, 10, 5000, 30_000):
        found = {r["id"] for r in sample_rows(table, n, 7, ["id"]).collect()}
        wanted = table.orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(n).collect()
        assert found == {r["id"] for r in wanted}
