"""One large JSON array is read by several tasks, record for record."""

import json
import random

import pytest

from voltlake.sources.feeds import read_json_array, split_json_array

#: Values made up to look like the punctuation that separates records.
HARD = ['}', '{', '"', '\\', '\\"', '},{', '"}', '\\\\"}', '[]', "a\nb\r\n\tc", "é 日本 😀  ", "", " ", "x" * 30_000,
        '{"a": "}"}', "\\u007d", ",", "]"]


def write(path, records, **style):
    path.write_text(json.dumps(records, **style), encoding="utf-8")
    return str(path)


@pytest.fixture
def small_blocks(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5000")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("style", [{}, {"indent": 3}, {"ensure_ascii": False, "separators": (",", ":")}])
def test_every_record_is_read_as_written(spark, small_blocks, tmp_path, style):
    order = random.Random(3)
    records = [{"_id": {"$oid": str(k)}, "vs": order.choice(HARD), "deep": [{"a": {"b": [order.choice(HARD)]}}, {}],
                order.choice(HARD) or "k": k} for k in range(800)]
    path = write(tmp_path / "feed.json", records, **style)
    found = split_json_array(spark, path)
    assert spark.read.text(path, lineSep="}").rdd.getNumPartitions() > 5
    assert sorted((json.loads(r["record"]) for r in found.collect()), key=lambda r: int(r["_id"]["$oid"])) == records


def test_feed_columns(spark, tmp_path):
    record = {"cv": [3.1, None, 3.3], "dts": {"$date": "2024-01-01T00:00:00Z"}, "soc": 5, "_id": {"$oid": "a"},
              "other": 1, "ig": 1, "vs": None}
    path = write(tmp_path / "feed.json", [record, record, {"cv": []}, {}])
    rows = sorted(read_json_array(spark, path, "device_telemetry").collect(), key=str)
    assert len(rows) == 4
    full = [r for r in rows if r["_id"]]
    assert len(full) == 2 and full[0] == full[1]
    assert (full[0]["cv"], full[0]["soc"], full[0]["ig"], full[0]["dts"][0], full[0]["vs"], full[0]["cn"]) == (
        [3.1, None, 3.3], 5.0, 1, "2024-01-01T00:00:00Z", None, None)
    assert [r["cv"] for r in rows if not r["_id"]].count([]) == 1


def test_files_without_records(spark, tmp_path):
    for k, text in enumerate(["[]", " [ ]\n", "[1, \"}\", null]"]):
        (tmp_path / f"{k}.json").write_text(text)
    (tmp_path / "x.json").write_text('[{"a": 1}]')
    assert [r["record"] for r in split_json_array(spark, str(tmp_path)).collect()] == ['{"a": 1}']
