"""A trained fault classifier gives streams and batches the same diagnosis."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from voltlake.plans.models import FaultModel, diagnose_with_model
from voltlake.sources.schemas import PACKETS
from voltlake.streaming.packets import diagnose_stream, read_packet_stream


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Trained on made-up alerts: hot or empty batteries are critical."""
    alerts = spark.range(600).select(
        (F.col("id") % 100).cast("double").alias("soc"), (F.col("id") % 7 * 5 + 40.0).alias("battery_voltage"),
        (F.col("id") % 61).cast("double").alias("battery_temp"), (F.col("id") % 90).cast("double").alias("speed"))
    alerts = alerts.withColumn("label", ((F.col("battery_temp") > 45) | (F.col("soc") < 10)).cast("int"))
    learner = RandomForestClassifier(numTrees=15, maxDepth=6, seed=1, featuresCol="features",
                                     labelCol="label_d", weightCol="w")
    path = str(tmp_path_factory.mktemp("fault") / "model")
    FaultModel.fit(alerts, learner).save(path)
    return FaultModel.load(spark, path)


def packets(spark, ids):
    start = datetime(2024, 1, 1)
    rows = [(k, f"AB{k % 3}", "m", start, start + timedelta(minutes=k), float(k * 7 % 130), 60.0, None,
             float(k * 11 % 70), None, None, None, 10.0, None) for k in ids]
    return spark.createDataFrame(rows, PACKETS)


def test_stream_equals_batch_across_a_restart(spark, model, tmp_path):
    registry = spark.createDataFrame([("AB0", 90.0), ("AB1", 70.0)], "id string, soh double")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for ids in (range(0, 50), range(40, 100)):  # ten packets arrive twice
        packets(spark, ids).coalesce(1).write.mode("append").parquet(feed)
        diagnose_stream(read_packet_stream(spark, feed), registry, out, str(tmp_path / "checkpoint"),
                        assess=model.assess).awaitTermination()
    streamed = spark.read.parquet(os.path.join(out, "diagnosis")).drop("batch")
    batch = diagnose_with_model(packets(spark, range(100)), registry, model)
    assert sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 100 - batch.count() > 0


def test_diagnosis_follows_the_probability(spark, model):
    registry = spark.createDataFrame([("AB0", 90.0), ("AB1", 70.0)], "id string, soh double")
    rows = diagnose_with_model(packets(spark, range(100)), registry, model).collect()
    for r in rows:
        assert r["is_critical"] == (r["p_critical"] >= 0.5)
        assert (r["mode"] == "maintenance") == (r["is_critical"] and r["soh"] is not None)
        if r["soh"] is not None:
            penalty = 35 if r["is_critical"] else 15 * r["p_critical"]
            assert r["score"] == pytest.approx(0.65 * r["soh"] + 35 - penalty, abs=0.051)
    assert {r["is_critical"] for r in rows} == {True, False}
