import math

from pyspark.sql import functions as F

from voltlake.plans import analysis


def test_vehicle_split_is_disjoint_and_sized(spark, mid_dir):
    splits = analysis.split_by_vehicle(spark, mid_dir)
    assert analysis.split_overlap(splits).count() == 0
    pdf = splits.toPandas()
    v = len(pdf)
    counts = pdf.split.value_counts().to_dict()
    assert counts.get("train", 0) == math.floor(0.6 * v)
    assert counts.get("validation", 0) == math.floor(0.2 * v)
    assert sum(counts.values()) == v
    again = analysis.split_by_vehicle(spark, mid_dir).toPandas()
    assert again.sort_values("chassis_no").split.tolist() == pdf.sort_values("chassis_no").split.tolist()


def test_stratified_split_counts(spark, mid_dir):
    pdf = analysis.split_train_test_rows(spark, mid_dir).toPandas()
    for _, g in pdf.groupby("label"):
        assert abs((g.split == "test").sum() - round(0.2 * len(g))) <= 1
