"""Exact percentiles equal Spark's own aggregate on ties, nulls and single values."""

import pytest
from pyspark.sql import functions as F

from voltlake.operators import quantiles
from voltlake.operators.quantiles import exact_percentiles

SHARES = [0.75, 0.0, 0.25, 0.5, 0.95, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(50_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 7 % 3).alias("g"),
        ((F.xxhash64("id") % 1_000_003) / 7.0).alias("wide"), (F.col("id") % 4).cast("double").alias("ties"),
        F.when(F.col("id") % 3 == 0, F.xxhash64("id", F.lit(1)) / 1e9).alias("gaps"),
        F.when(F.col("id") == 77, 5.0).alias("single"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") % 100 == 0, 9.0).otherwise(1.0).alias("mostly_one"))


@pytest.mark.parametrize("small", [0, quantiles.SMALL])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_equal_to_percentile(table, monkeypatch, small, by):
    monkeypatch.setattr(quantiles, "SMALL", small if small else 14_000)
    cols = [c for c in table.columns if c != "g"]
    plain = table.groupBy(*by).agg(*[F.percentile(c, F.array(*map(F.lit, SHARES))).alias(c) for c in cols])
    assert sorted(map(str, exact_percentiles(table, cols, SHARES, by).collect())) == sorted(
        map(str, plain.collect()))


def test_empty_table(table):
    assert exact_percentiles(table.limit(0), ["wide"], [0.5]).collect()[0]["wide"] is None
    assert exact_percentiles(table.limit(0), ["wide"], [0.5], ["g"]).collect() == []


def test_few_values_reach_the_exact_aggregate(table, monkeypatch):
    """Of 50,000 different values only those around the quartiles stay apart."""
    monkeypatch.setattr(quantiles.F, "percentile", lambda c, shares: F.count_distinct(c))
    assert table.select("wide").distinct().count() > 45_000
    assert exact_percentiles(table, ["wide"], [0.25, 0.75]).collect()[0]["wide"] < 200
