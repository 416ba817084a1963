import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltlake.operators import chunked
from voltlake.plans import analysis, features


def _frame(df):
    pdf = df.toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: str(v.tolist() if hasattr(v, "tolist") else v))
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


@pytest.mark.parametrize("job", [features.soh_history_features, features.daily_telemetry_rollup,
                                 analysis.decompose_trend, analysis.make_sequences,
                                 features.soc_training_table])
def test_series_jobs_do_not_depend_on_chunk_size(spark, small_dir, job):
    whole = _frame(job(spark, small_dir))
    spark.conf.set(chunked.CHUNK_CONF, "25")
    try:
        split = _frame(job(spark, small_dir))
    finally:
        spark.conf.unset(chunked.CHUNK_CONF)
    pd.testing.assert_frame_equal(whole, split, check_exact=False, rtol=1e-9, atol=1e-9)


def test_positions_and_halo(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("A", t0 + dt.timedelta(hours=h), f"{h:04d}") for h in range(60)]
    rows += [("A", None, "zzzz"), (None, t0, "n001"), ("B", t0, "b001")]
    df = spark.createDataFrame(rows, "k string, timestamp timestamp, record_id string")
    order = [F.col("timestamp").asc_nulls_last(), F.col("record_id")]
    pos = chunked.with_positions(df, "k", order, chunked.time_bucket()).toPandas()
    a = pos[pos.k == "A"].sort_values("position")
    assert a.position.tolist() == list(range(61))
    assert a.record_id.iloc[-1] == "zzzz" and (a.series_rows == 61).all()
    assert pos[pos.k.isna()].position.tolist() == [0]
    spark_pos = chunked.with_positions(df, "k", order, chunked.time_bucket())
    halo = chunked.with_halo(spark_pos, before=3, after=2, chunk_rows=10).toPandas()
    own = halo[~halo.is_halo]
    assert len(own) == len(rows)
    a_halo = halo[(halo.k == "A") & halo.is_halo]
    assert sorted(a_halo[a_halo.chunk == 1].position) == [7, 8, 9, 20, 21]
