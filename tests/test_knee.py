import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from voltlake.operators import knee


def _curve(spark, series):
    rows = []
    for vid, ys in series.items():
        for i, y in enumerate(ys):
            rows.append((vid, float(i * 2 + 1), float(y)))
    df = spark.createDataFrame(rows, "chassis_no string, charge_cycle_count double, s double")
    n = F.count(F.lit(1)).over(knee._whole())
    return df.select("chassis_no", "charge_cycle_count",
                     F.col("s").alias("smoothed_capacity"),
                     (F.row_number().over(knee._w("charge_cycle_count")) - 1).alias("position"),
                     n.alias("rows"))


def _brute_knee(x, y):
    n = len(x)
    best = None
    for i in range(20, n - 10):
        loss = 0.0
        for xs, ys in ((x[: i + 1], y[: i + 1]), (x[i:], y[i:])):
            coef = np.polyfit(xs, ys, 1)
            loss += float(((ys - np.polyval(coef, xs)) ** 2).sum())
        loss /= n
        if best is None or loss < best[0] * (1 - 1e-12):
            best = (loss, i)
    return best


def test_knee_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    series = {}
    for v in range(6):
        n = 40 + 15 * v
        k = int(n * 0.6)
        base = np.concatenate([1 - 0.0005 * np.arange(k), 1 - 0.0005 * k - 0.004 * np.arange(n - k)])
        series[f"V{v}"] = np.minimum.accumulate(base + rng.normal(0, 1e-4, n))
    series["SHORT"] = np.linspace(1, 0.9, 39)
    got = knee.detect_knee(_curve(spark, series)).toPandas().set_index("chassis_no")
    assert "SHORT" not in got.index
    for vid, ys in series.items():
        if len(ys) < 40:
            continue
        x = np.arange(len(ys)) * 2 + 1.0
        loss, idx = _brute_knee(x, np.asarray(ys))
        assert got.loc[vid, "knee_index"] == idx
        assert abs(got.loc[vid, "knee_loss"] - loss) < 1e-9
        assert got.loc[vid, "n_cycles"] == len(ys)


def _sg(y, window, degree):
    n, h = len(y), window // 2
    out = np.empty(n)
    x = np.arange(window)
    for p in range(n):
        if p < h:
            seg, q = y[:window], p
        elif p > n - 1 - h:
            seg, q = y[n - window:], p - (n - window)
        else:
            seg, q = y[p - h:p + h + 1], h
        out[p] = np.polyval(np.polyfit(x, seg, degree), q)
    return out


def test_capacity_curve_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    sizes = {"A": 60, "B": 36, "C": 35, "D": 16, "E": 15, "F": 5}
    for vid, n in sizes.items():
        mpc = 100 - 0.05 * np.arange(n) + rng.normal(0, 0.5, n)
        for i in range(n):
            rows.append((vid, float(i * 3),
                         (pd.Timestamp("2024-01-01") + pd.Timedelta(hours=i)).to_pydatetime(),
                         f"{i:024x}", float(mpc[i])))
    # A repeated cycle: the later report wins.
    rows.append(("A", 0.0, pd.Timestamp("2024-02-01").to_pydatetime(), "f" * 24, 50.0))
    df = spark.createDataFrame(rows, "chassis_no string, charge_cycle_count double, "
                                     "timestamp timestamp, record_id string, miles_per_charge double")
    got = knee.capacity_curve(df).toPandas()
    for vid, n in sizes.items():
        pdf = [r for r in rows if r[0] == vid]
        pdf = pd.DataFrame(pdf, columns=["c", "cycle", "ts", "oid", "mpc"]).sort_values(
            ["cycle", "ts", "oid"]).groupby("cycle").tail(1).sort_values("cycle")
        m_all = len(pdf)
        pdf = pdf.iloc[30:] if m_all > 35 else pdf.iloc[10:] if m_all > 15 else pdf
        cap = (pdf.mpc / pdf.mpc.max()).to_numpy()
        m = len(cap)
        if m > 21:
            s = _sg(cap, 21, 3)
        elif m >= 6:
            s = pd.Series(cap).rolling(5, center=True, min_periods=1).mean().to_numpy()
        else:
            s = cap
        s = np.minimum.accumulate(s)
        mine = got[got.chassis_no == vid].sort_values("charge_cycle_count")
        assert len(mine) == m
        assert np.allclose(mine.smoothed_capacity.to_numpy(), s, atol=1e-12)
        assert (np.diff(mine.smoothed_capacity.to_numpy()) <= 1e-15).all()


def test_curvature_matches_numpy_gradient(spark):
    xs = np.array([1.0, 2.0, 4.0, 7.0, 8.0, 12.0, 13.0, 15.0, 16.0, 20.0, 21.0, 22.0, 25.0])
    ys = np.cos(xs / 10)
    rows = [("A", float(x), float(y)) for x, y in zip(xs, ys)] + [("B", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "chassis_no string, charge_cycle_count double, "
                                     "smoothed_capacity double")
    df = df.withColumn("rows", F.count(F.lit(1)).over(knee._whole()))
    got = knee.curvature(df).toPandas()
    a = got[got.chassis_no == "A"].sort_values("charge_cycle_count")
    d1 = np.gradient(ys, xs)
    assert np.allclose(a.d1.to_numpy(), d1)
    assert np.allclose(a.d2.to_numpy(), np.gradient(d1, xs))
    b = got[got.chassis_no == "B"].iloc[0]
    assert pd.isna(b.d1) and pd.isna(b.d2)


def test_results_survive_repartitioning(spark, small_dir):
    from voltlake.plans import knee as plans
    a = plans.detect_capacity_knee(spark, small_dir).toPandas().sort_values("chassis_no")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = plans.detect_capacity_knee(spark, small_dir).toPandas().sort_values("chassis_no")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
