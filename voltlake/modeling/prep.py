"""Vehicle splits and train-only imputation and scaling.

Fitted statistics are one-row DataFrames joined back by broadcast, so the
same fit applies to train, validation, test and scoring rows, and can be
saved beside a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.quantiles import exact_percentiles
from voltlake.operators.sampling import rank_mod_split


def vehicle_split(df: DataFrame, key: str, test_mod: int = 4,
                  val_mod: int | None = None) -> DataFrame:
    """Add ``split``: keys ranked 0-based in code-point order, rank mod 5 =
    ``test_mod`` is test (``val_mod`` validation), the rest train."""
    return rank_mod_split(df, key, test_mod, val_mod)


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact medians (0 for an all-null column), then mean and population
    std after imputation (std 0 read as 1), all from training rows."""
    halves = exact_percentiles(train.select(*[F.col(c).cast("double") for c in cols]), cols, [0.5])
    medians = halves.select(*[F.coalesce(F.col(c)[0], F.lit(0.0)).alias(f"{c}__median") for c in cols])
    imputed = train.crossJoin(F.broadcast(medians)).select(
        *[F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median")).alias(c) for c in cols])
    moments = imputed.agg(*[F.avg(c).alias(f"{c}__mean") for c in cols],
                          *[F.stddev_pop(c).alias(f"{c}__std") for c in cols])
    std_fix = [F.when(F.coalesce(F.col(f"{c}__std"), F.lit(0.0)) == 0, 1.0)
               .otherwise(F.col(f"{c}__std")).alias(f"{c}__std") for c in cols]
    return medians.crossJoin(moments).select(
        *[f"{c}__median" for c in cols], *[f"{c}__mean" for c in cols], *std_fix)


def apply_scaler(df: DataFrame, stats: DataFrame, cols: Sequence[str],
                 scale: bool = True) -> DataFrame:
    """Impute with the fitted medians and (optionally) standardise."""
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median"))
        out[c] = (x - F.col(f"{c}__mean")) / F.col(f"{c}__std") if scale else x
    drop = [f"{c}__{s}" for c in cols for s in ("median", "mean", "std")]
    return joined.withColumns(out).drop(*drop)


def unscale(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inverse of standardisation: back to the imputed values."""
    joined = df.crossJoin(F.broadcast(stats))
    out = {c: F.col(c) * F.col(f"{c}__std") + F.col(f"{c}__mean") for c in cols}
    drop = [f"{c}__{s}" for c in cols for s in ("median", "mean", "std")]
    return joined.withColumns(out).drop(*drop)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid="keep").transform(df)


def prepare(df: DataFrame, stats: DataFrame, cols: Sequence[str],
            out: str = "features") -> DataFrame:
    """Add the imputed, standardised feature vector ``out`` while keeping
    every original column (keys that are also features stay unscaled)."""
    copies = df.select("*", *[F.col(c).alias(f"__x_{i}") for i, c in enumerate(cols)])
    names = [f"__x_{i}" for i in range(len(cols))]
    renamed = stats.select(*[F.col(f"{c}__{s}").alias(f"__x_{i}__{s}")
                             for i, c in enumerate(cols) for s in ("median", "mean", "std")])
    scaled = apply_scaler(copies, renamed, names)
    return assemble(scaled, names, out).drop(*names)
