"""Generic table operators: keyed de-duplication, category codes, capping.

These are the building blocks every feed-cleaning job composes. They are
written so the heavy side never leaves the executors: de-duplication is a
hash aggregate with map-side combine, fitted statistics are one-row tables
joined back by broadcast, and dictionaries are small tables joined under
adaptive execution's size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import clip
from voltlake.operators.quantiles import exact_percentiles


def keep_one_per_key(df: DataFrame, keys: Sequence[str],
                     order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the smallest (``first``) or largest (``last``) by
    ``order``, which must end in a unique tie-breaker; a null order value
    counts as the smallest.

    Written as a ``row_number() == 1`` filter: Spark plans it with a
    per-partition group limit before the shuffle (duplicates are combined
    map-side), and because no column is packed into an aggregate buffer the
    scan still reads only the columns later steps use. Null keys group
    together, as the null-equals-null rule asks.
    """
    if keep == "first":
        sort = [F.col(c).asc_nulls_first() for c in order]
    else:
        sort = [F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def category_codes(df: DataFrame, columns: dict[str, str],
                   missing: str = "Unknown") -> tuple[DataFrame, DataFrame]:
    """Add 0-based codes in code-point order of each column's distinct values.

    Null reads as ``missing``. Returns the coded table and the dictionary
    ``(column, value, code)`` so the same codes can be reused at scoring
    time. The dictionary is computed with one distinct aggregate over all
    coded columns; each join back is left to adaptive execution, which
    broadcasts it only when its measured size is under the threshold.
    """
    if not columns:
        return df, None
    stacked = (df.select(F.explode(F.array(*[
        F.struct(F.lit(src).alias("column"),
                 F.coalesce(F.col(src), F.lit(missing)).alias("value"))
        for src in columns])).alias("e")).select("e.*").distinct())
    dictionary = stacked.withColumn(
        "code", (F.row_number().over(
            Window.partitionBy("column").orderBy("value")) - 1).cast("int"))
    out = df
    for src, code_col in columns.items():
        key = f"__value_{src}"
        d = (dictionary.filter(F.col("column") == src)
             .select(F.col("value").alias(key), F.col("code").alias(code_col)))
        out = (out.join(d, F.coalesce(F.col(src), F.lit(missing)) == F.col(key),
                        "left").drop(key))
    return out, dictionary


def quartile_bounds(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                    method: str = "exact", accuracy: int = 10000) -> DataFrame:
    """One-row table of ``{col}__lo`` / ``{col}__hi`` = Q1 - k·IQR, Q3 + k·IQR.

    ``exact`` uses whole-table linearly interpolated quartiles of non-null
    values; ``approx`` uses Spark's quantile sketch, whose rank error is
    1/accuracy and whose memory does not grow with distinct values.
    """
    if method == "exact":
        quart = exact_percentiles(df, cols, [0.25, 0.75])
    else:
        quart = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in cols])
    out = []
    for c in cols:
        q1, q3 = F.col(c)[0], F.col(c)[1]
        out += [(q1 - k * (q3 - q1)).alias(f"{c}__lo"),
                (q3 + k * (q3 - q1)).alias(f"{c}__hi")]
    return quart.select(*out)


def apply_bounds(df: DataFrame, bounds: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cap (not drop) each column at its fitted bounds; nulls stay null.

    ``bounds`` is a single row, so it is broadcast to every task.
    """
    joined = df.crossJoin(F.broadcast(bounds))
    capped = joined.withColumns({
        c: clip(F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")) for c in cols})
    return capped.drop(*[f"{c}__{s}" for c in cols for s in ("lo", "hi")])


def capping_report(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """What capping at the quartile bounds changes, one row per column.

    Values that lie on their bound are not counted. A column without values
    keeps its row, with counts 0.
    """
    quartiles = exact_percentiles(df, cols, [0.25, 0.75]).withColumnsRenamed(
        {c: f"{c}__quartiles" for c in cols})
    fitted = df.agg(*[F.struct(F.count(c).alias("values"), F.avg(c).alias("mean"))
                      .alias(f"{c}__fit") for c in cols]).crossJoin(quartiles)

    def row(c: str) -> Column:
        fit = F.col(f"{c}__fit")
        q1, q3 = F.col(f"{c}__quartiles")[0], F.col(f"{c}__quartiles")[1]
        low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)

        def slack(bound: Column) -> Column:
            return 1e-9 * F.greatest(F.lit(1.0), F.abs(bound))

        below = F.count_if(F.col(c) < low - slack(low))
        above = F.count_if(F.col(c) > high + slack(high))
        values = F.coalesce(F.max(fit["values"]), F.lit(0))
        return F.struct(
            F.lit(c).alias("measure"), values.alias("values"), F.max(q1).alias("q1"),
            F.max(q3).alias("q3"), F.max(low).alias("low"), F.max(high).alias("high"),
            below.alias("capped_low"), above.alias("capped_high"),
            F.try_divide(100.0 * (below + above), values).alias("capped_pct"),
            F.max(fit["mean"]).alias("mean_before"),
            F.avg(clip(c, low, high)).alias("mean_after"))

    return (df.crossJoin(F.broadcast(fitted))
            .agg(F.array(*[row(c) for c in cols]).alias("rows")).select(F.inline("rows")))


def cap_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                 method: str = "exact") -> DataFrame:
    """Fit quartile bounds on ``df`` and cap its columns with them."""
    return apply_bounds(df, quartile_bounds(df, cols, k, method), cols)


def keep_in_range(col: str, lo: float, hi: float) -> Column:
    """Row filter that keeps nulls and values within inclusive bounds."""
    c = F.col(col)
    return c.isNull() | c.between(lo, hi)
