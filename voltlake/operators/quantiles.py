"""Exact percentiles of whole columns without gathering a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import clip

ACCURACY = 10_000  # a sketch errs by at most 1/ACCURACY of the ranks
MARGIN = 3 / ACCURACY  # share of the ranks on either side of a percentile that is looked at
SMALL = 2 * ACCURACY  # values below which a margin could miss a neighbouring value


def exact_percentiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float],
                      by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated percentiles of the non-null values of each column, one
    row for the table or for each group of ``by``. Every column holds an array in
    the order of ``shares``; it is null for a column without values.

    A sketch first brackets each percentile. Values outside the bracket then count
    as its ends, which leaves the percentile as it is, so the exact aggregate holds
    only the few values inside.
    """
    shares = list(shares)
    ordered = sorted(shares)
    edges = [min(1.0, max(0.0, share + side)) for share in ordered for side in (-MARGIN, MARGIN)]
    sketch = df.groupBy(*by).agg(*[F.struct(
        F.count(c).alias("n"),
        F.percentile_approx(c, edges, ACCURACY).alias("edges")).alias(f"{c}__sketch") for c in cols])

    def bracketed(c: str) -> Column:
        found, value = F.col(f"{c}__sketch"), F.col(c)
        near = clip(value, found["edges"][0], found["edges"][len(edges) - 1])
        for k in range(1, len(edges) - 1, 2):
            between = (value > found["edges"][k]) & (value < found["edges"][k + 1])
            near = F.when(between, found["edges"][k]).otherwise(near)
        return F.when(found["n"] < SMALL, value).otherwise(near)

    if by:
        keys = {name: f"{name}__group" for name in by}
        same = [F.col(name).eqNullSafe(F.col(key)) for name, key in keys.items()]
        rows = df.select(*by, *cols).join(sketch.withColumnsRenamed(keys), same)
    else:
        rows = df.select(*cols).crossJoin(F.broadcast(sketch))
    return rows.groupBy(*by).agg(*[
        F.percentile(bracketed(c), F.array(*map(F.lit, shares))).alias(c) for c in cols])
