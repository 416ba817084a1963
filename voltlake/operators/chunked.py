"""Per-vehicle ordered windows that stay bounded when one vehicle is huge.

A plain ``Window.partitionBy(vehicle)`` puts a vehicle's whole history in
one task; a vehicle holding a large share of all telemetry then stalls the
job. Here each row first gets its exact 0-based position in the vehicle's
series from per-(vehicle, day) counts (a partially aggregated group-by and a
small window over days), then the series is cut into chunks of
``chunk_rows`` positions. A window over ``(vehicle, chunk)`` sees at most
``chunk_rows`` rows plus the few neighbouring rows its frame needs, which
are copied in as halo rows and dropped afterwards. Whole-series values
(first, last, count) come from grouped aggregates, and running fills carry
the last value of earlier chunks through a small per-chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000
CHUNK_CONF = "voltlake.series.chunkRows"


def chunk_rows_of(df: DataFrame) -> int:
    """Chunk size from the session (``voltlake.series.chunkRows``)."""
    return int(df.sparkSession.conf.get(CHUNK_CONF, str(DEFAULT_CHUNK_ROWS)))


def time_bucket(ts: str = "timestamp", nulls_last: bool = True) -> Column:
    """Day of ``ts``; untimed rows go to the bucket matching their sort place."""
    sentinel = F.lit("9999-12-31" if nulls_last else "0001-01-01").cast("date")
    return F.coalesce(F.to_date(F.col(ts)), sentinel)


def with_positions(df: DataFrame, key: str, order: Sequence[Column], bucket: Column) -> DataFrame:
    """Add ``position`` (0-based within ``key`` in ``order``) and ``series_rows``.

    ``bucket`` must not decrease along ``order`` (for example the date of the
    time column, with untimed rows given the bucket that sorts where they
    do); rows are numbered within their bucket and offset by the counts of
    earlier buckets.
    """
    staged = df.withColumn("__bucket", bucket)
    counts = staged.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    by_bucket = Window.partitionBy(key).orderBy("__bucket")
    offsets = counts.select(
        F.col(key).alias("__k"), F.col("__bucket").alias("__b"),
        F.coalesce(F.sum("__cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(Window.partitionBy(key)).alias("series_rows"))
    local = F.row_number().over(Window.partitionBy(key, "__bucket").orderBy(*order)) - 1
    cond = F.col(key).eqNullSafe(F.col("__k")) & (F.col("__bucket") == F.col("__b"))
    return (staged.withColumn("__local", local)
            .join(offsets, cond, "inner")
            .withColumn("position", (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__bucket", "__local", "__offset", "__k", "__b"))


def with_halo(df: DataFrame, before: int, after: int,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign ``chunk`` and copy rows within ``before``/``after`` positions of
    a chunk edge into the neighbouring chunk (``is_halo`` true)."""
    if before >= chunk_rows or after >= chunk_rows:
        raise ValueError("frame wider than a chunk")
    pos = F.col("position")
    own = pos.cast("long") / F.lit(chunk_rows)
    own = F.floor(own).cast("long")
    offset = pos - own * chunk_rows
    copies = F.array(
        F.struct(own.alias("chunk"), F.lit(False).alias("is_halo")),
        F.when(offset >= chunk_rows - before,
               F.struct((own + 1).alias("chunk"), F.lit(True).alias("is_halo"))),
        F.when(offset < after,
               F.struct((own - 1).alias("chunk"), F.lit(True).alias("is_halo"))))
    return (df.withColumn("__copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .select("*", "__copy.chunk", "__copy.is_halo").drop("__copy"))


def chunk_window(key: str) -> Window:
    return Window.partitionBy(key, "chunk").orderBy("position")


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_halo")).drop("chunk", "is_halo")


def with_series_ends(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Add ``{col}__first`` and ``{col}__last`` (by position) of each key."""
    aggs = []
    for c in cols:
        aggs += [F.min_by(c, "position").alias(f"{c}__first"),
                 F.max_by(c, "position").alias(f"{c}__last")]
    ends = df.groupBy(F.col(key).alias("__ek")).agg(*aggs)
    return df.join(ends, F.col(key).eqNullSafe(F.col("__ek")), "left").drop("__ek")


def fill_forward_backward(df: DataFrame, key: str, cols: Sequence[str],
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Forward fill, then backward fill, of ``cols`` along ``position``.

    Within a chunk a running ``last(ignorenulls)`` fills locally; the value
    carried into a chunk is the last non-null value of earlier chunks (and,
    backwards, the first of later chunks), found on a small per-chunk table.
    """
    staged = df.withColumn("chunk", F.floor(F.col("position") / F.lit(chunk_rows)).cast("long"))
    w = Window.partitionBy(key, "chunk").orderBy("position")
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    rev = Window.partitionBy(key, "chunk").orderBy(F.col("position").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select("*", *[F.last(c, ignorenulls=True).over(fwd).alias(f"{c}__f")
                                 for c in cols],
                          *[F.last(c, ignorenulls=True).over(rev).alias(f"{c}__b")
                            for c in cols])
    ends = staged.groupBy(key, "chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("position"))).alias(f"{c}__tail")
          for c in cols],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("position"))).alias(f"{c}__head")
          for c in cols])
    over = Window.partitionBy(key).orderBy("chunk")
    carry = ends.select(
        key, "chunk",
        *[F.last(f"{c}__tail", ignorenulls=True).over(
            over.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{c}__in") for c in cols],
        *[F.first(f"{c}__head", ignorenulls=True).over(
            over.rowsBetween(1, Window.unboundedFollowing)).alias(f"{c}__out") for c in cols])
    joined = local.join(carry, [key, "chunk"], "left")
    filled = {}
    for c in cols:
        forward = F.coalesce(F.col(f"{c}__f"), F.col(f"{c}__in"))
        backward = F.coalesce(F.col(f"{c}__b"), F.col(f"{c}__out"))
        filled[c] = F.coalesce(forward, backward)
    drop = [f"{c}__{s}" for c in cols for s in ("f", "b", "in", "out")] + ["chunk"]
    return joined.withColumns(filled).drop(*drop)
