"""Null-preserving column expressions used by every cleaning operator.

All functions return ``Column`` expressions built from Spark built-ins, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that mean "missing" in the exports; matched exactly and
# case-sensitively.
SENTINELS = ["-", "N/A", "n/a", "NA", "nan", "null", "None", "", " "]

# Formats of report timestamps, tried in this order; ISO text is the last
# resort (month names match in any case).
REPORT_TIME_FORMATS = [
    "d-MMM-yyyy, HH:mm:ss",
    "d-MMM-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "d/M/yyyy HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_sentinels(col: Column | str) -> Column:
    """Sentinel text becomes null; any other value (and null) is kept."""
    c = _c(col)
    return F.when(~c.isin(SENTINELS), c)


def finite(col: Column | str) -> Column:
    """NaN and infinities become null."""
    c = _c(col)
    return F.when(~(F.isnan(c) | c.isin(float("inf"), float("-inf"))), c)


def to_number(col: Column | str) -> Column:
    """Text to a finite double; padding is ignored, anything else is null."""
    return finite(F.trim(_c(col)).try_cast("double"))


def normalize_id(col: Column | str) -> Column:
    """Upper-case an identifier and remove all white space."""
    return F.upper(F.regexp_replace(_c(col), r"\s+", ""))


def parse_iso_time(col: Column | str) -> Column:
    """ISO-8601 text (``Z`` or an offset, with or without fractions) as UTC."""
    return F.try_to_timestamp(_c(col))


def parse_report_time(col: Column | str) -> Column:
    """Report timestamps: the first format that parses, per row."""
    c = _c(col)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f))
                        for f in REPORT_TIME_FORMATS], F.try_to_timestamp(c))


def parse_duration_hours(col: Column | str) -> Column:
    """``05h 32m 10s`` as hours; missing parts count 0, junk gives 0."""
    c = _c(col)

    def part(unit: str) -> Column:
        txt = F.regexp_extract(c, r"(\d+)\s*" + unit, 1)
        return F.coalesce(F.when(txt != "", txt.cast("double")), F.lit(0.0))

    return F.when(c.isNotNull(),
                  part("h") + part("m") / 60.0 + part("s") / 3600.0)


def parse_gps(col: Column | str) -> tuple[Column, Column]:
    """``lat,lon`` text: exactly two finite numeric parts, else both null."""
    parts = F.split(F.trim(_c(col)), ",")
    lat = to_number(F.get(parts, 0))
    lon = to_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def split_make_model(col: Column | str) -> tuple[Column, Column]:
    """Split ``Make Model`` at the first space; both parts trimmed."""
    parts = F.split(_c(col), " ", 2)
    return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))


def calendar_columns(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """hour, day_of_week (Monday 0), month, is_weekend and is_peak."""
    t = F.col(ts)
    hour = F.hour(t)
    dow = F.weekday(t)
    return df.withColumns({
        "hour": hour,
        "day_of_week": dow,
        "month": F.month(t),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_peak": F.when(hour.between(8, 10) | hour.between(17, 20), 1)
                    .otherwise(0),
    })


def clip(col: Column | str, lo=None, hi=None) -> Column:
    """Null-preserving clip; a null bound leaves that side open.

    ``greatest``/``least`` skip null arguments, so a null bound is ignored;
    the outer ``when`` keeps a null value null instead of turning it into a
    bound.
    """
    c = _c(col)
    out = c
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(c.isNotNull(), out)


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(_c(col), digits)
