"""Per-vehicle series expressions built on window frames.

Every function returns a ``Column`` over a window ordered within one
vehicle, so several features share one shuffle and one sort. Frames count
rows, not time. Filters such as Savitzky-Golay are exact linear
combinations of ``lag``/``lead`` values with coefficients derived from the
window length and polynomial degree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EPS = 1e-6


@lru_cache(maxsize=None)
def polynomial_hat_matrix(window: int, degree: int) -> tuple[tuple[float, ...], ...]:
    """Row ``q`` gives the least-squares polynomial fit at position ``q`` of
    a ``window``-point segment (Savitzky and Golay, 1964). The middle row is
    the interior filter; the other rows evaluate the end-window fit, which is
    how the edges of the series are smoothed."""
    x = np.arange(window, dtype=float) - (window - 1) / 2.0
    design = np.vander(x, degree + 1, increasing=True)
    hat = design @ np.linalg.pinv(design)
    return tuple(tuple(float(v) for v in row) for row in hat)


def savgol(value: str, position: Column, rows: Column, w: WindowSpec,
           window: int, degree: int) -> Column:
    """Savitzky-Golay smoothing by row position, with end-window edges.

    ``position`` is the 0-based row index and ``rows`` the row count of the
    series; callers apply this only when ``rows >= window``. The values
    within ``window - 1`` rows either side are gathered by one sliding frame;
    row ``q`` of the hat matrix then weights the window that holds the row
    (the centred one inside the series, the first or last at the edges).
    """
    half = window // 2
    span = window - 1
    hat = polynomial_hat_matrix(window, degree)
    flat = F.array(*[F.lit(v) for row in hat for v in row])
    around = F.collect_list(value).over(w.rowsBetween(-span, span))
    missing_left = F.greatest(F.lit(span) - position, F.lit(0))
    q = (F.when(position < half, position)
         .when(position > rows - 1 - half, position - (rows - window))
         .otherwise(F.lit(half)))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(window - 1)), F.lit(0.0),
        lambda acc, j: acc
        + F.element_at(flat, (q * window + j + 1).cast("int"))
        * F.try_element_at(around, (j - q + span - missing_left + 1).cast("int")))


def ewm_recursive(values: Column, alpha: float) -> Column:
    """Unadjusted exponential mean of an oldest-first array: e1 = x1,
    ek = a·xk + (1-a)·e(k-1)."""
    return F.aggregate(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
                       F.element_at(values, 1),
                       lambda e, v: F.lit(alpha) * v + F.lit(1 - alpha) * e)


def ewm_adjusted(values: Column, alpha: float) -> Column:
    """Adjusted exponential mean of an oldest-first array: weights (1-a)^k for
    the value k rows back, normalised to sum 1."""
    n = F.size(values)
    decay = F.lit(1 - alpha)

    def weight(i):
        return F.pow(decay, n - i)

    num = F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0),
                      lambda acc, i: acc + weight(i) * F.element_at(values, i))
    den = F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0),
                      lambda acc, i: acc + weight(i))
    return num / den


def ewm_horizon(alpha: float, tolerance: float = 1e-15) -> int:
    """Rows after which exponential weights fall below ``tolerance``; frames
    longer than this change the result by less than the tolerance."""
    return int(np.ceil(np.log(tolerance) / np.log(1 - alpha))) + 1


def average_rank_ratio(value: str, w_ordered: WindowSpec, w_ties: WindowSpec,
                       rows: Column) -> Column:
    """Average 1-based rank of ties divided by the row count."""
    return (F.rank().over(w_ordered) + (F.count(F.lit(1)).over(w_ties) - 1) / 2.0) / rows


def gradient(y: str, x: str, w: WindowSpec, rows: Column) -> Column:
    """Second-order central difference on uneven spacing, one-sided ends."""
    yp, yn = F.lag(y, 1).over(w), F.lead(y, 1).over(w)
    xp, xn = F.lag(x, 1).over(w), F.lead(x, 1).over(w)
    a = F.col(x) - xp
    b = xn - F.col(x)
    interior = (a * a * yn + (b * b - a * a) * F.col(y) - b * b * yp) / (a * b * (a + b))
    first = (yn - F.col(y)) / (xn - F.col(x))
    last = (F.col(y) - yp) / (F.col(x) - xp)
    return (F.when(rows < 2, F.lit(None).cast("double"))
            .when(yp.isNull(), first).when(yn.isNull(), last).otherwise(interior))
