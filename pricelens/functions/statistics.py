"""Correlation, least squares and significance as Spark aggregates and expressions."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from pricelens.functions import ColumnOrName, as_column

# Means of equal prices can differ by floating-point error, so values within this range are treated as constant.
CONSTANT_TOLERANCE = 1e-9

# Correlations this close to 1 or -1 are treated as perfect to allow for floating-point error.
_PERFECT_CORRELATION = 1 - 1e-15


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variation(col: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return an aggregate that checks whether the range of values exceeds `CONSTANT_TOLERANCE`."""
    return (
        _apply_window(F.max(col), window) - _apply_window(F.min(col), window)
        > CONSTANT_TOLERANCE
    )


def pearson_r(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a Pearson correlation aggregate. Expects non-null pairs; null if n < 3 or either column is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        (count(x) >= 3) & has_variation(x) & has_variation(y),
        when(F.abs(r) > _PERFECT_CORRELATION, signum(r)).otherwise(r),
    )


def least_squares(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return OLS slope and intercept aggregates for y on x. Expects non-null pairs; both are null if x is constant."""
    raw_slope = try_divide(
        _apply_window(covar_pop(x, y), window), _apply_window(var_pop(x), window)
    )
    slope = when(
        has_variation(x, window),
        when(has_variation(y, window), raw_slope).otherwise(0.0),
    )
    return slope, _apply_window(avg(y), window) - slope * _apply_window(avg(x), window)


def correlation_p_value(r: ColumnOrName, n_pairs: ColumnOrName) -> Column:
    """Return the two-sided p-value of a Pearson correlation under Student's t with `n_pairs - 2` degrees of freedom.

    For integer degrees of freedom the distribution is a finite series in `1 - r**2` (Abramowitz and Stegun,
    26.7.3 and 26.7.4), evaluated with Horner's method. This takes about `n_pairs / 2` steps, which suits time series.
    """
    abs_r = F.abs(r)
    dof = as_column(n_pairs) - 2
    unexplained_variance = (1 - abs_r) * (1 + abs_r)
    horner_sum = F.aggregate(
        sequence(dof - 2, lit(2), lit(-2)),
        lit(1.0),
        lambda acc, k: 1 + acc * unexplained_variance * (k - 1) / k,
    )
    series_sum = when(dof >= 4, horner_sum).when(dof >= 2, 1.0).when(dof == 1, 0.0)
    odd_dof_prob = (asin(abs_r) + abs_r * sqrt(unexplained_variance) * series_sum) / (
        math.pi / 2
    )
    central_prob = when(dof % 2 == 0, abs_r * series_sum).otherwise(odd_dof_prob)
    return when(abs_r.isNotNull() & (dof > 0), greatest(1 - central_prob, lit(0.0)))
