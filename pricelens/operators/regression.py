"""Exchange-rate pass-through: per-series linear regression of price on the lagged rate."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from pricelens.functions.statistics import least_squares, has_variation
from pricelens.operators.series import MIN_POINTS, build_lag_pairs

_FIT_COLUMNS = ("slope", "intercept", "r2", "mae")

# Enough bisection steps to narrow the slope interval to double precision.
_BISECTIONS = 56


def fitted_values(
    series: DataFrame, keys: Sequence[str] = (), lag: int = 1
) -> DataFrame:
    """Return each lag pair's actual and predicted price, with its series' OLS coefficients and in-sample metrics.

    A constant rate yields null coefficients. A constant price yields a perfect fit with zero slope.
    """
    window = Window.partitionBy(*keys)
    slope, intercept = least_squares("lagged_rate", "actual", window)
    residual = when(col("moves"), col("actual") - col("predicted")).when(
        isnotnull("slope"), 0.0
    )
    relative_mse = try_divide(
        avg(residual * residual).over(window),
        when(col("moves"), col("variance")).otherwise(1),
    )
    return (
        build_lag_pairs(series, keys, [lag])
        .withColumnRenamed("y", "actual")
        .withColumns(
            {
                "slope": slope,
                "intercept": intercept,
                "moves": has_variation("actual", window),
                "variance": var_pop("actual").over(window),
            }
        )
        .withColumn("predicted", expr("intercept + slope * lagged_rate"))
        .withColumns({"r2": 1 - relative_mse, "mae": avg(F.abs(residual)).over(window)})
        .select(*keys, "ds", "lagged_rate", "actual", "predicted", *_FIT_COLUMNS)
    )


def lagged_regression(
    series: DataFrame, keys: Sequence[str] = (), lag: int = 1, min_points: int = 0
) -> DataFrame:
    """Return one row of `fitted_values` coefficients and metrics per series with at least `min_points` rates."""
    fit_aggs = (F.max(name).alias(name) for name in _FIT_COLUMNS)
    fits = (
        fitted_values(series, keys, lag)
        .groupBy(*keys)
        .agg(count("*").alias("n_pairs"), *fit_aggs)
    )
    return fits.where(col("n_pairs") + lag >= min_points)


def fit_robust_regression(
    series: DataFrame,
    keys: Sequence[str] = (),
    lag: int = 1,
    min_pairs: int = MIN_POINTS,
) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression, robust to mistyped prices, per series with a varying rate.

    `least_squares_mae` is the error of the OLS fit on the same pairs, for comparison.
    """
    slope, intercept = least_squares("lagged_rate", "y")
    grouped_pairs = (
        build_lag_pairs(series, keys, [lag])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_pairs"),
            sort_array(collect_list(struct("ds", "lagged_rate", "y"))).alias("pairs"),
            struct(slope.alias("slope"), intercept.alias("intercept")).alias(
                "ordinary"
            ),
        )
        .where(f"n_pairs >= {min_pairs} AND ordinary.slope IS NOT NULL")
    )

    @pandas_udf("slope double, intercept double")
    def fit_lad(rates: pd.Series, prices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(least_absolute_line, rates, prices), columns=["slope", "intercept"]
        )

    mae_sql = "aggregate(pairs, 0D, (sum, p) -> sum + abs(p.y - {0}.intercept - {0}.slope * p.lagged_rate)) / n_pairs"
    return grouped_pairs.withColumn(
        "robust", fit_lad("pairs.lagged_rate", "pairs.y")
    ).select(
        *keys,
        "n_pairs",
        "robust.*",
        expr(mae_sql.format("robust")).alias("mae"),
        expr(mae_sql.format("ordinary")).alias("least_squares_mae"),
    )


def least_absolute_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that minimize the absolute error, using bisection on the slope.

    For a given slope the optimal intercept is the median residual, and the remaining error is convex in the slope:
    it decreases while the points above the line have a larger sum of `x` than those below.
    """
    x_centered, half = x - np.median(x), len(x) // 2
    # Any slope steeper than this bound has a larger error than a zero slope.
    high = 2 * np.abs(y - np.median(y)).sum() / np.abs(x_centered).sum()
    low = -high
    for _ in range(_BISECTIONS):
        slope = (low + high) / 2
        x_by_residual = x_centered[np.argsort(y - slope * x_centered)]
        if x_by_residual[-half:].sum() > x_by_residual[:half].sum():
            low = slope
        else:
            high = slope
    return slope, np.median(y - slope * x)
