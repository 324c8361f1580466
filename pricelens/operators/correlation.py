"""Lagged correlation tests of whether the exchange rate leads food prices, for any number of series at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
)

from pricelens.functions.statistics import correlation_p_value, least_squares, pearson_r
from pricelens.operators.frames import add_placeholder_rows
from pricelens.operators.ordering import add_row_number
from pricelens.operators.series import (
    MIN_POINTS,
    build_lag_pairs,
    price_series,
    filter_points_with_rate,
)

LAGS = range(7)
TREND_LINE_LAGS = range(4)

# Round correlations to this many decimals before comparing, so floating-point noise cannot break a tie.
_CORRELATION_DECIMALS = 9


def pearson_test(
    pairs: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str] = (),
    alpha: float = 0.05,
    **aggregates: Column
) -> DataFrame:
    """Compute the count, Pearson's r, two-sided p-value and any extra aggregates per group of complete pairs.

    With fewer than three pairs or a constant variable, r is null and the result is not significant.
    """
    extra_aggs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        pairs.groupBy(*keys)
        .agg(count(x).alias("n_pairs"), *extra_aggs, pearson_r(x, y).alias("r"))
        .withColumn("p_value", correlation_p_value("r", "n_pairs"))
        .withColumn("significant", coalesce(col("p_value") < alpha, lit(False)))
    )


def _build_lag_pairs(
    series: DataFrame, keys: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Call `build_lag_pairs`. For a single series (no keys), add placeholder rows so lags without pairs are reported."""
    pairs = build_lag_pairs(series, keys, lags)
    return pairs if keys else add_placeholder_rows(pairs, "lag_steps", lags)


def lag_correlation(
    series: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
    min_points: int = 0,
) -> DataFrame:
    """Test the correlation of price with the lagged rate, per lag and series with at least `min_points` rates."""
    correlations = pearson_test(
        _build_lag_pairs(series, keys, lags), "lagged_rate", "y", [*keys, "lag_steps"]
    )
    return correlations.filter(col("n_pairs") + col("lag_steps") >= min_points)


def mark_strongest_lag(correlations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `is_strongest`, flagging the lag with the largest absolute r per series. Ties go to the shortest lag."""
    abs_r = F.round(F.abs("r"), _CORRELATION_DECIMALS)
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(abs_r.desc_nulls_last(), "lag_steps")
    )
    return correlations.withColumn("is_strongest", (rank == 1) & isnotnull("r"))


def lag_trend_lines(
    series: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = TREND_LINE_LAGS
) -> DataFrame:
    """Fit a least-squares regression of price on the lagged rate per series and lag, and report the rate range."""
    pairs = _build_lag_pairs(series, keys, lags)
    slope, intercept = least_squares("lagged_rate", "y")
    aggs = {
        "slope": slope,
        "intercept": intercept,
        "min_rate": F.min("lagged_rate"),
        "max_rate": F.max("lagged_rate"),
    }
    return pearson_test(pairs, "lagged_rate", "y", [*keys, "lag_steps"], **aggs).select(
        *keys,
        "lag_steps",
        "n_pairs",
        "slope",
        "intercept",
        "r",
        "p_value",
        "min_rate",
        "max_rate"
    )


def rate_sensitivity(
    prices: DataFrame, by: str = "commodity_category", min_points: int = MIN_POINTS
) -> DataFrame:
    """Rank groups by the correlation between their mean price and the exchange rate on the same date."""
    correlations = pearson_test(
        filter_points_with_rate(price_series(prices, [by])), "rate", "y", [by]
    )
    eligible = correlations.filter(col("n_pairs") >= min_points).withColumnRenamed(
        "n_pairs", "n_points"
    )
    return add_row_number(eligible, [desc_nulls_last("r"), by], "sensitivity_rank")
