"""Price time series: long-format tables of `(keys..., ds, y, rate)` with one point per date.

Prices are first averaged per date. This bounds the length of a series by the number of dates, regardless of how many
observations it has, so per-series windows and arrays are safe to use.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from pricelens.columns import MARKET_KEY
from pricelens.functions import ColumnOrName
from pricelens.functions.dates import month_index, month_start
from pricelens.functions.numbers import percent_change
from pricelens.operators.frames import aggregate_non_null_keys
from pricelens.operators.placement import aggregate_with_skew_handling
from pricelens.operators.totals import avg_price, count_group, min_rate

# Fitting a model requires at least a year of monthly prices.
MIN_POINTS = 12
HORIZON_MONTHS = 12


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("ds")


def price_series(prices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean price `y` and the exchange rate, if any, per group and date, excluding null keys.

    Accepts row-level prices or the output of `compute_price_totals`.
    """
    aggregates = (
        avg_price(prices).alias("y"),
        min_rate(prices).alias("rate"),
        count_group(prices).alias("n_obs"),
    )

    def agg_by_date(df: DataFrame) -> DataFrame:
        return aggregate_non_null_keys(
            df, [*keys, "price_date"], *aggregates
        ).withColumnRenamed("price_date", "ds")

    # Market-level series have nearly one point per price, so aggregation barely reduces the row count.
    return (
        aggregate_with_skew_handling(prices, keys, agg_by_date)
        if set(MARKET_KEY) <= set(keys)
        else agg_by_date(prices)
    )


def filter_points_with_rate(series: DataFrame) -> DataFrame:
    """Keep the price points that have an exchange rate."""
    return series.filter("rate IS NOT NULL")


def rate_and_price(series: DataFrame) -> DataFrame:
    """Return the exchange rate and mean price of a single series, for the dates that have both."""
    return filter_points_with_rate(series).selectExpr(
        "ds", "rate", "y AS avg_price_php", "n_obs"
    )


def filter_by_min_points(
    series: DataFrame, keys: Sequence[str], min_points: int = MIN_POINTS
) -> DataFrame:
    """Keep the series with at least `min_points` points, adding the series length as `n_points`."""
    with_counts = series.withColumn(
        "n_points", count("*").over(Window.partitionBy(*keys))
    )
    return with_counts.filter(col("n_points") >= min_points)


def summarize(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series: length, date range, value range, last value, overall change and missing months."""
    month = month_index("ds")
    gap_months = greatest(
        month - F.lag(month).over(time_ordered_window(keys)) - 1, lit(0)
    )
    return (
        series.withColumn("skipped", gap_months)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_points"),
            F.min("ds").alias("first_date"),
            F.max("ds").alias("last_date"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
            max_by("y", "ds").alias("last_y"),
            percent_change(min_by("y", "ds"), max_by("y", "ds")).alias("change_pct"),
            F.sum("skipped").cast("int").alias("missing_months"),
            F.max("skipped").alias("longest_gap"),
        )
    )


def depreciation(series: DataFrame) -> DataFrame:
    """Return one row with the exchange rate's range and its percent change from the first date to the last."""
    first_rate = min_by("rate", "ds")
    last_rate = max_by("rate", "ds")
    return filter_points_with_rate(series).agg(
        count("*").alias("n_points"),
        F.min("ds").alias("first_date"),
        F.max("ds").alias("last_date"),
        first_rate.alias("first_rate"),
        last_rate.alias("last_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        percent_change(first_rate, last_rate).alias("depreciation_pct"),
    )


def get_latest_points(series: DataFrame, keys: Sequence[str], n: int = 6) -> DataFrame:
    """Return the latest `n` points of each series; `recency` is 1 for the most recent."""
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("ds")))
    return series.select(*keys, recency.alias("recency"), "ds", "y", "rate").filter(
        col("recency") <= n
    )


def build_lag_pairs(
    series: DataFrame, keys: Sequence[str], lags: Iterable[int]
) -> DataFrame:
    """Pair each price with the rate `lag_steps` points earlier, using only the points that have a rate.

    Lags are row offsets, not months, so missing months are skipped. All lags share one sort of the series.
    """
    window = time_ordered_window(keys)
    lag_structs = (
        struct(
            lit(lag).alias("lag_steps"),
            F.lag("ds", lag).over(window).alias("rate_date"),
            F.lag("rate", lag).over(window).alias("lagged_rate"),
        )
        for lag in lags
    )
    return (
        filter_points_with_rate(series)
        .withColumn("earlier", array(*lag_structs))
        .select(*keys, "ds", "y", inline("earlier"))
        .filter("rate_date IS NOT NULL")
        .select(*keys, "lag_steps", "ds", "y", "rate_date", "lagged_rate")
    )


def month_starts_after(last_date: ColumnOrName, periods: int) -> Column:
    """Return an array of the start dates of the `periods` months following the month of `last_date`."""
    return transform(
        array_repeat(month_start(last_date), periods),
        lambda start, i: add_months(start, i + 1),
    )


def build_future_frame(
    series: DataFrame, keys: Sequence[str], periods: int = HORIZON_MONTHS
) -> DataFrame:
    """Build the forecast dates for each series: its historical dates (step 0), then the next `periods` month starts."""
    is_last = isnull(lead("ds").over(time_ordered_window(keys)))
    dates = when(
        col("is_last"), array_prepend(month_starts_after("ds", periods), col("ds"))
    )
    return (
        series.withColumn("is_last", is_last)
        .select(*keys, posexplode(coalesce(dates, array("ds"))).alias("step", "ds"))
        .select(*keys, "ds", (col("step") > 0).alias("is_future"), "step")
    )
