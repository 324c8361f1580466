"""Price time series at each grain, with correlations and regressions against the exchange rate."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.columns import MARKET_SERIES_KEY
from pricelens.operators import correlation, regression, series
from pricelens.plans.models import analysed_prices_with_rates

COMMODITY_KEYS = ("commodity_name",)


def _national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.price_series(analysed_prices_with_rates(spark, data_dir))


def all_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price series for each commodity and market, with no minimum length."""
    return series.price_series(
        analysed_prices_with_rates(spark, data_dir), MARKET_SERIES_KEY
    )


def rate_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate and national mean price by date."""
    return series.rate_and_price(_national_series(spark, data_dir))


def rate_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exchange rate range and peso depreciation over the dates that have prices."""
    return series.depreciation(_national_series(spark, data_dir))


def commodity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national price series for each commodity, including the exchange rate."""
    return series.price_series(
        analysed_prices_with_rates(spark, data_dir), COMMODITY_KEYS
    )


def island_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series per commodity and island group that have enough points to forecast."""
    keys = (*COMMODITY_KEYS, "island_group")
    series_df = series.price_series(analysed_prices_with_rates(spark, data_dir), keys)
    return series.filter_by_min_points(series_df, keys).select(
        *keys, "ds", "y", "n_points"
    )


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series per commodity and market that have enough points to fit a model."""
    return series.filter_by_min_points(
        all_market_series(spark, data_dir), MARKET_SERIES_KEY
    ).drop("n_obs", "n_points")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length, range, last value, total change and missing months for market series meeting `MIN_POINTS`."""
    summaries = series.summarize(all_market_series(spark, data_dir), MARKET_SERIES_KEY)
    return summaries.filter(f"n_points >= {series.MIN_POINTS}")


def series_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most recent points of each commodity series."""
    return series.get_latest_points(commodity_series(spark, data_dir), COMMODITY_KEYS)


def commodity_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each commodity price with the exchange rate lagged by zero to six points."""
    return series.build_lag_pairs(
        commodity_series(spark, data_dir), COMMODITY_KEYS, correlation.LAGS
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the forecast dates for each commodity."""
    return series.build_future_frame(commodity_series(spark, data_dir), COMMODITY_KEYS)


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the national mean price with the exchange rate lagged by zero to six points."""
    return correlation.lag_correlation(_national_series(spark, data_dir))


def lag_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the national mean price on the exchange rate at lags zero to three."""
    return correlation.lag_trend_lines(_national_series(spark, data_dir))


def lagged_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted values from regressing the national mean price on the lag-1 exchange rate."""
    return regression.fitted_values(_national_series(spark, data_dir))


def category_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank food categories by the correlation of their prices with the exchange rate."""
    return correlation.rate_sensitivity(analysed_prices_with_rates(spark, data_dir))


def market_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market series with the exchange rate at every lag and flag its strongest lag."""
    series_df = all_market_series(spark, data_dir)
    correlations = correlation.lag_correlation(
        series_df, MARKET_SERIES_KEY, min_points=series.MIN_POINTS
    )
    return correlation.mark_strongest_lag(correlations, MARKET_SERIES_KEY)


def market_rate_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on the lag-1 exchange rate for each market series."""
    return regression.lagged_regression(
        all_market_series(spark, data_dir),
        MARKET_SERIES_KEY,
        min_points=series.MIN_POINTS,
    )


def robust_rate_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression of price on the lag-1 exchange rate for each commodity."""
    return regression.fit_robust_regression(
        commodity_series(spark, data_dir), COMMODITY_KEYS
    )
