"""Twelve-month price forecasts."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.columns import MARKET_SERIES_KEY
from pricelens.jobs import studies
from pricelens.operators import forecasting
from pricelens.operators.series import price_series
from pricelens.plans.models import analysed_prices_with_rates
from pricelens.plans.series import COMMODITY_KEYS, all_market_series, commodity_series

# Keep national backtests comparable: twelve holdout points after at least two years of training data.
BACKTEST_MIN_POINTS = 36


def rice_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted and forecast national rice prices with a 95% prediction interval."""
    return studies.national_forecast(commodity_series(spark, data_dir))


def rice_forecast_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the national rice price with the exchange rate as an additional regressor."""
    return studies.national_forecast(commodity_series(spark, data_dir), use_rate=True)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each commodity's forecast into trend and yearly seasonality."""
    return studies.commodity_components(commodity_series(spark, data_dir))


def island_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rice price for each island group, with a 90% prediction interval."""
    return studies.island_forecasts(analysed_prices_with_rates(spark, data_dir))


def market_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every market-level price series, with a 95% prediction interval."""
    predictions = forecasting.forecast(
        all_market_series(spark, data_dir), MARKET_SERIES_KEY, include_history=False
    )
    return predictions.select(
        *MARKET_SERIES_KEY,
        "ds",
        "n_points",
        "last_actual",
        "yhat",
        "yhat_lower",
        "yhat_upper"
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's forecast with and without the exchange rate regressor."""
    return forecasting.compare_forecasts(
        commodity_series(spark, data_dir), COMMODITY_KEYS
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against a naive baseline on the last twelve points of each commodity with at least 36."""
    results = forecasting.backtest(
        commodity_series(spark, data_dir),
        COMMODITY_KEYS,
        min_points=BACKTEST_MIN_POINTS,
    )
    return results.drop("step", "yhat_lower", "yhat_upper")


def market_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure holdout forecast accuracy across all market series, from one to twelve steps ahead."""
    return forecasting.accuracy_by_step(
        forecasting.backtest(all_market_series(spark, data_dir), MARKET_SERIES_KEY)
    )


def island_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean twelve-month forecast with the latest price, per commodity and island group."""
    keys = (*COMMODITY_KEYS, "island_group")
    series = price_series(analysed_prices_with_rates(spark, data_dir), keys)
    return forecasting.outlook(
        forecasting.forecast(series, keys, include_history=False), keys
    )
