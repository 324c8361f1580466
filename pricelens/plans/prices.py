"""Price profiling for the analysis period, and comparisons across regions, categories and years."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.columns import LOOKUP_MEASURES, MEASURES
from pricelens.operators import comparison, price_levels, profiling
from pricelens.plans.models import (
    analysed_enriched_prices,
    analysed_prices,
    analysed_prices_with_rates,
    enriched_prices,
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct region, commodity and market counts of the analysed prices."""
    return profiling.profile(analysed_prices(spark, data_dir))


def price_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five analysed price records with all columns."""
    return profiling.preview(analysed_enriched_prices(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null exchange rates, food CPI values and price-to-CPI ratios in the analysed prices."""
    return profiling.null_profile(
        analysed_enriched_prices(spark, data_dir), LOOKUP_MEASURES
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the five price measures."""
    return profiling.describe(analysed_enriched_prices(spark, data_dir), MEASURES)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and approximate quartiles for the five price measures in a single pass."""
    return profiling.approx_describe(
        analysed_enriched_prices(spark, data_dir), MEASURES
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market, commodity and observation counts, per year and overall."""
    return profiling.approx_profile(analysed_prices(spark, data_dir))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentile bands per commodity, unit and year."""
    return profiling.approx_price_bands(
        analysed_prices(spark, data_dir), ["commodity_name", "unit", "price_year"]
    )


def region_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean price and flag those above the national average."""
    return comparison.region_ranking(analysed_prices(spark, data_dir))


def region_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with the highest and lowest mean price."""
    return comparison.region_extremes(analysed_prices(spark, data_dir))


def category_island_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per category, pivoted by island group."""
    return comparison.category_by_island(analysed_prices(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national mean price per category and date."""
    return comparison.category_trend(analysed_prices(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price growth per category from 2018 to 2023."""
    return comparison.category_growth(category_trend(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the national mean price and the exchange rate from 2018 to 2023."""
    return comparison.compute_period_change(analysed_prices_with_rates(spark, data_dir))


def commodity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities by the standard deviation of their prices."""
    return comparison.rank_by_volatility(analysed_prices(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics of the analysis as a single row."""
    return comparison.key_findings(analysed_enriched_prices(spark, data_dir))


def island_basket_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium between each pair of island groups for the same basket."""
    return comparison.compute_basket_premium(analysed_prices(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly commodity prices for all years to region, island group and national level for the dashboard."""
    return comparison.build_geographic_rollup(enriched_prices(spark, data_dir))


def market_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's relative price level, controlling for differences in commodity and month coverage."""
    return price_levels.market_price_levels(analysed_prices(spark, data_dir))
