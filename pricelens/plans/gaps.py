"""Queries on the gap between market prices and the official food index."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import gaps
from pricelens.plans.models import (
    analysed_enriched_prices,
    analysed_prices,
    food_basket_index,
    food_index,
    silver_prices,
)


def region_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gap between prices and the food index for each region."""
    return gaps.region_gap(
        gaps.add_inflation_gap(analysed_enriched_prices(spark, data_dir))
    )


def gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gap per region and date."""
    return gaps.compute_gap_trend_from_prices(
        analysed_prices(spark, data_dir), food_basket_index(spark, data_dir)
    )


def top_bottom_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three regions by mean gap."""
    return gaps.top_and_bottom(gap_trend(spark, data_dir))


def divergent_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap trend for the five regions that diverge most from the index."""
    return gaps.most_divergent_trend(gap_trend(spark, data_dir))


def gap_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean gap to one row per region and one column per year."""
    return gaps.gap_by_year(gap_trend(spark, data_dir))


def yearly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year inflation of matched market series with official food inflation, per region and month."""
    return gaps.compute_yearly_inflation(
        silver_prices(spark, data_dir), food_index(spark, data_dir)
    )
