"""Measure the gap between market prices and the official food CPI.

The gap is the price in pesos minus the CPI in index points, pooled across all units and price types. It has no
meaningful unit and is intended for relative comparisons between regions and months.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
)

from pricelens.columns import FOOD_INDEX, MARKET_SERIES_KEY, RATIO
from pricelens.operators.comparison import BASE_YEAR, END_YEAR, compute_mean_price
from pricelens.operators.enrichment import attach_index
from pricelens.operators.frames import union_by_name
from pricelens.operators.ordering import top_k
from pricelens.operators.placement import repartition_by_keys
from pricelens.storage.scratch import materialize

_MONTH = ("price_year", "price_month")


def add_inflation_gap(enriched: DataFrame) -> DataFrame:
    """Add the `gap` column, dropping prices without a food CPI."""
    return enriched.filter(isnotnull(FOOD_INDEX)).withColumn(
        "gap", col("price_php") - col(FOOD_INDEX)
    )


def region_gap(gaps: DataFrame) -> DataFrame:
    """Compute the mean gap and mean price-to-CPI ratio per region."""
    return gaps.groupBy("region_name").agg(
        count("*").alias("n_obs"),
        avg("gap").alias("avg_gap"),
        avg(RATIO).alias("avg_ratio"),
        (avg("gap") > 0).alias("above_index"),
    )


def compute_gap_trend(gaps: DataFrame) -> DataFrame:
    """Compute the mean gap per region and date. Also supports streaming DataFrames."""
    return gaps.groupBy("price_date", "region_name").agg(
        count("*").alias("n_obs"), avg("gap").alias("avg_gap")
    )


def compute_gap_trend_from_prices(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Compute the gap trend from unenriched prices, aggregating first so that only the means are joined to the CPI."""
    means = compute_mean_price(prices, ["price_date", "region_name"]).selectExpr(
        "*",
        "avg_price_php AS price_php",
        "year(price_date) AS price_year",
        "month(price_date) AS price_month",
    )
    return add_inflation_gap(attach_index(means, basket)).selectExpr(
        "price_date", "region_name", "n_obs", "gap AS avg_gap"
    )


def _mean_gap(condition: str = "true") -> Column:
    """Return an aggregate for the mean gap, weighted by `n_obs`, of `compute_gap_trend` rows matching `condition`."""
    return expr(
        f"sum(avg_gap * n_obs) FILTER (WHERE {condition}) / sum(n_obs) FILTER (WHERE {condition})"
    )


def top_and_bottom(trend: DataFrame, k: int = 3) -> DataFrame:
    """Return the top and bottom `k` regions by signed mean gap, given the output of `compute_gap_trend`."""
    regions = materialize(
        trend.groupBy("region_name").agg(_mean_gap().alias("avg_gap"))
    )
    return union_by_name(
        top_k(regions, [order, "region_name"], k, "gap_rank").select(
            lit(side).alias("side"), "gap_rank", "region_name", "avg_gap"
        )
        for side, order in (("top", desc("avg_gap")), ("bottom", asc("avg_gap")))
    )


def most_divergent_trend(trend: DataFrame, k: int = 5) -> DataFrame:
    """Return the gap trend for the `k` regions with the largest absolute mean gap."""
    regions = trend.groupBy("region_name").agg(
        F.abs(_mean_gap()).alias("divergence"),
        collect_list(struct("price_date", "avg_gap")).alias("one_per_date"),
    )
    top_regions = top_k(
        regions, [desc("divergence"), "region_name"], k, "divergence_rank"
    )
    return top_regions.select("region_name", "divergence_rank", inline("one_per_date"))


def gap_by_year(
    trend: DataFrame, years: Iterable[int] = range(BASE_YEAR, END_YEAR + 1)
) -> DataFrame:
    """Pivot the gap trend to one row per region, with each year's mean gap in a `y<year>` column."""
    return trend.groupBy("region_name").agg(
        *(_mean_gap(f"year(price_date) = {y}").alias(f"y{y}") for y in years)
    )


def compute_yearly_inflation(prices: DataFrame, cpi: DataFrame) -> DataFrame:
    """Compute year-over-year market price inflation and official CPI inflation per region and month.

    Unlike the gap, both are percentages. Each is a geometric mean over the series reported in both months (products
    per market, or CPI food items), so changes in reporting coverage are not mistaken for price changes.
    """
    monthly_prices = compute_mean_price(
        repartition_by_keys(prices, MARKET_SERIES_KEY), [*MARKET_SERIES_KEY, *_MONTH]
    )
    market_yoy = _compute_yearly_change(
        monthly_prices, MARKET_SERIES_KEY, "avg_price_php", "market_inflation_pct"
    )
    item_keys = ["region_name", "commodity_description"]
    description = upper("commodity_description")
    food_cpi = (
        cpi.filter(description.contains("FOOD") & ~description.rlike(r"NON\W*FOOD"))
        .filter("cpi_value > 0 AND cpi_month_num IS NOT NULL AND cpi_year <= 9999")
        .groupBy(
            *item_keys,
            col("cpi_year").alias("price_year"),
            col("cpi_month_num").alias("price_month"),
        )
        .agg(avg("cpi_value").alias("cpi_value"))
    )
    official_yoy = _compute_yearly_change(
        food_cpi, item_keys, "cpi_value", "official_inflation_pct"
    ).drop("n_series")
    joined = market_yoy.filter("n_series > 0").join(
        official_yoy, ["region_name", *_MONTH], "left"
    )
    return joined.withColumn(
        "excess_pct", expr("market_inflation_pct - official_inflation_pct")
    )


def _compute_yearly_change(
    monthly: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    # The leading hash lets the sort compare integers instead of long strings with common prefixes.
    window = Window.partitionBy(
        xxhash64(*keys, "price_month"), *keys, "price_month"
    ).orderBy("price_year")
    prev_year_value = when(
        lag("price_year").over(window) + 1 == col("price_year"),
        lag(value_col).over(window),
    )
    return (
        monthly.withColumn("ratio", try_divide(value_col, prev_year_value))
        .groupBy("region_name", *_MONTH)
        .agg(
            count("ratio").alias("n_series"),
            expr("expm1(avg(ln(ratio))) * 100").alias(output_col),
        )
    )
