"""Enrich prices with the monthly exchange rate and the official food CPI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from pricelens.columns import FOOD_INDEX, RATE, RATIO
from pricelens.functions.numbers import safe_ratio

ENRICHED_COLUMNS = (
    "price_date",
    "price_year",
    "price_month",
    "region_name",
    "island_group",
    "market_name",
    "province_name",
    "commodity_name",
    "commodity_category",
    "unit",
    "price_type",
    "price_php",
    "price_usd",
    "price_usd_current_rate",
    RATE,
    FOOD_INDEX,
    RATIO,
)

FIRST_ANALYSED_YEAR = 2018
FOOD_ITEMS = "%FOOD%"

_MONTH = ["price_year", "price_month"]


def compute_basket_index(
    cpi: DataFrame, pattern: str = FOOD_ITEMS, keep_empty: bool = False
) -> DataFrame:
    """Compute the unweighted mean CPI per region and month for items whose upper-cased description is LIKE `pattern`.

    The default pattern also matches 'NON-FOOD' and 'seafood', and both parent and child items are included.
    With `keep_empty`, regions and months in `cpi` that have no matching items are kept with a null mean.
    """
    in_basket = isnotnull("cpi_month_num") & upper("commodity_description").like(
        pattern
    )
    if keep_empty:
        items = cpi.withColumn("cpi_value", when(in_basket, col("cpi_value")))
    else:
        items = cpi.filter(in_basket)
    return items.groupBy("region_name", "cpi_year", "cpi_month_num").agg(
        avg("cpi_value").alias("avg_food_cpi"), count("cpi_value").alias("n_values")
    )


def get_monthly_rates(rates: DataFrame) -> DataFrame:
    """Return the minimum exchange rate per calendar month. The result is under 120,000 rows, so safe to broadcast."""
    valid_rates = rates.filter(
        "rate_year BETWEEN 1 AND 9999 AND rate_month BETWEEN 1 AND 12"
    )
    return broadcast(
        valid_rates.groupBy("rate_year", "rate_month").agg(
            F.min("usd_php_rate").alias("usd_php_rate")
        )
    )


def attach_rate(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the monthly rate and convert prices to USD, falling back to the source USD price if the rate is null or 0.

    Missing rates are not filled from other months. Duplicate months in `rates` produce duplicate price rows, so
    deduplicate them with `get_monthly_rates` first.
    """
    monthly_rates = rates.select("rate_year", "rate_month", "usd_php_rate").toDF(
        *_MONTH, RATE
    )
    usd_price = coalesce(try_divide("price_php", RATE), "price_usd")
    return prices.join(monthly_rates, _MONTH, "left").withColumn(
        "price_usd_current_rate", usd_price
    )


def attach_index(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Join the food CPI by region and month, and add the price as a percentage of the CPI where the CPI is positive.

    Pass `basket` through `lookup_side` first to avoid shuffling the prices.
    """
    join_keys = ["region_name", *_MONTH]
    food_cpi = basket.select(
        "region_name", "cpi_year", "cpi_month_num", "avg_food_cpi"
    ).toDF(*join_keys, FOOD_INDEX)
    ratio = when(
        col(FOOD_INDEX) > 0, F.round(safe_ratio("price_php", FOOD_INDEX, 100), 4)
    )
    return prices.join(food_cpi, join_keys, "left").withColumn(RATIO, ratio)


def enrich_prices(prices: DataFrame, basket: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exchange rate, USD price, food CPI and price-to-CPI ratio, returning exactly one row per input row."""
    enriched = attach_index(attach_rate(prices, get_monthly_rates(rates)), basket)
    return enriched.select("source_file", "line_no", *ENRICHED_COLUMNS)


def filter_for_analysis(
    prices: DataFrame, from_year: int = FIRST_ANALYSED_YEAR, **filters: str
) -> DataFrame:
    """Keep prices dated `from_year` or later that match the optional column equality `filters`."""
    for column, value in filters.items():
        prices = prices.filter(col(column) == value)
    return prices.filter(col("price_year") >= from_year)


def summarize_coverage(enriched: DataFrame) -> DataFrame:
    """Count prices missing an exchange rate, CPI or USD value per region and year, including groups with null keys."""
    has_no_usable_rate = zeroifnull(RATE) == 0
    return enriched.groupBy("region_name", "price_year").agg(
        count("*").alias("n_obs"),
        count_if(isnull(RATE)).alias("without_rate"),
        count_if(isnull(FOOD_INDEX)).alias("without_cpi"),
        count_if(has_no_usable_rate & isnotnull("price_usd")).alias("usd_fallbacks"),
        count_if(isnull("price_usd_current_rate")).alias("without_usd"),
    )
