"""Silver and gold tables computed directly from the archive, plus the base views used by the analyses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricelens.columns import DELIVERY_ORDER, OBSERVATION_KEY
from pricelens.operators import enrichment, star
from pricelens.operators.cleaning import (
    clean_index_sheets,
    clean_prices,
    clean_rates,
    prefilter_from_year,
)
from pricelens.operators.dedupe import get_latest_reports
from pricelens.parallel import run_concurrently, spread
from pricelens.sources.archive import read_rules, read_table
from pricelens.storage.scratch import lookup_side, materialize


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid price records, typed and normalized, with standardized region names and island groups."""
    return delivered_prices(spark, data_dir).drop("landed_at")


def silver_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPI records with standardized region names, item codes and month numbers."""
    return clean_index_sheets(
        read_table(spark, data_dir, "index_cells"), read_rules(spark, data_dir)
    )


def silver_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed monthly exchange rate history."""
    return clean_rates(read_table(spark, data_dir, "rate_history"))


def dedupe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by observation key, keeping the most recently ingested record."""
    prices = delivered_prices(spark, data_dir).select(
        *OBSERVATION_KEY, "price_php", "price_usd", *DELIVERY_ORDER
    )
    return get_latest_reports(prices).drop("landed_at")


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the regions found in the price or CPI data."""
    return star.dim_region(
        silver_prices(spark, data_dir),
        silver_index(spark, data_dir),
        read_rules(spark, data_dir),
    )


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commodity dimension, keyed by name and unit."""
    return star.dim_commodity(silver_prices(spark, data_dir))


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market dimension, keyed by name and region."""
    return star.dim_market(silver_prices(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the months that have price observations."""
    return star.dim_date(silver_prices(spark, data_dir))


def food_basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official food CPI per region and month."""
    return enrichment.compute_basket_index(food_index(spark, data_dir))


def enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price record with its exchange rate, USD value, food CPI and price-to-CPI ratio."""
    return enrichment.enrich_prices(
        *build_concurrently(spark, data_dir, silver_prices, basket_lookup, silver_rates)
    )


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table. Duplicate dimension keys or rate months fan out the matching price rows."""
    *inputs, variant_counts = build_concurrently(
        spark, data_dir, silver_prices, basket_lookup, silver_rates, _variant_counts
    )
    return star.repeat_per_variant(star.build_price_facts(*inputs), variant_counts)


def _variant_counts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    members = materialize(
        star.get_distinct_members(
            silver_prices(spark, data_dir), star.DIMENSIONS_WITH_VARIANTS
        )
    )
    dims = {
        star.COMMODITY.table: star.dim_commodity(members),
        star.MARKET.table: star.dim_market(members),
    }
    return star.count_variants(dims)


# Shared inputs for the other plans.


def analysed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices for the analysis period."""
    raw_prices = prefilter_from_year(
        read_table(spark, data_dir, "price_reports"), enrichment.FIRST_ANALYSED_YEAR
    )
    return enrichment.filter_for_analysis(
        clean_prices(raw_prices, read_rules(spark, data_dir))
    )


def analysed_prices_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for the analysis period, joined to the monthly exchange rate."""
    rates = enrichment.get_monthly_rates(silver_rates(spark, data_dir))
    return enrichment.attach_rate(analysed_prices(spark, data_dir), rates)


def analysed_enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for the analysis period, enriched with the exchange rate and food CPI."""
    return enrichment.enrich_prices(
        *build_concurrently(
            spark, data_dir, analysed_prices, basket_lookup, silver_rates
        )
    )


def delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices with their `landed_at` ingestion timestamp."""
    return clean_prices(
        read_table(spark, data_dir, "price_reports"), read_rules(spark, data_dir)
    )


def prices_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `delivered_prices` repartitioned across all cores for writes, which are slow enough to justify it."""
    raw_prices = spread(
        read_table(spark, data_dir, "price_reports"), "source_file", "line_no"
    )
    return clean_prices(raw_prices, read_rules(spark, data_dir))


def food_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPI records whose item mentions food. Other row labels are filtered out before the join to the cells."""
    cells = read_table(spark, data_dir, "index_cells")
    rules = read_rules(spark, data_dir)
    return clean_index_sheets(cells, rules, enrichment.FOOD_ITEMS)


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the CPI columns that the gold layer and its checks read repeatedly, so the unpivot runs once."""
    columns = (
        "region_name",
        "commodity_description",
        "cpi_year",
        "cpi_month_num",
        "cpi_value",
    )
    return materialize(silver_index(spark, data_dir).select(*columns))


def basket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food CPI as a lookup table for joining to prices."""
    return lookup_side(food_basket_index(spark, data_dir))


def build_concurrently(spark: SparkSession, data_dir: str, *builders: Callable) -> list:
    """Return the result of each `builder(spark, data_dir)`, run concurrently because some trigger Spark jobs."""
    tasks = {
        builder.__name__: partial(builder, spark, data_dir) for builder in builders
    }
    return list(run_concurrently(spark, tasks).values())
