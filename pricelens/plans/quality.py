"""Data quality checks and failure metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricelens.jobs import layers
from pricelens.operators import enrichment, quality, star
from pricelens.operators.cleaning import get_rejected_records
from pricelens.operators.rates import compute_monthly_averages
from pricelens.operators.regions import build_label_report
from pricelens.plans import models
from pricelens.plans.ingestion import unpivot_index_sheets
from pricelens.sources.archive import read_rules, read_table
from pricelens.storage.scratch import materialize, scratch_folder
from pricelens.storage.tables import Warehouse

# Facts are also validated against a stale snapshot of the dimensions as of this load timestamp.
EARLIER_LOAD_CUTOFF = "2023-01-01 00:00:00"
REJECTED_PRICES = "rejected_prices"


def _prepare_check_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the cleaned price columns the checks read, and dimension members with their earliest `landed_at`."""
    attributes = {
        name for dimension in star.DIMENSIONS for name in dimension.attributes
    }
    prices = models.prices_to_store(spark, data_dir)
    materialized = materialize(
        prices.select("landed_at", "price_date", "price_php", *sorted(attributes))
    )
    return materialized, materialize(
        star.get_distinct_members(materialized, landed_at=F.min("landed_at"))
    )


def _build_fact_keys(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the rows and keys of `star.build_price_facts`, omitting USD values and food CPI, which no check reads."""
    rate_months = rates.selectExpr(
        "rate_year AS price_year", "rate_month AS price_month"
    )
    return star.attach_dimension_keys(
        prices.join(rate_months, rate_months.columns, "left")
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty assertions on the silver and gold tables and return the failure count for each."""
    (prices, members), index = models.build_concurrently(
        spark, data_dir, _prepare_check_inputs, models.stored_index
    )
    dims = star.dimensions(members, index, read_rules(spark, data_dir))
    fact_keys = _build_fact_keys(prices, models.silver_rates(spark, data_dir))
    facts = star.repeat_per_variant(fact_keys, star.count_variants(dims))
    audit = Warehouse(spark, scratch_folder(spark, "warehouse")).audit
    layers.check_tables(
        {layers.PRICES: prices, layers.INDEX: index, **dims, star.FACT_TABLE: facts},
        audit,
    )
    return audit.read(layers.ASSERTION_RESULTS)


def rejected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records that cleaning drops or that would fail an assertion, and list them with the reason."""
    audit = Warehouse(spark, scratch_folder(spark, "warehouse")).audit
    audit.replace(
        {
            REJECTED_PRICES: get_rejected_records(
                read_table(spark, data_dir, "price_reports")
            )
        }
    )
    return audit.read(REJECTED_PRICES).select(
        "source_file", "line_no", "reason", "dropped", "obs_date", "value_php"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions, price types and units in the cleaned prices that are not among the accepted values."""
    regions = read_table(spark, data_dir, "region_aliases").select("region_name")
    accepted_values = {**quality.ACCEPTED_VALUES, "region_name": regions}
    return quality.check_accepted_values(
        models.silver_prices(spark, data_dir), accepted_values
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of fact keys against the current dimensions and an earlier snapshot."""
    rules = read_rules(spark, data_dir)
    (prices, members), index = models.build_concurrently(
        spark, data_dir, _prepare_check_inputs, models.stored_index
    )
    stale_members = members.filter(
        col("landed_at") < lit(EARLIER_LOAD_CUTOFF).cast("timestamp_ntz")
    )
    versions = {
        "current": star.dimensions(members, index, rules),
        "stale": star.dimensions(stale_members, index, rules),
    }
    fact_keys = _build_fact_keys(prices, models.silver_rates(spark, data_dir))
    facts = star.add_join_fanout(fact_keys, star.count_variants(versions["current"]))
    return quality.check_relationships(facts, versions, weight="copies")


def check_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month has exactly one positive exchange rate, and count the price rows that depend on it."""
    return quality.check_rate_history(
        models.silver_rates(spark, data_dir), models.silver_prices(spark, data_dir)
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate market and commodity keys, and count the price rows each one fans out."""
    return star.find_key_conflicts(models.silver_prices(spark, data_dir))


def index_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet label to a region, and flag labels where substring and whole-word matching disagree."""
    return build_label_report(
        unpivot_index_sheets(spark, data_dir),
        read_table(spark, data_dir, "region_patterns"),
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prices with a missing exchange rate or food CPI, per region and year."""
    return enrichment.summarize_coverage(models.enriched_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: prices far from the median for their market and commodity."""
    return quality.find_price_outliers(models.silver_prices(spark, data_dir))


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPI values that differ between overlapping sheets."""
    return quality.find_index_revisions(models.silver_index(spark, data_dir))


def first_quote_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's first live quote, which is stored in the rate history, with the monthly mean rate."""
    return compute_monthly_averages(read_table(spark, data_dir, "rate_quotes"))
