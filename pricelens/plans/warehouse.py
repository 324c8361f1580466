"""Jobs that build and maintain warehouse tables. Each writes to a new scratch directory and queries its output."""

from datetime import date
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit

from pricelens.columns import OBSERVATION_KEY
from pricelens.jobs import incremental, ingest, layers, markets, restate, studies
from pricelens.jobs.refresh import refresh, build_run_report
from pricelens.operators import star
from pricelens.operators.cleaning import (
    clean_index_sheets,
    clean_prices,
    clean_rates,
    drop_tag_rows,
)
from pricelens.operators.enrichment import (
    filter_for_analysis,
    compute_basket_index,
    enrich_prices,
)
from pricelens.operators.frames import union_by_name
from pricelens.operators.profiling import count_nulls_by_column
from pricelens.parallel import run_concurrently, spread
from pricelens.plans import models
from pricelens.plans.ingestion import (
    ingest_rates,
    create_landing_folder,
    unpivot_index_sheets,
    workbook_cells,
)
from pricelens.sources.archive import read_rules, read_table
from pricelens.sources.export import ANALYSED_COLUMNS, read_export, write_export
from pricelens.sources.landing import RawFolder, list_files
from pricelens.sources.price_files import PriceFiles
from pricelens.storage.scratch import lookup_side, materialize, scratch_folder
from pricelens.storage.tables import COMPACT_CODEC, Store, Warehouse

# Reports that landed at or after this timestamp make up the second load of `reload_changed_months`.
SECOND_LOAD_FROM = "2023-07-01 00:00:00"


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh over archived and new deliveries, and return the run report for its eleven tables."""
    output_dir = scratch_folder(spark, "warehouse")
    refresh(
        spark,
        create_landing_folder(spark, data_dir),
        output_dir,
        date.today(),
        archive_dir=data_dir,
    )
    return build_run_report(Warehouse(spark, output_dir))


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh of the archive after silver, resume it, and return monthly control totals for the fact table."""
    output_dir = scratch_folder(spark, "warehouse")
    today = date.today()
    refresh(spark, None, output_dir, today, archive_dir=data_dir, stop_after="silver")
    refresh(spark, None, output_dir, today, archive_dir=data_dir, resume=True)
    return star.compute_control_totals(
        Warehouse(spark, output_dir).candidate.read(star.FACT_TABLE)
    )


def _archived_bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        ingest.PRICES: drop_tag_rows(
            spread(
                read_table(spark, data_dir, "price_reports"), "source_file", "line_no"
            )
        ),
        ingest.INDEX: materialize(unpivot_index_sheets(spark, data_dir)),
        ingest.RATES: read_table(spark, data_dir, "rate_history"),
    }


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three silver tables and reconcile their row counts against bronze."""
    bronze = _archived_bronze(spark, data_dir)
    silver = Warehouse(spark, scratch_folder(spark, "warehouse")).silver
    layers.build_silver(bronze, read_rules(spark, data_dir), silver)
    return layers.reconcile_silver(bronze, silver.read_all())


def _materialize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        models.prices_to_store(spark, data_dir), compression=COMPACT_CODEC
    )


def _build_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the silver tables, materializing the cleaned prices and index for reuse across the gold tables."""
    prices, index = models.build_concurrently(
        spark, data_dir, _materialize_prices, models.stored_index
    )
    return {
        layers.PRICES: prices,
        layers.INDEX: index,
        layers.RATES: models.silver_rates(spark, data_dir),
    }


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and build a quarterly report using its dimension keys."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    layers.build_gold(
        _build_silver_tables(spark, data_dir), read_rules(spark, data_dir), warehouse
    )
    layers.publish_gold(warehouse)
    return star.build_quarterly_report(warehouse.gold.read_all())


def publish_checked_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid prices, publish the rest as a star schema if its assertions pass, and return a table report."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    published = layers.validate_and_publish_gold(
        _build_silver_tables(spark, data_dir), read_rules(spark, data_dir), warehouse
    )
    tables = warehouse.candidate.versions() | {
        layers.QUARANTINE: warehouse.audit.versions()[layers.QUARANTINE]
    }
    report = layers.build_table_report(
        tables, warehouse.audit.read(layers.ASSERTION_RESULTS)
    )
    return report.withColumn("published", lit(published))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven tables, register them as SQL views, and list each view's columns with types and null counts."""
    output_dir = scratch_folder(spark, "warehouse")
    rules = read_rules(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.bronze.replace(_archived_bronze(spark, data_dir))
    layers.build_silver(warehouse.bronze.read_all(), rules, warehouse.silver)
    layers.build_gold(warehouse.silver.read_all(), rules, warehouse)
    layers.publish_gold(warehouse)

    def profile_columns(view_name: str, layer: str) -> DataFrame:
        audit_columns = () if layer == "bronze" else ("created_at", "landed_at")
        null_counts = count_nulls_by_column(spark.table(view_name).drop(*audit_columns))
        return null_counts.select(
            lit(layer).alias("layer"), lit(view_name).alias("table_name"), "*"
        )

    return union_by_name(
        starmap(profile_columns, Warehouse(spark, output_dir).register_views().items())
    )


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each market's province and coordinates, and count the prices per version."""
    store = Store(spark, scratch_folder(spark, "market-history"))
    markets.build_market_history(_materialize_prices(spark, data_dir), store)
    return markets.count_prices_per_version(store)


def _late_arriving_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_index_sheets(
        workbook_cells(spark, data_dir), read_rules(spark, data_dir)
    )


def restate_gold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched prices, restate them with the new index workbooks and rate quotes, and return the changes."""
    output_dir = scratch_folder(spark, "enriched-prices")
    index, late_index, rates = models.build_concurrently(
        spark, data_dir, models.stored_index, _late_arriving_index, ingest_rates
    )
    prices = models.delivered_prices(spark, data_dir)
    basket = lookup_side(compute_basket_index(index))
    restate.init_enriched_table(
        enrich_prices(prices, basket, models.silver_rates(spark, data_dir)), output_dir
    )
    return restate.restate(
        compute_basket_index(union_by_name([index, late_index])),
        clean_rates(rates),
        output_dir,
    )


def prices_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched prices, partitioned across all cores for a parallel write."""
    inputs = models.build_concurrently(
        spark,
        data_dir,
        models.prices_to_store,
        models.basket_lookup,
        models.silver_rates,
    )
    return enrich_prices(*inputs)


def _export_prices(spark: SparkSession, data_dir: str) -> str:
    output_dir = scratch_folder(spark, "export")
    write_export(prices_to_export(spark, data_dir), output_dir, gzip=True)
    return output_dir


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all enriched prices as CSV, and read back the years and columns that the analyses use."""
    return filter_for_analysis(
        read_export(spark, _export_prices(spark, data_dir))
    ).select(*ANALYSED_COLUMNS)


def exchange_rate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prices, run the exchange-rate study on the export, and return its summary metrics."""
    return studies.run_exchange_rate_study(
        spark, _export_prices(spark, data_dir), scratch_folder(spark, "report")
    )


def inflation_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prices, run the inflation and forecast study on the export, and return its rice price forecast."""
    return studies.run_inflation_forecast_study(
        spark, _export_prices(spark, data_dir), scratch_folder(spark, "report")
    )


def _landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the newly landed price files, taking `landed_at` from the archive."""
    landing_dir = RawFolder.at(
        create_landing_folder(spark, data_dir, "price_files")
    ).prices
    records = PriceFiles(spark, [landing_dir], list_files(spark, landing_dir)).records
    landing_times = lookup_side(
        read_table(spark, data_dir, "price_files").drop("content")
    )
    return records.drop("landed_at").join(landing_times, "source_file")


def upsert_price_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the current prices table from the archive, upsert the newly landed records, and return the table."""
    output_dir = scratch_folder(spark, "current-prices")
    init_table = partial(
        incremental.start_current_prices,
        models.prices_to_store(spark, data_dir),
        output_dir,
    )
    new_records = run_concurrently(
        spark,
        {"start": init_table, "landed": partial(_landed_records, spark, data_dir)},
    )["landed"]
    incremental.merge_deliveries(
        clean_prices(new_records, read_rules(spark, data_dir)), output_dir
    )
    return (
        incremental.current_prices(spark, output_dir)
        .read()
        .select(*OBSERVATION_KEY, "price_php", "source_file", "outcome")
    )


def reload_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load of the monthly price table, and summarize the changes per month."""
    output_dir = scratch_folder(spark, "monthly-prices")
    prices = models.prices_to_store(spark, data_dir)
    is_second_load = col("landed_at") >= lit(SECOND_LOAD_FROM).cast("timestamp_ntz")
    incremental.load_months(prices.filter(~is_second_load), output_dir)
    incremental.load_months(prices.filter(is_second_load), output_dir)
    return (
        incremental.read_monthly_table(spark, output_dir, prices)
        .groupBy("price_year", "price_month")
        .agg(
            count_if(~is_second_load).alias("rows_before"),
            count_if(is_second_load).alias("rows_added"),
            count("*").alias("rows_after"),
            avg("price_php").alias("avg_price_php"),
            bool_or(is_second_load).alias("touched"),
        )
    )
