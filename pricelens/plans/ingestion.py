"""Ingestion queries for price files, index workbooks, rate quotes and ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.jobs import ingest
from pricelens.jobs.ingest import Deliveries
from pricelens.jobs.ledgers import load_sheets
from pricelens.operators.crosstab import resolve_header, unpivot_crosstab
from pricelens.operators.rates import parse_quotes
from pricelens.parallel import spread
from pricelens.sources.archive import read_table
from pricelens.sources.landing import land_deliveries
from pricelens.sources.price_files import build_column_report
from pricelens.sources.workbooks import INDEX_WORKBOOKS, filter_files_by_pattern
from pricelens.storage.scratch import scratch_folder
from pricelens.storage.tables import Store, Warehouse

LEDGER_TABLES = ("ledger_a", "ledger_b", "ledger_c", "ledger_d", "ledger_e")


def create_landing_folder(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Write the archived source files for `tables` (default: all) to a new landing folder and return its path."""
    raw_dir = scratch_folder(spark, "raw")
    land_deliveries(spark, data_dir, raw_dir, tables)
    return raw_dir


def _create_bronze_store(spark: SparkSession) -> Store:
    return Warehouse(spark, scratch_folder(spark, "warehouse")).bronze


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all historical and new deliveries into the three bronze tables, and return row counts by origin."""
    bronze = _create_bronze_store(spark)
    ingest.ingest(Deliveries(create_landing_folder(spark, data_dir), data_dir), bronze)
    return ingest.rows_by_origin(bronze)


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newly landed price files into bronze, mapping columns by each file's tag row, and return the records."""
    bronze = _create_bronze_store(spark)
    ingest.load_prices(
        Deliveries(create_landing_folder(spark, data_dir, "price_files")), bronze
    )
    return bronze.read(ingest.PRICES).drop("line_no", "landed_at")


def price_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the newly landed price files."""
    return build_column_report(read_table(spark, data_dir, "price_files"))


def ingest_index_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newly landed index workbooks into bronze, and return their records."""
    bronze = _create_bronze_store(spark)
    ingest.load_index(
        Deliveries(create_landing_folder(spark, data_dir, "index_workbooks")), bronze
    )
    return bronze.read(ingest.INDEX)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each new index workbook's active sheet. An unreadable workbook fails the load."""
    workbooks = spread(read_table(spark, data_dir, "index_workbooks"), "source_file")
    bronze = _create_bronze_store(spark)
    ingest.load_cells(filter_files_by_pattern(workbooks, INDEX_WORKBOOKS), bronze)
    return bronze.read(ingest.CELLS)


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the year and month of each column in the archived index sheets."""
    return resolve_header(read_table(spark, data_dir, "index_cells"))


def unpivot_index_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archived index sheets to one record per region, item and month."""
    return unpivot_crosstab(read_table(spark, data_dir, "index_cells"))


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in the rate history from live quotes, load the result into bronze and return it."""
    bronze = _create_bronze_store(spark)
    ingest.load_rates(
        Deliveries(
            create_landing_folder(spark, data_dir, "rate_history", "rate_quotes")
        ),
        bronze,
    )
    return bronze.read(ingest.RATES)


def parse_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the rate quotes, returning each quote's month, parse status and rate."""
    return (
        parse_quotes(spread(read_table(spark, data_dir, "rate_quotes"), "quote_id"))
        .drop("fetched_at")
        .distinct()
    )


def load_typed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stall ledgers into typed tables, and return the inferred type of each column."""
    cells = read_table(spark, data_dir, "ledger_cells").filter(
        col("target_table").isin(*LEDGER_TABLES)
    )
    return load_sheets(cells, scratch_folder(spark, "ledgers")).types
