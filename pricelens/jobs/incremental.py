"""Load new deliveries into existing tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, isnotnull

from pricelens.columns import OBSERVATION_KEY
from pricelens.operators.cleaning import clean_prices
from pricelens.operators.dedupe import latest_per_key, get_latest_reports
from pricelens.operators.frames import union_by_name
from pricelens.operators.placement import repartition_by_keys, plan_partition_count
from pricelens.operators.regions import RegionRules
from pricelens.sources.landing import list_files
from pricelens.sources.price_files import PriceFiles
from pricelens.storage.files import Location, create_append_writer, literal_path
from pricelens.storage.scratch import scratch_scope
from pricelens.storage.tables import PartitionedTable

_CURRENT_COLUMNS = (
    *OBSERVATION_KEY,
    "price_php",
    "price_usd",
    "source_file",
    "landed_at",
)
_PARTITION_COLUMNS = ("price_year", "price_month")
_LINES_PER_RUN = 50_000


def current_prices(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the month-partitioned table of one price per observation. `outcome` records how a row last changed."""
    return PartitionedTable(
        spark, folder, expr("zeroifnull(year(price_date) * 100 + month(price_date))")
    )


def start_current_prices(prices: DataFrame, folder: str) -> None:
    """Initialize a new table with the latest report for each observation, setting `outcome` to 'kept'."""
    table = current_prices(prices.sparkSession, folder)
    if table.parts():
        raise FileExistsError(f"{folder} already holds current prices")
    reports = prices.select(*_CURRENT_COLUMNS, "line_no")
    if n_partitions := plan_partition_count(reports, OBSERVATION_KEY):
        # The observation key starts with the date, so one range shuffle co-locates rows by both observation and month.
        reports = reports.repartitionByRange(n_partitions, *OBSERVATION_KEY)
    table.replace_parts(
        _mark_kept(get_latest_reports(reports, gather=False)),
        in_ranges=bool(n_partitions),
    )


def merge_deliveries(prices: DataFrame, folder: str) -> None:
    """Upsert cleaned prices, updating an existing observation only if the incoming `landed_at` is strictly later.

    Only the month partitions present in the input are rewritten, and they are committed atomically. The merge is
    idempotent.
    """
    table = current_prices(prices.sparkSession, folder)
    table.create_if_missing(_mark_kept(prices).schema)
    table.merge(prices.select(*_CURRENT_COLUMNS), _upsert_prices)


def merge_price_files(
    spark: SparkSession, files_dir: str, rules: RegionRules, folder: str
) -> int:
    """Run `merge_deliveries` on a directory of tagged price files and return the number of unreadable files."""
    listing = list_files(spark, files_dir)
    with scratch_scope(spark):
        files = PriceFiles(spark, [files_dir], listing)
        merge_deliveries(clean_prices(files.records, rules), folder)
        unreadable_files = files.unreadable()
        return unreadable_files.count() if unreadable_files else 0


def _mark_kept(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(*_CURRENT_COLUMNS, "'kept' AS outcome")


def _upsert_prices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined_df = union_by_name([stored, incoming]).withColumn(
        "is_stored", isnotnull("outcome")
    )
    order_cols = ["landed_at", "is_stored", "source_file", "price_php"]
    latest_df = latest_per_key(
        repartition_by_keys(combined_df, OBSERVATION_KEY),
        OBSERVATION_KEY,
        order_cols,
        was_known=bool_or("is_stored"),
    )
    return latest_df.selectExpr(
        *_CURRENT_COLUMNS,
        "coalesce(outcome, if(was_known, 'updated', 'inserted')) AS outcome",
    )


def read_monthly_table(
    spark: SparkSession, folder: str, reference_df: DataFrame
) -> DataFrame:
    """Read the table written by `load_months`, using the schema of `reference_df`."""
    return (
        spark.read.schema(reference_df.schema)
        .parquet(literal_path(folder))
        .select(reference_df.columns)
    )


def load_months(prices: DataFrame, folder: str) -> None:
    """Append cleaned prices to a Parquet table partitioned by year and month, skipping rows already loaded.

    Only the month partitions present in the input are read, and existing files are never rewritten. The load is
    idempotent: a rerun, even after a partial failure, appends only the missing rows.
    """
    if Location(prices.sparkSession, folder).exists():
        prices = _filter_new_prices(prices, folder)
    # Keep the file count per month low, while splitting very large deliveries across tasks to avoid write skew.
    rebalanced_df = prices.withColumn(
        "_run", expr(f"line_no div {_LINES_PER_RUN}")
    ).hint("rebalance", *_PARTITION_COLUMNS, "_run")
    create_append_writer(rebalanced_df.drop("_run")).partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(folder)


def _filter_new_prices(prices: DataFrame, folder: str) -> DataFrame:
    month_key = expr("zeroifnull(price_year * 100 + price_month)")
    # Safe to collect: at most one row per calendar month.
    months = [row[0] for row in prices.select(month_key).distinct().collect()]
    stored = read_monthly_table(prices.sparkSession, folder, prices).filter(
        month_key.isin(months)
    )
    # Force a sort-merge join: both sides grow with the data, even if Spark's file size estimates are small.
    return prices.join(
        stored.hint("merge"), ["line_no", "source_file"], "left_anti"
    ).select(prices.columns)
