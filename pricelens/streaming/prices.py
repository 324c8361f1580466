"""Streaming jobs that update price tables as new deliveries arrive."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year
from pyspark.sql.types import StructType

from pricelens.columns import DELIVERY_ORDER, MARKET_SERIES_KEY, OBSERVATION_KEY
from pricelens.operators.cleaning import clean_prices, summarize_delivery_quality
from pricelens.operators.dedupe import latest_per_key
from pricelens.operators.enrichment import filter_for_analysis, attach_index
from pricelens.operators.gaps import compute_gap_trend, add_inflation_gap
from pricelens.operators.regions import RegionRules
from pricelens.sources.archive import SCHEMAS
from pricelens.sources.landing import FileListing, list_files, scan_files
from pricelens.sources.price_files import PriceFiles
from pricelens.storage.files import literal_path
from pricelens.storage.tables import BatchTable, PartitionedTable, empty_table
from pricelens.streaming.inbox import (
    UNLIMITED_FILE_AGE_OPTIONS,
    FILES_PER_BATCH,
    catch_up,
)

log = logging.getLogger(__name__)

_UNREADABLE = "_unreadable"

# The gap aggregation keeps only one state row per region and date.
STATE_PARTITIONS = 16

_get_latest_prices = partial(
    latest_per_key, keys=MARKET_SERIES_KEY, order=("price_date", *DELIVERY_ORDER)
)


def append_price_files(
    spark: SparkSession,
    inbox: str,
    rules: RegionRules,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean the records of each tagged CSV file in `inbox` and append them to a silver table exactly once.

    The stream carries only file metadata, so files of any size are read the same way as in the batch loader.
    """
    table = BatchTable(spark, folder)
    rejects = BatchTable(spark, f"{folder}/{_UNREADABLE}")
    table.create_if_missing(
        clean_prices(empty_table(spark, SCHEMAS["price_reports"]), rules).schema
    )
    rejects.create_if_missing(StructType.fromDDL("source_file string, problem string"))
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS)
        .load(literal_path(inbox))
        .select("path", "length")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This collects at most `files_per_batch` rows to the driver.
        sizes = {file.path: file.length for file in batch_df.collect()}
        if not sizes:
            return
        files = PriceFiles(
            spark,
            list(sizes),
            FileListing(inbox, len(sizes), sum(sizes.values()), max(sizes.values())),
        )
        # Parse a replayed batch again, since the previous attempt may have failed before recording its rejects.
        if not table.append(clean_prices(files.records, rules), batch_id):
            files.records.write.format("noop").mode("append").save()
        if unreadable := files.unreadable():
            rejects.append(unreadable, batch_id)
            log.error(
                "batch %d had unreadable files; they are listed in %s",
                batch_id,
                rejects.folder,
            )

    catch_up(file_stream, folder, write_batch)
    return table.read()


def find_unreadable_price_files(
    spark: SparkSession, inbox: str, folder: str
) -> DataFrame:
    """Return `source_file` and `problem` for files still in the inbox that `append_price_files` could not ingest."""
    rejects = BatchTable(spark, f"{folder}/{_UNREADABLE}").read()
    listing = list_files(spark, inbox)
    return listing.with_empty(
        rejects.join(
            scan_files(spark, inbox).select("source_file"), "source_file", "left_semi"
        )
    )


def update_gap_trend(
    reports: DataFrame, rules: RegionRules, basket: DataFrame, folder: str
) -> DataFrame:
    """Update the mean gap to the food index per region and date. The state is one sum and count per group."""
    trend = compute_gap_trend(
        add_inflation_gap(
            attach_index(filter_for_analysis(clean_prices(reports, rules)), basket)
        )
    )
    table = PartitionedTable(reports.sparkSession, folder, year("price_date"))
    table.create_if_missing(trend.schema)

    def upsert_by_max_count(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return latest_per_key(
            existing.unionByName(changes), ["price_date", "region_name"], ["n_obs"]
        )

    catch_up(
        trend,
        folder,
        lambda batch_df, _: table.merge(batch_df, upsert_by_max_count),
        STATE_PARTITIONS,
    )
    return table.read()


def get_latest_prices_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table maintained by `update_latest_prices`."""
    return BatchTable(spark, folder, _get_latest_prices)


def update_latest_prices(
    reports: DataFrame, rules: RegionRules, folder: str
) -> DataFrame:
    """Update the latest price per commodity and market. A late report for an older date never replaces a newer price.

    Each batch writes only its own latest prices, and the stored table is the only state.
    """
    prices = clean_prices(reports, rules).dropna(subset=list(OBSERVATION_KEY))
    updates = prices.select(
        *MARKET_SERIES_KEY, "price_date", "price_php", *DELIVERY_ORDER
    )
    table = get_latest_prices_table(reports.sparkSession, folder)
    table.create_if_missing(updates.schema)
    catch_up(
        updates,
        folder,
        lambda batch_df, batch_id: table.append(_get_latest_prices(batch_df), batch_id),
    )
    return table.read()


def get_delivery_counts_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table maintained by `update_delivery_quality`."""

    def sum_counts_by_file(counts: DataFrame) -> DataFrame:
        return counts.groupBy("source_file").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )

    return BatchTable(spark, folder, sum_counts_by_file)


def update_delivery_quality(reports: DataFrame, folder: str) -> DataFrame:
    """Update the counts of dropped, failing and late records per source file. A file may span batches.

    Counts are additive, so each batch stores its own and the stream is stateless.
    """
    spark = reports.sparkSession
    table = get_delivery_counts_table(spark, folder)
    table.create_if_missing(
        summarize_delivery_quality(empty_table(spark, reports.schema)).schema
    )
    catch_up(
        reports,
        folder,
        lambda batch_df, batch_id: table.append(
            summarize_delivery_quality(batch_df), batch_id
        ),
    )
    return table.read()
