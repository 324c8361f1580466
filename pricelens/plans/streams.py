"""Backfills of the streaming tables.

A table with many files, partitioned or not, is streamed in place: one file first, then the rest in micro-batches after a
restart. A table with too few files for several batches is split by arrival time and written to an inbox one period at
a time, in arrival order. In both cases the stream stops and resumes from its checkpoint.
"""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from pricelens.plans.models import basket_lookup
from pricelens.sources.archive import read_rules, read_table, table_path
from pricelens.sources.landing import land_files
from pricelens.storage.files import list_input_files, literal_path
from pricelens.storage.scratch import scratch_folder
from pricelens.streaming import prices, rates
from pricelens.streaming.inbox import FILES_PER_BATCH, split_by_arrival_time, watch

NUM_BATCHES = 3


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival: str,
    update: Callable[..., DataFrame],
    *static: object
) -> DataFrame:
    """Replay a table through `update(stream, *static, folder)` and return the final output table."""
    source_df = read_table(spark, data_dir, table)
    output_dir = scratch_folder(spark, "stream")
    n_files, first_file = (
        list_input_files(source_df)
        .agg(count("*"), F.min(substring_index("path", "/", -1)))
        .first()
    )
    if n_files >= NUM_BATCHES:
        files_per_batch = min(math.ceil(n_files / NUM_BATCHES), FILES_PER_BATCH)
        for file_glob in (literal_path(unquote(first_file)), "*"):
            result_df = update(
                watch(
                    spark,
                    table_path(data_dir, table),
                    table,
                    files_per_batch,
                    file_glob,
                ),
                *static,
                output_dir
            )
        return result_df

    inbox = scratch_folder(spark, "inbox")
    for batch_df in split_by_arrival_time(source_df, arrival, NUM_BATCHES):
        batch_df.write.mode("append").parquet(inbox)
        result_df = update(watch(spark, inbox, table), *static, output_dir)
    return result_df


def stream_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream live quotes into the rate history and return the months added."""
    history = read_table(spark, data_dir, "rate_history")
    result_df = _backfill(
        spark, data_dir, "rate_quotes", "fetched_at", rates.update_rate_history, history
    )
    return result_df.filter("quote_id IS NOT NULL").select(
        "month_date", "quote_id", "usd_php_rate", "source_label"
    )


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each newly landed file as it arrives and return the resulting silver prices."""
    inbox = scratch_folder(spark, "inbox")
    output_dir = scratch_folder(spark, "stream")
    rules = read_rules(spark, data_dir)
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "price_files"), "landed_at", NUM_BATCHES
    ):
        land_files(batch_df, inbox)
        result_df = prices.append_price_files(spark, inbox, rules, output_dir)
    return result_df.drop("line_no", "landed_at")


def stream_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gap between prices and the food index per region and date from streaming reports."""
    rules = read_rules(spark, data_dir)
    basket = basket_lookup(spark, data_dir)
    return _backfill(
        spark,
        data_dir,
        "price_reports",
        "landed_at",
        prices.update_gap_trend,
        rules,
        basket,
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest price of each commodity in each market from streaming reports."""
    rules = read_rules(spark, data_dir)
    latest_prices = _backfill(
        spark,
        data_dir,
        "price_reports",
        "landed_at",
        prices.update_latest_prices,
        rules,
    )
    return latest_prices.drop("landed_at")


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, failing and late records per delivery from streaming reports."""
    return _backfill(
        spark, data_dir, "price_reports", "landed_at", prices.update_delivery_quality
    )
