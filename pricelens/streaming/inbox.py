"""Helpers for streaming new files from inbox folders and replaying archived rows into them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricelens.sources.archive import SCHEMAS
from pricelens.storage.files import literal_path
from pricelens.storage.scratch import scratch_scope

FILES_PER_BATCH = 2000
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# By default Spark ignores files a week older than the newest one, which could skip copied or restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def watch(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    path_glob: str = "*",
) -> DataFrame:
    """Stream the Parquet files in `folder` that match `path_glob`, using the archive schema for `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.option("pathGlobFilter", path_glob).parquet(literal_path(folder))


def catch_up(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Resume from the checkpoint in `folder`, pass each available micro-batch to `write_batch`, then stop.

    Every state store partition writes files in every batch, so a query with little state should set a low
    `state_partitions` instead of using the session's shuffle partition count, which is sized for full tables.
    """
    spark = stream.sparkSession

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    # By default, Spark lists the files of a batch with one task per file.
    with _cap_setting(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        with _cap_setting(spark, "spark.sql.shuffle.partitions", state_partitions):
            query = (
                writer.foreachBatch(write_batch_with_cleanup)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()


@contextmanager
def _cap_setting(
    spark: SparkSession, setting: str, limit: int | None
) -> Iterator[None]:
    """Cap a session config at `limit`, if given, for the duration of the block."""
    original_value = int(spark.conf.get(setting))
    spark.conf.set(setting, min(original_value, limit or original_value))
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_periods: int
) -> Iterator[DataFrame]:
    """Split rows into equal-length periods by their non-null `arrival_col` timestamp, for replaying history."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts == max_ts:
        yield df
        return
    boundaries = (
        min_ts + (max_ts - min_ts) * n / num_periods for n in range(1, num_periods)
    )
    predicates = [
        col(arrival_col) >= lit(boundary.isoformat()).cast("timestamp_ntz")
        for boundary in boundaries
    ]
    for reached_start, reached_end in pairwise([lit(True), *predicates, lit(False)]):
        yield df.filter(reached_start & ~reached_end)
