"""Readers and writers for the rate history (CSV with a header) and live quotes (JSON Lines). Both are append-only."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.archive import SCHEMAS
from pricelens.sources.exact_csv import read_csv, write_csv
from pricelens.storage.files import create_append_writer, literal_path

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_rate_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the rate history. Columns are matched by position, not header name, and malformed fields become null."""
    return read_csv(spark, path, SCHEMAS["rate_history"])


def append_rate_history(rows: DataFrame, folder: str) -> None:
    """Append rows as a new file, so existing files cannot be corrupted."""
    write_csv(rows, folder)


def read_rate_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read quotes from JSON Lines as `quote_id`, `fetched_at` and `body`, the service's raw response text."""
    return (
        spark.read.schema(SCHEMAS["rate_quotes"])
        .json(literal_path(path))
        .dropna(subset=["quote_id", "fetched_at"])
    )


def append_rate_quotes(quotes: DataFrame, folder: str) -> None:
    """Append quotes as new files."""
    create_append_writer(quotes).option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
        folder
    )
