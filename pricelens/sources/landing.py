"""Layout of the raw landing folder, and helpers to scan it and populate it from the archive.

    prices/          tagged price CSV files
    index/           cross-tab index workbooks
    rates/history/   monthly rate history, as CSV with a header
    rates/quotes/    live rate service responses, as JSON Lines

Unsafe characters in file names are percent-encoded (%XX). If an encoded name is too long, its middle is replaced with
a hash and the full name is recorded in the `_names` subfolder.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from pricelens.parallel import run_concurrently
from pricelens.sources.archive import read_table
from pricelens.sources.rate_files import append_rate_history, append_rate_quotes
from pricelens.storage.files import (
    Location,
    escape_name,
    list_input_files,
    literal_path,
)
from pricelens.storage.scratch import lookup_side, weigh

_SMALL_FILE_BYTES = 4 * 1024 * 1024

_FULL_NAMES_DIR = "_names"
# File systems limit names to 255 bytes, and Hadoop needs a few of those for its checksum file names.
_MAX_NAME_BYTES, _KEPT_NAME_CHARS = 240, 96

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class RawFolder:
    """Landing paths for each type of source data."""

    prices: str
    index: str
    rate_history: str
    rate_quotes: str

    @classmethod
    def at(cls, folder: str) -> "RawFolder":
        return cls(
            f"{folder}/prices",
            f"{folder}/index",
            f"{folder}/rates/history",
            f"{folder}/rates/quotes",
        )


def _decode_file_name(encoded: Column) -> Column:
    """Decode a file name twice, because Spark URL-encodes it on top of the raw folder's own escaping."""

    def url_decode(name: Column) -> Column:
        return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)

    return url_decode(url_decode(encoded)).alias("source_file")


def file_metadata_columns() -> list[Column]:
    """Return the `source_file` and `landed_at` columns for a file scan. See also `restore_full_names`."""
    modified = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    return [_decode_file_name(col("_metadata.file_name")), modified.alias("landed_at")]


def restore_full_names(df: DataFrame, folder: str) -> DataFrame:
    """Restore each `source_file` that was shortened when it landed in the folder."""
    if not Location(df.sparkSession, f"{folder}/{_FULL_NAMES_DIR}").count("*.json"):
        return df
    reader = df.sparkSession.read.schema("source_file string, full_name string")
    joined = df.join(
        lookup_side(reader.json(f"{literal_path(folder)}/{_FULL_NAMES_DIR}/*.json")),
        "source_file",
        "left",
    )
    return joined.withColumn(
        "source_file", coalesce("full_name", "source_file")
    ).select(df.columns)


def scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return `source_file`, `landed_at`, `length` and `content` for each non-empty file matching the glob."""
    files = _read_binary_files(spark, folder, pattern).select(
        *file_metadata_columns(), "length", "content"
    )
    return restore_full_names(files, folder)


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(literal_path(folder))
    )


@dataclass(frozen=True)
class FileListing:
    """File count and sizes in bytes for a set of files in a folder.

    Spark silently skips empty files. If there are any, `empty` lists them as `source_file` and `problem`.
    """

    folder: str
    n_files: int = 0
    total: int = 0
    largest: int = 0
    empty: DataFrame | None = None

    def with_empty(self, unreadable: DataFrame | None) -> DataFrame | None:
        """Return the union of the empty and unreadable files, or None if there are neither."""
        return (
            self.empty.union(unreadable)
            if self.empty and unreadable
            else self.empty or unreadable
        )

    def pack(self, df: DataFrame, bytes_per_task: int) -> DataFrame:
        """Repartition a scan of small files evenly, choosing the partition count from their total size.

        Spark assigns each file an open cost of several megabytes and fills partitions largest file first. Small inputs
        would produce many skewed tasks that each write a tiny file. The shuffle costs far less than the parsing.
        """
        if self.total >= self.n_files * _SMALL_FILE_BYTES:
            return df
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            self.total // bytes_per_task,
        )
        return df.repartition(min(n_partitions, self.n_files), "source_file")


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> FileListing:
    """Build a `FileListing` of the non-hidden files matching the glob."""
    location = Location(spark, folder)
    visible_glob = f"[!._]{pattern}" if pattern.startswith("*") else pattern
    n_files = location.count(visible_glob)
    if not n_files:
        return FileListing(folder)
    files = _read_binary_files(spark, folder, pattern)
    n_non_empty, total, largest = files.agg(
        count("*"), F.sum("length"), F.max("length")
    ).first()
    if n_non_empty == n_files:
        return FileListing(folder, n_files, total, largest)
    all_files = list_input_files(files).select(
        _decode_file_name(substring_index("path", "/", -1))
    )
    skipped = weigh(
        all_files.join(
            files.select(file_metadata_columns()), "source_file", "left_anti"
        )
    )
    empty = restore_full_names(skipped.table, folder).withColumn(
        "problem", lit("the file is empty")
    )
    return FileListing(
        folder,
        n_non_empty + skipped.rows,
        total or 0,
        largest or 0,
        empty if skipped.rows else None,
    )


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to the file `source_file` in the shared folder, from the executors.

    Files are written under a temporary name and then renamed, so retried tasks and streams never see a partial file.
    """
    location = Location(files.sparkSession, folder)
    location.make_folder()
    contents = files.select("source_file", col("content").cast("binary"))
    written = contents.mapInArrow(
        partial(_write_files, location.qualified()), "source_file string"
    )
    written.write.format("noop").mode("append").save()


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", folder).groups(
        ""
    )
    fs, root = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )

    def write_file(relative_path: str, content: pa.Buffer | bytes) -> None:
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{root}/{relative_path}")

    for batch in batches:
        for name, content in zip(batch["source_file"].to_pylist(), batch["content"]):
            if len(escape_name(name)) > _MAX_NAME_BYTES:
                digest = hashlib.sha256(name.encode()).hexdigest()[:32]
                name_mapping = {
                    "source_file": _shorten_name(name, digest),
                    "full_name": name,
                }
                fs.create_dir(f"{root}/{_FULL_NAMES_DIR}")
                write_file(
                    f"{_FULL_NAMES_DIR}/{digest}.json",
                    json.dumps(name_mapping).encode(),
                )
                name = name_mapping["source_file"]
            write_file(escape_name(name), content.as_buffer())
        yield batch.select(["source_file"])


def _shorten_name(name: str, digest: str) -> str:
    """Replace the middle of a name with the digest, keeping its prefix and suffix so that globs still match."""
    n_chars = _KEPT_NAME_CHARS
    while (
        len(escape_name(short_name := f"{name[:n_chars]}~{digest}~{name[-n_chars:]}"))
        > _MAX_NAME_BYTES
    ):
        n_chars -= 1
    return short_name


def land_deliveries(
    spark: SparkSession, archive_dir: str, raw_dir: str, tables: Sequence[str] = ()
) -> None:
    """Extract the archive's new files, rate history and quotes, or only the given `tables`, into a new raw folder."""
    if Location(spark, raw_dir).count("*"):
        raise FileExistsError(f"{raw_dir} already holds files")
    raw = RawFolder.at(raw_dir)
    writers = {
        "price_files": partial(land_files, folder=raw.prices),
        "index_workbooks": partial(land_files, folder=raw.index),
        "rate_history": partial(append_rate_history, folder=raw.rate_history),
        "rate_quotes": partial(append_rate_quotes, folder=raw.rate_quotes),
    }
    writes = {
        name: partial(writers[name], read_table(spark, archive_dir, name))
        for name in tables or writers
    }
    run_concurrently(spark, writes)
