"""Lossless reading and writing of CSV files with a header row.

Spark's defaults trim whitespace, escape quotes with backslashes, split records at quoted line breaks and read
empty strings as null. Here a null is an empty field, an empty string is `""`, and quotes are escaped by doubling.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    min_by,
    regexp_extract_all,
    transform,
)

from pricelens.parallel import run_concurrently
from pricelens.storage.files import create_append_writer, literal_path
from pricelens.storage.tables import literal_table

# Multiline CSV files are not splittable on read, so cap the number of records per file.
_RECORDS_PER_FILE = 1_000_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# At or above this size, reading a file's header in a separate job is cheaper than including the file in a shared scan.
_LARGE_FILE_BYTES = 8 * 1024 * 1024


def write_csv(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Append CSV files with a header row to `folder`, optionally gzip-compressed."""
    create_append_writer(df).options(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
        **(_FAST_GZIP if gzip else {}),
    ).csv(folder)


def read_csv(
    spark: SparkSession, path: str | Sequence[str], schema: str, strict: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema. `strict`, meant for `write_csv` output, fails on a header mismatch or malformed field."""
    strict_options = (
        {"enforceSchema": False, "mode": "FAILFAST", "lineSep": "\n"} if strict else {}
    )
    # The parser returns `nullValue` for unquoted empty fields. A unique sentinel prevents `""` from being read as null.
    reader = spark.read.schema(schema).options(
        header=True, escape='"', multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.options(**strict_options).csv(
        list(map(literal_path, [path] if isinstance(path, str) else path))
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each `file` with the column `names` parsed from its first non-empty line."""
    header_lines = _read_small_file_headers(spark, path).union(
        _read_large_file_headers(spark, path)
    )
    fields = regexp_extract_all(
        concat(lit(","), "line"), lit(r',((?:"[^"]*+"|[^,])*+)')
    )
    return header_lines.select(
        "file", transform(fields, lambda field: btrim(field, lit('"'))).alias("names")
    )


def _read_first_block_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(literal_path(path)).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )


def _read_small_file_headers(spark: SparkSession, path: str) -> DataFrame:
    lines = _read_first_block_lines(spark, path).filter(
        f"_metadata.file_size < {_LARGE_FILE_BYTES}"
    )
    indexed_lines = lines.selectExpr(
        "_metadata.file_path AS file", "monotonically_increasing_id() AS order", "value"
    )
    return indexed_lines.groupBy("file").agg(min_by("value", "order").alias("line"))


def _read_large_file_headers(spark: SparkSession, path: str) -> DataFrame:
    def read_first_line(uri: str) -> list[Row]:
        return _read_first_block_lines(spark, unquote(uri)).take(1)

    large_files = (
        spark.read.format("binaryFile")
        .load(literal_path(path))
        .filter(f"length >= {_LARGE_FILE_BYTES}")
    )
    read_tasks = {
        uri: partial(read_first_line, uri)
        for (uri,) in large_files.select("_metadata.file_path").collect()
    }
    header_lines = (
        (uri, row.value)
        for uri, rows in run_concurrently(spark, read_tasks).items()
        for row in rows
    )
    return literal_table(spark, header_lines, "file string, line string")
