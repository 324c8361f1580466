"""The flat CSV export of enriched prices, for the studies and for tools outside Spark."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    get,
    lit,
    lower,
    raise_error,
    size,
    struct,
    transform,
    trim,
    when,
)

from pricelens.columns import RATE
from pricelens.sources.exact_csv import read_csv, read_headers, write_csv
from pricelens.storage.files import Journal
from pricelens.storage.scratch import weigh
from pricelens.storage.tables import CURRENT, generate_version_name

EXPORTED_RATE = "monthly_rate"

EXPORT_COLUMNS = {
    "source_file": "string",
    "line_no": "bigint",
    "price_date": "date",
    "price_year": "int",
    "price_month": "int",
    "region_name": "string",
    "island_group": "string",
    "market_name": "string",
    "province_name": "string",
    "commodity_name": "string",
    "commodity_category": "string",
    "unit": "string",
    "price_type": "string",
    "price_php": "double",
    "price_usd": "double",
    "price_usd_current_rate": "double",
    EXPORTED_RATE: "double",
    "regional_food_cpi": "double",
    "price_to_cpi_ratio": "double",
}

# Columns used by the studies. External exports must include all but the first two.
ANALYSED_COLUMNS = tuple(
    name
    for name in EXPORT_COLUMNS
    if name
    not in (
        "price_month",
        "province_name",
        "unit",
        "price_type",
        "price_usd_current_rate",
    )
)
REQUIRED_COLUMNS = ANALYSED_COLUMNS[2:]

# Within these limits, each header layout is scanned from its own file list. Above them, rows are joined to their file's layout.
_MAX_LAYOUT_SCANS = 8
_MAX_NAMED_FILES = 10_000


def write_export(enriched_df: DataFrame, folder: str, gzip: bool = False) -> str:
    """Export enriched prices or facts as CSV with uppercase headers, superseding any previous export.

    Returns the new version directory containing the CSV files. `gzip` reduces them to about a fifth of the size.
    """
    version = generate_version_name()
    renamed_df = enriched_df.withColumnRenamed(RATE, EXPORTED_RATE)
    export_df = renamed_df.select(
        *(col(name).alias(name.upper()) for name in EXPORT_COLUMNS)
    )
    write_csv(export_df, f"{folder}/{version}", gzip)
    Journal(enriched_df.sparkSession, f"{folder}/{CURRENT}").append({"path": version})
    return f"{folder}/{version}"


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed `write_export` output with typed, lowercase columns, falling back to `import_csv`."""
    latest_commit = Journal(spark, f"{folder}/{CURRENT}").latest()
    if not latest_commit:
        return import_csv(spark, folder)
    schema = ", ".join(
        f"{name.upper()} {data_type}" for name, data_type in EXPORT_COLUMNS.items()
    )
    return read_csv(
        spark, f"{folder}/{latest_commit['path']}", schema, strict=True
    ).toDF(*EXPORT_COLUMNS)


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV file or directory, resolving columns from each file's header regardless of order or case.

    Unknown columns are ignored and missing optional columns are null. A missing or duplicate required column raises
    an error, as does a value that cannot be cast to its column's type.
    """
    normalized_names = transform("names", lambda name: lower(trim(name)))
    headers = weigh(read_headers(spark, path).withColumn("names", normalized_names))
    n_columns = _validate_headers_and_get_width(headers.table)
    if 0 < headers.rows <= _MAX_NAMED_FILES:
        layouts = (
            headers.table.groupBy("names")
            .agg(collect_list("file"))
            .take(_MAX_LAYOUT_SCANS + 1)
        )
        if len(layouts) <= _MAX_LAYOUT_SCANS:
            return reduce(
                DataFrame.union, (_read_layout(spark, *layout) for layout in layouts)
            )
    column_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in EXPORT_COLUMNS)
    )
    raw_df = _read_fields(spark, path, n_columns)
    return (
        raw_df.select(
            col("_metadata.file_path").alias("file"),
            array(*raw_df.columns).alias("fields"),
        )
        .join(
            headers.as_join_side().select("file", column_indices.alias("places")),
            "file",
        )
        .select(
            *(
                _cast_or_raise(get("fields", col("places")[i]), name)
                for i, name in enumerate(EXPORT_COLUMNS)
            )
        )
    )


def _read_fields(
    spark: SparkSession, path: str | Sequence[str], n_columns: int
) -> DataFrame:
    return read_csv(
        spark, path, ", ".join(f"field_{i} string" for i in range(n_columns))
    )


def _read_layout(
    spark: SparkSession, column_names: Sequence[str], uris: Sequence[str]
) -> DataFrame:
    """Read files that share a header. Fixed column positions allow the CSV parser to prune unused columns."""
    raw_df = _read_fields(spark, sorted(map(unquote, uris)), len(column_names))
    fields_by_name = dict(zip(column_names, map(col, raw_df.columns)))
    typed_columns = (
        _cast_or_raise(fields_by_name.get(name, lit(None).cast("string")), name)
        for name in EXPORT_COLUMNS
    )
    return raw_df.withColumn("file", col("_metadata.file_path")).select(*typed_columns)


def _validate_headers_and_get_width(headers: DataFrame) -> int:
    """Validate that every header has each required column exactly once, and return the maximum column count."""
    required_df = headers.select(
        "*", explode(lit(list(REQUIRED_COLUMNS))).alias("required")
    )
    occurrences = size(F.filter("names", lambda name: name == col("required")))
    first_violation = F.min(
        when(occurrences != 1, struct("file", "required", occurrences))
    )
    max_columns, violation = required_df.agg(
        F.max(size("names")), first_violation
    ).first()
    if violation:
        file, name, count = violation
        raise ValueError(f"{file} {'repeats' if count else 'lacks'} the column {name}")
    return max_columns or 1


def _cast_or_raise(raw_value: Column, column_name: str) -> Column:
    data_type = EXPORT_COLUMNS[column_name]
    error_message = format_string(
        f"%s has '%s' in the {data_type} column {column_name}", "file", raw_value
    )
    return coalesce(
        raw_value.try_cast(data_type), when(raw_value != "", raise_error(error_message))
    ).alias(column_name)
