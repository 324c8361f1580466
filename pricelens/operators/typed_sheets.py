"""Infer schemas for sheets with a header row and convert them to typed tables.

Each cell carries the `target_table` its sheet is loaded into. Columns are matched across sheets by name, and each is
assigned the first type that matches all of its values.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from pricelens.functions.numbers import safe_cast
from pricelens.operators.frames import union_by_name

# Candidate column types, in order of precedence.
WHOLE = "INT"
DECIMAL = "DECIMAL(15,2)"
DATE = "DATE"
FLAG = "VARCHAR(100)"
TEXT = "VARCHAR(50)"
_TEXT_LENGTH = 50
_DECIMAL_WHOLE_DIGITS = 13

_SHEET_KEYS = ["target_table", "source_file"]
_LINEAGE_COLUMNS = ("_source_file", "_row_idx")


def get_sheet_columns(cells: DataFrame) -> DataFrame:
    """Return the index of each named column in each sheet, keeping the leftmost of any duplicate names."""
    headers = cells.filter("row_idx = 0 AND cell_text <> ''").withColumnRenamed(
        "cell_text", "column_name"
    )
    return headers.groupBy(*_SHEET_KEYS, "column_name").agg(
        F.min("col_idx").alias("col_idx")
    )


def attach_column_names(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each cell below the header with its `value` (null if empty) and `column_name` (null if unnamed)."""
    values = (
        cells.filter("row_idx > 0")
        .withColumn("value", nullif("cell_text", lit("")))
        .drop("cell_text")
    )
    return values.join(columns, [*_SHEET_KEYS, "col_idx"], "left")


def _format_checks() -> dict[str, Column]:
    value = col("value")
    return {
        WHOLE: value.rlike(r"\A-?\d++\z"),
        DECIMAL: value.rlike(r"\A-?\d++(?:\.\d++)?\z"),
        DATE: (length(value) == 10) & isnotnull(safe_cast(value, "date")),
        FLAG: value.isin("TRUE", "FALSE"),
    }


def _overflow_checks() -> dict[str, Column]:
    value = col("value")
    return {
        WHOLE: _format_checks()[WHOLE] & isnull(value.try_cast(WHOLE)),
        DECIMAL: value.rlike(rf"\A-?0*+\d{{{_DECIMAL_WHOLE_DIGITS + 1}}}"),
        TEXT: length(value) > _TEXT_LENGTH,
    }


def _select_by_type(exprs_by_type: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("sql_type") == sql_type, expr)
            for sql_type, expr in exprs_by_type.items()
        )
    )


def column_types(values: DataFrame, columns: DataFrame) -> DataFrame:
    """Infer the type of each target column, with the table's row count and the column's null and overflow counts.

    Integer and flag types are inferred only for columns without nulls.
    """
    format_checks = _format_checks()
    overflow_checks = _overflow_checks()
    column_stats = (
        union_by_name([values.filter("column_name IS NOT NULL"), columns])
        .groupBy("target_table", "column_name")
        .agg(
            count("value").alias("filled"),
            struct(
                *(count_if(check).alias(name) for name, check in format_checks.items())
            ).alias("fitting"),
            struct(
                *(
                    count_if(check).alias(name)
                    for name, check in overflow_checks.items()
                )
            ).alias("too_large"),
        )
    )
    row_counts = values.groupBy("target_table").agg(
        count_distinct("source_file", "row_idx").alias("row_count")
    )
    match_counts = col("fitting")
    n_non_null = col("filled")
    n_rows = col("row_count")
    sql_type = (
        when((n_non_null > 0) & (match_counts[WHOLE] == n_rows), WHOLE)
        .when(match_counts[DECIMAL] == n_non_null, DECIMAL)
        .when(match_counts[DATE] == n_non_null, DATE)
        .when(match_counts[FLAG] == n_rows, FLAG)
        .otherwise(TEXT)
    )
    return (
        column_stats.join(row_counts, "target_table", "left")
        .fillna({"row_count": 0})
        .withColumn("sql_type", sql_type)
        .select(
            "target_table",
            "column_name",
            "sql_type",
            "row_count",
            (n_rows - n_non_null).alias("null_count"),
            zeroifnull(
                _select_by_type(
                    {name: col("too_large")[name] for name in overflow_checks}
                )
            ).alias("misfit_count"),
        )
    )


def _convert(value: Column, sql_type: str) -> Column:
    """Cast `value` to `sql_type`, returning null if it is invalid or overflows."""
    if sql_type in (FLAG, TEXT):
        return when(length(value) <= _TEXT_LENGTH, value)
    return value.try_cast(sql_type)


def misfits(values: DataFrame, types: DataFrame) -> DataFrame:
    """Return the original value and position of each cell that loses data when cast to its column's type.

    `problem` is 'too large' for values cast to null, and 'rounded' for decimals with more than two places.
    """
    value = col("value")
    is_castable = _select_by_type(
        {name: isnotnull(_convert(value, name)) for name in (WHOLE, DECIMAL, TEXT)}
    )
    is_rounded = (col("sql_type") == DECIMAL) & value.rlike(r"\.\d\d0*+[1-9]")
    with_types = values.join(
        types.select("target_table", "column_name", "sql_type"),
        ["target_table", "column_name"],
    )
    problems = with_types.withColumn(
        "problem", when(~is_castable, "too large").when(is_rounded, "rounded")
    )
    return problems.dropna(subset=["value", "problem"])


def build_typed_table(
    values: DataFrame, target: str, types: Mapping[str, str]
) -> DataFrame:
    """Pivot one target table's cells into rows: the lineage columns, then one typed column per entry in `types`."""
    fields = (
        F.max(when(col("column_name") == name, _convert(col("value"), sql_type))).alias(
            output_name, metadata={"sql_type": sql_type, "heading": name}
        )
        for (name, sql_type), output_name in zip(
            types.items(), _disambiguate_names(types)
        )
    )
    lineage_cols = (
        col(name.removeprefix("_")).alias(name) for name in _LINEAGE_COLUMNS
    )
    return (
        values.filter(col("target_table") == target).groupBy(*lineage_cols).agg(*fields)
    )


def _disambiguate_names(names: Iterable[str]) -> Iterable[str]:
    """Yield unique column names, appending underscores on collision. Names are compared ignoring case, as in Spark."""
    used_names = set(_LINEAGE_COLUMNS)
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name
