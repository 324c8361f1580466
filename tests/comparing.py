"""Assertion helpers that compare results regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.sources.archive import SCHEMAS

# These columns derive from a value rounded to four decimal places, where ties may round either way.
_FOUR_DECIMAL_COLUMNS = {"price_to_cpi_ratio", "avg_ratio"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against an archive folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    tolerances = [
        1.01e-4 if name in _FOUR_DECIMAL_COLUMNS else 1e-9
        for name in actual.column_names
    ]
    _assert_close(
        zip(*actual.to_pydict().values()),
        zip(*expected.to_pydict().values()),
        tolerances,
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple], margin: float = 1e-9) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    _assert_close(df.collect(), expected, [margin] * len(df.columns))


def _assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerances: list[float]
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row, tolerances)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point noise does not reorder rows."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(found: object, wanted: object, margin: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=margin) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
