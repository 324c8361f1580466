"""General-purpose helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    bool_and,
    current_timestamp,
    explode,
    inline,
    isnotnull,
    lit,
    named_struct,
    struct,
    xxhash64,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for filters that reference them.

    Predicate pushdown inlines the column expressions, which would parse the same text once per predicate. Spark cannot
    push these filters through a generator, and a single-row generator adds negligible overhead.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def aggregate_non_null_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, dropping groups where any key column is null.

    The null check is an aggregate because a plain filter would be pushed down to the scan and evaluate each key twice.
    """
    keys_not_null = bool_and(reduce(and_, map(isnotnull, keys), lit(True)))
    return (
        df.groupBy(*keys)
        .agg(*aggregates, keys_not_null.alias("_known"))
        .filter("_known")
        .drop("_known")
    )


def group_by_with_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a leading `_hash` column and `keys` to speed up sort-based aggregation of arrays or structs.

    The leading hash lets the sort compare integers instead of long strings with common prefixes.
    """
    return df.groupBy(xxhash64(lit(0), *keys).alias("_hash"), *keys)


def add_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by `column` includes empty groups."""
    single_row = df.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        [df, single_row.select(explode(lit(list(values))).alias(column))]
    )


def explode_labelled_rows(
    label_col: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per entry in `rows`: its key in `label_col`, then its columns."""
    structs = (
        named_struct(
            lit(label_col),
            lit(label),
            *(arg for key, value in row.items() for arg in (lit(key), value))
        )
        for label, row in rows.items()
    )
    return inline(array(*structs))


def add_audit_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add a `created_at` column set to `as_of`, defaulting to the query start time."""
    return df.withColumn(
        "created_at", current_timestamp() if as_of is None else lit(as_of)
    )
