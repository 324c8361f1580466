"""Ranking, running total and top-k operators that avoid sorting an unbounded table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    named_struct,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pricelens.functions import ColumnOrName, as_column
from pricelens.storage.scratch import materialize, measure

# Maximum row count for a single-partition sort. Larger tables are range-partitioned first.
MAX_ROWS_PER_SORT = 500_000


def add_running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    output: str,
    within: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Add the cumulative sum of `weight` for each `within` group, sorted by `order`, which must have no ties.

    Each entry in `sums` adds a column with the group total of its expression.

    Intended for a few groups of any size with non-null keys. The input is materialized once, so the result is cheap
    to reuse.
    """
    materialized, metrics = measure(df, rows=count("*"))
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if metrics["rows"] <= MAX_ROWS_PER_SORT:
        group_window = running_window.partitionBy(*within)
        group_totals = {
            name: _partition_total(value, group_window) for name, value in sums.items()
        }
        return materialized.withColumns(
            {output: F.sum(weight).over(group_window), **group_totals}
        )

    partitioned = materialize(
        materialized.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_totals = {name: _partition_total(name, preceding_window) for name in sums}
    # One row per shuffle partition and group, regardless of table size.
    offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(
            F.sum(weight).alias("_offset"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
        .withColumns(
            {
                "_offset": zeroifnull(F.sum("_offset").over(preceding_window)),
                **group_totals,
            }
        )
    )
    return (
        partitioned.withColumn(
            "_in_range",
            F.sum(weight).over(running_window.partitionBy(*within, "_range")),
        )
        .join(broadcast(offsets), [*within, "_range"])
        .select(*df.columns, expr("_offset + _in_range").alias(output), *sums)
    )


def _partition_total(value: ColumnOrName, window: WindowSpec) -> Column:
    """Sum `value` over the entire window partition, in the same pass as the window's other aggregates."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def add_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number by `order`, which must have no ties."""
    return add_running_total(df, order, lit(1), output).withColumn(
        output, col(output).cast("int")
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, output: str = "rank"
) -> DataFrame:
    """Return the first `k` rows ranked by `order`, which must have no ties. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output, row_number().over(Window.orderBy(*order)))
    )


def lowest(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate to the (name, value) struct with the lowest value, ignoring nulls. Ties break by ascending name."""
    return _first_non_null_by(as_column(value), name, value)


def highest(
    name: ColumnOrName, value: ColumnOrName, compared: Column | None = None
) -> Column:
    """Like `lowest`, but select the struct with the highest `value`, or the highest `compared` if provided."""
    return _first_non_null_by(
        -(as_column(value) if compared is None else compared), name, value
    )


def _first_non_null_by(
    order: Column, name: ColumnOrName, value: ColumnOrName
) -> Column:
    entry = named_struct(lit("name"), name, lit("value"), value)
    return min_by(entry, when(isnotnull(name) & isnotnull(value), struct(order, name)))
