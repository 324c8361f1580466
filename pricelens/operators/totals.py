"""Pre-aggregated counts and sums that let several analyses share one scan of the prices.

Each aggregate is built for a given DataFrame and gives the same result on prices as on `compute_price_totals` output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from pricelens.columns import RATE


def compute_price_totals(
    prices: DataFrame, groupings: Sequence[Sequence[str]], nulls_of: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate prices by grouping sets into counts, price sum, minimum rate and null counts for `nulls_of`.

    Columns of the other grouping sets are null in each row. An operator that drops null keys therefore sees only the
    grouping set containing its keys, and counts each price once.
    """
    columns = [name for grouping in groupings for name in grouping]
    if len(set(columns)) < len(columns):
        raise ValueError("groupings must not share a column")
    return prices.groupingSets(list(map(list, groupings)), *columns).agg(
        (F.grouping(columns[0]) == 0).alias("_in_first_grouping"),
        count("*").alias("_n_rows"),
        count("price_php").alias("_n_priced"),
        F.sum("price_php").alias("_sum_php"),
        F.min(RATE).alias("_min_rate"),
        *(count_if(isnull(name)).alias(f"_nulls_of_{name}") for name in nulls_of),
    )


def _is_preaggregated(df: DataFrame) -> bool:
    return "_in_first_grouping" in df.columns


def count_group(df: DataFrame) -> Column:
    """Return an aggregate that counts the price rows in a group."""
    return zeroifnull(F.sum("_n_rows")) if _is_preaggregated(df) else count("*")


def avg_price(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate for the mean price of a group, optionally restricted to rows matching `where`."""

    def filtered_col(name: str) -> Column:
        return col(name) if where is None else when(where, col(name))

    if _is_preaggregated(df):
        return try_divide(
            F.sum(filtered_col("_sum_php")), F.sum(filtered_col("_n_priced"))
        )
    return avg(filtered_col("price_php"))


def min_rate(df: DataFrame) -> Column:
    """Return an aggregate for the minimum exchange rate in a group."""
    return F.min("_min_rate" if _is_preaggregated(df) else RATE)


def count_all(df: DataFrame) -> Column:
    """Return a global aggregate that counts all price rows."""
    return _sum_first_grouping("_n_rows") if _is_preaggregated(df) else count("*")


def count_nulls(df: DataFrame, column: str) -> Column:
    """Return a global aggregate that counts the price rows where `column` is null."""
    return (
        _sum_first_grouping(f"_nulls_of_{column}")
        if _is_preaggregated(df)
        else count_if(isnull(column))
    )


def _sum_first_grouping(count_col: str) -> Column:
    """Sum a count over the first grouping set only. Each set covers all prices, so summing more would double count."""
    return zeroifnull(F.sum(when(col("_in_first_grouping"), col(count_col))))
