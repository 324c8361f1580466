"""Deduplicate DataFrames to one row per key.

Rows are selected with an aggregation rather than a row_number window. Each task partially aggregates its own rows, so
a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from pricelens.columns import DELIVERY_ORDER, OBSERVATION_KEY
from pricelens.operators.frames import group_by_with_hash
from pricelens.operators.placement import repartition_by_keys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, with any named `aggregates` computed over all rows for that key.

    Null keys are treated as equal. Ties are broken by the remaining columns, so the result is deterministic.
    """
    return _select_row_per_key(df, keys, order, F.max, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`. See `latest_per_key` for details."""
    return _select_row_per_key(df, keys, order, F.min, aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    deduped = group_by_with_hash(df, keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_winner"), *agg_exprs
    )
    return deduped.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns),
        *aggregates,
    )


def get_latest_reports(prices: DataFrame, gather: bool = True) -> DataFrame:
    """Return the most recently delivered report per observation, with the total report count in `n_versions`.

    Large inputs without a hot key are repartitioned by observation key first. Pass `gather=False` if the caller has
    already chosen the partitioning.
    """
    reports = repartition_by_keys(prices, OBSERVATION_KEY) if gather else prices
    return latest_per_key(
        reports, OBSERVATION_KEY, DELIVERY_ORDER, n_versions=count("*")
    )
