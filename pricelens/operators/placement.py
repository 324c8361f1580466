"""Partitioning helpers that bound task size for high-cardinality aggregations.

Spark partially aggregates each scan task before the shuffle and sizes those tasks by compressed bytes. Price data is
twenty times larger in memory and observation keys are nearly unique, so a task holds or spills millions of groups and
still shuffles them all. Repartitioning first avoids this, and downstream steps on the same keys reuse the partitioning.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from pricelens.storage.files import iter_input_sizes

ROWS_PER_TASK_SETTING = "spark.pricelens.rowsPerTask"
SMALL_INPUT_SETTING = "spark.pricelens.smallInputBytes"
_DEFAULTS = {ROWS_PER_TASK_SETTING: 500_000, SMALL_INPUT_SETTING: 16 * 1024 * 1024}

_NUM_HASH_BUCKETS = 1024


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for `n_rows` rows, rounded up to a multiple of the default parallelism."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(
        ceil(n_rows / _get_int_setting(spark, ROWS_PER_TASK_SETTING) / parallelism), 1
    )


def _is_small(df: DataFrame, n_rows: int | None) -> bool:
    if n_rows is not None:
        return n_rows <= _get_int_setting(df.sparkSession, ROWS_PER_TASK_SETTING)
    max_bytes = _get_int_setting(df.sparkSession, SMALL_INPUT_SETTING)
    return all(
        total_bytes <= max_bytes for total_bytes in accumulate(iter_input_sizes(df))
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))


def _profile_key_distribution(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> tuple[int | None, list[int]]:
    """Return the target partition count (None for small or streaming inputs) and the skewed hash buckets."""
    if df.isStreaming or _is_small(df, n_rows):
        return None, []
    # Safe to collect: at most one row per bucket.
    counts = dict(df.groupBy(_hash_bucket(keys)).count().collect())
    total_rows = sum(counts.values())
    max_rows = _get_int_setting(df.sparkSession, ROWS_PER_TASK_SETTING)
    skewed_buckets = [
        bucket
        for bucket, count in counts.items()
        if count - total_rows / _NUM_HASH_BUCKETS > max_rows
    ]
    return (
        estimate_partition_count(df.sparkSession, total_rows) if total_rows else None
    ), skewed_buckets


def plan_partition_count(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> int | None:
    """Choose a partition count for repartitioning by `keys`, using a single counting pass.

    Return None if the input is better aggregated without repartitioning, because it is skewed or small. The size check
    uses `n_rows` if provided and the input file sizes otherwise.
    """
    n_partitions, skewed_buckets = _profile_key_distribution(df, keys, n_rows)
    return None if skewed_buckets else n_partitions


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` using the count from `plan_partition_count`, or return `df` unchanged if that is None."""
    n_partitions = plan_partition_count(df, keys, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def aggregate_with_skew_handling(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which must group by at least `keys`, keeping task size bounded even with hot keys.

    Only the skewed buckets are aggregated without repartitioning. The result is partitioned by `keys` for downstream
    steps.
    """
    n_partitions, skewed_buckets = _profile_key_distribution(df, keys)
    if not skewed_buckets:
        return aggregate(df.repartition(n_partitions, *keys) if n_partitions else df)
    is_skewed = _hash_bucket(keys).isin(skewed_buckets)
    non_skewed = df.filter(~is_skewed).repartition(n_partitions, *keys)
    skewed = df.filter(is_skewed)
    return (
        aggregate(non_skewed).union(aggregate(skewed)).repartition(n_partitions, *keys)
    )
