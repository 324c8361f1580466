"""Exact and sketch-based profiling of a price table: row counts, completeness and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    spark_partition_id,
    var_pop,
    when,
    zeroifnull,
)

from pricelens.columns import OBSERVATION_KEY
from pricelens.functions.dates import month_label
from pricelens.functions.keys import fingerprint
from pricelens.functions.numbers import safe_ratio
from pricelens.operators.frames import (
    aggregate_non_null_keys,
    explode_labelled_rows,
    add_placeholder_rows,
)
from pricelens.operators.ordering import add_running_total
from pricelens.operators.totals import count_all, count_nulls

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2**14 HyperLogLog registers keep the standard error of distinct counts under 1%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error under 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384
_MERGE_GROUPS = 256


def profile(prices: DataFrame) -> DataFrame:
    """Return one row with the row count, date range and distinct region, commodity and market counts.

    Accepts price rows or the output of `compute_price_totals`.
    """
    first_date = F.min("price_date")
    last_date = F.max("price_date")
    return prices.agg(
        count_all(prices).alias("n_rows"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        concat(month_label(first_date), lit(" to "), month_label(last_date)).alias(
            "period_label"
        ),
        count_distinct("region_name").alias("n_regions"),
        count_distinct("commodity_name").alias("n_commodities"),
        count_distinct("market_name").alias("n_markets"),
    )


def preview(prices: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` earliest price rows as a preview of the table."""
    return prices.orderBy(asc_nulls_last("price_date"), "source_file", "line_no").limit(
        n
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage per column, from row-level data or `compute_price_totals` output."""
    counts = df.agg(
        count_all(df).alias("n_rows"),
        *(count_nulls(df, name).alias(name) for name in columns),
    )
    return counts.unpivot("n_rows", list(columns), "column_name", "n_nulls").select(
        "column_name",
        "n_rows",
        "n_nulls",
        safe_ratio("n_nulls", "n_rows", 100).alias("null_pct"),
    )


def count_nulls_by_column(df: DataFrame) -> DataFrame:
    """Return the data type, total row count and null count for each column."""
    column_stats = {
        name: {
            "data_type": lit(dtype),
            "row_count": col("_rows"),
            "null_count": col("_rows") - col(name),
        }
        for name, dtype in df.dtypes
    }
    non_null_counts = df.agg(
        count("*").alias("_rows"), *(count(name).alias(name) for name in df.columns)
    )
    return non_null_counts.select(explode_labelled_rows("column_name", column_stats))


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles for each measure.

    Spark's exact `percentile` collects all distinct values in one task. To avoid that, this counts each value and
    ranks the values with a distributed running total of the counts. Quartiles are linearly interpolated.
    """
    values = df.unpivot([], list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy("measure", "value").agg(count("*").alias("n"))
    sums = {"total": col("n"), "amount": expr("n * value")}
    ranked = add_running_total(
        counts, ["value"], "n", "end", within=["measure"], **sums
    )
    return (
        add_placeholder_rows(
            ranked.withColumn("mean", expr("amount / total")), "measure", measures
        )
        .groupBy("measure")
        .agg(
            zeroifnull(F.sum("n")).alias("n_values"),
            F.max("mean").alias("mean_value"),
            expr(
                "sqrt(try_divide(sum(n * (value - mean) * (value - mean)), sum(n) - 1))"
            ).alias("std_value"),
            F.min("value").alias("min_value"),
            *(_interpolated_quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max("value").alias("max_value"),
        )
    )


def _interpolated_quantile(q: float) -> Column:
    """Build an aggregate for quantile `q`, where `end` is the exclusive end of each value's zero-based rank range."""
    rank = (col("total") - 1) * q
    lower, upper = (
        F.min(when(col("end") > round_fn(rank), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(rank - floor(rank))


def _merge_group_id() -> Column:
    """Assign each input partition to a merge group, so that no single task has to merge every partition's sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_group")


def approx_describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Approximate `describe` in one pass without a large shuffle. Quartiles have a rank error of up to 0.1%."""
    values = df.unpivot([], list(measures), "measure", "value").select(
        "*", _merge_group_id()
    )
    partial_stats = values.groupBy("measure", "_group").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    overall_mean = expr(
        "try_divide(sum(n * mean) OVER (PARTITION BY measure), sum(n) OVER (PARTITION BY measure))"
    )
    sketch = when(F.sum("n") > 0, kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE))
    return (
        add_placeholder_rows(partial_stats, "measure", measures)
        .withColumn("overall", overall_mean)
        .groupBy("measure")
        .agg(
            zeroifnull(F.sum("n")).alias("n_values"),
            F.max("overall").alias("mean_value"),
            expr(
                "sqrt(try_divide(sum(n * (variance + pow(mean - overall, 2))), sum(n) - 1))"
            ).alias("std_value"),
            F.min("low").alias("min_value"),
            *(
                kll_sketch_get_quantile_double(sketch, lit(q)).alias(name)
                for name, q in QUARTILES.items()
            ),
            F.max("high").alias("max_value"),
        )
    )


def approx_price_bands(
    prices: DataFrame, keys: Sequence[str], rank_error: float = 0.01
) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles, within `rank_error`, for each group with non-null keys."""
    # Merging summaries loses some precision, so request twice the accuracy that `rank_error` requires.
    percentiles = percentile_approx(
        "price_php", list(BAND_QUANTILES.values()), int(2 / rank_error)
    )
    percentile_cols = (
        get(percentiles, i).alias(name) for i, name in enumerate(BAND_QUANTILES)
    )
    return aggregate_non_null_keys(
        prices, keys, count("*").alias("n_obs"), *percentile_cols
    )


def approx_profile(prices: DataFrame) -> DataFrame:
    """Estimate distinct markets, commodities and observations, per year and overall, from the same HLL sketches."""
    hashes = {
        "approx_markets": when(isnotnull("market_name"), fingerprint("market_name")),
        "approx_commodities": when(
            isnotnull("commodity_name"), fingerprint("commodity_name")
        ),
        "approx_observations": fingerprint(*OBSERVATION_KEY),
    }
    return (
        prices.select(
            "price_year",
            *(value.alias(name) for name, value in hashes.items()),
            _merge_group_id(),
        )
        .groupBy("price_year", "_group")
        .agg(
            count("*").alias("n_rows"),
            *(hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hashes),
        )
        .withColumn(
            "period", explode(array(col("price_year").cast("string"), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in hashes),
        )
    )
