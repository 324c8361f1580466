"""Data quality checks. Each counts failures instead of raising, so a single run reports every problem."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    median,
    when,
    zeroifnull,
)

from pricelens.columns import MARKET_SERIES_KEY, OBSERVATION_KEY
from pricelens.functions.numbers import percent_change
from pricelens.operators.frames import (
    aggregate_non_null_keys,
    union_by_name,
    group_by_with_hash,
    explode_labelled_rows,
    add_placeholder_rows,
)
from pricelens.operators.placement import repartition_by_keys
from pricelens.operators.star import DIMENSIONS
from pricelens.storage.scratch import lookup_side, measure

# Not-null and uniqueness constraints for each table.
ASSERTIONS = {
    "silver_prices": {
        "not_null": ("price_date", "region_name", "commodity_name", "price_php")
    },
    "silver_index": {"not_null": ("region_name", "cpi_year", "cpi_value")},
    "dim_region": {
        "not_null": ("region_key", "region_name"),
        "unique": ("region_key", "region_name"),
    },
    "dim_commodity": {"not_null": ("commodity_key",), "unique": ("commodity_key",)},
    "dim_date": {"not_null": ("date_key",), "unique": ("date_key",)},
    "dim_market": {"not_null": ("market_key",), "unique": ("market_key",)},
    "fact_prices": {"not_null": ("price_php", "region_name", "price_date")},
}

# Accepted values for the categorical columns of cleaned prices.
ACCEPTED_VALUES = {
    "price_type": ("Retail", "Wholesale", "Farm Gate"),
    "unit": ("KG", "L", "500 G", "DOZEN", "BUNCH", "PACK"),
}


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column. Predicate pushdown skips Parquet row groups that have no nulls."""
    rows_with_nulls = df.filter(reduce(or_, map(isnull, columns)))
    counts = rows_with_nulls.agg(
        *(count_if(isnull(name)).alias(name) for name in columns)
    )
    return counts.unpivot([], list(columns), "column_name", "failures")


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct non-null values that are duplicated in each column."""
    values = df.select(
        explode_labelled_rows(
            "column_name",
            {name: {"value": col(name).cast("string")} for name in columns},
        )
    )
    value_counts = values.groupBy("column_name", "value").agg(count("value").alias("n"))
    return (
        add_placeholder_rows(value_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(count_if(col("n") > 1).alias("failures"))
    )


_CHECKS = {"not_null": check_not_null, "unique": check_unique}


def run_assertions(
    tables: Mapping[str, DataFrame],
    assertions: Mapping[str, Mapping[str, Sequence[str]]] = ASSERTIONS,
) -> DataFrame:
    """Run the assertions and return one row per assertion with its failure count."""
    return union_by_name(
        _CHECKS[check](tables[table], columns).select(
            lit(table).alias("table_name"),
            "column_name",
            lit(check).alias("check_name"),
            "failures",
        )
        for table, checks in assertions.items()
        for check, columns in checks.items()
    ).withColumn("passed", col("failures") == 0)


def check_accepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str] | DataFrame]
) -> DataFrame:
    """Return the non-null values outside each column's accepted values, with their row and file counts.

    Accepted values can be given as a sequence or as a single-column DataFrame.
    """
    values = df.unpivot("source_file", list(accepted), "column_name", "bad_value")
    for name, allowed in accepted.items():
        is_column = col("column_name") == name
        if isinstance(allowed, DataFrame):
            values = values.join(
                allowed.toDF("_ok"),
                is_column & (col("bad_value") == col("_ok")),
                "left_anti",
            )
        else:
            values = values.filter(~(is_column & col("bad_value").isin(*allowed)))
    return (
        values.filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("failures"), count_distinct("source_file").alias("n_files")
        )
    )


def check_relationships(
    fact: DataFrame,
    dim_versions: Mapping[str, Mapping[str, DataFrame]],
    weight: str | None = None,
) -> DataFrame:
    """Check referential integrity by counting orphan fact rows and keys per dimension version and foreign key.

    The fact table is scanned once and aggregated by key before being compared with any dimension. Null keys are not
    failures. For pre-aggregated input, `weight` names the column holding the number of rows each row represents.
    """
    keys = [dim.key for dim in DIMENSIONS]
    fact_keys = fact.withColumn("n", col(weight) if weight else lit(1)).unpivot(
        "n", keys, "key_column", "key"
    )
    dim_keys = (
        dims[dim.table]
        .select(lit(dim.key), dim.key, lit(version))
        .toDF("key_column", "key", "version")
        for version, dims in dim_versions.items()
        for dim in DIMENSIONS
    )
    flags = {version: f"known_{i}" for i, version in enumerate(dim_versions)}
    key_counts = (
        add_placeholder_rows(union_by_name([fact_keys, *dim_keys]), "key_column", keys)
        .groupBy("key_column", "key")
        .agg(
            zeroifnull(F.sum("n")).alias("n"),
            *(
                bool_or(col("version").eqNullSafe(version)).alias(flag)
                for version, flag in flags.items()
            ),
        )
    )
    is_orphan = expr("key IS NOT NULL AND n > 0 AND NOT known")
    per_version = explode_labelled_rows(
        "dim_version",
        {version: {"known": col(flag)} for version, flag in flags.items()},
    )
    return (
        key_counts.select("*", per_version)
        .groupBy("dim_version", "key_column")
        .agg(
            zeroifnull(F.sum(when(isnull("key"), col("n")))).alias("null_keys"),
            zeroifnull(F.sum(when(is_orphan, col("n")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def check_rate_history(rates: DataFrame, prices: DataFrame) -> DataFrame:
    """Check that each month in either input has exactly one positive rate, and count the prices that depend on it."""
    price_months = prices.selectExpr(
        "price_year AS rate_year", "price_month AS rate_month", "true AS is_price"
    )
    rate = col("usd_php_rate")
    status = (
        when(count(rate) == 0, "missing")
        .when(F.min(rate) <= 0, "nonpositive")
        .when(count(rate) > 1, "repeated")
        .otherwise("ok")
    )
    return (
        union_by_name([rates.select("rate_year", "rate_month", rate), price_months])
        .groupBy("rate_year", "rate_month")
        .agg(
            count(rate).alias("rate_rows"),
            count("is_price").alias("price_rows"),
            F.min(when(rate > 0, rate)).alias("positive_rate"),
            status.alias("status"),
        )
        .dropna(subset=["rate_year", "rate_month"])
    )


def find_price_outliers(prices: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return prices at least `factor` times above or below their series' yearly median, such as misplaced decimals.

    The median is computed over daily means, so heavily duplicated reports neither bias it nor cause data skew.
    """
    group_keys = [*MARKET_SERIES_KEY, "price_year"]
    daily_aggs = (
        avg("price_php").alias("mean"),
        F.min("price_php").alias("low"),
        F.max("price_php").alias("high"),
    )

    def is_outlier(price: Column) -> Column:
        return (price >= col("typical_price") * factor) | (
            price * factor <= col("typical_price")
        )

    daily_stats = aggregate_non_null_keys(
        repartition_by_keys(prices, MARKET_SERIES_KEY),
        [*group_keys, "price_date"],
        *daily_aggs,
    )
    # Only the few series with an outlier are joined back to the prices.
    outlier_series = (
        group_by_with_hash(daily_stats, group_keys)
        .agg(
            median("mean").alias("typical_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .filter(is_outlier(col("low")) | is_outlier(col("high")))
        .select(*group_keys, "typical_price")
    )
    outliers = prices.join(lookup_side(outlier_series), group_keys).filter(
        is_outlier(col("price_php"))
    )
    return outliers.select(
        "source_file", "line_no", *OBSERVATION_KEY, "price_php", "typical_price"
    )


def find_index_revisions(index: DataFrame) -> DataFrame:
    """Return each region, item and month whose index values conflict across overlapping sheets, with the spread."""
    keys = ["region_name", "commodity_description", "cpi_year", "cpi_month_num"]
    monthly_index = index.filter("cpi_month_num IS NOT NULL").select(
        *keys, "source_file", "cpi_value"
    )
    # Materialize once so that hot key detection does not unpivot the sheets a second time.
    values, metrics = measure(monthly_index, rows=count("*"))
    return (
        repartition_by_keys(values, keys, metrics["rows"])
        .groupBy(*keys)
        .agg(
            count_distinct("source_file").alias("n_files"),
            F.min("cpi_value").alias("min_value"),
            F.max("cpi_value").alias("max_value"),
        )
        .filter("n_files > 1 AND min_value < max_value")
        .withColumn("spread_pct", percent_change("min_value", "max_value"))
    )
