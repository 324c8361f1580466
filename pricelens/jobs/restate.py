"""Apply late-arriving index values and exchange rates to enriched prices, rewriting only affected year partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, struct

from pricelens.columns import FOOD_INDEX, RATE, RATIO
from pricelens.operators.enrichment import attach_index, attach_rate, get_monthly_rates
from pricelens.operators.placement import estimate_partition_count
from pricelens.storage.scratch import SizedTable, lookup_side, materialize, weigh
from pricelens.storage.tables import PartitionedTable

# Ignore differences this small: they are floating-point noise from averaging in a different order.
TOLERANCE = 1e-9

_RECORD_KEY = ["source_file", "line_no"]
_LOOKUP_COLUMNS = (RATE, FOOD_INDEX, "price_usd_current_rate", RATIO)
_OLD_VALUE_COLUMNS = {"old_rate": RATE, "old_food_cpi": FOOD_INDEX}
_REGION_MONTH_KEY = ("region_name", "price_year", "price_month")
_YEAR_PARTITION_EXPR = "zeroifnull(price_year)"


def get_enriched_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the enriched prices table, partitioned by year."""
    return PartitionedTable(spark, folder, expr(_YEAR_PARTITION_EXPR))


def init_enriched_table(enriched: DataFrame, folder: str) -> None:
    """Run the initial load of the enriched prices table. Raise FileExistsError if it already has data."""
    table = get_enriched_table(enriched.sparkSession, folder)
    if table.parts():
        raise FileExistsError(f"{folder} already holds enriched prices")
    table.replace_large_parts(enriched, counted=enriched)


def restate(basket: DataFrame, rates: DataFrame, folder: str) -> DataFrame:
    """Update the table with the given food index and rates, and return the changed prices with old and new values.

    Changed partitions are committed atomically, so a failed job leaves the table intact. The update is idempotent.
    """
    table, basket = get_enriched_table(basket.sparkSession, folder), lookup_side(basket)

    def recompute_lookups(stored: DataFrame) -> DataFrame:
        base = stored.withColumn("old", struct(*_LOOKUP_COLUMNS)).drop(*_LOOKUP_COLUMNS)
        enriched = attach_index(attach_rate(base, get_monthly_rates(rates)), basket)
        return enriched.withColumn(
            "changed", _has_changed(RATE) | _has_changed(FOOD_INDEX)
        )

    before = recompute_lookups(table.read()).withColumns(
        {old: col(f"old.{name}") for old, name in _OLD_VALUE_COLUMNS.items()}
    )
    monthly_counts = weigh(
        before.groupBy(*_REGION_MONTH_KEY, *_OLD_VALUE_COLUMNS, "changed").agg(
            count("*").alias("n_prices")
        )
    )
    by_year = monthly_counts.table.groupBy(expr(_YEAR_PARTITION_EXPR)).agg(
        F.sum("n_prices"), bool_or("changed")
    )
    # Safe to collect: at most one row per calendar year.
    changed_years = {
        year: n_prices for year, n_prices, changed in by_year.collect() if changed
    }
    if changed_years:
        stored = table.read(changed_years)
        updates = {
            name: expr(f"if(changed, {name}, old.{name})") for name in _LOOKUP_COLUMNS
        }
        restated = recompute_lookups(stored).withColumns(updates).select(stored.columns)
        table.replace_large_parts(
            restated,
            monthly_counts.table.filter(
                expr(_YEAR_PARTITION_EXPR).isin(*changed_years)
            ),
            weight="n_prices",
        )
    return _join_old_values(
        table.read(changed_years), sum(changed_years.values()), before, monthly_counts
    ).select(
        *_RECORD_KEY,
        "price_date",
        "region_name",
        "price_php",
        "old_rate",
        RATE,
        "old_food_cpi",
        *_LOOKUP_COLUMNS[1:],
    )


def _join_old_values(
    after: DataFrame, n_prices: int, before: DataFrame, monthly_counts: SizedTable
) -> DataFrame:
    """Join the `n_prices` rewritten prices to the old values of the changed rows in `before` with the same record key.

    Usually record keys are unique and all prices in a region and month share the same old values. In that case the
    old values are read from `monthly_counts`, which avoids shuffling the prices.
    """
    keyed = after.dropna(subset=_RECORD_KEY)
    keys = keyed.select(_RECORD_KEY).repartition(
        estimate_partition_count(after.sparkSession, n_prices), *_RECORD_KEY
    )
    if n_prices and (
        _has_duplicate_keys(monthly_counts.table, _REGION_MONTH_KEY)
        or _has_duplicate_keys(keys, _RECORD_KEY)
    ):
        return keyed.join(
            materialize(
                before.filter("changed").select(*_RECORD_KEY, *_OLD_VALUE_COLUMNS)
            ).hint("merge"),
            _RECORD_KEY,
        )
    changes = (
        monthly_counts.as_join_side()
        .filter("changed")
        .withColumnsRenamed({name: f"_{name}" for name in _REGION_MONTH_KEY})
    )
    return keyed.join(
        changes, [col(name).eqNullSafe(col(f"_{name}")) for name in _REGION_MONTH_KEY]
    )


def _has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    return df.groupBy(*keys).count().filter("count > 1").count() > 0


def _has_changed(name: str) -> Column:
    old, new = col(f"old.{name}"), col(name)
    return ~old.eqNullSafe(new) & coalesce(F.abs(new - old) > TOLERANCE, lit(True))
