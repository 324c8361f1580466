"""Build the market history dimension and link each price to its market version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pricelens.operators.market_history import (
    VERSION_KEYS,
    attach_version,
    build_market_versions,
    assign_daily_versions,
)
from pricelens.storage.scratch import scratch_scope, weigh
from pricelens.storage.tables import Store

VERSIONS = "dim_market_history"
PRICES = "versioned_prices"


def build_market_history(prices: DataFrame, store: Store) -> None:
    """Atomically replace the market history dimension and the versioned prices table."""
    with scratch_scope(store.spark):
        daily_versions = weigh(assign_daily_versions(prices))
        store.replace(
            {
                VERSIONS: build_market_versions(daily_versions.table),
                PRICES: attach_version(prices, daily_versions.as_join_side()),
            }
        )


def count_prices_per_version(store: Store) -> DataFrame:
    """Return the stored market versions with the number of price records for each."""
    tables = store.read_all()
    return tables[VERSIONS].join(
        tables[PRICES].groupBy(*VERSION_KEYS).agg(count("*").alias("n_prices")),
        list(VERSION_KEYS),
    )
