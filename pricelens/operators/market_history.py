"""Model markets as a slowly changing dimension (SCD Type 2), with a new version for each location change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, struct

from pricelens.columns import DELIVERY_ORDER, MARKET_KEY
from pricelens.operators import star
from pricelens.operators.dedupe import latest_per_key

LOCATION_COLUMNS = ("province_name", "latitude", "longitude")
MARKET_DAY_KEYS = (*MARKET_KEY, "price_date")
VERSION_KEYS = (*MARKET_KEY, "version_no")


def assign_daily_versions(prices: DataFrame) -> DataFrame:
    """Return the last delivered location per market and date, with a `version_no` that increments on each change.

    Prices are deduplicated to one row per market and date first, so the number of dates bounds each window partition.
    """
    locations = prices.dropna(subset=list(MARKET_DAY_KEYS)).select(
        *MARKET_DAY_KEYS, *LOCATION_COLUMNS, *DELIVERY_ORDER
    )
    window = Window.partitionBy(*MARKET_KEY).orderBy("price_date")
    return (
        latest_per_key(locations, MARKET_DAY_KEYS, DELIVERY_ORDER)
        .withColumn(
            "moved",
            ~struct(*LOCATION_COLUMNS).eqNullSafe(
                lag(struct(*LOCATION_COLUMNS)).over(window)
            ),
        )
        .select(
            *MARKET_DAY_KEYS,
            *LOCATION_COLUMNS,
            count_if("moved").over(window).cast("int").alias("version_no")
        )
    )


def build_market_versions(daily_versions: DataFrame) -> DataFrame:
    """Build one row per version from `assign_daily_versions`. `valid_to` is exclusive, or null if still current."""
    next_start = lead("valid_from").over(
        Window.partitionBy(*MARKET_KEY).orderBy("version_no")
    )
    return (
        daily_versions.groupBy(*VERSION_KEYS, *LOCATION_COLUMNS)
        .agg(F.min("price_date").alias("valid_from"))
        .select(
            *VERSION_KEYS,
            star.MARKET.key_column(),
            *LOCATION_COLUMNS,
            "valid_from",
            next_start.alias("valid_to")
        )
    )


def attach_version(prices: DataFrame, daily_versions: DataFrame) -> DataFrame:
    """Join each price to the single `version_no` valid on its date, dropping prices without a market or date."""
    return prices.join(
        daily_versions.select(*MARKET_DAY_KEYS, "version_no"), list(MARKET_DAY_KEYS)
    )
