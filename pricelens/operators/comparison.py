"""Compare prices across locations, categories and years.

Unless noted otherwise, functions aggregate over all units and price types, include duplicates and skip null group keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    grouping,
    lag,
    lead,
    lit,
    sort_array,
    stddev_samp,
    try_divide,
    when,
)

from pricelens.columns import FOOD_INDEX, ITEM_KEY, RATE, RATIO
from pricelens.functions.dates import month_start
from pricelens.functions.numbers import percent_change
from pricelens.operators.frames import aggregate_non_null_keys, explode_labelled_rows
from pricelens.operators.ordering import highest, lowest, add_row_number
from pricelens.operators.totals import avg_price, count_group

BASE_YEAR = 2018
END_YEAR = 2023
ISLAND_GROUPS = ("North", "Central", "South")

# Round standard deviations to this many decimals before comparing, so floating-point noise cannot break a tie.
_VOLATILITY_DECIMALS = 6


def compute_mean_price(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the observation count and mean price per group, from prices or `compute_price_totals` output."""
    return aggregate_non_null_keys(
        prices,
        keys,
        count_group(prices).alias("n_obs"),
        avg_price(prices).alias("avg_price_php"),
    )


def region_ranking(prices: DataFrame) -> DataFrame:
    """Rank regions cheapest first and flag those above the national average (the unweighted mean of regional means)."""
    regions = add_row_number(
        compute_mean_price(prices, ["region_name"]),
        ["avg_price_php", "region_name"],
        "price_rank",
    )
    # Clamp to the range of the means: if all are equal, rounding error must not put every region above the average.
    national_avg = regions.agg(
        expr(
            "least(greatest(avg(avg_price_php), min(avg_price_php)), max(avg_price_php))"
        )
    )
    return regions.withColumn("national_avg", national_avg.scalar()).withColumn(
        "above_average", F.col("avg_price_php") > F.col("national_avg")
    )


def _min_max_region_aggs() -> list[Column]:
    most_expensive = highest("region_name", "avg_price_php")
    cheapest = lowest("region_name", "avg_price_php")
    return [
        most_expensive["name"].alias("dearest_region"),
        most_expensive["value"].alias("dearest_price"),
        cheapest["name"].alias("cheapest_region"),
        cheapest["value"].alias("cheapest_price"),
    ]


def region_extremes(prices: DataFrame) -> DataFrame:
    """Return one row with the most and least expensive regions by mean price, and the spread between them."""
    extremes = compute_mean_price(prices, ["region_name"]).agg(*_min_max_region_aggs())
    return extremes.withColumn(
        "price_spread", F.col("dearest_price") - F.col("cheapest_price")
    )


def category_by_island(
    prices: DataFrame, groups: Sequence[str] = ISLAND_GROUPS
) -> DataFrame:
    """Pivot mean category prices to a lowercase column per island group, from prices or `compute_price_totals` output."""
    pivot_aggs = (
        avg_price(prices, where=F.col("island_group") == name).alias(name.lower())
        for name in groups
    )
    return aggregate_non_null_keys(prices, ["commodity_category"], *pivot_aggs)


def category_trend(prices: DataFrame) -> DataFrame:
    """Return the mean price per date and category."""
    return compute_mean_price(prices, ["price_date", "commodity_category"])


def _mean_for_year(year: int, column: str) -> Column:
    return avg(when(F.year("price_date") == year, F.col(column)))


def category_growth(
    trend: DataFrame, base: int = BASE_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Compute price growth per category between two years from `category_trend` output, weighting dates equally."""
    return (
        trend.groupBy("commodity_category")
        .agg(
            _mean_for_year(base, "avg_price_php").alias("base_price"),
            _mean_for_year(end, "avg_price_php").alias("end_price"),
        )
        .withColumn("growth_pct", percent_change("base_price", "end_price"))
    )


def _period_change_aggs(base: int, end: int) -> list[Column]:
    aggs = []
    for label, column in (("price", "price_php"), ("rate", RATE)):
        base_avg = _mean_for_year(base, column)
        end_avg = _mean_for_year(end, column)
        change = percent_change(base_avg, end_avg)
        aggs += [
            base_avg.alias(f"base_{label}"),
            end_avg.alias(f"end_{label}"),
            change.alias(f"{label}_change_pct"),
        ]
    return aggs


def compute_period_change(
    prices: DataFrame, base: int = BASE_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Return one row with both years' mean price and exchange rate and their percent change, weighting rows equally."""
    return prices.filter(F.col("price_year").isin(base, end)).agg(
        *_period_change_aggs(base, end)
    )


def rank_by_volatility(prices: DataFrame, by: str = "commodity_name") -> DataFrame:
    """Rank groups by descending sample standard deviation of price. Single-row groups get null and rank last."""
    stddev = stddev_samp("price_php").alias("std_price_php")
    stats = aggregate_non_null_keys(prices, [by], count("*").alias("n_obs"), stddev)
    return add_row_number(
        stats,
        [F.round("std_price_php", _VOLATILITY_DECIMALS).desc_nulls_last(), by],
        "volatility_rank",
    )


def key_findings(
    enriched: DataFrame, base: int = BASE_YEAR, end: int = END_YEAR
) -> DataFrame:
    """Return one row of summary metrics, computed in one pass with region, commodity and grand total grouping sets."""
    groups = enriched.groupingSets(
        [["region_name"], ["commodity_name"], []], "region_name", "commodity_name"
    ).agg(
        (grouping("region_name") + grouping("commodity_name") == 2).alias("is_total"),
        avg("price_php").alias("avg_price_php"),
        avg(F.col("price_php") - F.col(FOOD_INDEX)).alias("avg_gap"),
        stddev_samp("price_php").alias("spread"),
        *_period_change_aggs(base, end),
    )
    largest_gap = highest("region_name", "avg_gap")
    most_volatile = highest(
        "commodity_name", "spread", compared=F.round("spread", _VOLATILITY_DECIMALS)
    )
    return groups.agg(
        *(
            expr(f"max({name}) FILTER (WHERE is_total) AS {name}")
            for name in ("price_change_pct", "rate_change_pct")
        ),
        *_min_max_region_aggs(),
        largest_gap["name"].alias("largest_gap_region"),
        largest_gap["value"].alias("largest_gap"),
        most_volatile["name"].alias("most_volatile_commodity"),
        most_volatile["value"].alias("std_price_php"),
    )


def compute_basket_premium(prices: DataFrame) -> DataFrame:
    """Compute each island group's price premium over every other group, for items both sold on the same date.

    Items are pre-aggregated by the set of groups that sell them, so groups are paired on only a few totals.
    """
    selling_groups = sort_array(
        collect_list("island_group").over(Window.partitionBy(*ITEM_KEY))
    )
    costs = (
        compute_mean_price(prices, [*ITEM_KEY, "island_group"])
        .withColumn("sellers", selling_groups)
        .groupBy("sellers", "island_group")
        .agg(count("*").alias("n_items"), F.sum("avg_price_php").alias("basket_cost"))
        .withColumn(
            "other_group", explode(array_remove("sellers", F.col("island_group")))
        )
        .groupBy("island_group", "other_group")
        .agg(
            F.sum("n_items").alias("n_items"), F.sum("basket_cost").alias("basket_cost")
        )
    )
    pair_window = Window.partitionBy(
        sort_array(array("island_group", "other_group"))
    ).orderBy("island_group")
    other_cost = coalesce(
        lead("basket_cost").over(pair_window), lag("basket_cost").over(pair_window)
    )
    return costs.withColumn("other_cost", other_cost).withColumn(
        "premium_pct", percent_change("other_cost", "basket_cost")
    )


def build_geographic_rollup(enriched: DataFrame) -> DataFrame:
    """Aggregate monthly commodity prices at the region, island group and national levels.

    Each market belongs to one region and each region to one group, so higher levels are sums of the regional totals.
    """
    measures = {
        "avg_price_php": "price_php",
        "avg_price_usd": "price_usd_current_rate",
        "avg_ratio": RATIO,
    }
    regional = (
        enriched.dropna(subset=["price_date", "region_name", "commodity_name"])
        .groupBy(
            month_start("price_date").alias("month_start"),
            "commodity_name",
            "island_group",
            "region_name",
        )
        .agg(
            count("*").alias("n_obs"),
            count_distinct("market_name").alias("n_markets"),
            *(F.sum(col).alias(f"sum_{col}") for col in measures.values()),
            *(count(col).alias(f"n_{col}") for col in measures.values()),
        )
    )
    areas = {
        "region": F.col("region_name"),
        "island_group": F.col("island_group"),
        "nation": lit("All"),
    }
    return (
        regional.select(
            "*",
            explode_labelled_rows(
                "geo_level",
                {level: {"area_name": area} for level, area in areas.items()},
            ),
        )
        .groupBy("geo_level", "area_name", "month_start", "commodity_name")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.sum("n_markets").alias("n_markets"),
            *(
                try_divide(F.sum(f"sum_{col}"), F.sum(f"n_{col}")).alias(name)
                for name, col in measures.items()
            ),
        )
    )
