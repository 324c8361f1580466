"""DuckDB reference SQL for the profiling and comparison queries, run against the archive tables."""

from pricelens.plans.gaps_sql import REGION_GAP
from pricelens.plans.models_sql import (
    ANALYSED_ENRICHED_PRICES,
    ANALYSED_PRICES,
    ENRICHED_PRICES,
)

DATASET_PROFILE = f"""
SELECT count(*) AS n_rows, min(price_date) AS first_date, max(price_date) AS last_date,
    strftime(first_date, '%b %Y') || ' to ' || strftime(last_date, '%b %Y') AS period_label,
    count(DISTINCT region_name) AS n_regions, count(DISTINCT commodity_name) AS n_commodities,
    count(DISTINCT market_name) AS n_markets
FROM ({ANALYSED_PRICES})
"""

PRICE_PREVIEW = f"FROM ({ANALYSED_ENRICHED_PRICES}) ORDER BY price_date, source_file, line_no LIMIT 5"

_NULL_COUNTS = """
SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_nulls,
    n_nulls / nullif(n_rows, 0) * 100 AS null_pct
FROM prices
"""

NULL_PROFILE = f"""
WITH prices AS ({ANALYSED_ENRICHED_PRICES})
{_NULL_COUNTS.format("current_usd_php_rate")}
UNION ALL {_NULL_COUNTS.format("regional_food_cpi")}
UNION ALL {_NULL_COUNTS.format("price_to_cpi_ratio")}
"""

_SUMMARY = """
SELECT '{0}' AS measure, count({0}) AS n_values, avg({0}) AS mean_value, stddev_samp({0}) AS std_value,
    min({0}) AS min_value, quantile_cont({0}, 0.25) AS p25, quantile_cont({0}, 0.5) AS p50,
    quantile_cont({0}, 0.75) AS p75, max({0}) AS max_value
FROM prices
"""

MEASURE_SUMMARIES = f"""
WITH prices AS ({ANALYSED_ENRICHED_PRICES})
{_SUMMARY.format("price_php")}
UNION ALL {_SUMMARY.format("price_usd")}
UNION ALL {_SUMMARY.format("current_usd_php_rate")}
UNION ALL {_SUMMARY.format("regional_food_cpi")}
UNION ALL {_SUMMARY.format("price_to_cpi_ratio")}
"""

_REGION_MEANS = f"""
SELECT region_name, count(*) AS n_obs, avg(price_php) AS avg_price_php
FROM ({ANALYSED_PRICES}) WHERE region_name IS NOT NULL GROUP BY region_name
"""

REGION_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY avg_price_php, region_name)::INT AS price_rank,
    avg(avg_price_php) OVER () AS national_avg, avg_price_php > national_avg AS above_average
FROM ({_REGION_MEANS})
"""

REGION_EXTREMES = f"""
SELECT first(region_name ORDER BY avg_price_php DESC, region_name) AS dearest_region,
    max(avg_price_php) AS dearest_price,
    first(region_name ORDER BY avg_price_php, region_name) AS cheapest_region, min(avg_price_php) AS cheapest_price,
    dearest_price - cheapest_price AS price_spread
FROM ({_REGION_MEANS})
"""

CATEGORY_BY_ISLAND = f"""
SELECT commodity_category, avg(price_php) FILTER (island_group = 'North') AS north,
    avg(price_php) FILTER (island_group = 'Central') AS central, avg(price_php) FILTER (island_group = 'South') AS south
FROM ({ANALYSED_PRICES}) WHERE commodity_category IS NOT NULL GROUP BY commodity_category
"""

CATEGORY_TREND = f"""
SELECT price_date, commodity_category, count(*) AS n_obs, avg(price_php) AS avg_price_php
FROM ({ANALYSED_PRICES}) WHERE commodity_category IS NOT NULL GROUP BY ALL
"""

CATEGORY_GROWTH = f"""
SELECT commodity_category, avg(avg_price_php) FILTER (year(price_date) = 2018) AS base_price,
    avg(avg_price_php) FILTER (year(price_date) = 2023) AS end_price, (end_price / base_price - 1) * 100 AS growth_pct
FROM ({CATEGORY_TREND}) GROUP BY commodity_category
"""

PERIOD_CHANGE = f"""
SELECT avg(price_php) FILTER (price_year = 2018) AS base_price, avg(price_php) FILTER (price_year = 2023) AS end_price,
    (end_price / base_price - 1) * 100 AS price_change_pct,
    avg(current_usd_php_rate) FILTER (price_year = 2018) AS base_rate,
    avg(current_usd_php_rate) FILTER (price_year = 2023) AS end_rate,
    (end_rate / nullif(base_rate, 0) - 1) * 100 AS rate_change_pct
FROM ({ANALYSED_ENRICHED_PRICES})
"""

COMMODITY_VOLATILITY = f"""
SELECT commodity_name, count(*) AS n_obs, stddev_samp(price_php) AS std_price_php,
    row_number() OVER (ORDER BY round(std_price_php, 6) DESC NULLS LAST, commodity_name)::INT AS volatility_rank
FROM ({ANALYSED_PRICES}) WHERE commodity_name IS NOT NULL GROUP BY commodity_name
"""

KEY_FINDINGS = f"""
SELECT price_change_pct, rate_change_pct, dearest_region, dearest_price, cheapest_region, cheapest_price,
    region_name AS largest_gap_region, avg_gap AS largest_gap, commodity_name AS most_volatile_commodity, std_price_php
FROM ({PERIOD_CHANGE})
POSITIONAL JOIN ({REGION_EXTREMES})
POSITIONAL JOIN (FROM ({REGION_GAP}) ORDER BY avg_gap DESC, region_name LIMIT 1)
POSITIONAL JOIN (FROM ({COMMODITY_VOLATILITY}) WHERE volatility_rank = 1 AND std_price_php IS NOT NULL)
"""

BASKET_PREMIUM = f"""
WITH items AS (
    SELECT commodity_name, unit, price_type, price_date, island_group, avg(price_php) AS price
    FROM ({ANALYSED_PRICES}) GROUP BY ALL
)
SELECT here.island_group, there.island_group AS other_group, count(*) AS n_items,
    sum(here.price) AS basket_cost, sum(there.price) AS other_cost, (basket_cost / other_cost - 1) * 100 AS premium_pct
FROM items AS here JOIN items AS there USING (commodity_name, unit, price_type, price_date)
WHERE here.island_group <> there.island_group
GROUP BY here.island_group, there.island_group
"""

_ROLLUP_LEVEL = """
SELECT '{0}' AS geo_level, {1} AS area_name, date_trunc('month', price_date)::DATE AS month_start, commodity_name,
    count(*) AS n_obs, count(DISTINCT (region_name, market_name)) FILTER (market_name IS NOT NULL) AS n_markets,
    avg(price_php) AS avg_price_php, avg(price_usd_current_rate) AS avg_price_usd, avg(price_to_cpi_ratio) AS avg_ratio
FROM prices GROUP BY ALL
"""

GEOGRAPHIC_ROLLUP = f"""
WITH prices AS (
    FROM ({ENRICHED_PRICES}) WHERE price_date IS NOT NULL AND region_name IS NOT NULL AND commodity_name IS NOT NULL
)
{_ROLLUP_LEVEL.format("region", "region_name")}
UNION ALL {_ROLLUP_LEVEL.format("island_group", "island_group")}
UNION ALL {_ROLLUP_LEVEL.format("nation", "'All'")}
"""
