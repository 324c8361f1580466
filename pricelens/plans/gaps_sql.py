"""DuckDB SQL reference implementations of the gap queries, run against the archive tables."""

from pricelens.plans.models_sql import (
    ANALYSED_ENRICHED_PRICES,
    SILVER_INDEX,
    SILVER_PRICES,
)

_GAPS = f"SELECT *, price_php - regional_food_cpi AS gap FROM ({ANALYSED_ENRICHED_PRICES}) WHERE gap IS NOT NULL"

REGION_GAP = f"""
SELECT region_name, count(*) AS n_obs, avg(gap) AS avg_gap, avg(price_to_cpi_ratio) AS avg_ratio,
    avg(gap) > 0 AS above_index
FROM ({_GAPS}) GROUP BY region_name
"""

GAP_TREND = f"SELECT price_date, region_name, count(*) AS n_obs, avg(gap) AS avg_gap FROM ({_GAPS}) GROUP BY ALL"

TOP_AND_BOTTOM_GAPS = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -avg_gap, avg_gap), region_name)::INT
    AS gap_rank, region_name, avg_gap
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM ({REGION_GAP}))
QUALIFY gap_rank <= 3
"""

DIVERGENT_REGION_TREND = f"""
SELECT region_name, divergence_rank, price_date, avg_gap
FROM ({GAP_TREND})
JOIN (
    SELECT region_name, row_number() OVER (ORDER BY abs(avg_gap) DESC, region_name)::INT AS divergence_rank
    FROM ({REGION_GAP})
) USING (region_name)
WHERE divergence_rank <= 5
"""

GAP_BY_YEAR = f"""
SELECT region_name,
    avg(gap) FILTER (price_year = 2018) AS y2018, avg(gap) FILTER (price_year = 2019) AS y2019,
    avg(gap) FILTER (price_year = 2020) AS y2020, avg(gap) FILTER (price_year = 2021) AS y2021,
    avg(gap) FILTER (price_year = 2022) AS y2022, avg(gap) FILTER (price_year = 2023) AS y2023
FROM ({_GAPS}) GROUP BY region_name
"""

YEARLY_INFLATION = f"""
WITH goods AS (
    SELECT region_name, market_name, commodity_name, unit, price_type, price_year, price_month, avg(price_php) AS price
    FROM ({SILVER_PRICES}) GROUP BY ALL
),
market AS (
    SELECT region_name, price_year, price_month, count(*) AS n_series,
        (geomean(price / earlier) - 1) * 100 AS market_inflation_pct
    FROM goods
    NATURAL JOIN (SELECT * EXCLUDE (price) REPLACE (price_year + 1 AS price_year), price AS earlier FROM goods)
    GROUP BY region_name, price_year, price_month
),
items AS (
    SELECT region_name, commodity_description, cpi_year, cpi_month_num, avg(cpi_value) AS level FROM ({SILVER_INDEX})
    WHERE cpi_value > 0 AND commodity_description ILIKE '%food%'
        AND NOT regexp_matches(upper(commodity_description), 'NON[^A-Z0-9_]*FOOD')
    GROUP BY ALL
),
official AS (
    SELECT region_name, later.cpi_year AS price_year, cpi_month_num AS price_month,
        (geomean(later.level / earlier.level) - 1) * 100 AS official_inflation_pct
    FROM items AS later JOIN items AS earlier USING (region_name, commodity_description, cpi_month_num)
    WHERE later.cpi_year = earlier.cpi_year + 1
    GROUP BY ALL
)
SELECT *, market_inflation_pct - official_inflation_pct AS excess_pct FROM market NATURAL LEFT JOIN official
"""
