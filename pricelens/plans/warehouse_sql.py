"""DuckDB reference SQL for the warehouse job results, run against the archive tables."""

from pricelens.plans.ingestion_sql import INDEX_RECORDS
from pricelens.plans.models_sql import (
    ANALYSED_ENRICHED_PRICES,
    DELIVERED_PRICES,
    LATEST_REPORTS,
    PRICE_FACTS,
    SILVER_INDEX,
    SILVER_PRICES,
    SILVER_RATES,
)
from pricelens.plans.prices_sql import DATASET_PROFILE, REGION_EXTREMES
from pricelens.plans.series_sql import (
    CATEGORY_RATE_SENSITIVITY,
    LAG_CORRELATION,
    NATIONAL_FITTED_VALUES,
    RATE_DEPRECIATION,
)
from pricelens.plans.streams_sql import DELIVERED_FILE_PRICES

_OBSERVATION_KEYS = (
    "price_date, region_name, market_name, commodity_name, unit, price_type"
)

FACT_CONTROL_TOTALS = f"""
SELECT price_year, price_month, count(*) AS fact_rows, count(current_usd_php_rate) AS rows_with_rate,
    count(regional_food_cpi) AS rows_with_cpi, sum(price_php) AS total_price_php
FROM ({PRICE_FACTS}) GROUP BY ALL
"""

_TABLE_RECONCILIATION = """
SELECT '{0}' AS table_name, (SELECT count(*) FROM ({1})) AS rows_in, count(*) AS rows_out,
    count(*) - count({3}) AS undated_rows
FROM ({2})
"""
_NON_TAG_ROWS = "FROM price_reports WHERE obs_date IS NULL OR obs_date NOT LIKE '#%'"

SILVER_RECONCILIATION = f"""
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_dropped, undated_rows
FROM (
    {_TABLE_RECONCILIATION.format("silver_prices", _NON_TAG_ROWS, SILVER_PRICES, "price_date")}
    UNION ALL {_TABLE_RECONCILIATION.format("silver_index", INDEX_RECORDS, SILVER_INDEX, "cpi_month_num")}
    UNION ALL {_TABLE_RECONCILIATION.format("silver_rates", "FROM rate_history", SILVER_RATES, "rate_month_date")}
)
"""

QUARTERLY_REPORT = f"""
SELECT island_group, price_year AS year, 'Q' || quarter(price_date) AS quarter, count(*) AS fact_rows,
    count(DISTINCT market_key) AS n_markets, count(DISTINCT commodity_key) AS n_commodities,
    avg(price_php) AS avg_price_php
FROM ({PRICE_FACTS}) WHERE region_key IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL
"""

_DISTINCT_KEY_COUNT = "SELECT count(DISTINCT {0} || '-' || coalesce({1}, '_dbt_utils_surrogate_key_null_')) FROM fit"

CHECKED_GOLD_REPORT = f"""
WITH prices AS ({SILVER_PRICES}),
fit AS (FROM prices WHERE price_date IS NOT NULL AND region_name IS NOT NULL AND commodity_name IS NOT NULL),
regions AS (SELECT region_name FROM fit UNION SELECT region_name FROM ({SILVER_INDEX}) WHERE region_name <> 'National')
SELECT *, 0 AS failed_checks, true AS published
FROM (
    SELECT 'fact_prices' AS table_name, count(*) AS row_count FROM fit
    UNION ALL SELECT 'quarantine', count(*) - (SELECT count(*) FROM fit) FROM prices
    UNION ALL SELECT 'dim_region', count(*) FROM regions
    UNION ALL SELECT 'dim_commodity', ({_DISTINCT_KEY_COUNT.format("commodity_name", "unit")})
    UNION ALL SELECT 'dim_market', ({_DISTINCT_KEY_COUNT.format("market_name", "region_name")})
    UNION ALL SELECT 'dim_date', count(DISTINCT (price_year, price_month)) FROM fit
)
"""

EXPORTED_PRICES = f"""
SELECT source_file, line_no, price_date, price_year, region_name, island_group, market_name, commodity_name,
    commodity_category, price_php, price_usd, current_usd_php_rate AS monthly_rate,
    regional_food_cpi, price_to_cpi_ratio
FROM ({ANALYSED_ENRICHED_PRICES})
"""

EXCHANGE_RATE_HEADLINE = f"""
SELECT n_rows, price_spread, depreciation_pct, same_month_r, significant_lags, slope, r2, mae,
    commodity_category AS most_sensitive_category
FROM ({DATASET_PROFILE})
POSITIONAL JOIN ({REGION_EXTREMES})
POSITIONAL JOIN ({RATE_DEPRECIATION})
POSITIONAL JOIN (
    SELECT max(r) FILTER (lag_steps = 0) AS same_month_r, (count(*) FILTER (significant))::INT AS significant_lags
    FROM ({LAG_CORRELATION})
)
POSITIONAL JOIN (FROM ({NATIONAL_FITTED_VALUES}) LIMIT 1)
POSITIONAL JOIN (FROM ({CATEGORY_RATE_SENSITIVITY}) WHERE sensitivity_rank = 1)
"""

MERGED_PRICES = f"""
WITH target AS (
    SELECT ({_OBSERVATION_KEYS}) AS observation, latest.*, landed_at
    FROM ({LATEST_REPORTS}) AS latest JOIN price_reports USING (source_file, line_no)
),
incoming AS (
    SELECT ({_OBSERVATION_KEYS}) AS observation, * FROM ({DELIVERED_FILE_PRICES})
    QUALIFY row_number() OVER (PARTITION BY observation ORDER BY landed_at DESC, source_file DESC, price_php DESC) = 1
),
changed AS (
    SELECT incoming.*, if(target.landed_at IS NULL, 'inserted', 'updated') AS outcome
    FROM incoming LEFT JOIN target ON incoming.observation IS NOT DISTINCT FROM target.observation
    WHERE target.landed_at IS NULL OR incoming.landed_at > target.landed_at
)
SELECT {_OBSERVATION_KEYS}, price_php, source_file, outcome FROM changed
UNION ALL
SELECT {_OBSERVATION_KEYS}, price_php, source_file, 'kept'
FROM target ANTI JOIN changed ON changed.observation IS NOT DISTINCT FROM target.observation
"""

MONTHLY_LOADS = f"""
SELECT price_year, price_month, count(*) FILTER (landed_at < '2023-07-01') AS rows_before,
    count(*) - rows_before AS rows_added, count(*) AS rows_after, avg(price_php) AS avg_price_php,
    rows_added > 0 AS touched
FROM ({DELIVERED_PRICES}) GROUP BY price_year, price_month
"""

MARKET_VERSIONS = f"""
WITH days AS (
    SELECT region_name, market_name, price_date, count(*) AS n,
        last(struct_pack(province_name, latitude, longitude) ORDER BY landed_at, source_file, line_no) AS site
    FROM ({DELIVERED_PRICES}) WHERE price_date IS NOT NULL AND region_name IS NOT NULL AND market_name IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT region_name, market_name, site, price_date AS valid_from FROM days
    QUALIFY site IS DISTINCT FROM lag(site) OVER (PARTITION BY region_name, market_name ORDER BY price_date)
),
versions AS (
    SELECT region_name, market_name, (row_number() OVER market)::INT AS version_no,
        md5(market_name || '-' || region_name) AS market_key, site.*,
        valid_from, lead(valid_from) OVER market AS valid_to
    FROM starts WINDOW market AS (PARTITION BY region_name, market_name ORDER BY valid_from)
)
SELECT versions.*, sum(n)::BIGINT AS n_prices
FROM versions JOIN days USING (region_name, market_name)
WHERE price_date >= valid_from AND (price_date < valid_to OR valid_to IS NULL)
GROUP BY ALL
"""
