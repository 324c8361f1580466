"""DuckDB reference SQL for the data quality queries, run against the archive tables."""

from pricelens.plans.ingestion_sql import MACRO_DATE, MACRO_NUMBER, PARSED_QUOTES
from pricelens.plans.models_sql import (
    COMMODITY_DIMENSION,
    DATE_DIMENSION,
    ENRICHED_PRICES,
    MARKET_DIMENSION,
    PRICE_FACTS,
    REGION_DIMENSION,
    SILVER_INDEX,
    SILVER_PRICES,
    SILVER_RATES,
)

_VALUES = """
SELECT '{0}' AS table_name, column_name, value
FROM (SELECT COLUMNS('^({2})$')::VARCHAR FROM ({1})) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

ASSERTION_RESULTS = f"""
WITH occurrences AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (
        {_VALUES.format("silver_prices", SILVER_PRICES, "price_date|region_name|commodity_name|price_php")}
        UNION ALL {_VALUES.format("silver_index", SILVER_INDEX, "region_name|cpi_year|cpi_value")}
        UNION ALL {_VALUES.format("fact_prices", PRICE_FACTS, "price_php|region_name|price_date")}
        UNION ALL {_VALUES.format("dim_region", REGION_DIMENSION, "region_key|region_name")}
        UNION ALL {_VALUES.format("dim_commodity", COMMODITY_DIMENSION, "commodity_key")}
        UNION ALL {_VALUES.format("dim_date", DATE_DIMENSION, "date_key")}
        UNION ALL {_VALUES.format("dim_market", MARKET_DIMENSION, "market_key")}
    )
    GROUP BY ALL
),
checked AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('silver_prices', ['price_date', 'region_name', 'commodity_name', 'price_php']),
        ('silver_index', ['region_name', 'cpi_year', 'cpi_value']),
        ('fact_prices', ['price_php', 'region_name', 'price_date']),
        ('dim_region', ['region_key', 'region_name']),
        ('dim_commodity', ['commodity_key']), ('dim_date', ['date_key']), ('dim_market', ['market_key'])
    ) AS listed(table_name, names)
),
assertions AS (
    SELECT *, unnest(if(starts_with(table_name, 'dim_'), ['not_null', 'unique'], ['not_null'])) AS check_name
    FROM checked
)
SELECT table_name, column_name, check_name,
    coalesce(sum(CASE WHEN check_name = 'not_null' AND value IS NULL THEN n
        WHEN check_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1 END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM assertions LEFT JOIN occurrences USING (table_name, column_name)
GROUP BY table_name, column_name, check_name
"""

REJECTED_RECORDS = f"""
SELECT source_file, line_no,
    CASE WHEN obs_date LIKE '#%' THEN 'tag_row' WHEN obs_date IS NULL THEN 'no_date'
        WHEN value_php IS NULL THEN 'no_price' WHEN price IS NULL THEN 'bad_price'
        WHEN price <= 0 THEN 'nonpositive_price' WHEN day IS NULL THEN 'bad_date'
        WHEN adm1_name IS NULL THEN 'no_region' WHEN item_name IS NULL THEN 'no_commodity' END AS reason,
    reason NOT IN ('bad_date', 'no_region', 'no_commodity') AS dropped, obs_date, value_php
FROM (SELECT *, {MACRO_NUMBER.format("value_php")} AS price, {MACRO_DATE.format("obs_date")} AS day FROM price_reports)
WHERE reason IS NOT NULL
"""

UNACCEPTED_VALUES = f"""
WITH prices AS ({SILVER_PRICES})
SELECT column_name, bad_value, count(*) AS failures, count(DISTINCT source_file) AS n_files
FROM (
    SELECT 'region_name' AS column_name, region_name AS bad_value, source_file FROM prices
    WHERE region_name NOT IN (SELECT region_name FROM region_aliases)
    UNION ALL SELECT 'price_type', price_type, source_file FROM prices
    WHERE price_type NOT IN ('Retail', 'Wholesale', 'Farm Gate')
    UNION ALL SELECT 'unit', unit, source_file FROM prices
    WHERE unit NOT IN ('KG', 'L', '500 G', 'DOZEN', 'BUNCH', 'PACK')
)
WHERE bad_value IS NOT NULL
GROUP BY ALL
"""

_DIMENSION_KEYS = f"""
SELECT 'region_key' AS key_column, region_key AS key FROM ({REGION_DIMENSION})
UNION SELECT 'commodity_key', commodity_key FROM ({COMMODITY_DIMENSION})
UNION SELECT 'market_key', market_key FROM ({MARKET_DIMENSION})
UNION SELECT 'date_key', date_key FROM ({DATE_DIMENSION})
"""
_EARLIER_KEYS = _DIMENSION_KEYS.replace(
    "price_reports", "(FROM price_reports WHERE landed_at < '2023-01-01')"
)

ORPHAN_KEYS = f"""
WITH used AS (
    SELECT key_column, key, count(*) AS n
    FROM ({PRICE_FACTS}) UNPIVOT INCLUDE NULLS (key FOR key_column IN (region_key, commodity_key, market_key, date_key))
    GROUP BY ALL
),
known AS (
    SELECT 'current' AS dim_version, *, true AS found FROM ({_DIMENSION_KEYS})
    UNION ALL SELECT 'stale', *, true FROM ({_EARLIER_KEYS})
),
checks AS (
    SELECT dim_version, unnest(['region_key', 'commodity_key', 'market_key', 'date_key']) AS key_column
    FROM (VALUES ('current'), ('stale')) AS versions(dim_version)
)
SELECT dim_version, key_column, coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    coalesce(sum(n) FILTER (key IS NOT NULL AND found IS NULL), 0)::BIGINT AS orphan_rows,
    count(key) FILTER (found IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM checks LEFT JOIN used USING (key_column) LEFT JOIN known USING (dim_version, key_column, key)
GROUP BY dim_version, key_column
"""

RATE_MONTH_STATUS = f"""
SELECT rate_year, rate_month, coalesce(n_rates, 0) AS rate_rows, coalesce(n_prices, 0) AS price_rows, positive_rate,
    CASE WHEN n_rates IS NULL THEN 'missing' WHEN any_bad THEN 'nonpositive' WHEN n_rates > 1 THEN 'repeated'
        ELSE 'ok' END AS status
FROM (
    SELECT rate_year, rate_month, count(*) AS n_rates, bool_or(usd_php_rate <= 0) AS any_bad,
        min(usd_php_rate) FILTER (usd_php_rate > 0) AS positive_rate
    FROM ({SILVER_RATES}) GROUP BY ALL
)
FULL JOIN (
    SELECT price_year AS rate_year, price_month AS rate_month, count(*) AS n_prices FROM ({SILVER_PRICES}) GROUP BY ALL
) USING (rate_year, rate_month)
WHERE rate_year IS NOT NULL AND rate_month IS NOT NULL
"""

_CONFLICTS = """
SELECT '{0}' AS table_name, {2} AS dim_key, count(*) AS n_variants, (
    SELECT count(*) FROM prices SEMI JOIN (FROM {1} AS same WHERE same.{2} = member.{2}) USING ({3})
) AS price_rows
FROM {1} AS member GROUP BY {2} HAVING count(*) > 1
"""

KEY_CONFLICTS = f"""
WITH prices AS ({SILVER_PRICES}), markets AS ({MARKET_DIMENSION}), commodities AS ({COMMODITY_DIMENSION})
{_CONFLICTS.format("dim_market", "markets", "market_key", "market_name, region_name")}
UNION ALL {_CONFLICTS.format("dim_commodity", "commodities", "commodity_key", "commodity_name, unit")}
"""

ENRICHMENT_COVERAGE = f"""
SELECT region_name, price_year, count(*) AS n_obs,
    count(*) - count(current_usd_php_rate) AS without_rate, count(*) - count(regional_food_cpi) AS without_cpi,
    count(price_usd) FILTER (current_usd_php_rate IS NULL OR current_usd_php_rate = 0) AS usd_fallbacks,
    count(*) - count(price_usd_current_rate) AS without_usd
FROM ({ENRICHED_PRICES}) GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH prices AS ({SILVER_PRICES}),
daily AS (
    SELECT region_name, market_name, commodity_name, unit, price_type, price_year, price_date, avg(price_php) AS mean
    FROM prices GROUP BY ALL
),
typical AS (
    SELECT * EXCLUDE (price_date, mean), median(mean) AS typical_price FROM daily GROUP BY ALL
)
SELECT source_file, line_no, price_date, region_name, market_name, commodity_name, unit, price_type, price_php,
    typical_price
FROM prices NATURAL JOIN typical
WHERE price_php >= 4 * typical_price OR typical_price >= 4 * price_php
"""

INDEX_REVISIONS = f"""
SELECT region_name, commodity_description, cpi_year, cpi_month_num, count(DISTINCT source_file) AS n_files,
    min(cpi_value) AS min_value, max(cpi_value) AS max_value, (max_value / nullif(min_value, 0) - 1) * 100 AS spread_pct
FROM ({SILVER_INDEX}) WHERE cpi_month_num IS NOT NULL
GROUP BY region_name, commodity_description, cpi_year, cpi_month_num
HAVING n_files > 1 AND count(DISTINCT cpi_value) > 1
"""

FIRST_QUOTE_ERRORS = f"""
WITH usable AS (
    SELECT DISTINCT quote_id, fetched_at, quote_month, usd_php_rate
    FROM ({PARSED_QUOTES}) JOIN rate_quotes USING (quote_id) WHERE status = 'ok'
)
SELECT quote_month, count(DISTINCT fetched_at::DATE) AS n_days, sum(usd_php_rate / that_day) / n_days AS mean_rate,
    first(usd_php_rate ORDER BY fetched_at, quote_id) AS first_rate,
    (first_rate / nullif(mean_rate, 0) - 1) * 100 AS first_rate_error_pct
FROM (SELECT *, count(*) OVER (PARTITION BY fetched_at::DATE) AS that_day FROM usable)
GROUP BY quote_month
"""
