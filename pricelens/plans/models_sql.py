"""DuckDB reference SQL for the silver and gold models, run against the archive tables."""

from pricelens.plans.ingestion_sql import INDEX_RECORDS, MACRO_DATE, MACRO_NUMBER

_TITLE_CASE = "array_to_string(list_transform(string_split(lower(trim({0}, ' ')), ' '), lambda w: upper(w[:1]) || w[2:]), ' ')"
_NULL_KEY_PLACEHOLDER = "'_dbt_utils_surrogate_key_null_'"

# Cleans raw price records. The single format placeholder is the source table name.
MACRO_CLEAN_PRICES = f"""
SELECT source_file, line_no, landed_at, price_date,
    year(price_date)::INT AS price_year, month(price_date)::INT AS price_month,
    named.region_name, coalesce(island_group, 'South') AS island_group,
    trim(adm2_name, ' ') AS province_name, trim(loc_market_name, ' ') AS market_name,
    {MACRO_NUMBER.format("geo_lat")} AS latitude, {MACRO_NUMBER.format("geo_lon")} AS longitude,
    {_TITLE_CASE.format("item_type")} AS commodity_category, trim(item_name, ' ') AS commodity_name,
    upper(trim(item_unit, ' ')) AS unit, {_TITLE_CASE.format("item_price_type")} AS price_type,
    {MACRO_NUMBER.format("value_php")} AS price_php, {MACRO_NUMBER.format("value_usd")} AS price_usd
FROM (
    SELECT raw.*, {MACRO_DATE.format("obs_date")} AS price_date,
        coalesce(region_aliases.region_name, trim(adm1_name, ' ')) AS region_name
    FROM {{0}} AS raw LEFT JOIN region_aliases ON spelling = upper(trim(adm1_name, ' '))
) AS named
LEFT JOIN island_members USING (region_name)
WHERE NOT starts_with(obs_date, '#') AND price_php > 0
"""

DELIVERED_PRICES = MACRO_CLEAN_PRICES.format("price_reports")

SILVER_PRICES = f"SELECT * EXCLUDE (landed_at) FROM ({DELIVERED_PRICES})"

_WHOLE_WORD_MATCH = "regexp_matches(upper(region), '(^|[^A-Z0-9])' || regexp_escape({0}) || '($|[^A-Z0-9])')"
_SUBSTRING_MATCH = "contains(upper(region), {0})"
_FIRST_MATCHING_RULE = """coalesce((
    SELECT arg_min(rule.region_name, rule_no) FROM region_patterns AS rule
    WHERE CASE WHEN match_kind = 'equals' THEN upper(region) = phrase ELSE {0} END AND NOT coalesce({1}, false)
), region)"""

INDEX_REGION_LABELS = f"""
SELECT *, region_name <> loose_region_name AS shadowed
FROM (
    SELECT region, n_records,
        {_FIRST_MATCHING_RULE.format(_WHOLE_WORD_MATCH.format("phrase"), _WHOLE_WORD_MATCH.format("unless_phrase"))} AS region_name,
        {_FIRST_MATCHING_RULE.format(_SUBSTRING_MATCH.format("phrase"), _SUBSTRING_MATCH.format("unless_phrase"))} AS loose_region_name
    FROM (SELECT region, count(*) AS n_records FROM ({INDEX_RECORDS}) WHERE region IS NOT NULL GROUP BY region)
)
"""

SILVER_INDEX = f"""
SELECT source_file, row_idx, col_idx, region_name, commodity AS commodity_description,
    CASE WHEN contains(commodity, '-') THEN trim(string_split(commodity, '-')[1], ' ') END AS commodity_code,
    cpi_year, cpi_month,
    list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '), cpi_month) AS cpi_month_num,
    cpi_value
FROM ({INDEX_RECORDS}) JOIN ({INDEX_REGION_LABELS}) USING (region)
"""

SILVER_RATES = f"""
SELECT {MACRO_DATE.format("month_date")} AS rate_month_date, year_num AS rate_year, month_num AS rate_month,
    trim(month_name, ' ') AS rate_month_name, usd_php_rate, num_trading_days, trim(source_label, ' ') AS data_source
FROM rate_history
WHERE month_date IS NOT NULL AND isfinite(usd_php_rate)
"""

REGION_DIMENSION = f"""
SELECT md5(region_name) AS region_key, region_name, coalesce(island_group, 'South') AS island_group
FROM (SELECT region_name FROM ({SILVER_PRICES}) UNION SELECT nullif(region_name, 'National') FROM ({SILVER_INDEX}))
LEFT JOIN island_members USING (region_name)
WHERE region_name IS NOT NULL
"""

COMMODITY_DIMENSION = f"""
SELECT DISTINCT md5(commodity_name || '-' || coalesce(unit, {_NULL_KEY_PLACEHOLDER})) AS commodity_key,
    commodity_name, commodity_category, unit
FROM ({SILVER_PRICES}) WHERE commodity_key IS NOT NULL
"""

MARKET_DIMENSION = f"""
SELECT DISTINCT md5(market_name || '-' || coalesce(region_name, {_NULL_KEY_PLACEHOLDER})) AS market_key,
    market_name, region_name, province_name, latitude, longitude
FROM ({SILVER_PRICES}) WHERE market_key IS NOT NULL
"""

DATE_DIMENSION = f"""
SELECT DISTINCT md5(price_year || '-' || price_month) AS date_key, price_year AS year, price_month AS month,
    monthname(price_date) AS month_name, 'Q' || quarter(price_date) AS quarter
FROM ({SILVER_PRICES}) WHERE price_date IS NOT NULL
"""

FOOD_BASKET_INDEX = f"""
SELECT region_name, cpi_year, cpi_month_num, avg(cpi_value) AS avg_food_cpi, count(*) AS n_values
FROM ({SILVER_INDEX}) WHERE cpi_month_num > 0 AND contains(upper(commodity_description), 'FOOD')
GROUP BY ALL
"""

_INDEXED_PRICES = f"""
SELECT price.*, avg_food_cpi AS regional_food_cpi,
    CASE WHEN avg_food_cpi > 0 THEN round(price_php / avg_food_cpi * 100, 4) END AS price_to_cpi_ratio
FROM ({SILVER_PRICES}) AS price
LEFT JOIN ({FOOD_BASKET_INDEX}) AS basket
    ON price.region_name = basket.region_name AND price_year = cpi_year AND price_month = cpi_month_num
"""

_ENRICHED_COLUMNS = """
    price_date, price_year, price_month, region_name, island_group, market_name, province_name,
    commodity_name, commodity_category, unit, price_type, price_php, price_usd,
    CASE WHEN rate <> 0 THEN price_php / rate ELSE price_usd END AS price_usd_current_rate,
    rate AS current_usd_php_rate, regional_food_cpi, price_to_cpi_ratio
"""

_RATES_BY_MONTH = f"""
SELECT rate_year AS price_year, rate_month AS price_month, usd_php_rate AS rate FROM ({SILVER_RATES})
"""

ENRICHED_PRICES = f"""
SELECT source_file, line_no, {_ENRICHED_COLUMNS}
FROM ({_INDEXED_PRICES})
LEFT JOIN (SELECT price_year, price_month, min(rate) AS rate FROM ({_RATES_BY_MONTH}) GROUP BY ALL)
    USING (price_year, price_month)
"""

PRICE_FACTS = f"""
SELECT source_file, line_no, region_key, commodity_key, market_key, date_key, {_ENRICHED_COLUMNS}
FROM ({_INDEXED_PRICES})
NATURAL LEFT JOIN (SELECT region_key, region_name FROM ({REGION_DIMENSION}))
NATURAL LEFT JOIN (SELECT commodity_key, commodity_name, unit FROM ({COMMODITY_DIMENSION}))
NATURAL LEFT JOIN (SELECT market_key, market_name, region_name FROM ({MARKET_DIMENSION}))
NATURAL LEFT JOIN (SELECT date_key, year AS price_year, month AS price_month FROM ({DATE_DIMENSION}))
NATURAL LEFT JOIN ({_RATES_BY_MONTH})
"""

LATEST_REPORTS = f"""
SELECT price_date, region_name, market_name, commodity_name, unit, price_type,
    price_php, price_usd, source_file, line_no, count(*) OVER observation AS n_versions
FROM ({DELIVERED_PRICES})
WINDOW observation AS (PARTITION BY price_date, region_name, market_name, commodity_name, unit, price_type)
QUALIFY row_number() OVER (observation ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
"""

ANALYSED_PRICES = f"SELECT * FROM ({SILVER_PRICES}) WHERE price_year >= 2018"

ANALYSED_ENRICHED_PRICES = f"SELECT * FROM ({ENRICHED_PRICES}) WHERE price_year >= 2018"
