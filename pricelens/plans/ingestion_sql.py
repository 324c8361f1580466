"""DuckDB SQL reference implementations of the ingestion queries, run against the archive tables."""

MACRO_NUMBER = (
    r"CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    "AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END"
)
MACRO_DATE = (
    r"CASE WHEN regexp_full_match(trim({0}, ' '), '\d\d\d\d-\d\d-\d\d') AND NOT starts_with(trim({0}, ' '), '0000') "
    "THEN TRY_CAST({0} AS DATE) END"
)

_STRIPPED_CELLS = r"""
SELECT source_file, row_idx, col_idx, regexp_replace(cell_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
FROM index_cells
"""

SHEET_HEADERS = rf"""
WITH cells AS ({_STRIPPED_CELLS}),
years AS (
    SELECT source_file, col_idx, TRY_CAST(text AS INT) AS cpi_year
    FROM cells WHERE row_idx = 2 AND regexp_full_match(text, '\d{{1,9}}')
)
SELECT months.source_file, months.col_idx, cpi_year, months.text AS cpi_month
FROM (SELECT * FROM cells WHERE row_idx = 3) AS months
ASOF JOIN years ON months.source_file = years.source_file AND months.col_idx >= years.col_idx
WHERE cpi_year > 0 AND months.text NOT IN ('', 'None', 'Ave')
"""

INDEX_RECORDS = f"""
WITH data AS (SELECT * FROM ({_STRIPPED_CELLS}) WHERE row_idx >= 4 AND text NOT IN ('', 'None')),
labelled AS (
    SELECT item.source_file, item.row_idx, area.text AS region, item.text AS commodity
    FROM (SELECT * FROM data WHERE col_idx = 1) AS item
    ASOF LEFT JOIN (SELECT * FROM data WHERE col_idx = 0) AS area
        ON item.source_file = area.source_file AND item.row_idx >= area.row_idx
    WHERE item.text <> 'Jan' AND NOT contains(item.text, 'Consumer Price Index')
)
SELECT source_file, row_idx, col_idx, region, commodity, cpi_year, cpi_month, {MACRO_NUMBER.format("text")} AS cpi_value
FROM data
JOIN labelled USING (source_file, row_idx)
JOIN ({SHEET_HEADERS}) AS header USING (source_file, col_idx)
WHERE cpi_value IS NOT NULL
"""

_CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || {0}, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
)"""

_TAGS = rf"""
SELECT source_file, tag, position - 1 AS position, translate(upper(ltrim(tag, '#')), ' -.', '___') AS name
FROM (
    SELECT source_file, unnest(tags) AS tag, generate_subscripts(tags, 1) AS position
    FROM (
        SELECT source_file, {_CSV_FIELDS.format("line")} AS tags
        FROM (SELECT source_file, regexp_replace(split_part(content, chr(10), 2), '\r$', '') AS line FROM price_files)
    )
)
"""

PRICE_FILE_COLUMNS = f"""
SELECT name AS column_name, count(DISTINCT source_file) AS n_files, count(DISTINCT tag) AS n_spellings,
    min(position)::INT AS first_position, max(position)::INT AS last_position,
    count(DISTINCT source_file) FILTER (uses > 1) AS colliding_files
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, name) AS uses FROM ({_TAGS}))
WHERE name <> ''
GROUP BY name
"""

PRICE_FILE_RECORDS = rf"""
WITH layouts AS (
    SELECT source_file, list(name ORDER BY position) AS names
    FROM ({_TAGS})
    GROUP BY source_file
    HAVING bool_or(name = 'DATE') AND count(nullif(name, '')) = count(DISTINCT nullif(name, ''))
),
lines AS (
    SELECT source_file, regexp_replace(unnest(regexp_extract_all(
        regexp_extract(content, '(?s)^[^\n]*\n[^\n]*\n(.*)$', 1), '(?:"[^"]*"|[^"\n])+')), '\r$', '') AS line
    FROM price_files
),
records AS (
    SELECT source_file, names, list_transform(
        {_CSV_FIELDS.format("line")},
        lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN f END
    ) AS fields
    FROM lines JOIN layouts USING (source_file)
    WHERE line <> ''
)
SELECT source_file,
    fields[list_position(names, 'DATE')] AS obs_date,
    fields[list_position(names, 'ADM1+NAME')] AS adm1_name,
    fields[list_position(names, 'ADM2+NAME')] AS adm2_name,
    fields[list_position(names, 'LOC+MARKET+NAME')] AS loc_market_name,
    fields[list_position(names, 'GEO+LAT')] AS geo_lat,
    fields[list_position(names, 'GEO+LON')] AS geo_lon,
    fields[list_position(names, 'ITEM+TYPE')] AS item_type,
    fields[list_position(names, 'ITEM+NAME')] AS item_name,
    fields[list_position(names, 'ITEM+UNIT')] AS item_unit,
    fields[list_position(names, 'ITEM+PRICE+TYPE')] AS item_price_type,
    fields[list_position(names, 'VALUE')] AS value_php,
    fields[list_position(names, 'VALUE+USD')] AS value_usd
FROM records
WHERE NOT coalesce(starts_with(obs_date, '#'), false)
"""

PARSED_QUOTES = """
WITH documents AS (
    SELECT DISTINCT quote_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document FROM rate_quotes
),
rates AS (
    SELECT *, CASE WHEN json_type(document, '$.usd.php') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(document, '$.usd.php') AS DOUBLE) END AS rate
    FROM documents
)
SELECT quote_id, date_trunc('month', fetched_at)::DATE AS quote_month,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN isfinite(rate) THEN 'ok' ELSE 'no_rate' END AS status,
    CASE WHEN isfinite(rate) THEN rate END AS usd_php_rate
FROM rates
"""

ADDED_RATE_MONTHS = f"""
SELECT strftime(quote_month, '%Y-%m-%d') AS month_date, quote_id,
    round(usd_php_rate::VARCHAR::DECIMAL(30, 12), 4)::DOUBLE AS usd_php_rate, 'live_api' AS source_label
FROM ({PARSED_QUOTES}) JOIN rate_quotes USING (quote_id)
WHERE status = 'ok'
    AND strftime(quote_month, '%Y-%m-%d')
        NOT IN (SELECT h.month_date FROM rate_history h WHERE h.month_date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY quote_month ORDER BY fetched_at, quote_id) = 1
"""

EXTENDED_RATE_HISTORY = f"""
SELECT * REPLACE (coalesce(source_label, 'historical_file') AS source_label) FROM rate_history
UNION ALL
SELECT month_date, year(month_date::DATE)::INT, month(month_date::DATE)::INT, strftime(month_date::DATE, '%b'),
    usd_php_rate, 1, source_label
FROM ({ADDED_RATE_MONTHS})
"""

LEDGER_COLUMN_TYPES = rf"""
WITH cells AS (
    SELECT target_table, source_file, row_idx, col_idx, nullif(cell_text, '') AS text
    FROM ledger_cells WHERE target_table IN ('ledger_a', 'ledger_b', 'ledger_c', 'ledger_d', 'ledger_e')
),
header AS (
    SELECT target_table, source_file, text AS column_name, min(col_idx) AS col_idx
    FROM cells WHERE row_idx = 0 AND text IS NOT NULL GROUP BY ALL
),
sizes AS (
    SELECT target_table, count(DISTINCT (source_file, row_idx)) FILTER (row_idx > 0) AS row_count FROM cells GROUP BY 1
),
kinds AS (
    SELECT target_table, column_name, count(text) AS filled,
        count(*) FILTER (regexp_full_match(text, '-?\d+')) AS wholes,
        count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) AS decimals,
        count({MACRO_DATE.format("text")}) FILTER (length(text) = 10) AS dates,
        count(*) FILTER (text IN ('TRUE', 'FALSE')) AS flags,
        count(text) FILTER (TRY_CAST(text AS INT) IS NULL) AS beyond_int,
        count(*) FILTER (length(ltrim(split_part(text, '.', 1), '-0')) > 13) AS beyond_decimal,
        count(*) FILTER (length(text) > 50) AS beyond_text
    FROM header LEFT JOIN (SELECT * FROM cells WHERE row_idx > 0) USING (target_table, source_file, col_idx)
    GROUP BY ALL
)
SELECT target_table, column_name,
    CASE WHEN filled > 0 AND wholes = row_count THEN 'INT' WHEN decimals = filled THEN 'DECIMAL(15,2)'
        WHEN dates = filled THEN 'DATE' WHEN flags = row_count THEN 'VARCHAR(100)' ELSE 'VARCHAR(50)' END AS sql_type,
    row_count, row_count - filled AS null_count,
    CASE sql_type WHEN 'INT' THEN beyond_int WHEN 'DECIMAL(15,2)' THEN beyond_decimal
        WHEN 'VARCHAR(50)' THEN beyond_text ELSE 0 END AS misfit_count
FROM kinds JOIN sizes USING (target_table)
"""
