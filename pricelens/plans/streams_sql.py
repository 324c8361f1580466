"""DuckDB reference SQL for the final state of the streaming tables, run against the archive tables."""

from pricelens.plans.ingestion_sql import PRICE_FILE_RECORDS
from pricelens.plans.models_sql import DELIVERED_PRICES, MACRO_CLEAN_PRICES
from pricelens.plans.quality_sql import REJECTED_RECORDS

DELIVERED_FILE_PRICES = MACRO_CLEAN_PRICES.format(
    f"(SELECT * EXCLUDE (content), NULL AS line_no FROM ({PRICE_FILE_RECORDS}) JOIN price_files USING (source_file))"
)

CLEANED_FILE_PRICES = (
    f"SELECT * EXCLUDE (line_no, landed_at) FROM ({DELIVERED_FILE_PRICES})"
)

LATEST_PRICES = f"""
SELECT region_name, market_name, commodity_name, unit, price_type, price_date, price_php, source_file, line_no
FROM ({DELIVERED_PRICES})
WHERE price_date IS NOT NULL AND list_count([region_name, market_name, commodity_name, unit, price_type]) = 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY region_name, market_name, commodity_name, unit, price_type
    ORDER BY price_date DESC, landed_at DESC, source_file DESC, line_no DESC
)
"""

DELIVERY_QUALITY = f"""
SELECT source_file, count(*) AS n_records, count(*) FILTER (dropped) AS n_dropped,
    count(*) FILTER (NOT dropped) AS n_failing,
    count(*) FILTER (price_reports.landed_at >= date_trunc('month', price_date) + INTERVAL 2 MONTH) AS n_late
FROM price_reports
LEFT JOIN ({REJECTED_RECORDS}) USING (source_file, line_no)
LEFT JOIN ({DELIVERED_PRICES}) USING (source_file, line_no)
GROUP BY source_file
"""
