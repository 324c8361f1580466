"""Check that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from pricelens.plans import (
    gaps,
    gaps_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    gaps.region_gap: gaps_sql.REGION_GAP,
    gaps.gap_trend: gaps_sql.GAP_TREND,
    gaps.top_bottom_gaps: gaps_sql.TOP_AND_BOTTOM_GAPS,
    gaps.divergent_region_trend: gaps_sql.DIVERGENT_REGION_TREND,
    gaps.gap_year_pivot: gaps_sql.GAP_BY_YEAR,
    gaps.yearly_inflation: gaps_sql.YEARLY_INFLATION,
    ingestion.ingest_price_files: ingestion_sql.PRICE_FILE_RECORDS,
    ingestion.price_file_columns: ingestion_sql.PRICE_FILE_COLUMNS,
    ingestion.sheet_headers: ingestion_sql.SHEET_HEADERS,
    ingestion.unpivot_index_sheets: ingestion_sql.INDEX_RECORDS,
    ingestion.ingest_rates: ingestion_sql.EXTENDED_RATE_HISTORY,
    ingestion.parse_rate_quotes: ingestion_sql.PARSED_QUOTES,
    ingestion.load_typed_sheets: ingestion_sql.LEDGER_COLUMN_TYPES,
    models.silver_prices: models_sql.SILVER_PRICES,
    models.silver_index: models_sql.SILVER_INDEX,
    models.silver_rates: models_sql.SILVER_RATES,
    models.dim_region: models_sql.REGION_DIMENSION,
    models.dim_commodity: models_sql.COMMODITY_DIMENSION,
    models.dim_market: models_sql.MARKET_DIMENSION,
    models.dim_date: models_sql.DATE_DIMENSION,
    models.food_basket_index: models_sql.FOOD_BASKET_INDEX,
    models.enriched_prices: models_sql.ENRICHED_PRICES,
    models.fact_prices: models_sql.PRICE_FACTS,
    models.dedupe_prices: models_sql.LATEST_REPORTS,
    prices.dataset_profile: prices_sql.DATASET_PROFILE,
    prices.null_profile: prices_sql.NULL_PROFILE,
    prices.describe_measures: prices_sql.MEASURE_SUMMARIES,
    prices.region_price_ranking: prices_sql.REGION_RANKING,
    prices.region_price_extremes: prices_sql.REGION_EXTREMES,
    prices.category_island_pivot: prices_sql.CATEGORY_BY_ISLAND,
    prices.category_trend: prices_sql.CATEGORY_TREND,
    prices.category_growth: prices_sql.CATEGORY_GROWTH,
    prices.period_change: prices_sql.PERIOD_CHANGE,
    prices.commodity_volatility: prices_sql.COMMODITY_VOLATILITY,
    prices.key_findings: prices_sql.KEY_FINDINGS,
    prices.island_basket_premium: prices_sql.BASKET_PREMIUM,
    prices.dashboard_rollup: prices_sql.GEOGRAPHIC_ROLLUP,
    prices.price_preview: prices_sql.PRICE_PREVIEW,
    quality.quality_suite: quality_sql.ASSERTION_RESULTS,
    quality.rejected_prices: quality_sql.REJECTED_RECORDS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_relationships: quality_sql.ORPHAN_KEYS,
    quality.check_rate_history: quality_sql.RATE_MONTH_STATUS,
    quality.dimension_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.index_region_labels: models_sql.INDEX_REGION_LABELS,
    quality.enrichment_coverage: quality_sql.ENRICHMENT_COVERAGE,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.index_revisions: quality_sql.INDEX_REVISIONS,
    quality.first_quote_errors: quality_sql.FIRST_QUOTE_ERRORS,
    series.rate_price_series: series_sql.RATE_AND_PRICE,
    series.rate_depreciation: series_sql.RATE_DEPRECIATION,
    series.commodity_series: series_sql.COMMODITY_SERIES,
    series.island_series: series_sql.ISLAND_SERIES,
    series.market_series: series_sql.MARKET_SERIES,
    series.series_summary: series_sql.SERIES_SUMMARY,
    series.series_latest_points: series_sql.LATEST_POINTS,
    series.commodity_lag_pairs: series_sql.COMMODITY_LAG_PAIRS,
    series.future_frame: series_sql.FUTURE_FRAME,
    series.lag_correlation: series_sql.LAG_CORRELATION,
    series.lag_trend_lines: series_sql.LAG_TREND_LINES,
    series.lagged_regression: series_sql.NATIONAL_FITTED_VALUES,
    series.category_rate_sensitivity: series_sql.CATEGORY_RATE_SENSITIVITY,
    series.market_lag_correlations: series_sql.MARKET_LAG_CORRELATIONS,
    series.market_rate_regressions: series_sql.MARKET_REGRESSIONS,
    streams.stream_rate_history: ingestion_sql.ADDED_RATE_MONTHS,
    streams.stream_price_files: streams_sql.CLEANED_FILE_PRICES,
    streams.stream_gap_trend: gaps_sql.GAP_TREND,
    streams.stream_latest_prices: streams_sql.LATEST_PRICES,
    streams.stream_delivery_quality: streams_sql.DELIVERY_QUALITY,
    warehouse.refresh_resume: warehouse_sql.FACT_CONTROL_TOTALS,
    warehouse.build_silver_layer: warehouse_sql.SILVER_RECONCILIATION,
    warehouse.build_gold_layer: warehouse_sql.QUARTERLY_REPORT,
    warehouse.publish_checked_gold: warehouse_sql.CHECKED_GOLD_REPORT,
    warehouse.export_gold_csv: warehouse_sql.EXPORTED_PRICES,
    warehouse.exchange_rate_study: warehouse_sql.EXCHANGE_RATE_HEADLINE,
    warehouse.upsert_price_deliveries: warehouse_sql.MERGED_PRICES,
    warehouse.reload_changed_months: warehouse_sql.MONTHLY_LOADS,
    warehouse.market_history: warehouse_sql.MARKET_VERSIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_edge_case_archive(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_archive(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
