from datetime import datetime

import pytest

from pricelens.operators import quality, star
from pricelens.operators.cleaning import clean_prices, split_quarantine
from pricelens.operators.dedupe import get_latest_reports
from pricelens.operators.enrichment import filter_for_analysis, enrich_prices
from pricelens.storage.tables import literal_table
from tests.building import make_reports_table
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def basket(spark):
    rows = [("Region I - Ilocos", 2020, 1, 120.0), ("Region I - Ilocos", 2020, 2, 0.0)]
    return literal_table(
        spark,
        rows,
        "region_name string, cpi_year int, cpi_month_num int, avg_food_cpi double",
    )


@pytest.fixture(scope="module")
def rates(spark):
    rows = [(2020, 1, 50.0), (2020, 1, 80.0), (2020, 2, 0.0), (None, None, 1.0)]
    return literal_table(
        spark, rows, "rate_year int, rate_month int, usd_php_rate double"
    )


def test_enrichment_keeps_one_row_per_price_without_forward_filling(
    spark, rules, basket, rates
):
    days = ["2020-01-15", "2020-02-15", "2020-03-15", "not a date"]
    prices = clean_prices(
        make_reports_table(
            spark, *({"obs_date": day, "value_usd": "9"} for day in days)
        ),
        rules,
    )
    enriched = enrich_prices(prices, basket, rates)
    expected = [
        (0.8, 50.0, 120.0, 33.3333),
        (9.0, 0.0, 0.0, None),
        (9.0, None, None, None),
        (9.0, None, None, None),
    ]
    assert_rows(enriched.select(enriched.columns[-4:]), expected)
    assert filter_for_analysis(enriched, 2020, island_group="Luzon").count() == 3


def test_fact_table_keys_match_dimension_joins(spark, rules, basket, rates):
    overrides = [
        {"geo_lat": "1"},
        {"item_type": "other"},
        {"item_unit": None},
        {"adm1_name": None},
        {"obs_date": "?"},
    ]
    prices = clean_prices(make_reports_table(spark, {}, *overrides), rules)
    dims = star.dimensions(prices, basket, rules)
    joined = prices.join(
        rates.toDF("price_year", "price_month", "rate"),
        ["price_year", "price_month"],
        "left",
    )
    for dimension in star.DIMENSIONS:
        dim_df = dims[dimension.table].withColumnsRenamed(
            {"year": "price_year", "month": "price_month"}
        )
        joined = joined.join(
            dim_df.select(dimension.key, *dimension.identity),
            list(dimension.identity),
            "left",
        )

    key_columns = ["line_no", *(dimension.key for dimension in star.DIMENSIONS)]
    facts = star.repeat_per_variant(
        star.build_price_facts(prices, basket, rates), star.count_variants(dims)
    )
    assert_rows(facts.select(key_columns), joined.select(key_columns).collect())


def test_dim_market_uses_latest_record_even_when_surrogate_keys_collide(spark, rules):
    prices = make_reports_table(
        spark,
        {"obs_date": "2021-01-15", "geo_lat": None},
        {"obs_date": "2020-01-15", "geo_lat": "2"},
        {"loc_market_name": "a-b", "adm1_name": "c", "geo_lat": "3"},
        {"loc_market_name": "a", "adm1_name": "b-c", "geo_lat": "4"},
    )
    markets = star.dim_market(clean_prices(prices, rules), latest_only=True)
    assert_rows(
        markets.select("market_name", "latitude"), [("Market A", None), ("a", 4.0)]
    )


def test_deduplication_keeps_all_values_from_latest_report(spark, rules):
    prices = make_reports_table(
        spark,
        {"source_file": "b", "value_php": "1"},
        {"source_file": "b", "value_php": "2", "value_usd": None, "item_unit": " KG"},
        {"source_file": "a", "value_php": "3"},
        {"source_file": "z", "value_php": "4", "landed_at": datetime(2020, 1, 1)},
        {"item_unit": None, "value_php": "5"},
        {"item_unit": None, "value_php": "6"},
    )
    latest = get_latest_reports(clean_prices(prices, rules))
    assert_rows(
        latest.select("price_php", "price_usd", "n_versions"),
        [(2.0, None, 4), (6.0, 0.8, 2)],
    )


def test_quarantine_reason_is_first_failed_check(spark, rules):
    overrides = [
        {"obs_date": "?", "adm1_name": None},
        {"adm1_name": None},
        {"item_name": None},
        {"item_name": ""},
    ]
    valid_df, quarantined_df = split_quarantine(
        clean_prices(make_reports_table(spark, *overrides), rules)
    )
    assert_rows(valid_df.select("line_no"), [(3,)])
    assert_rows(
        quarantined_df.select("line_no", "reason"),
        [(0, "bad_date"), (1, "no_region"), (2, "no_commodity")],
    )


def test_assertions_count_null_rows_and_duplicate_values(spark):
    df = literal_table(
        spark,
        [("a", 1), ("a", 2), ("a", 3), ("", 4), (None, 5), (None, 6)],
        "name string, n int",
    )
    results = quality.run_assertions(
        {"t": df}, {"t": {"not_null": ["name", "n"], "unique": ["name", "n"]}}
    )
    expected = [
        ("t", "name", "not_null", 2, False),
        ("t", "n", "not_null", 0, True),
        ("t", "name", "unique", 1, False),
        ("t", "n", "unique", 0, True),
    ]
    assert_rows(results, expected)
