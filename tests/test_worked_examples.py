"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from pricelens.plans import gaps, prices, quality, series, warehouse
from tests.building import grid_to_cells, make_report_rows, write_archive
from tests.comparing import assert_rows

JANUARY = date(2020, 1, 1)


def price(
    value: float,
    day: str = "2020-01-15",
    region: str = "Hills",
    market: str = "A",
    **overrides: object,
) -> dict:
    return {
        "value_php": str(value),
        "obs_date": day,
        "adm1_name": region,
        "loc_market_name": market,
    } | overrides


def sheet(source_file: str, *rows: list) -> list[tuple]:
    """Build CPI sheet cells from rows of region, item, January 2020 index and January 2021 index."""
    return grid_to_cells(
        source_file,
        [[], [], [None, None, 2020, 2021], [None, None, "Jan", "Jan"], *rows],
    )


def rate(year: int, usd_php_rate: float) -> tuple:
    return f"{year}-01-01", year, 1, "Jan", usd_php_rate, 20, "file"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given price reports and tables.

    Hills and Plains map to the North island group; all other regions map to South.
    """

    def run_query(query, *reports: dict, **tables: list):
        islands = [("Hills", "North"), ("Plains", "North")]
        tables |= {
            "price_reports": make_report_rows(reports),
            "island_members": islands,
        }
        return query(spark, write_archive(tmp_path, tables))

    return run_query


def test_basket_premium_counts_only_shared_commodities_once_each(ask):
    north = [
        price(40),
        price(60, region="Plains"),
        price(10, item_name="Salt"),
        price(999, item_name="Beef"),
    ]
    south = [
        price(25, region="Coast"),
        price(15, region="Coast", item_name="Salt"),
        price(1, "2020-02-15", "Coast"),
    ]
    expected = [
        ("North", "South", 2, 60.0, 40.0, 50.0),
        ("South", "North", 2, 40.0, 60.0, -100 / 3),
    ]
    assert_rows(ask(prices.island_basket_premium, *north, *south), expected)


def test_rollup_weights_by_price_count_and_distinguishes_same_name_markets(ask):
    reports = [
        price(40),
        price(60),
        price(20, region="Plains"),
        price(80, region="Coast", market=None),
    ]
    cells = sheet("a", ["Hills", "FOOD", 200])
    rollup = ask(
        prices.dashboard_rollup,
        *reports,
        rate_history=[rate(2020, 20)],
        index_cells=cells,
    )
    expected = [
        ("region", "Hills", 2, 1, 50.0, 2.5, 25.0),
        ("region", "Plains", 1, 1, 20.0, 1.0, None),
        ("region", "Coast", 1, 0, 80.0, 4.0, None),
        ("island_group", "North", 3, 2, 40.0, 2.0, 25.0),
        ("island_group", "South", 1, 0, 80.0, 4.0, None),
        ("nation", "All", 4, 2, 50.0, 2.5, 25.0),
    ]
    assert_rows(rollup, [(*row[:2], JANUARY, "Rice", *row[2:]) for row in expected])


def test_key_findings(ask):
    rice = [
        price(40, "2018-01-15"),
        price(50),
        price(60, "2023-01-15"),
        price(999, "2017-12-15"),
    ]
    salt = [price(value, region="Coast", item_name="Salt") for value in (9, 11)]
    cells = sheet("a", ["Hills", "FOOD", 150], ["Coast", "FOOD", 100])
    findings = ask(
        prices.key_findings,
        *rice,
        *salt,
        rate_history=[rate(2018, 50), rate(2023, 55)],
        index_cells=cells,
    )
    assert_rows(
        findings,
        [(50.0, 10.0, "Hills", 50.0, "Coast", 10.0, "Coast", -90.0, "Rice", 10.0)],
    )


def test_series_summary_counts_missing_months(ask):
    reports_2020 = [price(40 + n, f"2020-{n + 1:02d}-15") for n in range(12) if n != 4]
    summary = ask(
        series.series_summary,
        *reports_2020,
        price(20, "2021-04-15"),
        price(40, "2021-04-15"),
    )
    expected_stats = (
        12,
        date(2020, 1, 15),
        date(2021, 4, 15),
        30.0,
        51.0,
        30.0,
        -25.0,
        4,
        3,
    )
    assert_rows(summary, [("Hills", "A", "Rice", "KG", "Retail", *expected_stats)])


def test_late_arriving_keys_are_orphans_against_stale_dimensions(ask):
    earlier_report = price(40, landed_at=datetime(2022, 12, 31))
    moved_market = [
        price(40, market="B"),
        price(40, "2020-02-15", market="B", geo_lat="1"),
    ]
    result = ask(
        quality.check_relationships,
        earlier_report,
        *moved_market,
        price(40, item_name=None),
    )
    null_counts = {"region_key": 0, "commodity_key": 1, "market_key": 0, "date_key": 0}
    expected = [
        ("current", key, null_count, 0, 0, True)
        for key, null_count in null_counts.items()
    ]
    expected += [
        ("stale", "region_key", 0, 0, 0, True),
        ("stale", "commodity_key", 1, 0, 0, True),
    ]
    assert_rows(
        result,
        [
            *expected,
            ("stale", "market_key", 0, 4, 1, False),
            ("stale", "date_key", 0, 2, 1, False),
        ],
    )


@pytest.mark.parametrize(
    "others", [[], [[None, "NON-FOOD", 100, 900], [None, "NEW FOOD", None, 500]]]
)
def test_yearly_inflation_compares_only_food_items_present_in_both_years(ask, others):
    rows_2021 = [
        price(144, "2021-01-15"),
        price(10, "2021-01-15", market="B"),
        price(999, "2021-01-15", market="New"),
    ]
    cells = sheet(
        "a", ["Hills", "DRY FOOD", 100, 121], [None, "SEAFOOD", 200, 200], *others
    )
    result = ask(
        gaps.yearly_inflation,
        price(100),
        price(10, market="B"),
        *rows_2021,
        index_cells=cells,
    )
    assert_rows(result, [("Hills", 2021, 1, 2, 20.0, 10.0, 10.0)])


def test_detects_tenfold_outlier_among_four_prices(ask):
    reports = (
        price(value, f"2020-0{month}-15")
        for month, value in enumerate((40, 41, 400, 42), 1)
    )
    result = ask(quality.price_outliers, *reports)
    assert_rows(result.select("price_php", "typical_price"), [(400.0, 41.5)])


def test_index_revisions_include_only_differences_between_sheets(ask):
    first_sheet = sheet(
        "a", ["Hills", "FOOD", 100, 110], [None, "FUEL", 1], [None, "FUEL", 2]
    )
    result = ask(
        quality.index_revisions,
        index_cells=first_sheet + sheet("b", ["Hills", "FOOD", 102, 110]),
    )
    assert_rows(result, [("Hills", "FOOD", 2020, 1, 2, 100.0, 102.0, 2.0)])


def test_first_quote_error_is_relative_to_mean_daily_rate(ask):
    responses = [(1, 1, "null"), (2, 2, 44), (2, 2, 44), (3, 2, 46), (4, 9, 55)]
    quotes = [
        (n, datetime(2020, 1, day, n), f'{{"usd": {{"php": {fx_rate}}}}}')
        for n, day, fx_rate in responses
    ]
    assert_rows(
        ask(quality.first_quote_errors, rate_quotes=quotes),
        [(JANUARY, 2, 50.0, 44.0, -12.0)],
    )


def test_market_history_creates_new_version_when_location_reverts(ask):
    latitudes = [(1, "9"), (1, "1"), (2, "1.0"), (3, None), (4, None), (6, "1")]
    result = ask(
        warehouse.market_history,
        *(price(40, f"2020-0{month}-15", geo_lat=lat) for month, lat in latitudes),
    )
    jan_15, mar_15, jun_15 = (date(2020, month, 15) for month in (1, 3, 6))
    expected = [
        (1, 1.0, jan_15, mar_15, 3),
        (2, None, mar_15, jun_15, 2),
        (3, 1.0, jun_15, None, 1),
    ]
    assert_rows(
        result.select("version_no", "latitude", "valid_from", "valid_to", "n_prices"),
        expected,
    )
