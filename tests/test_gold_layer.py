"""Tests that the stored star schema is built from shared silver scans and matches a table-by-table build."""

import pytest

from pricelens.jobs import layers
from pricelens.operators import star
from pricelens.operators.cleaning import clean_prices
from pricelens.operators.enrichment import compute_basket_index
from pricelens.storage.tables import Warehouse, literal_table
from tests.building import make_reports_table
from tests.comparing import assert_rows

INDEX_SCHEMA = "region_name string, commodity_description string, cpi_year int, cpi_month_num int, cpi_value double"
# Synthetic reports: duplicates, market and commodity variants, and null or empty names.
REPORTS = [
    {},
    {"line_no": 0},
    {"geo_lat": None},
    {"item_type": None},
    {"obs_date": "2020-02-15"},
    {"obs_date": "soon"},
    {"adm1_name": "Without markets", "loc_market_name": None},
    *(
        {name: value}
        for name in ("adm1_name", "loc_market_name", "item_name", "item_unit")
        for value in (None, "")
    ),
]
# Synthetic index values, including regions and months that have no food item.
INDEX = [
    ("Region I - Ilocos", "Food", 2020, 1, 120.0),
    ("Region I - Ilocos", "Seafood", 2020, 1, 130.0),
    ("Region I - Ilocos", "Transport", 2020, 1, 500.0),
    ("Region I - Ilocos", "Transport", 2020, 2, 500.0),
    ("Without food", "Transport", 2020, 1, 100.0),
    ("Without months", "Food", 2020, None, 100.0),
    ("Without items", None, 2020, 1, 100.0),
    ("National", "Food", 2020, 1, 100.0),
    (None, "Food", 2020, 1, 100.0),
]


def build_silver_tables(
    warehouse: Warehouse, rules, reports: list[dict], index_rows: list[tuple]
) -> dict:
    spark = warehouse.spark
    tables = {
        layers.PRICES: clean_prices(make_reports_table(spark, *reports), rules),
        layers.INDEX: literal_table(spark, index_rows, INDEX_SCHEMA),
        layers.RATES: literal_table(
            spark,
            [(2020, 1, 50.0)],
            "rate_year int, rate_month int, usd_php_rate double",
        ),
    }
    warehouse.silver.replace(tables)
    return warehouse.silver.read_all()


def test_build_gold_scans_prices_twice_and_index_once(
    spark, rules, tmp_path, monkeypatch, written
):
    warehouse = Warehouse(spark, str(tmp_path))
    silver = build_silver_tables(warehouse, rules, REPORTS, INDEX)
    dataframe_cls = type(silver[layers.PRICES])
    collected_dfs = []
    original_take = dataframe_cls.take
    monkeypatch.setattr(
        dataframe_cls,
        "take",
        lambda self, n: collected_dfs.append(self) or original_take(self, n),
    )
    layers.build_gold(silver, rules, warehouse)

    def count_reads(table: str) -> int:
        return sum(
            any(f"/{table}/" in file for file in df.inputFiles())
            for df in [*written, *collected_dfs]
        )

    assert (count_reads(layers.PRICES), count_reads(layers.INDEX)) == (2, 1)


@pytest.mark.parametrize("rows", [(REPORTS, INDEX), ([], [])], ids=["odd", "empty"])
def test_stored_star_schema_matches_independently_built_tables(
    spark, rules, tmp_path, rows
):
    warehouse = Warehouse(spark, str(tmp_path))
    silver = build_silver_tables(warehouse, rules, *rows)
    layers.build_gold(silver, rules, warehouse)

    prices, index, rates = (
        silver[name] for name in (layers.PRICES, layers.INDEX, layers.RATES)
    )
    dims = star.dimensions(prices, index, rules)
    facts = star.repeat_per_variant(
        star.build_price_facts(prices, compute_basket_index(index), rates),
        star.count_variants(dims),
    )
    for name, expected in (dims | {star.FACT_TABLE: facts}).items():
        assert_rows(
            warehouse.candidate.read(name).drop("created_at"), expected.collect()
        )
