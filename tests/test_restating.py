from datetime import date

import pytest
from pyspark.sql.functions import collect_set, spark_partition_id

from pricelens.columns import RATE
from pricelens.jobs.restate import get_enriched_table, restate, init_enriched_table
from pricelens.operators.cleaning import clean_prices
from pricelens.operators.enrichment import enrich_prices
from pricelens.plans import ingestion, ingestion_sql, models_sql, warehouse
from pricelens.storage.files import Journal
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING
from pricelens.storage.tables import literal_table
from tests.building import get_parquet_mtimes, make_reports_table, write_archive
from tests.comparing import assert_rows, run_sql
from tests.test_plan_shapes import nodes, explain_plan, get_shuffled_columns


def test_restate_is_atomic_idempotent_and_rewrites_only_changed_years(
    spark, rules, tmp_path, monkeypatch
):
    def make_lookups(index_2020: float, rates: list[tuple]) -> tuple:
        index = [("Isle", 2020, 1, index_2020), ("Isle", 2021, 1, 125.0)]
        basket = literal_table(
            spark,
            index,
            "region_name string, cpi_year int, cpi_month_num int, avg_food_cpi double",
        )
        return basket, literal_table(
            spark, rates, "rate_year int, rate_month int, usd_php_rate double"
        )

    obs_dates = ["2020-01-15", "2021-01-15", "2021-02-15", "soon"]
    prices = clean_prices(
        make_reports_table(
            spark, *({"obs_date": day, "adm1_name": "Isle"} for day in obs_dates)
        ),
        rules,
    )
    initial_df = enrich_prices(prices, *make_lookups(100.0, []))
    late_lookups = make_lookups(100.0 + 1e-12, [(2021, 1, 20.0)])
    init_enriched_table(initial_df, str(tmp_path))
    table = get_enriched_table(spark, str(tmp_path))
    initial_partitions = table.parts()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        restate(*late_lookups, str(tmp_path))
    assert_rows(table.read(), initial_df.collect())

    changed_row = (
        "prices.csv",
        1,
        date(2021, 1, 15),
        "Isle",
        40.0,
        None,
        20.0,
        125.0,
        125.0,
        2.0,
        32.0,
    )
    assert_rows(restate(*late_lookups, str(tmp_path)), [changed_row])
    assert_rows(table.read(), enrich_prices(prices, *late_lookups).collect())
    assert [
        year
        for year, folder in table.parts().items()
        if folder != initial_partitions[year]
    ] == ["2021"]

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        restate(*late_lookups, str(tmp_path)).isEmpty()
        and get_parquet_mtimes(tmp_path) == mtimes_before
    )


def test_restated_prices_match_full_rebuild_diff(spark, odd_dir, tmp_path):
    months_sql = "SELECT month_date FROM rate_history WHERE month_date IS NOT NULL"
    new_rates = run_sql(
        f"FROM ({ingestion_sql.EXTENDED_RATE_HISTORY}) WHERE month_date NOT IN ({months_sql})",
        odd_dir,
    )
    late_data = {
        "index_cells": ingestion.workbook_cells(spark, odd_dir).collect(),
        "rate_history": list(zip(*new_rates.to_pydict().values())),
    }
    ordered_sql = f"FROM ({models_sql.ENRICHED_PRICES}) ORDER BY source_file, line_no"
    before, after = (
        run_sql(ordered_sql, folder)
        for folder in (odd_dir, write_archive(tmp_path, late_data, base=odd_dir))
    )
    column_map = {
        "old_rate": "current_usd_php_rate",
        "old_food_cpi": "regional_food_cpi",
    }
    rows = [
        new | {name: old[column_map[name]] for name in column_map}
        for old, new in zip(before.to_pylist(), after.to_pylist())
    ]
    changed_rows = [
        row
        for row in rows
        if any(
            row[old] != pytest.approx(row[new], abs=1e-9)
            for old, new in column_map.items()
        )
    ]
    restated = warehouse.restate_gold_prices(spark, odd_dir)
    assert changed_rows
    assert_rows(
        restated,
        [tuple(map(row.get, restated.columns)) for row in changed_rows],
        margin=1.01e-4,
    )


def test_empty_archive_restates_no_rows(spark, empty_dir):
    assert warehouse.restate_gold_prices(spark, empty_dir).isEmpty()


def test_prices_are_written_restated_and_reported_without_shuffle(
    spark, sample_dir, written
):
    restated = warehouse.restate_gold_prices(spark, sample_dir)
    assert not restated.isEmpty()
    assert not any(
        "price_php" in get_shuffled_columns(explain_plan(df))
        for df in [*written, restated]
    )


def make_january_lookups(spark, rate: float) -> tuple:
    basket = literal_table(
        spark,
        [],
        "region_name string, cpi_year int, cpi_month_num int, avg_food_cpi double",
    )
    return basket, literal_table(
        spark, [(2020, 1, rate)], "rate_year int, rate_month int, usd_php_rate double"
    )


@pytest.fixture
def enriched(spark, rules):
    """Return a factory that builds enriched prices from a January 2020 rate and synthetic reports."""
    return lambda rate, *rows: enrich_prices(
        clean_prices(make_reports_table(spark, *rows), rules),
        *make_january_lookups(spark, rate),
    )


@pytest.mark.parametrize(
    ("rows", "listed"),
    [
        (
            [{}, {"adm1_name": None}, {"obs_date": "soon"}, {"obs_date": "2020-02-15"}],
            [(0, 20.0), (1, 20.0)],
        ),
        (
            [{}, {"line_no": None}, {"line_no": None}, {"source_file": None}],
            [(0, 20.0)],
        ),
        ([{}, {"line_no": 0}, {}], [(0, 20.0)] * 4 + [(2, 20.0)]),
        ([{}, {"line_no": 0, "obs_date": "2020-02-15"}], [(0, 20.0), (0, None)]),
        ([{}, {"line_no": 0, "obs_date": "2021-01-15"}], [(0, 20.0)]),
    ],
    ids=[
        "no region or date",
        "null keys",
        "copies",
        "a key in two months",
        "a key in two years",
    ],
)
def test_change_report_matches_edge_case_prices_by_key(
    spark, enriched, tmp_path, rows, listed
):
    init_enriched_table(enriched(50.0, *rows), str(tmp_path))
    restated = restate(*make_january_lookups(spark, 20.0), str(tmp_path))
    assert_rows(
        restated.select("line_no", RATE, "old_rate"), [(*row, 50.0) for row in listed]
    )
    assert_rows(
        get_enriched_table(spark, str(tmp_path)).read(), enriched(20.0, *rows).collect()
    )


def test_old_values_are_tracked_per_row_within_a_month(spark, enriched, tmp_path):
    first, second, current = (
        enriched(rate, {"line_no": line})
        for line, rate in enumerate([50.0, 40.0, 20.0])
    )
    init_enriched_table(first.union(second).union(current), str(tmp_path))
    restated = restate(*make_january_lookups(spark, 20.0), str(tmp_path))
    assert_rows(
        restated.select("line_no", "old_rate", RATE), [(0, 50.0, 20.0), (1, 40.0, 20.0)]
    )


def test_old_values_over_broadcast_limit_use_shuffle_join(
    spark, enriched, tmp_path, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    init_enriched_table(enriched(50.0, {}, {"adm1_name": None}), str(tmp_path))
    restated = restate(*make_january_lookups(spark, 20.0), str(tmp_path))
    assert "BroadcastExchange" not in nodes(explain_plan(restated))
    assert_rows(
        restated.select("line_no", "old_rate", RATE), [(0, 50.0, 20.0), (1, 50.0, 20.0)]
    )


def test_outlier_years_are_written_by_separate_tasks(
    spark, enriched, tmp_path, written
):
    # Synthetic reports with mistyped years.
    prices = enriched(
        50.0, {}, {}, *({"obs_date": f"{year}-01-15"} for year in range(1900, 1940))
    ).coalesce(1)
    init_enriched_table(prices, str(tmp_path))
    tasks = (
        written[-1]
        .groupBy(spark_partition_id())
        .agg(collect_set("price_year").alias("years"))
    )
    assert max(len(task.years) for task in tasks.collect() if 2020 in task.years) < 32
    assert_rows(get_enriched_table(spark, str(tmp_path)).read(), prices.collect())
