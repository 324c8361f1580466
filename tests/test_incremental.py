from datetime import timedelta

import pytest

from pricelens.jobs import incremental
from pricelens.operators.cleaning import clean_prices
from tests.building import (
    LANDED_AT,
    get_parquet_mtimes,
    make_reports_table,
    write_files,
)
from tests.comparing import assert_rows

LATER = LANDED_AT + timedelta(microseconds=1)


def test_merge_updates_only_from_strictly_newer_deliveries_and_is_idempotent(
    spark, rules, tmp_path
):
    table_dir = str(tmp_path)
    initial_reports = [{"item_name": name} for name in ("same time", "later", None)] + [
        {"obs_date": "2019-01-15"}
    ]
    incremental.start_current_prices(
        clean_prices(make_reports_table(spark, *initial_reports), rules), table_dir
    )
    table = incremental.current_prices(spark, table_dir)
    unchanged_partition = table.parts()["201901"]
    incoming = make_reports_table(
        spark,
        {"item_name": "same time", "value_php": "1", "source_file": "z"},
        {
            "item_name": "later",
            "value_php": "9",
            "source_file": "a",
            "landed_at": LATER,
        },
        {
            "item_name": "later",
            "value_php": "3",
            "source_file": "b",
            "landed_at": LATER,
        },
        {
            "item_name": "later",
            "value_php": "2",
            "source_file": "b",
            "landed_at": LATER,
        },
        {"item_name": None, "landed_at": LATER},
        {"item_name": "undated", "obs_date": "?"},
    )
    expected = [
        ("same time", 40.0, "kept"),
        ("later", 3.0, "updated"),
        (None, 40.0, "updated"),
        ("undated", 40.0, "inserted"),
        ("Rice", 40.0, "kept"),
    ]
    for _ in range(2):
        incremental.merge_deliveries(clean_prices(incoming, rules), table_dir)
        assert_rows(
            table.read().select("commodity_name", "price_php", "outcome"), expected
        )
    assert table.parts()["201901"] == unchanged_partition
    with pytest.raises(FileExistsError):
        incremental.start_current_prices(clean_prices(incoming, rules), table_dir)


def test_load_appends_only_missing_rows_without_rewriting_files(spark, rules, tmp_path):
    table_dir = tmp_path / "prices"
    days = ["2019-01-15", "2020-01-15", "?", "2020-01-15", "?", "2020-02-15"]
    prices = clean_prices(
        make_reports_table(spark, *({"obs_date": day} for day in days)), rules
    )
    incremental.load_months(prices.filter("line_no <= 2"), str(table_dir))
    initial_mtimes = get_parquet_mtimes(table_dir)

    for _ in range(2):
        incremental.load_months(prices.filter("line_no >= 2"), str(table_dir))
        assert_rows(
            incremental.read_monthly_table(spark, str(table_dir), prices),
            prices.collect(),
        )
    assert initial_mtimes.items() <= get_parquet_mtimes(table_dir).items()
    assert not any(
        "price_year=2019" in name
        for name in get_parquet_mtimes(table_dir).keys() - initial_mtimes.keys()
    )


def test_retry_ignores_uncommitted_output_of_killed_load(spark, rules, tmp_path):
    table_dir = tmp_path / "prices"
    prices = clean_prices(make_reports_table(spark, {}, {}), rules)
    incremental.load_months(prices.filter("line_no = 0"), str(table_dir))
    # Hadoop stages a completed task's output here until the job commits.
    task_output_dir = table_dir / "_temporary/0/task_202401010000_0001_m_000000"
    prices.filter("line_no = 1").write.partitionBy("price_year", "price_month").parquet(
        str(task_output_dir)
    )

    incremental.load_months(prices, str(table_dir))
    assert_rows(
        incremental.read_monthly_table(spark, str(table_dir), prices), prices.collect()
    )


def test_load_does_not_read_other_month_partitions(spark, rules, tmp_path):
    table_dir = tmp_path / "prices"
    write_files(
        table_dir,
        {"price_year=2019/price_month=1/part.parquet": "made up, and no Parquet"},
    )
    incremental.load_months(
        clean_prices(make_reports_table(spark, {}), rules), str(table_dir)
    )
    assert spark.read.parquet(str(table_dir / "price_year=2020")).count() == 1
