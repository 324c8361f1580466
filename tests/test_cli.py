import pytest

from pricelens.cli import main
from pricelens.jobs.incremental import current_prices
from pricelens.jobs.markets import count_prices_per_version
from pricelens.plans import prices_sql
from pricelens.sources.archive import read_table
from pricelens.storage.tables import BatchTable, PartitionedTable, Store
from tests.building import (
    TAG_ROW,
    make_reports_table,
    make_valid_raw_files,
    workbook,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that expands '@' to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_end_to_end_from_raw_files_to_reports(spark, cli, tmp_path):
    write_files(tmp_path / "raw", make_valid_raw_files())
    assert (
        cli("refresh @warehouse --raw @raw --rules philippines --run-date 2024-03-01")
        == 0
    )
    assert cli("check @warehouse") == 0
    assert cli("export @warehouse @export") == 0
    assert cli("rate-study @export @rates --islands Luzon Visayas Mindanao") == 0
    assert cli("forecast-study @export @outlook --staple Rice") == 0

    rate_store, forecast_store = (
        Store(spark, str(tmp_path / name)) for name in ("rates", "outlook")
    )
    assert (len(rate_store.versions()), len(forecast_store.versions())) == (14, 9)
    assert all(
        version.rows
        for version in (rate_store.versions() | forecast_store.versions()).values()
    )
    assert rate_store.read("category_island_pivot").first().luzon == 51.5

    make_reports_table(spark, {"obs_date": "2018-01-15"}).write.parquet(
        str(tmp_path / "inbox")
    )
    assert cli("stream-gap-trend @inbox philippines @warehouse @gaps") == 0
    assert PartitionedTable(spark, str(tmp_path / "gaps")).read().first().avg_gap == -60


def test_sql_market_history_and_late_rate_restatement(spark, cli, tmp_path):
    write_files(tmp_path / "raw", make_valid_raw_files())
    assert cli("refresh @warehouse --raw @raw --rules philippines") == 0
    query = "SELECT max(price_php) FROM fact_prices"
    assert (
        main(
            ["sql", f"{tmp_path}/warehouse", query, "--output", f"{tmp_path}/answer"],
            spark,
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), [(63.0,)])
    assert cli("market-history @warehouse @history") == 0
    assert (
        count_prices_per_version(Store(spark, f"{tmp_path}/history")).first().n_prices
        == 24
    )

    assert cli("restate @warehouse @enriched") == 0
    write_files(
        tmp_path / "raw",
        {"rates/history/late.csv": "header\n2018-02-01,2018,2,Feb,41,20,file"},
    )
    assert (
        cli("refresh @warehouse --raw @raw --rules philippines --stop-after silver")
        == 0
    )
    assert cli("restate @warehouse @enriched --output @changed") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/changed").select(
            "old_rate", "price_usd_current_rate"
        ),
        [(51.0, 1.0)],
    )


def test_invalid_input_and_errors_return_nonzero_exit_code(cli, tmp_path):
    write_files(
        tmp_path / "raw",
        make_valid_raw_files() | {"prices/untagged.csv": "date,value\n2020-01-15,3\n"},
    )
    assert cli("ingest @warehouse --raw @raw") == 1
    assert cli("merge @raw/prices philippines @current") == 1
    assert cli("ingest @warehouse") == 1
    assert cli("export @warehouse @export") == 1
    assert cli("check @warehouse") == 1


def test_check_passes_after_refresh_with_quarantined_prices(cli, tmp_path):
    invalid_date_csv = f"caption\n{TAG_ROW}\nsoon,Region I,North,Market A,18.2,120.6,cereals,Rice,kg,retail,41,0.8"
    write_files(
        tmp_path / "raw",
        make_valid_raw_files() | {"prices/undated.csv": invalid_date_csv},
    )
    assert cli("refresh @warehouse --raw @raw --rules philippines --quarantine") == 0
    assert cli("check @warehouse") == 0


@pytest.mark.parametrize(
    "content", ["date,value\n2020-01-15,3\n", ""], ids=["untagged", "empty"]
)
def test_file_stream_fails_until_unreadable_file_is_removed(cli, tmp_path, content):
    write_files(tmp_path, make_valid_raw_files() | {"prices/bad.csv": content})
    assert cli("stream-price-files @prices philippines @table") == 1
    (tmp_path / "prices/bad.csv").unlink()
    assert cli("stream-price-files @prices philippines @table") == 0


def test_merge_and_load_sheets_commands(spark, cli, tmp_path):
    write_files(
        tmp_path, make_valid_raw_files() | {"books/a.xlsx": workbook([["No"], [1]])}
    )
    assert cli("merge @prices philippines @current") == 0
    assert (
        current_prices(spark, str(tmp_path / "current"))
        .read()
        .filter("outcome = 'inserted'")
        .count()
        == 24
    )
    assert cli("load-sheets @ledgers sales=@books") == 0
    assert Store(spark, str(tmp_path / "ledgers/tables")).read("sales").first().No == 1


def test_streaming_commands_process_landed_archive(spark, cli, sample_dir, tmp_path):
    assert cli(f"land {sample_dir} @raw") == 0
    for table in ("price_reports", "rate_quotes"):
        read_table(spark, sample_dir, table).write.parquet(str(tmp_path / table))
    assert cli(f"stream-price-files @raw/prices {sample_dir} @files") == 0
    assert cli(f"stream-latest-prices @price_reports {sample_dir} @board") == 0
    assert cli("stream-delivery-quality @price_reports @quality") == 0
    assert cli("stream-rate-history @rate_quotes @raw/rates/history @rates") == 0
    assert all(
        BatchTable(spark, str(tmp_path / name)).read().count()
        for name in ("files", "board", "quality")
    )
    assert (
        Store(spark, str(tmp_path / "rates"))
        .read("rate_history")
        .filter("quote_id IS NOT NULL")
        .count()
    )


def test_runs_query_by_name(spark, cli, sample_dir, tmp_path):
    assert cli(f"query {sample_dir} prices.dataset_profile --output @profile") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "profile")),
        prices_sql.DATASET_PROFILE,
        sample_dir,
    )
    with pytest.raises(SystemExit):
        cli(f"query {sample_dir} prices.unknown")
