from datetime import date

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pricelens.jobs import layers
from pricelens.jobs.refresh import refresh, build_run_report
from pricelens.operators import star
from pricelens.plans import ingestion, ingestion_sql, models_sql, quality_sql
from pricelens.plans import warehouse as warehouse_plans
from pricelens.storage.tables import Store, Warehouse
from tests.building import (
    LANDED_AT,
    TAG_ROW,
    get_parquet_mtimes,
    make_valid_raw_files,
    write_archive,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_rows, run_sql

RUN_DATE = date(2024, 3, 1)

# An unparseable date, a market with changed coordinates, and a duplicate report.
INVALID_PRICES_CSV = f"""caption
{TAG_ROW}
soon,Region I,North,Market A,18.2,120.6,cereals,Rice,kg,retail,41,0.8
2021-01-15,Region I,North,Market A,18.3,120.6,cereals,Rice,kg,retail,42,0.8
2021-01-15,Region I,North,Market A,18.3,120.6,cereals,Rice,kg,retail,43,0.8
"""

STORED_TABLES = {
    (
        "bronze_prices",
        "bronze",
    ): "FROM price_reports WHERE NOT coalesce(obs_date LIKE '#%', false)",
    ("bronze_index", "bronze"): ingestion_sql.INDEX_RECORDS,
    ("bronze_rates", "bronze"): "FROM rate_history",
    ("silver_prices", "silver"): models_sql.SILVER_PRICES,
    ("silver_index", "silver"): models_sql.SILVER_INDEX,
    ("silver_rates", "silver"): models_sql.SILVER_RATES,
    ("dim_region", "gold"): models_sql.REGION_DIMENSION,
    ("dim_commodity", "gold"): models_sql.COMMODITY_DIMENSION,
    ("dim_market", "gold"): models_sql.MARKET_DIMENSION,
    ("dim_date", "gold"): models_sql.DATE_DIMENSION,
    ("fact_prices", "gold"): models_sql.PRICE_FACTS,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def run(spark, rules, tmp_path):
    raw_dir = write_files(tmp_path / "raw", make_valid_raw_files())
    return lambda **options: refresh(
        spark, raw_dir, str(tmp_path / "out"), RUN_DATE, rules=rules, **options
    )


def test_gold_is_published_only_when_star_schema_passes_validation(
    run, warehouse, tmp_path
):
    assert run()
    published = warehouse.gold.versions()
    assert (
        published.keys() == set(layers.GOLD_TABLES)
        and published[star.FACT_TABLE].rows == 24
    )
    for df in (warehouse.silver.read_all() | warehouse.gold.read_all()).values():
        assert_rows(
            df.selectExpr("string(created_at)").distinct(), [("2024-03-01 00:00:00",)]
        )

    write_files(tmp_path / "raw", {"prices/flawed.csv": INVALID_PRICES_CSV})
    assert not run()
    assert warehouse.gold.versions() == published
    failed_tables = (
        build_run_report(warehouse)
        .where("failed_checks > 0")
        .select("table_name", "row_count", "run_ok")
    )
    assert_rows(
        failed_tables,
        [
            ("silver_prices", 27, False),
            ("dim_market", 2, False),
            ("fact_prices", 54, False),
        ],
    )

    assert run(
        policy=layers.CleaningPolicy(dedupe=True, positive_rates=True, quarantine=True)
    )
    assert warehouse.gold.read(star.FACT_TABLE).count() == 25
    assert warehouse.silver.read(layers.RATES).count() == 23
    assert_rows(
        warehouse.audit.read(layers.QUARANTINE).select("price_php", "reason"),
        [(41.0, "bad_date")],
    )


def test_sql_views_read_table_versions_as_of_registration(
    spark, run, warehouse, tmp_path
):
    query = "SELECT count(*), max(price_php) FROM fact_prices JOIN dim_date USING (date_key) WHERE year >= 2019"
    assert run()
    assert len(warehouse.register_views()) == 11
    write_files(tmp_path / "raw", {"prices/flawed.csv": INVALID_PRICES_CSV})
    assert run(policy=layers.CleaningPolicy(quarantine=True))
    assert_rows(spark.sql(query), [(12, 63.0)])
    warehouse.register_views()
    assert_rows(spark.sql(query), [(14, 63.0)])


def test_unreadable_delivery_blocks_gold_publication(run, warehouse, tmp_path):
    write_files(tmp_path / "raw", {"index/cpi_cut.xlsx": b"made up, and no workbook"})
    assert not run()
    assert warehouse.audit.read(layers.ASSERTION_RESULTS).where("passed").count() == 20
    assert warehouse.gold.versions() == {}


def test_refresh_retries_once_and_resumes_from_failed_gold_step(
    run, warehouse, tmp_path, monkeypatch
):
    original_stage, attempts = Store.stage, []

    def fail_after_staging_fact_table(store, tables, **options):
        versions = original_stage(store, tables, **options)
        if star.FACT_TABLE in tables:
            attempts.append(versions)
            if len(attempts) <= 3:
                raise OSError("the storage is gone")
        return versions

    monkeypatch.setattr(Store, "stage", fail_after_staging_fact_table)
    with pytest.raises(OSError, match="storage is gone"):
        run()
    assert (
        len(attempts) == 2
        and warehouse.candidate.versions() == {}
        and warehouse.audit.versions() == {}
    )
    mtimes_before = [
        get_parquet_mtimes(tmp_path / "out" / layer) for layer in ("bronze", "silver")
    ]

    assert run(resume=True)
    assert len(attempts) == 4
    assert [
        get_parquet_mtimes(tmp_path / "out" / layer) for layer in ("bronze", "silver")
    ] == mtimes_before
    assert warehouse.gold.read(star.FACT_TABLE).count() == 24


@pytest.fixture(scope="module")
def merged_dir(spark, odd_dir, tmp_path_factory):
    """Merge the edge-case archive's new deliveries into its history so reference SQL can cover the full refresh."""

    def fetch_rows(sql: str) -> list[tuple]:
        return list(zip(*run_sql(sql, odd_dir).to_pydict().values()))

    landed = [
        (name, None, LANDED_AT, *fields)
        for name, *fields in fetch_rows(ingestion_sql.PRICE_FILE_RECORDS)
    ]
    tables = {
        name: fetch_rows(f"FROM {name}")
        for name in ("region_aliases", "region_patterns", "island_members")
    }
    tables["price_reports"] = (
        fetch_rows("FROM price_reports WHERE NOT coalesce(obs_date LIKE '#%', false)")
        + landed
    )
    tables["index_cells"] = (
        fetch_rows("FROM index_cells")
        + ingestion.workbook_cells(spark, odd_dir).collect()
    )
    tables["rate_history"] = fetch_rows(ingestion_sql.EXTENDED_RATE_HISTORY)
    return write_archive(tmp_path_factory.mktemp("merged"), tables)


def test_bronze_contains_all_deliveries(spark, odd_dir, merged_dir):
    row_counts_sql = f"""
        SELECT 'bronze_prices' AS table_name, source_file AS origin, count(*) AS row_count FROM price_reports GROUP BY 2
        UNION ALL SELECT 'bronze_index', source_file, count(*) FROM ({ingestion_sql.INDEX_RECORDS}) GROUP BY 2
        UNION ALL SELECT 'bronze_rates', source_label, count(*) FROM rate_history GROUP BY 2
    """
    assert_matches_sql(
        ingestion.ingest_bronze(spark, odd_dir), row_counts_sql, merged_dir
    )


def test_monthly_refresh_reports_every_table(spark, odd_dir, merged_dir):
    failed_tables = run_sql(
        f"FROM ({quality_sql.ASSERTION_RESULTS}) WHERE NOT passed", merged_dir
    )["table_name"].to_pylist()
    expected = [
        (table, layer, len(run_sql(sql, merged_dir)), failed_tables.count(table), False)
        for (table, layer), sql in STORED_TABLES.items()
    ]
    assert_rows(warehouse_plans.monthly_refresh(spark, odd_dir), expected)


@pytest.mark.parametrize("archive", ["odd_dir", "empty_dir"])
def test_catalog_lists_every_column_of_every_table(spark, request, archive):
    folder = request.getfixturevalue(archive)
    tables = {
        table_key: run_sql(sql, folder) for table_key, sql in STORED_TABLES.items()
    }
    expected = [
        (
            layer,
            name,
            field.name,
            field.dataType.simpleString(),
            len(table),
            table[field.name].null_count,
        )
        for (name, layer), table in tables.items()
        for field in from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    ]
    assert_rows(warehouse_plans.warehouse_catalog(spark, folder), expected)
