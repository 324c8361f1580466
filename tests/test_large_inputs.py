"""Tests for large-input query plans, run on small data by lowering the size thresholds."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pricelens.operators import price_levels, star
from pricelens.operators.cleaning import clean_prices
from pricelens.operators.placement import (
    ROWS_PER_TASK_SETTING,
    SMALL_INPUT_SETTING,
    plan_partition_count,
)
from pricelens.plans import (
    forecasts,
    gaps,
    gaps_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    series,
    warehouse,
    warehouse_sql,
)
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.building import make_report_rows, make_reports_table, write_archive
from tests.comparing import assert_matches_sql, assert_rows
from tests.test_plan_shapes import explain_plan


@pytest.fixture
def as_large(configure):
    configure(SMALL_INPUT_SETTING, 0)
    configure(ROWS_PER_TASK_SETTING, 500)


def get_shuffle_origins(plan: str, column: str) -> list[str]:
    """Return the origin of each shuffle in the plan that partitions by the column."""
    return re.findall(
        rf"Arguments: \w+partitioning\(.*\b{column}#.*\), ([A-Z_]+)", plan
    )


def test_partition_count_scales_with_rows_and_is_none_for_skewed_keys(
    spark, tmp_path, as_large
):
    table_dir = str(tmp_path / "odd name 100%")
    spark.range(40_000).selectExpr("id", "least(id, 30000) AS flooded").write.parquet(
        table_dir
    )
    df = spark.read.parquet(table_dir)
    assert plan_partition_count(df, ["id"]) >= 80
    assert plan_partition_count(df, ["flooded"]) is None
    assert plan_partition_count(df.filter("id < 0"), ["id"]) is None


def test_vector_is_not_broadcast_when_total_across_iterations_exceeds_limit(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 1000)
    links = spark.range(100).selectExpr(
        "id % 7 market", "id item", "1L n", "15L market_weight", "1L item_weight"
    )
    with price_levels._prepare_link_join(links, "market", 7) as join:
        assert "BroadcastExchange" not in explain_plan(
            join(spark.range(7).selectExpr("id market", "15L weight"))
        )


MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def writes(spark, monkeypatch) -> list[tuple[str, str, bool]]:
    """Record the path and plan of each Parquet write, and whether Spark would sort by the partition columns."""
    recorded = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        recorded.append(
            (
                path,
                writer._df._jdf.queryExecution().explainString(mode),
                spark.conf.get(MAX_OPEN_FILES_SETTING) == "0",
            )
        )
        original_parquet(writer, path)

    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded


@pytest.mark.parametrize(
    "job",
    [
        warehouse.monthly_refresh,
        warehouse.refresh_resume,
        warehouse.warehouse_catalog,
        warehouse.build_gold_layer,
    ],
)
def test_fact_table_is_partitioned_by_year_without_sorting(
    spark, sample_dir, writes, job
):
    job(spark, sample_dir)
    ((path, is_sorted),) = [
        (path, is_sorted) for path, _, is_sorted in writes if "/fact_prices/" in path
    ]
    assert not is_sorted and any(
        Path(path.removeprefix("file:")).glob("price_year=2020")
    )
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_initial_load_of_current_prices_shuffles_once(spark, odd_dir, as_large, writes):
    assert_matches_sql(
        warehouse.upsert_price_deliveries(spark, odd_dir),
        warehouse_sql.MERGED_PRICES,
        odd_dir,
    )
    load_plan = next(plan for path, plan, _ in writes if "/current-prices" in path)
    assert get_shuffle_origins(load_plan, "market_name") == [
        "REPARTITION_BY_NUM"
    ] and not get_shuffle_origins(load_plan, "_part")


def test_dim_market_sorts_only_latest_prices_of_markets_with_conflicting_attributes(
    spark, rules, monkeypatch
):
    unchanged = [{"loc_market_name": "Settled"}] * 20
    relocated = [{"obs_date": "2019-01-15"}] * 20 + [{}, {"adm2_name": "Moved"}]
    null_region = [
        {"adm1_name": None, "obs_date": "bad", "adm2_name": name}
        for name in ("Z", None)
    ]
    prices = clean_prices(
        make_reports_table(spark, *unchanged, *relocated, *null_region), rules
    )
    row_counts, original = [], star.latest_per_key
    monkeypatch.setattr(
        star,
        "latest_per_key",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    markets = star.dim_market(prices, latest_only=True).select(
        "market_name", "province_name"
    )
    assert_rows(
        markets,
        [("Settled", "North Province"), ("Market A", "Moved"), ("Market A", None)],
    )
    assert max(row_counts) == 5


def test_deduplication_shuffles_once(spark, odd_dir, as_large):
    latest = models.dedupe_prices(spark, odd_dir)
    assert get_shuffle_origins(explain_plan(latest), "market_name") == [
        "REPARTITION_BY_NUM"
    ]
    assert_matches_sql(latest, models_sql.LATEST_REPORTS, odd_dir)


def test_yearly_inflation_shuffles_prices_once(spark, odd_dir, as_large):
    inflation = gaps.yearly_inflation(spark, odd_dir)
    assert get_shuffle_origins(explain_plan(inflation), "market_name") == [
        "REPARTITION_BY_NUM"
    ]
    assert_matches_sql(inflation, gaps_sql.YEARLY_INFLATION, odd_dir)


def test_price_outlier_baseline_shuffles_once(spark, odd_dir, as_large, writes):
    assert_matches_sql(
        quality.price_outliers(spark, odd_dir), quality_sql.PRICE_OUTLIERS, odd_dir
    )
    assert [get_shuffle_origins(plan, "market_name") for _, plan, _ in writes] == [
        ["REPARTITION_BY_NUM"]
    ]


def test_index_revisions_shuffles_once(spark, odd_dir, as_large):
    revisions = quality.index_revisions(spark, odd_dir)
    assert get_shuffle_origins(explain_plan(revisions), "commodity_description") == [
        "REPARTITION_BY_NUM"
    ]
    assert_matches_sql(revisions, quality_sql.INDEX_REVISIONS, odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        series.market_series,
        series.series_summary,
        forecasts.market_forecast_accuracy,
        forecasts.market_forecasts,
    ],
)
def test_market_series_shuffle_once_and_match_small_input_results(
    spark, odd_dir, request, query
):
    expected = query(spark, odd_dir).collect()
    request.getfixturevalue("as_large")
    result = query(spark, odd_dir)
    assert get_shuffle_origins(explain_plan(result), "market_name") == [
        "REPARTITION_BY_NUM"
    ]
    assert_rows(result, expected, margin=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        series.series_summary,
        forecasts.market_forecast_accuracy,
        forecasts.market_forecasts,
    ],
)
def test_other_partitions_stay_bounded_when_one_series_is_skewed(
    spark, odd_dir, tmp_path, request, query
):
    skewed_rows = [
        {
            "obs_date": f"{2018 + n % 5}-{1 + n % 12:02d}-15",
            "value_php": str(40 + n % 7),
        }
        for n in range(2000)
    ]
    archive = write_archive(
        tmp_path, {"price_reports": make_report_rows(skewed_rows)}, base=odd_dir
    )
    expected = query(spark, archive).collect()
    request.getfixturevalue("as_large")
    result = query(spark, archive)
    assert (
        get_shuffle_origins(explain_plan(result), "market_name").count(
            "REPARTITION_BY_NUM"
        )
        == 2
    )
    assert_rows(result, expected, margin=1e-6)


@pytest.mark.parametrize(
    "job",
    [
        warehouse.inflation_forecast_study,
        warehouse.export_gold_csv,
        warehouse.exchange_rate_study,
    ],
)
def test_intermediate_csv_export_is_gzip_compressed(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        warehouse, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    assert not job(spark, sample_dir).isEmpty()
    compressed = [file.read_bytes() for file in tmp_path.glob("export/v-*/part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(content.startswith(b"SOURCE_FILE,LINE_NO,") for content in decompressed)
    assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))
