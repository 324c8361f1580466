"""Tests for the disk usage of warehouse jobs and studies."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set, spark_partition_id

from pricelens.jobs import studies
from pricelens.operators import star
from pricelens.plans import warehouse, warehouse_sql
from pricelens.storage.tables import Store
from tests.building import make_report_rows, write_archive
from tests.comparing import assert_matches_sql
from tests.test_plan_shapes import explain_plan


@pytest.mark.parametrize("n_undated", [1, 30])
def test_outlier_years_do_not_force_sort_of_valid_prices(
    spark, sample_dir, tmp_path, monkeypatch, n_undated
):
    # Synthetic reports with mistyped years and unparseable dates.
    dates = [f"{year}-01-15" for year in range(1900, 1960)] * 8 + ["bad"] * n_undated
    outlier_reports = make_report_rows([{"obs_date": date} for date in dates])
    archive = write_archive(
        tmp_path, {"price_reports": outlier_reports}, base=sample_dir
    )
    staged, original_stage = {}, Store.stage

    def stage_spy(store, tables, **options):
        staged.update(tables)
        return original_stage(store, tables, **options)

    monkeypatch.setattr(Store, "stage", stage_spy)
    assert_matches_sql(
        warehouse.refresh_resume(spark, archive),
        warehouse_sql.FACT_CONTROL_TOTALS,
        archive,
    )
    warehouse.build_gold_layer(spark, archive)
    partitions = (
        staged[star.FACT_TABLE]
        .groupBy(spark_partition_id())
        .agg(collect_set("price_year").alias("years"))
    )
    assert (
        max(
            len(partition.years)
            for partition in partitions.collect()
            if 2020 in partition.years
        )
        < 32
    )


def read_parquet_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_all_catalog_tables_use_zstd_compression(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "scratch_folder", lambda *_: str(tmp_path))
    warehouse.warehouse_catalog(spark, sample_dir)
    assert [
        read_parquet_codecs(table_dir) for table_dir in tmp_path.glob("*/*/v-*")
    ] == [{"ZSTD"}] * 11


def test_store_respects_session_compression_codec(spark, tmp_path, configure):
    configure("spark.sql.parquet.compression.codec", "snappy")
    Store(spark, str(tmp_path)).replace({"numbers": spark.range(10)})
    assert read_parquet_codecs(tmp_path) == {"SNAPPY"}


def test_gold_layer_reads_zstd_silver_and_report_uses_binary_keys(spark, sample_dir):
    silver_files = warehouse._build_silver_tables(spark, sample_dir)[
        "silver_prices"
    ].inputFiles()
    assert silver_files and all(file.endswith(".zstd.parquet") for file in silver_files)
    report = warehouse.build_gold_layer(spark, sample_dir)
    assert "unhex(market_key" in explain_plan(
        report
    ) and "unhex(commodity_key" in explain_plan(report)
    assert_matches_sql(report, warehouse_sql.QUARTERLY_REPORT, sample_dir)


def test_study_materializes_parsed_prices_as_zstd_parquet(
    spark, sample_dir, monkeypatch
):
    input_files = []
    original_results = studies._exchange_rate_results

    def results_spy(prices, islands):
        input_files.extend(prices.inputFiles())
        return original_results(prices, islands)

    monkeypatch.setattr(studies, "_exchange_rate_results", results_spy)
    headline = warehouse.exchange_rate_study(spark, sample_dir)
    assert input_files and all(file.endswith(".zstd.parquet") for file in input_files)
    assert_matches_sql(headline, warehouse_sql.EXCHANGE_RATE_HEADLINE, sample_dir)
