"""Tests for the physical plan properties that determine whether queries scale to large data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from pricelens.plans import (
    forecasts,
    gaps,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    prices,
    quality,
    series,
)
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING, lookup_side
from tests.comparing import assert_matches_sql


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query", [models.silver_prices, models.enriched_prices, models.fact_prices]
)
def test_prices_reach_fact_table_without_shuffle(spark, sample_dir, query):
    assert not get_shuffled_columns(explain_plan(query(spark, sample_dir))) & {
        "line_no",
        "price_php",
        "value_php",
    }


def test_lookups_over_broadcast_limit_use_shuffle_join(spark, sample_dir, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = models.fact_prices(spark, sample_dir)
    assert "BroadcastExchange" not in nodes(
        explain_plan(facts)
    ) and "line_no" in get_shuffled_columns(explain_plan(facts))
    assert_matches_sql(facts, models_sql.PRICE_FACTS, sample_dir)


def test_hot_key_uses_skew_join_when_lookup_exceeds_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 50)
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS text"
    )
    joined = skewed_df.join(
        lookup_side(spark.range(60_000).groupBy("id").count()), "id", "left"
    )
    assert len(joined.collect()) == 60_000
    assert "skew=true" in explain_plan(joined)


def test_query_scans_only_required_tables_and_columns_and_parses_dates_once(
    spark, sample_dir
):
    plan = explain_plan(series.future_frame(spark, sample_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<obs_date:string,item_name:string,value_php:string>"
    ]
    assert len(re.findall(r"try_cast\(obs_date#\d+ as date\)", plan)) == 1


def test_key_findings_scans_prices_once(spark, sample_dir):
    assert (
        explain_plan(prices.key_findings(spark, sample_dir)).count(
            "price_reports.parquet"
        )
        == 1
    )


def test_cells_are_never_broadcast(spark, sample_dir, configure):
    plan = explain_plan(ingestion.unpivot_index_sheets(spark, sample_dir))
    assert not re.search(
        r"BroadcastExchange\nInput .*(cpi_value|cell_text)", plan
    ) and "Exchange" not in nodes(plan)
    configure(BROADCAST_LIMIT_SETTING, 0)
    records = ingestion.unpivot_index_sheets(spark, sample_dir)
    assert "BroadcastExchange" not in nodes(explain_plan(records))
    assert_matches_sql(records, ingestion_sql.INDEX_RECORDS, sample_dir)


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (models.food_basket_index, "index_cells", 2),
        (models.fact_prices, "price_reports", 2),
        (quality.dimension_key_conflicts, "price_reports", 1),
        (quality.check_relationships, "price_reports", 1),
        (ingestion.load_typed_sheets, "ledger_cells", 2),
    ],
)
def test_table_scan_count_across_all_query_jobs(
    spark, sample_dir, monkeypatch, query, table, scans
):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (written_dfs.append(self._df), original_write(self, path)),
    )
    result = query(spark, sample_dir)
    assert (
        sum(explain_plan(df).count(f"{table}.parquet") for df in [*written_dfs, result])
        == scans
    )


def test_start_year_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(obs_date,2018)" in explain_plan(
        prices.category_trend(spark, sample_dir)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = explain_plan(models.dedupe_prices(spark, sample_dir))
    assert "partial_max" in plan and "Window" not in nodes(plan)


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (gaps.divergent_region_trend, 0),
        (prices.island_basket_premium, 0),
        (ingestion.parse_rate_quotes, 0),
        (series.market_lag_correlations, 0),
        (series.robust_rate_regressions, 1),
        (forecasts.forecast_comparison, 1),
        (forecasts.market_forecasts, 1),
    ],
)
def test_plan_avoids_cross_joins_and_uses_python_udfs_only_for_fitting(
    spark, sample_dir, query, python_steps
):
    plan_nodes = nodes(explain_plan(query(spark, sample_dir)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan_nodes)
    assert [node for node in plan_nodes if re.search("Python|Pandas|Arrow", node)] == [
        "ArrowEvalPython"
    ] * python_steps
