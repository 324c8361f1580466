"""Test that streaming output matches the batch result regardless of micro-batch boundaries or failures."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricelens.plans import gaps_sql, ingestion_sql, streams, streams_sql
from pricelens.plans.models import basket_lookup
from pricelens.sources.archive import read_rules, read_table, table_path
from pricelens.sources.landing import land_files
from pricelens.storage.files import Journal
from pricelens.storage.tables import CURRENT, BatchTable
from pricelens.streaming import inbox, prices, rates
from tests.building import get_parquet_mtimes, make_reports_table
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def shuffled(spark, odd_dir, tmp_path):
    """Return a function that streams a table's rows in random order across three micro-batches."""

    def make_stream(table_name: str):
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        inbox_dir = Path(tmp_path, "inbox")
        inbox_dir.mkdir()
        for file_index, indices in enumerate(
            np.array_split(np.random.default_rng(8).permutation(len(rows)), 3)
        ):
            pq.write_table(rows.take(indices), inbox_dir / f"{file_index}.parquet")
        return inbox.watch(spark, str(inbox_dir), table_name, files_per_batch=1)

    return make_stream


@pytest.fixture
def crash_and_resume(monkeypatch, tmp_path):
    """Return a runner that fails an update between its second batch's write and checkpoint commit, then restarts it."""
    written_batch_ids = []

    def catch_up_with_failure(stream, table_dir, write_batch, *args):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if len(written_batch_ids) == 2:
                raise OSError("the machine is gone")

        inbox.catch_up(stream, table_dir, write_and_fail_once, *args)

    def run(update_fn, *inputs, **options):
        with pytest.raises(StreamingQueryException, match="machine is gone"):
            update_fn(*inputs, str(tmp_path / "table"), **options)
        result = update_fn(*inputs, str(tmp_path / "table"), **options)
        assert written_batch_ids == [0, 1, 1, 2]
        return result

    for module in (prices, rates):
        monkeypatch.setattr(module, "catch_up", catch_up_with_failure)
    return run


def test_rate_history_matches_batch_after_restart(
    spark, odd_dir, shuffled, crash_and_resume
):
    history = read_table(spark, odd_dir, "rate_history")
    result = crash_and_resume(
        rates.update_rate_history, shuffled("rate_quotes"), history
    )
    added = result.filter("quote_id IS NOT NULL").select(
        "month_date", "quote_id", "usd_php_rate", "source_label"
    )
    assert_matches_sql(added, ingestion_sql.ADDED_RATE_MONTHS, odd_dir)
    assert_matches_sql(
        result.filter("quote_id IS NULL").select(history.columns),
        "FROM rate_history",
        odd_dir,
    )


def test_price_file_ingestion_matches_batch_after_restart(
    spark, odd_dir, tmp_path, crash_and_resume
):
    folder = str(tmp_path / "inbox")
    land_files(read_table(spark, odd_dir, "price_files"), folder)
    result = crash_and_resume(
        prices.append_price_files,
        spark,
        folder,
        read_rules(spark, odd_dir),
        files_per_batch=4,
    )
    assert_matches_sql(
        result.drop("line_no", "landed_at"), streams_sql.CLEANED_FILE_PRICES, odd_dir
    )
    unreadable = prices.find_unreadable_price_files(
        spark, folder, str(tmp_path / "table")
    )
    assert_rows(
        unreadable.select("source_file"),
        [("empty.csv",), ("short.csv",), ("twice.csv",), ("undated.csv",)],
    )


def test_gap_trend_matches_batch_after_restart(
    spark, odd_dir, shuffled, crash_and_resume
):
    rules = read_rules(spark, odd_dir)
    basket = basket_lookup(spark, odd_dir)
    result = crash_and_resume(
        prices.update_gap_trend, shuffled("price_reports"), rules, basket
    )
    assert_matches_sql(result, gaps_sql.GAP_TREND, odd_dir)


def test_latest_prices_match_batch_after_restart(
    spark, odd_dir, shuffled, crash_and_resume
):
    result = crash_and_resume(
        prices.update_latest_prices,
        shuffled("price_reports"),
        read_rules(spark, odd_dir),
    )
    assert_matches_sql(result.drop("landed_at"), streams_sql.LATEST_PRICES, odd_dir)


def test_delivery_quality_matches_batch_after_restart(
    odd_dir, shuffled, crash_and_resume
):
    result = crash_and_resume(prices.update_delivery_quality, shuffled("price_reports"))
    assert_matches_sql(result, streams_sql.DELIVERY_QUALITY, odd_dir)


@pytest.mark.parametrize("partitions", [[], ["year"]], ids=["flat", "partitioned"])
def test_multi_file_table_is_streamed_in_place_and_resumed(
    spark, odd_dir, tmp_path, monkeypatch, partitions
):
    df = read_table(spark, odd_dir, "price_reports")
    path = table_path(str(tmp_path), "price_reports")
    source_dirs = []
    df.selectExpr("*", "year(landed_at) AS year").repartition(3).write.partitionBy(
        partitions
    ).parquet(path)
    monkeypatch.setattr(
        streams,
        "watch",
        lambda *args: source_dirs.append(args[1]) or inbox.watch(*args),
    )
    assert_matches_sql(
        streams.stream_delivery_quality(spark, str(tmp_path)),
        streams_sql.DELIVERY_QUALITY,
        odd_dir,
    )
    assert source_dirs == [path, path]


def test_gap_trend_limits_state_partitions_and_counts_are_stateless(
    spark, odd_dir, shuffled, configure, tmp_path
):
    stream = shuffled("price_reports")
    rules = read_rules(spark, odd_dir)
    basket = basket_lookup(spark, odd_dir)
    configure("spark.sql.shuffle.partitions", 500)
    prices.update_gap_trend(stream, rules, basket, str(tmp_path / "gaps"))
    prices.update_delivery_quality(stream, str(tmp_path / "counts"))
    assert (
        len(list(tmp_path.glob("gaps/_checkpoint/state/0/[0-9]*")))
        == prices.STATE_PARTITIONS
    )
    assert not (tmp_path / "counts/_checkpoint/state").exists()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_small_upsert_into_large_table_writes_only_batch_rows(spark, rules, tmp_path):
    def ingest_reports(*overrides):
        make_reports_table(spark, *overrides).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream = inbox.watch(spark, str(tmp_path / "inbox"), "price_reports")
        return prices.update_latest_prices(stream, rules, str(tmp_path / "board"))

    ingest_reports(*({"loc_market_name": f"Market {n}"} for n in range(2_000)))
    mtimes_before = get_parquet_mtimes(tmp_path / "board")
    latest_prices = ingest_reports(
        {"loc_market_name": "Market 7", "obs_date": "2021-01-15", "value_php": "50"}
    )
    written_files = (
        get_parquet_mtimes(tmp_path / "board").items() - mtimes_before.items()
    )
    assert (
        sum(
            pq.read_metadata(tmp_path / "board" / name).num_rows
            for name, _ in written_files
        )
        == 1
    )
    assert_rows(latest_prices.groupBy("price_php").count(), [(40.0, 1_999), (50.0, 1)])


def test_compaction_merges_small_parts_and_skips_large_part(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
        fan_in=3,
    )
    large_df, small_df = (
        spark.range(n_rows, numPartitions=1).selectExpr("id", "1L AS n")
        for n_rows in (1_000, 2)
    )
    table.create_if_missing(large_df.schema)
    table.append(large_df, 0)
    journal = Journal(spark, f"{tmp_path}/{CURRENT}")
    base_part = journal.latest()["parts"][0]
    for batch_id in [*range(1, 13), 12, 3]:
        table.append(small_df, batch_id)
        assert (
            journal.latest()["parts"][0] == base_part
            and len(journal.latest()["parts"]) <= 4
        )
    assert_rows(table.read().groupBy("n").count(), [(13, 2), (1, 998)])
