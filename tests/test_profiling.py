import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc_nulls_last

from pricelens.columns import MEASURES, OBSERVATION_KEY
from pricelens.operators import comparison, ordering, profiling
from pricelens.plans import models_sql, prices
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows, run_sql
from tests.test_plan_shapes import nodes, explain_plan


@pytest.fixture(params=["in one piece", "in ranges"])
def either_sort(request, monkeypatch, configure):
    if request.param == "in ranges":
        monkeypatch.setattr(ordering, "MAX_ROWS_PER_SORT", 0)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("either_sort")
def test_row_numbers_follow_sort_order(spark):
    rng = Random(1)
    rows = [
        (f"n{i:03}", rng.choice([None, 1.0, 2.0, rng.random()])) for i in range(300)
    ]
    df = literal_table(spark, rows, "name string, value double")
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    assert_rows(
        ordering.add_row_number(df, [desc_nulls_last("value"), "name"]), expected
    )


@pytest.mark.usefixtures("either_sort")
def test_exact_summaries_match_numpy(spark):
    rng = np.random.default_rng(2)
    samples = {
        "spread": rng.normal(1e6, 3, 998),
        "heaped": np.r_[np.full(700, 5.0), rng.normal(0, 50, 295)],
        "few": np.array([1.0, 2.0, 4.0, 8.0]),
    }
    columns = [
        [*values, *[None] * (1000 - len(values))]
        for values in (*samples.values(), [3.0], [])
    ]
    names = [*samples, "single", "void"]
    df = literal_table(
        spark, zip(*columns), ", ".join(f"{name} double" for name in names)
    )
    expected = [
        (
            name,
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, np.linspace(0, 1, 5)),
        )
        for name, values in samples.items()
    ]
    expected += [("single", 1, 3.0, None, *[3.0] * 5), ("void", 0, *[None] * 7)]
    assert_rows(profiling.describe(df, names), expected)


@pytest.mark.parametrize(("rows_per_sort", "scans"), [(100, 1), (0, 2)])
def test_exact_summaries_rank_values_once(spark, monkeypatch, rows_per_sort, scans):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_SORT", rows_per_sort)
    summaries = profiling.describe(
        spark.range(5).selectExpr("double(id) AS number"), ["number"]
    )
    assert nodes(explain_plan(summaries)).count("Scan") == scans
    assert_rows(
        summaries, [("number", 5, 2.0, math.sqrt(2.5), 0.0, 1.0, 2.0, 3.0, 4.0)]
    )


def test_national_average_weights_regions_equally_and_ties_break_by_name(spark):
    rows = [("B", 10.0)] * 3 + [("A", 10.0), ("D", 30.0), ("C", 30.0), (None, 1000.0)]
    df = literal_table(spark, rows, "region_name string, price_php double")
    ranking = comparison.region_ranking(df).select(
        "region_name", "price_rank", "national_avg", "above_average"
    )
    assert_rows(
        ranking,
        [
            ("A", 1, 20.0, False),
            ("B", 2, 20.0, False),
            ("C", 3, 20.0, True),
            ("D", 4, 20.0, True),
        ],
    )
    assert_rows(comparison.region_extremes(df), [("C", 30.0, "A", 10.0, 20.0)])


@pytest.fixture(scope="module")
def analysed(odd_dir):
    return run_sql(models_sql.ANALYSED_ENRICHED_PRICES, odd_dir).to_pandas()


def assert_within_rank_error(
    estimate: float, values, quantile: float, error: float
) -> None:
    ordered = np.sort(values)
    low = math.floor((quantile - error) * len(ordered))
    high = math.ceil((quantile + error) * len(ordered)) + 1
    assert (
        ordered[max(low, 1) - 1] - 1e-9
        <= estimate
        <= ordered[min(high, len(ordered)) - 1] + 1e-9
    )


def test_approximate_quartiles_stay_within_rank_error(spark, odd_dir, analysed):
    summaries = prices.approx_describe(spark, odd_dir).collect()
    assert sorted(row.measure for row in summaries) == sorted(MEASURES)
    for row in summaries:
        values = analysed[row.measure].dropna()
        exact = (len(values), values.mean(), values.std(), values.min(), values.max())
        assert (
            row.n_values,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for name, quantile in profiling.QUARTILES.items():
            assert_within_rank_error(row[name], values, quantile, 0.001)


def test_quartiles_stay_within_rank_error_after_sketch_compaction_and_merge(spark):
    n = 600_000
    df = spark.range(n, numPartitions=5).selectExpr(
        "double(if(id % 3 = 0, 7, id)) AS heaped"
    )
    [summary] = profiling.approx_describe(df, ["heaped"]).collect()
    values = np.where(np.arange(n) % 3 == 0, 7, np.arange(n))
    assert summary.std_value == pytest.approx(values.std(ddof=1), rel=1e-9)
    for name, quantile in profiling.QUARTILES.items():
        assert_within_rank_error(summary[name], values, quantile, 0.001)


def test_price_bands_stay_within_rank_error(spark, odd_dir, analysed):
    groups = dict(
        list(analysed.groupby(["commodity_name", "unit", "price_year"]).price_php)
    )
    bands = {
        row[:3]: row for row in prices.approx_price_bands(spark, odd_dir).collect()
    }
    assert {key: row.n_obs for key, row in bands.items()} == {
        key: len(values) for key, values in groups.items()
    }
    for key, values in groups.items():
        for name, quantile in profiling.BAND_QUANTILES.items():
            assert_within_rank_error(bands[key][name], values, quantile, 0.01)


def test_approximate_distinct_counts_stay_within_tolerance(spark, odd_dir, analysed):
    periods = {"all": analysed} | {
        str(year): rows for year, rows in analysed.groupby("price_year")
    }
    estimates = {
        row.period: row for row in prices.approx_profile(spark, odd_dir).collect()
    }
    assert estimates.keys() == periods.keys()
    for period, rows in periods.items():
        observations = rows.drop_duplicates(list(OBSERVATION_KEY))
        exact = (
            rows.market_name.nunique(),
            rows.commodity_name.nunique(),
            len(observations),
        )
        assert estimates[period].n_rows == len(rows)
        assert estimates[period][2:] == pytest.approx(exact, rel=0.03)
