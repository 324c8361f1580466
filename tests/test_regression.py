from itertools import combinations

import numpy as np
import pytest

from pricelens.operators import correlation, regression
from pricelens.plans import series, series_sql
from tests.building import make_series_table
from tests.comparing import assert_rows, run_sql

KEYS = ["name"]


def test_correlation_and_regression_match_known_values(spark):
    points = make_series_table(
        spark, a=zip([2.0, 1.0, 4.0, 3.0, 5.0], [1.0, 2.0, 3.0, 4.0, 5.0])
    )
    assert_rows(
        correlation.lag_correlation(points, KEYS, [0]),
        [("a", 0, 5, 0.8, 0.104088, False)],
        margin=1e-6,
    )
    assert_rows(
        regression.lagged_regression(points, KEYS, lag=0),
        [("a", 5, 0.8, 0.6, 0.64, 0.8)],
    )


def test_strongest_lag_matches_true_lag_and_skips_null_rates(spark):
    rates = list(np.random.default_rng(3).normal(50, 2, 20))
    lagged_series = [
        (2 * lagged_rate + 1, rate)
        for lagged_rate, rate in zip([7.0, 9.0, *rates], rates)
    ]
    lagged_series.insert(9, (1000.0, None))
    points = make_series_table(
        spark, following=lagged_series, still=[(0.1, rate) for rate in rates]
    )
    correlations = correlation.mark_strongest_lag(
        correlation.lag_correlation(points, KEYS), KEYS
    )
    assert_rows(
        correlations.where("is_strongest"), [("following", 2, 18, 1.0, 0.0, True, True)]
    )


def test_correlation_is_null_with_too_few_pairs(spark):
    correlations = correlation.lag_correlation(
        make_series_table(spark, a=[(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)]), lags=[0, 1, 5]
    )
    assert_rows(
        correlations,
        [(0, 3, -1.0, 0.0, True), (1, 2, None, None, False), (5, 0, None, None, False)],
    )


def test_regression_handles_near_constant_series(spark):
    points = make_series_table(
        spark,
        pegged=[(float(n), 50.0 + n * 1e-12) for n in range(5)],
        fixed=[(7.0 + n * 1e-12, 50.0 + n) for n in range(5)],
    )
    expected = [("pegged", 4, None, None, None, None), ("fixed", 4, 0.0, 7.0, 1.0, 0.0)]
    assert_rows(regression.lagged_regression(points, KEYS), expected)


def brute_force_min_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error over all lines through two points; one of them is always optimal."""
    lines = (
        (i, (y[j] - y[i]) / (x[j] - x[i]))
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    return min(np.abs(y - y[i] - slope * (x - x[i])).mean() for i, slope in lines)


@pytest.mark.parametrize("seed", range(20))
def test_least_absolute_line_is_optimal_with_ties_and_outliers(seed):
    rng = np.random.default_rng(seed)
    x = 50 + rng.integers(0, 4, 12 + seed) * 10.0 ** -(seed % 4)
    y = rng.integers(1, 4, len(x)) * rng.choice([1.0, 1.0, 1.0, 1000.0], len(x))
    slope, intercept = regression.least_absolute_line(x, y)
    assert np.abs(y - intercept - slope * x).mean() == pytest.approx(
        brute_force_min_error(x, y)
    )


def test_robust_regressions_match_reference_for_all_commodities(spark, odd_dir):
    pairs = (
        run_sql(series_sql.COMMODITY_LAG_PAIRS, odd_dir)
        .to_pandas()
        .query("lag_steps == 1")
    )
    fits = {
        row.commodity_name: row
        for row in series.robust_rate_regressions(spark, odd_dir).collect()
    }
    eligible_groups = {
        name: rows for name, rows in pairs.groupby("commodity_name") if len(rows) >= 12
    }
    assert fits.keys() == eligible_groups.keys()
    for name, rows in eligible_groups.items():
        fit = fits[name]
        x = rows.lagged_rate.to_numpy()
        y = rows.y.to_numpy()
        assert fit.n_pairs == len(rows)
        assert fit.mae == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).mean()
        )
        assert fit.mae == pytest.approx(brute_force_min_error(x, y))
        assert fit.least_squares_mae == pytest.approx(
            np.abs(y - np.polyval(np.polyfit(x, y, 1), x)).mean()
        )
