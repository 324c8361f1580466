"""Test that operators return the same results on row-level prices and pre-aggregated totals."""

import math
from functools import partial

import pytest

from pricelens.columns import RATE
from pricelens.jobs import studies
from pricelens.operators import comparison, correlation, profiling, series
from pricelens.operators.totals import compute_price_totals
from pricelens.storage.scratch import materialize
from pricelens.storage.tables import literal_table
from tests.building import month
from tests.comparing import assert_same_table

SCHEMA = (
    "price_date date, commodity_category string, island_group string, region_name string, commodity_name string, "
    f"market_name string, price_php double, {RATE} double"
)
# Synthetic prices in groups of unequal size. The edge cases add duplicates, a null in each column in turn,
# and groups with only null or NaN measures.
TYPICAL_ROWS = [
    (
        month(n % 5),
        "ab"[n % 2],
        ("North", "South")[n % 7 == 0],
        f"r{n % 3}",
        f"c{n % 4}",
        f"m{n % 6}",
        n * 1.1,
        n + 5.0,
    )
    for n in range(40)
]
EDGE_CASE_ROWS = [
    *TYPICAL_ROWS,
    *TYPICAL_ROWS[:3],
    *((*row[:n], None, *row[n + 1 :]) for n, row in enumerate(TYPICAL_ROWS[:8])),
    (None,) * 8,
    (month(7), "", "", "", "", "", None, None),
    (month(8), "c", "Central", "r9", "c9", "m9", math.nan, math.nan),
]
OPERATORS = [
    profiling.profile,
    partial(profiling.null_profile, columns=[RATE, "price_php"]),
    comparison.region_ranking,
    comparison.region_extremes,
    comparison.category_by_island,
    comparison.category_trend,
    series.price_series,
    partial(correlation.rate_sensitivity, min_points=3),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_operator_results_match_on_totals_and_row_level_prices(spark, rows):
    prices = literal_table(spark, rows, SCHEMA)
    totals = materialize(
        compute_price_totals(
            prices, studies._RATE_STUDY_GROUPINGS, nulls_of=[RATE, "price_php"]
        )
    )
    for operator in OPERATORS:
        assert_same_table(operator(totals).toArrow(), operator(prices).toArrow())


def test_rejects_overlapping_groupings_to_prevent_double_counting(spark):
    with pytest.raises(ValueError, match="share a column"):
        compute_price_totals(
            literal_table(spark, TYPICAL_ROWS, SCHEMA),
            [["region_name"], ["region_name", "market_name"]],
        )
