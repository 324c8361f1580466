import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pricelens.functions import dates, keys, numbers, statistics, text
from pricelens.storage.tables import literal_table


def evaluate(spark, column, values, input_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"x {input_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("sql_type", "accepted", "refused"),
    [
        (
            "double",
            {
                "1": 1.0,
                " -2.50 ": -2.5,
                "+.5": 0.5,
                "7.": 7.0,
                "1.5E+2": 150.0,
                "0" * 400 + "3": 3.0,
            },
            [
                None,
                "",
                ".",
                "NaN",
                "inf",
                "1e999",
                "9" * 400,
                "45d",
                "0x1p3",
                "1,250",
                "\t1",
                "1\n",
            ],
        ),
        ("int", {" 2018": 2018, "-07": -7}, ["2018.0", "2147483648", "1e3", ""]),
        (
            "date",
            {" 2020-02-29 ": date(2020, 2, 29)},
            [
                "2019-02-29",
                "2019",
                "2019-03",
                "2019-3-5",
                "2019-03-05 00:00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_safe_cast_accepts_only_strict_formats(
    spark, configure, ansi, sql_type, accepted, refused
):
    configure("spark.sql.ansi.enabled", ansi)
    actual = evaluate(spark, numbers.safe_cast("x", sql_type), [*accepted, *refused])
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_division_by_zero_returns_null(spark):
    assert evaluate(
        spark, numbers.safe_ratio(lit(1), "x", 100), [4.0, 0.0, None], "double"
    ) == [25.0, None, None]
    assert evaluate(
        spark, numbers.percent_change("x", lit(3)), [2.0, 0.0], "double"
    ) == [50.0, None]


def test_normalize_text_trims_only_spaces_and_strip_trims_all_whitespace(spark):
    values = [" \tmeat,  FISH-eggs\u00a0\n ", "", None]
    assert evaluate(spark, text.normalize_text("x"), values) == [
        "\tmeat,  FISH-eggs\u00a0\n",
        "",
        None,
    ]
    assert evaluate(spark, text.normalize_text(text.strip("x"), "title"), values) == [
        "Meat,  Fish-eggs",
        "",
        None,
    ]


def test_item_codes_and_column_names(spark):
    items, tags = ["01.1 - FOOD", "NON-FOOD", "FOOD", "-"], [
        "##adm1+name",
        " #re-check.flag",
    ]
    assert evaluate(spark, text.extract_item_code("x"), items) == [
        "01.1",
        "NON",
        None,
        "",
    ]
    assert evaluate(spark, text.column_name("x"), tags) == [
        "ADM1+NAME",
        "_#RE_CHECK_FLAG",
    ]


def test_calendar_labels(spark):
    assert evaluate(
        spark, dates.month_number("x"), ["Jan", "Dec", "JAN", "Jan,Feb", ""]
    ) == [1, 12, None, None, None]
    assert evaluate(spark, dates.month_name("x"), [1, 9], "int") == [
        "January",
        "September",
    ]
    assert evaluate(spark, dates.quarter_label("x"), [3, 4, 12], "int") == [
        "Q1",
        "Q2",
        "Q4",
    ]
    assert evaluate(spark, dates.month_label("x"), [date(2018, 1, 31)], "date") == [
        "Jan 2018"
    ]


def test_surrogate_keys_are_stable(spark):
    assert evaluate(spark, keys.surrogate_key(lit(2020), "x"), [1], "int") == [
        "6f12f41af04c2b8e1e85c875571c6778"
    ]
    assert evaluate(spark, keys.surrogate_key(lit("Eggs"), "x"), [None]) == [
        "e70140d87f15cb9a262d206c1ccfaedb"
    ]


def test_fingerprint_depends_on_null_position(spark):
    assert evaluate(
        spark,
        keys.fingerprint(lit("a"), "x") != keys.fingerprint("x", lit("a")),
        [None],
    ) == [True]


def integrated_p_value(r: float, n: int) -> float:
    """Compute the two-sided p-value of a correlation by Gauss-Legendre quadrature.

    Under independence, asin(r) has a density proportional to cos ** (n - 3).
    """
    nodes, weights = np.polynomial.legendre.leggauss(300)

    def integrate_tail(start: float) -> float:
        half_width = (math.pi / 2 - start) / 2
        return (
            half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (n - 3)
        )

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0)


def test_p_values_match_numerical_integration(spark):
    cases = [
        (r, n)
        for r in (-1.0, -0.8, 0.0, 1e-9, 0.32, 0.999)
        for n in (3, 4, 5, 6, 7, 8, 71, 500)
    ]
    df = literal_table(spark, cases, "r double, n bigint")
    actual = [
        row[0] for row in df.select(statistics.correlation_p_value("r", "n")).collect()
    ]
    assert actual == pytest.approx(
        [integrated_p_value(*case) for case in cases], abs=1e-12
    )


def test_p_value_is_null_for_null_correlation_or_fewer_than_three_pairs(spark):
    df = literal_table(spark, [(None, 9), (0.5, 2), (0.5, 0)], "r double, n bigint")
    assert [
        row[0] for row in df.select(statistics.correlation_p_value("r", "n")).collect()
    ] == [None] * 3
