from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.operators import crosstab
from pricelens.operators.cleaning import clean_index, clean_index_sheets
from pricelens.operators.enrichment import compute_basket_index
from pricelens.storage.tables import literal_table
from tests.building import make_cell_table
from tests.comparing import assert_rows

WESTERN_VISAYAS = "Region VI (Western Visayas)"
SHEET = [
    ["Title"],
    [],
    [None, None, 2018, None, None, 2019],
    [None, None, "Jan", "Feb", "Ave", "Jan"],
    ["PHILIPPINES", "0 - ALL ITEMS", 97.2, 97.9, 100, 101.5],
    [None, "01.1 - FOOD", 97, "..", 100, 102],
    [WESTERN_VISAYAS],
    [None, "01.1 - FOOD", 96, "n/a", 100, 103.5],
    [None, "NON-FOOD", 98, None, 100],
    [None, "Consumer Price Index note", 1, 1, 1, 1],
]


def test_unpivots_sheets_without_leaking_labels_across_files(spark):
    records = crosstab.unpivot_crosstab(
        make_cell_table(spark, a=SHEET, b=[*SHEET[:4], [None, "FOOD", 90]])
    )
    expected = [
        ("a", 4, 2, "PHILIPPINES", "0 - ALL ITEMS", 2018, "Jan", 97.2),
        ("a", 4, 3, "PHILIPPINES", "0 - ALL ITEMS", 2018, "Feb", 97.9),
        ("a", 4, 5, "PHILIPPINES", "0 - ALL ITEMS", 2019, "Jan", 101.5),
        ("a", 5, 2, "PHILIPPINES", "01.1 - FOOD", 2018, "Jan", 97.0),
        ("a", 5, 5, "PHILIPPINES", "01.1 - FOOD", 2019, "Jan", 102.0),
        ("a", 7, 2, WESTERN_VISAYAS, "01.1 - FOOD", 2018, "Jan", 96.0),
        ("a", 7, 5, WESTERN_VISAYAS, "01.1 - FOOD", 2019, "Jan", 103.5),
        ("a", 8, 2, WESTERN_VISAYAS, "NON-FOOD", 2018, "Jan", 98.0),
        ("b", 4, 2, None, "FOOD", 2018, "Jan", 90.0),
    ]
    assert_rows(records, expected)


def test_unpivots_custom_layout(spark):
    layout = crosstab.SheetLayout(
        year_row=1, month_row=0, first_data_row=2, region_column=2, item_column=1
    )
    cells = make_cell_table(
        spark, a=[["Mar"], [2020], [99, "FOOD", "East"], [98, "FUEL"]]
    )
    expected = [
        ("a", 2, 0, "East", "FOOD", 2020, "Mar", 99.0),
        ("a", 3, 0, "East", "FUEL", 2020, "Mar", 98.0),
    ]
    assert_rows(crosstab.unpivot_crosstab(cells, layout), expected)


def test_clean_index_matches_clean_index_sheets(spark, rules):
    cells = make_cell_table(spark, a=SHEET)
    index_from_sheets = clean_index_sheets(cells, rules)
    assert_rows(
        clean_index(crosstab.unpivot_crosstab(cells), rules),
        index_from_sheets.collect(),
    )
    region_vi_2018 = compute_basket_index(index_from_sheets).filter(
        "region_name LIKE 'Region VI%' AND cpi_year = 2018"
    )
    assert_rows(region_vi_2018, [("Region VI - Western Visayas", 2018, 1, 97.0, 2)])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 30)),
        st.sampled_from([None, None, None, "", "x", "y"]),
        min_size=15,
    )
)
def test_blockwise_forward_fill_matches_row_by_row_fill(spark, values):
    def get_last_non_null(group, position):
        preceding = {
            pos: value
            for (sheet, pos), value in values.items()
            if sheet == group and value is not None
        }
        return preceding.get(
            max((pos for pos in preceding if pos <= position), default=None)
        )

    df = literal_table(
        spark,
        [(*key, value) for key, value in values.items()],
        "sheet string, at int, v string",
    )
    with patch.object(crosstab, "BLOCK_ROWS", 3):
        assert_rows(
            crosstab.forward_fill(df, "v", ["sheet"], "at"),
            [(*key, get_last_non_null(*key)) for key in values],
        )
