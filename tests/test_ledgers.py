from datetime import date
from decimal import Decimal

import pytest

from pricelens.jobs import ledgers
from pricelens.storage.tables import Store
from tests.building import make_cell_table, workbook, write_files
from tests.comparing import assert_rows

LONG_TEXT = "x" * 51


def test_loads_workbooks_into_typed_table_and_audits_rejected_values_in_full(
    spark, tmp_path
):
    sheet_a = [
        ["No", "Day", "Paid", "Sum", "note.1"],
        [1, date(2020, 2, 29), True, 2.5, LONG_TEXT],
        [2**31, None, False, 3],
    ]
    sheet_b = [["Paid", "no", "No", None], [True, "x", 3, "unnamed"]]
    workbooks = {
        "a.xlsx": workbook(sheet_a, [["other"]], active=1),
        "b.xlsx": workbook(sheet_b),
    }
    input_dir = write_files(tmp_path / "in", workbooks)
    for _ in range(2):
        ledgers.load_sheets(
            ledgers.read_sheets(spark, {"sales": input_dir}), str(tmp_path / "out")
        )

    sales = Store(spark, str(tmp_path / "out/tables")).read("sales")
    dtypes = {
        "Day": "date",
        "No": "int",
        "Paid": "string",
        "Sum": "decimal(15,2)",
        "no_": "string",
        "note.1": "string",
    }
    assert dict(sales.dtypes[2:]) == dtypes
    expected = [
        ("a.xlsx", 1, date(2020, 2, 29), 1, "TRUE", Decimal("2.50"), None, None),
        ("a.xlsx", 2, None, None, "FALSE", Decimal("3.00"), None, None),
        ("b.xlsx", 1, None, 3, "TRUE", None, "x", None),
    ]
    assert_rows(sales, expected)
    audit_df = Store(spark, str(tmp_path / "out/audit")).read(ledgers.MISFITS)
    assert_rows(
        audit_df.select("row_idx", "column_name", "value"),
        [(1, "note.1", LONG_TEXT), (2, "No", "2147483648")],
    )


def test_read_sheets_raises_on_unreadable_workbook(spark, tmp_path):
    with pytest.raises(ValueError, match="1 unreadable"):
        ledgers.read_sheets(
            spark,
            {"sales": write_files(tmp_path, {"a.xlsx": b"made up, and no workbook"})},
        )


def make_cells_with_target_table(spark, **grids):
    return make_cell_table(spark, **grids).selectExpr(
        "*", "source_file AS target_table"
    )


def test_rounded_decimals_are_audited_and_counted(spark, tmp_path, caplog):
    cells = make_cells_with_target_table(
        spark, scales=[["kg"], ["0.004"], ["12.3456"], ["1.2500"], ["9" * 14]]
    )
    assert_rows(
        ledgers.load_sheets(cells, str(tmp_path)).types,
        [("scales", "kg", "DECIMAL(15,2)", 4, 0, 1)],
    )
    audit_df = (
        Store(spark, str(tmp_path / "audit"))
        .read(ledgers.MISFITS)
        .select("value", "problem")
    )
    assert_rows(
        audit_df,
        [("0.004", "rounded"), ("12.3456", "rounded"), ("9" * 14, "too large")],
    )
    assert "2 values were rounded" in caplog.text


def test_table_exceeding_column_limit_does_not_block_other_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "MAX_COLUMNS", 2)
    result = ledgers.load_sheets(
        make_cells_with_target_table(spark, wide=["abc", "123"], narrow=["ab", "12"]),
        str(tmp_path),
    )
    assert (result.types.count(), result.failed) == (5, ["wide"])
    assert list(Store(spark, str(tmp_path / "tables")).versions()) == ["narrow"]
    loads = Store(spark, str(tmp_path / "audit")).read(ledgers.LOADS)
    assert_rows(
        loads,
        [("narrow", 1, None), ("wide", None, "3 columns; at most 2 can be loaded")],
    )
