"""Test XLSX parsing with synthetic workbooks, some of them deliberately corrupted."""

import re
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pricelens.plans import ingestion, ingestion_sql
from pricelens.sources.workbooks import (
    INDEX_WORKBOOKS,
    decode_workbooks,
    filter_files_by_pattern,
)
from pricelens.sources.xlsx import sheet_cells
from pricelens.storage.tables import literal_table
from tests.building import (
    LANDED_AT,
    grid_to_cells,
    workbook,
    workbook_from_xml,
    write_archive,
)
from tests.comparing import assert_matches_sql, assert_rows

FILE_SCHEMA = "source_file string, content binary"
CELL_VALUES = st.none() | st.integers() | st.text(' \t\r\n<&>"aé𝕄0', min_size=1)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(CELL_VALUES, max_size=30), max_size=5), st.booleans())
def test_cell_values_round_trip(grid, inline):
    content = workbook([["other sheet"]], grid, active=1, inline=inline)
    assert [("f", *cell) for cell in sheet_cells(content)] == grid_to_cells("f", grid)


def test_numbers_are_formatted_as_shortest_plain_decimal():
    content = workbook([[2021.0, 0.1 + 0.2, 1.5e-7, 1e23, -0.0, True]])
    expected = [
        "2021",
        "0.30000000000000004",
        "0.00000015",
        "1" + "0" * 23,
        "0",
        "TRUE",
    ]
    assert [text for _, _, text in sheet_cells(content)] == expected


def test_parses_rich_text_formulas_and_cells_without_references():
    shared_strings = "<si><r><t>Re</t></r><r><rPr><b/></rPr><t>gion</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="3"><c r="AB3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c/><c><v>101.19999999999999</v></c></row>'
        '<row><c t="str"><f>A1</f><v>text</v></c><c t="e"><v>#N/A</v></c><c><v>1.0120000000000000E2</v></c></row>'
    )
    expected = [
        (2, 27, "Region"),
        (2, 30, "101.19999999999999"),
        (3, 0, "text"),
        (3, 1, "#N/A"),
        (3, 2, "101.2"),
    ]
    assert list(sheet_cells(workbook_from_xml([rows_xml], shared_strings))) == expected


def test_reads_first_sheet_and_parses_dates_when_enabled():
    content = workbook([[date(2020, 2, 29), 43890]], [["active"]], active=1)
    assert list(sheet_cells(content, first_sheet=True, dates=True)) == [
        (0, 0, "2020-02-29"),
        (0, 1, "43890"),
    ]


def test_corrupt_file_yields_no_cells_and_does_not_affect_other_files(spark):
    partly_valid = workbook_from_xml(
        ['<row><c><v>1</v></c><c t="s"><v>9</v></c></row>']
    )
    contents = {
        "good": workbook([[7]]),
        "halfway": partly_valid,
        "cut": workbook([[7]])[:-40],
        "void": b"",
    }
    sheets = decode_workbooks(literal_table(spark, contents.items(), FILE_SCHEMA))
    assert_rows(sheets.cells, [("good", 0, 0, "7")])
    assert_rows(
        sheets.unreadable.select("source_file"), [("halfway",), ("cut",), ("void",)]
    )


def test_corrupt_workbooks_do_not_fail_job(spark):
    rng = Random(1)
    valid_content = workbook([["text", 7]])
    contents = {
        "beyond": workbook_from_xml(['<row r="9999999999"><c><v>1</v></c></row>'])
    }
    contents["bzip2"] = re.sub(
        rb"(?s)(?<=PK\x01\x02.{6})..", b"\x0c\x00", valid_content
    )
    for n in range(500):
        offset = rng.randrange(len(valid_content))
        contents[f"damaged {n}"] = (
            valid_content[:offset] + rng.randbytes(2) + valid_content[offset + 2 :]
        )
    sheets = decode_workbooks(literal_table(spark, contents.items(), FILE_SCHEMA))
    parsed_files, unreadable_files = (
        {row.source_file for row in df.collect()} for df in sheets
    )
    assert {"beyond", "bzip2"} <= unreadable_files == contents.keys() - parsed_files


def test_workbook_cells_logs_error_for_unreadable_workbook(spark, tmp_path, caplog):
    workbooks = [
        ("cpi_a.xlsx", LANDED_AT, workbook([[7]])),
        ("cpi_b.xlsx", LANDED_AT, b"junk"),
    ]
    cells = ingestion.workbook_cells(
        spark, write_archive(tmp_path, {"index_workbooks": workbooks})
    )
    assert_rows(cells, [("cpi_a.xlsx", 0, 0, "7")])
    errors = [
        record.message for record in caplog.records if record.levelname == "ERROR"
    ]
    assert errors == [
        "workbook_cells: 1 unreadable files are listed in workbook_cells_unreadable"
    ]


def test_keeps_only_file_names_matching_pattern(spark):
    names = [
        "cpi_.xlsx",
        "cpi_a\nb.xlsx",
        "cpix1.xlsx",
        "CPI_1.xlsx",
        "~$cpi_1.xlsx",
        "cpi_1.xlsx.download",
    ]
    matching = filter_files_by_pattern(
        literal_table(spark, [(name, b"") for name in names], FILE_SCHEMA),
        INDEX_WORKBOOKS,
    )
    assert [row.source_file for row in matching.collect()] == names[:2]


def test_workbook_ingestion_matches_sql_on_decoded_cells(spark, odd_dir, tmp_path):
    decoded_dir = write_archive(
        tmp_path, {"index_cells": ingestion.workbook_cells(spark, odd_dir).collect()}
    )
    records = ingestion.ingest_index_workbooks(spark, odd_dir)
    assert not records.isEmpty()
    assert_matches_sql(records, ingestion_sql.INDEX_RECORDS, decoded_dir)
