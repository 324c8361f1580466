"""Tests that CSV import returns the same rows regardless of file size and number of header layouts."""

import gzip

import pytest

from pricelens.sources import exact_csv
from pricelens.sources.export import import_csv
from tests.building import write_files
from tests.comparing import assert_rows
from tests.test_plan_shapes import explain_plan
from tests.test_studies import HEADER, RECORD


@pytest.mark.parametrize("large_from", [1, 250, 10_000])
@pytest.mark.parametrize("n_layouts", [1, 9])
def test_import_uses_layout_join_only_for_many_layouts(
    spark, tmp_path, monkeypatch, n_layouts, large_from
):
    monkeypatch.setattr(exact_csv, "_LARGE_FILE_BYTES", large_from, raising=False)
    files = {
        f"[{n}] a+b 100%.csv": f"{'x,' * n}Line_No,{HEADER}\n{',' * n}{n},{RECORD}\n"
        for n in range(n_layouts)
    }
    files |= {
        "marked.csv": f"\ufeff{HEADER}\r\n{RECORD}\r\n{RECORD}\r\n",
        "packed.csv.gz": gzip.compress(f"\n{HEADER}\n{RECORD}".encode()),
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    df = import_csv(spark, write_files(tmp_path, files)).select(
        "line_no", "commodity_category", "price_usd"
    )
    assert ("Join" in explain_plan(df)) == (n_layouts == 9)
    assert_rows(
        df, [(line_no, "", None) for line_no in (*range(n_layouts), None, None, None)]
    )


def test_read_headers_reads_only_start_of_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_csv, "_LARGE_FILE_BYTES", 1000, raising=False)
    # Synthetic gzip file, intentionally truncated so that a full read fails.
    truncated_gzip = gzip.compress("\n".join(["a,b", *[RECORD] * 100_000]).encode())[
        :-100
    ]
    headers = exact_csv.read_headers(
        spark, write_files(tmp_path, {"long.csv.gz": truncated_gzip})
    )
    assert [row.names for row in headers.collect()] == [["a", "b"]]
