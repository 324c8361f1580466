"""Read Excel workbooks into a DataFrame with one row per cell."""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pricelens.sources.archive import CELL_SCHEMA
from pricelens.sources.landing import FileListing, scan_files
from pricelens.sources.xlsx import sheet_cells
from pricelens.storage.scratch import lookup_side, measure

INDEX_WORKBOOKS = "cpi_*.xlsx"

# Zipped XML holds about one cell per ten bytes, so the input size per task is much smaller than usual.
_BYTES_PER_TASK = 16 * 1024 * 1024
_CELLS_PER_BATCH = 50_000
_ARROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "row_idx": pa.int32(),
        "col_idx": pa.int32(),
        "cell_text": pa.string(),
        "problem": pa.string(),
    }
)


class DecodedSheets(NamedTuple):
    """Cells from the readable files, and any unreadable files with their `problem`."""

    cells: DataFrame
    unreadable: DataFrame | None


def filter_files_by_pattern(files: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose `source_file` matches the pattern. The only wildcard is '*'."""
    like_pattern = (
        pattern.replace("\\", r"\\")
        .replace("%", r"\%")
        .replace("_", r"\_")
        .replace("*", "%")
    )
    return files.filter(col("source_file").like(like_pattern))


def read_workbooks(
    spark: SparkSession,
    folder: str,
    pattern: str,
    listing: FileListing,
    first_sheet: bool = False,
    dates: bool = False,
) -> DecodedSheets:
    """Run `decode_workbooks` on the files in a folder that match the glob. `listing` describes those files."""
    sheets = decode_workbooks(
        listing.pack(scan_files(spark, folder, pattern), _BYTES_PER_TASK),
        first_sheet,
        dates,
    )
    return DecodedSheets(sheets.cells, listing.with_empty(sheets.unreadable))


def decode_workbooks(
    files: DataFrame, first_sheet: bool = False, dates: bool = False
) -> DecodedSheets:
    """Decode one sheet of each file, given as `source_file` and binary `content`. See `sheet_cells` for the options.

    Zip files are not splittable, so each is streamed by a single task. The cells are materialized immediately so that
    downstream steps can read them repeatedly, in evenly sized splits, without decoding again.
    """
    contents = files.select("source_file", "content")
    decoded = contents.mapInArrow(
        partial(_decode_batches, first_sheet, dates), f"{CELL_SCHEMA}, problem string"
    )
    cells, metrics = measure(decoded, problems=count("problem"))
    if not metrics["problems"]:
        return DecodedSheets(cells.drop("problem"), None)
    unreadable = cells.filter("problem IS NOT NULL").select("source_file", "problem")
    # Decoding can fail partway through a file, so drop any cells it has already emitted.
    return DecodedSheets(
        cells.drop("problem").join(lookup_side(unreadable), "source_file", "left_anti"),
        unreadable,
    )


def _decode_batches(
    first_sheet: bool, dates: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for name, content in zip(
                batch["source_file"].to_pylist(), batch["content"]
            ):
                try:
                    for cell in sheet_cells(content.as_py(), first_sheet, dates):
                        yield name, *cell, None
                # Corrupt input can make the zip and XML readers raise almost any exception.
                except Exception as error:
                    yield name, None, None, None, f"not a readable workbook: {error!r}"

    for row_batch in batched(iter_rows(), _CELLS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*row_batch))), schema=_ARROW_SCHEMA)
