"""Unpivot the cells of wide CPI sheets into one record per region, item and month.

A cell table has `source_file`, zero-based `row_idx` and `col_idx`, and `cell_text`. The data may be skewed toward one
sheet, so no step puts a whole sheet in one partition: rows are processed in blocks, linked by one summary row each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, isnotnull, last, max_by, when

from pricelens.functions.numbers import safe_cast
from pricelens.functions.text import strip, text_matches
from pricelens.operators.frames import with_columns_no_pushdown
from pricelens.storage.scratch import prepare_lookup_tables, materialize

BLOCK_ROWS = 4096

# Special cell values: blanks, the annual average column label, and headings repeated within the data.
BLANK_VALUES = ("", "None")
ANNUAL_AVERAGE = "Ave"
HEADING_LABELS = ("Jan",)
HEADING_PHRASES = ("Consumer Price Index",)


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based positions of the header rows, first data row and label columns in a CPI sheet."""

    year_row: int = 2
    month_row: int = 3
    first_data_row: int = 4
    region_column: int = 0
    item_column: int = 1


STANDARD_LAYOUT = SheetLayout()


def _block(order_col: str) -> Column:
    return floor(col(order_col) / BLOCK_ROWS)


def forward_fill(
    df: DataFrame, column: str, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value in each group, ordered by the integer column `order_col`."""
    with_block = df.withColumn("_block", _block(order_col))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_block.groupBy(*keys, "_block")
        .agg(max_by(column, when(isnotnull(column), col(order_col))).alias("_last"))
        .select(
            *keys,
            "_block",
            last("_last", ignorenulls=True).over(preceding_blocks).alias(column),
        )
    )
    # Seed each block with the last value from preceding blocks. The seed row has a null `order_col`, so it sorts first.
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, last(column, ignorenulls=True).over(fill_window))
        .filter(isnotnull(order_col))
        .drop("_block")
    )


def extract_header_and_label_cells(
    cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Materialize the header rows and label columns in one scan, so the data cells need only one more scan."""
    is_header = col("row_idx").isin(layout.year_row, layout.month_row)
    return materialize(
        cells.filter(
            is_header | col("col_idx").isin(layout.region_column, layout.item_column)
        )
    )


def resolve_header(
    cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each data column's year and month label. Each year appears once and is forward-filled to the right."""
    text = strip("cell_text")
    year = when(
        (col("row_idx") == layout.year_row) & text.rlike(r"\A\d{1,9}\z"),
        text.try_cast("int"),
    )
    fill_window = Window.partitionBy("source_file").orderBy("col_idx")
    return (
        cells.filter(col("row_idx").isin(layout.year_row, layout.month_row))
        .withColumns(
            {
                "cpi_year": last(year, ignorenulls=True).over(fill_window),
                "cpi_month": text,
            }
        )
        .filter(f"row_idx = {layout.month_row} AND cpi_year > 0")
        .filter(~text_matches("cpi_month", equals=(*BLANK_VALUES, ANNUAL_AVERAGE)))
        .select("source_file", "col_idx", "cpi_year", "cpi_month")
    )


def resolve_row_labels(
    cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each data row's region and item. Regions are forward-filled, even from rows that are otherwise skipped."""
    labels = (
        cells.filter(f"row_idx >= {layout.first_data_row}")
        .filter(f"col_idx IN ({layout.region_column}, {layout.item_column})")
        .withColumn("label", strip("cell_text"))
        .filter(~text_matches("label", equals=BLANK_VALUES))
        .selectExpr(
            "source_file",
            "row_idx",
            f"2L * row_idx + if(col_idx = {layout.region_column}, 0, 1) AS reading_order",
            f"if(col_idx = {layout.region_column}, label, NULL) AS region",
            f"if(col_idx = {layout.item_column}, label, NULL) AS commodity",
        )
    )
    filled = forward_fill(labels, "region", ["source_file"], "reading_order").drop(
        "reading_order"
    )
    return filled.filter(
        ~text_matches("commodity", equals=HEADING_LABELS, contains=HEADING_PHRASES)
    )


def attach_labels(cells: DataFrame, rows: DataFrame, header: DataFrame) -> DataFrame:
    """Parse finite numeric cells as `cpi_value` and join them to all columns of their row labels and header.

    Placeholders such as '..' and annotated values are filtered out before the joins. Cells are shuffled only if a
    lookup table is too large to broadcast, in which case Spark splits a long sheet's columns like any skewed join key.
    """
    rows, header = prepare_lookup_tables(rows, header)
    stripped = cells.withColumn("cell_text", strip("cell_text"))
    parsed = with_columns_no_pushdown(
        stripped, cpi_value=safe_cast("cell_text", "double")
    )
    numeric_cells = parsed.filter("cpi_value IS NOT NULL").drop("cell_text")
    return numeric_cells.join(rows, ["source_file", "row_idx"]).join(
        header, ["source_file", "col_idx"]
    )


def unpivot_crosstab(
    cells: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return one record per numeric cell under a month header, with its region, item, year and month."""
    label_cells = extract_header_and_label_cells(cells, layout)
    return attach_labels(
        cells,
        resolve_row_labels(label_cells, layout),
        resolve_header(label_cells, layout),
    ).select(
        "source_file",
        "row_idx",
        "col_idx",
        "region",
        "commodity",
        "cpi_year",
        "cpi_month",
        "cpi_value",
    )
