"""Auxiliary loader that converts plain spreadsheets with a header row into typed tables."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricelens.operators.frames import union_by_name
from pricelens.operators.typed_sheets import (
    column_types,
    misfits,
    attach_column_names,
    get_sheet_columns,
    build_typed_table,
)
from pricelens.sources.landing import list_files
from pricelens.sources.workbooks import read_workbooks
from pricelens.storage.scratch import lookup_side, materialize, scratch_scope, weigh
from pricelens.storage.tables import Store, literal_table

log = logging.getLogger(__name__)

COLUMN_TYPES = "column_types"
MISFITS = "misfits"
LOADS = "loads"

# Maximum number of columns in an inferred schema. Exceeding it indicates that the sheets have no valid header row.
MAX_COLUMNS = 20_000


class SheetLoadResult(NamedTuple):
    """Inferred column types for all target tables, and the names of the tables that failed to load."""

    types: DataFrame
    failed: list[str]


def read_sheets(
    spark: SparkSession, folders: Mapping[str, str], pattern: str = "*.xlsx"
) -> DataFrame:
    """Read the cells of each workbook's first sheet. `folders` maps each target table to its source directory."""
    cell_dfs = []
    for target, folder in folders.items():
        listing = list_files(spark, folder, pattern)
        if not listing.n_files:
            raise FileNotFoundError(f"no file matches {pattern} in {folder}")
        sheets = read_workbooks(
            spark, folder, pattern, listing, first_sheet=True, dates=True
        )
        if sheets.unreadable:
            raise ValueError(
                f"{folder} holds {sheets.unreadable.count()} unreadable workbooks"
            )
        cell_dfs.append(sheets.cells.withColumn("target_table", lit(target)))
    return union_by_name(cell_dfs)


def load_sheets(cells: DataFrame, out_dir: str) -> SheetLoadResult:
    """Rebuild each target table under `tables`. Targets with too many columns are reported and skipped.

    Inferred types, dropped or rounded values, and each target's load status are written under `audit`.
    """
    spark = cells.sparkSession
    audit = Store(spark, f"{out_dir}/audit")
    with scratch_scope(spark):
        columns = weigh(get_sheet_columns(cells))
        values = materialize(
            attach_column_names(cells, columns.as_join_side()),
            partition_by=["target_table"],
        )
        staged_versions = audit.stage(
            {COLUMN_TYPES: column_types(values, columns.table)}
        )
        types = audit.open(staged_versions[COLUMN_TYPES])
        # Safe to collect: one row per target table.
        column_counts = dict(types.groupBy("target_table").count().collect())
        failed_targets = sorted(
            target
            for target, n_columns in column_counts.items()
            if n_columns > MAX_COLUMNS
        )
        loaded_versions = Store(spark, f"{out_dir}/tables").replace(
            {
                target: partial(_build_target_table, values, types, target)
                for target in column_counts.keys() - failed_targets
            }
        )
        outcomes = [
            (target, version.rows, None) for target, version in loaded_versions.items()
        ]
        outcomes += [
            (
                name,
                None,
                f"{column_counts[name]} columns; at most {MAX_COLUMNS} can be loaded",
            )
            for name in failed_targets
        ]
        outcomes_df = literal_table(
            spark, outcomes, "target_table string, rows_loaded long, problem string"
        )
        audit.publish(
            staged_versions
            | audit.stage(
                {MISFITS: misfits(values, lookup_side(types)), LOADS: outcomes_df}
            )
        )

    for target, n_rows, problem in outcomes:
        log.log(
            logging.ERROR if problem else logging.INFO,
            "%s: %s",
            target,
            problem or f"loaded {n_rows} rows",
        )
    for problem, count in audit.read(MISFITS).groupBy("problem").count().collect():
        log.warning("%d values were %s and are listed in %s", count, problem, MISFITS)
    return SheetLoadResult(types, failed_targets)


def _build_target_table(values: DataFrame, types: DataFrame, target: str) -> DataFrame:
    target_types = types.filter(col("target_table") == target).select(
        "column_name", "sql_type"
    )
    return build_typed_table(values, target, dict(sorted(target_types.collect())))
