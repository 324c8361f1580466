"""Monthly refresh job: load source files through the bronze and silver layers into a validated gold star schema."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pricelens.jobs import ingest, layers
from pricelens.jobs.ingest import SPARK_ERRORS, Deliveries
from pricelens.jobs.layers import PASSTHROUGH_POLICY, CleaningPolicy
from pricelens.operators.regions import RegionRules
from pricelens.sources.archive import read_rules
from pricelens.sources.workbooks import INDEX_WORKBOOKS
from pricelens.storage.scratch import scratch_scope
from pricelens.storage.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "tests")

_LAYER_TABLES = {
    "bronze": (ingest.PRICES, ingest.INDEX, ingest.RATES),
    "silver": (layers.PRICES, layers.INDEX, layers.RATES),
    "gold": layers.GOLD_TABLES,
}


def refresh(
    spark: SparkSession,
    raw_dir: str | None,
    out_dir: str,
    run_date: date,
    *,
    archive_dir: str | None = None,
    rules: RegionRules | None = None,
    policy: CleaningPolicy = PASSTHROUGH_POLICY,
    workbook_pattern: str = INDEX_WORKBOOKS,
    resume: bool = False,
    stop_after: str = STAGES[-1],
) -> bool:
    """Rebuild the warehouse in `out_dir` and return whether every stage run so far succeeded.

    Gold is published only if all source files were readable and all assertions pass. Otherwise the new star schema
    stays staged as the candidate and readers still see the previous version. Rows are timestamped with `run_date`,
    so reruns are deterministic. Each completed stage is recorded, and `resume` skips those already completed for the
    same `run_date`. By default, `rules` are read from `archive_dir`, or from `raw_dir` if no archive is given.
    """
    run = _RefreshRun(
        Warehouse(spark, out_dir),
        Deliveries(raw_dir, archive_dir, workbook_pattern),
        rules or read_rules(spark, archive_dir or raw_dir),
        policy,
        datetime.combine(run_date, time(), UTC),
    )
    progress_log = run.warehouse.progress
    progress = progress_log.latest()
    if not (resume and progress.get("run_date") == run_date.isoformat()):
        progress = {"run_date": run_date.isoformat(), "stages": {}}
        progress_log.append(progress)

    stage_ok = progress["stages"]
    stage_fns = {
        "bronze": run.bronze,
        "silver": run.silver,
        "gold": run.gold,
        "tests": lambda: run.tests(stage_ok["bronze"]),
    }
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if stage in stage_ok:
            log.info("stage %s is already finished", stage)
            continue
        with scratch_scope(spark):
            stage_ok[stage] = _with_one_retry(stage, stage_fns[stage])
        progress_log.append(progress)
    return all(stage_ok.values())


def _with_one_retry(stage: str, stage_fn: Callable[[], bool]) -> bool:
    log.info("stage %s starts", stage)
    try:
        return stage_fn()
    except (*SPARK_ERRORS, OSError) as error:
        log.warning("stage %s failed and is tried once more: %s", stage, error)
        return stage_fn()


@dataclass(frozen=True)
class _RefreshRun:
    """The refresh stages. Each reads only persisted upstream data, is idempotent, and returns whether it succeeded."""

    warehouse: Warehouse
    deliveries: Deliveries
    rules: RegionRules
    policy: CleaningPolicy
    as_of: datetime

    def bronze(self) -> bool:
        return not any(
            load.errors
            for load in ingest.ingest(self.deliveries, self.warehouse.bronze)
        )

    def silver(self) -> bool:
        bronze = self.warehouse.bronze.read_all()
        layers.build_silver(
            bronze, self.rules, self.warehouse.silver, self.policy, self.as_of
        )
        return True

    def gold(self) -> bool:
        layers.build_gold(
            self.warehouse.silver.read_all(),
            self.rules,
            self.warehouse,
            self.policy,
            self.as_of,
        )
        return True

    def tests(self, loads_ok: bool) -> bool:
        passed = layers.check_warehouse(self.warehouse)
        if passed and loads_ok:
            layers.publish_gold(self.warehouse)
        return passed


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, failed checks and overall run status for each of the last refresh's eleven tables."""
    versions = (
        warehouse.bronze.versions()
        | warehouse.silver.versions()
        | warehouse.candidate.versions()
    )
    tables = {
        name: versions[name] for names in _LAYER_TABLES.values() for name in names
    }
    layer = coalesce(
        *(
            when(col("table_name").isin(*names), layer)
            for layer, names in _LAYER_TABLES.items()
        )
    )
    stage_ok = warehouse.progress.latest()["stages"]
    run_ok = all(stage_ok.get(stage) for stage in STAGES)
    return layers.build_table_report(
        tables, warehouse.audit.read(layers.ASSERTION_RESULTS)
    ).select(
        "table_name",
        layer.alias("layer"),
        "row_count",
        "failed_checks",
        lit(run_ok).alias("run_ok"),
    )
