"""Build and validate the silver and gold layers, and publish gold."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from pricelens.jobs import ingest
from pricelens.operators import star
from pricelens.operators.cleaning import (
    clean_index,
    clean_prices,
    clean_rates,
    positive_rates,
    split_quarantine,
)
from pricelens.operators.dedupe import get_latest_reports
from pricelens.operators.enrichment import compute_basket_index, get_monthly_rates
from pricelens.operators.frames import (
    union_by_name,
    add_audit_timestamp,
    add_placeholder_rows,
)
from pricelens.operators.quality import ASSERTIONS, run_assertions
from pricelens.operators.regions import RegionRules
from pricelens.parallel import run_concurrently
from pricelens.storage.scratch import materialize, weigh
from pricelens.storage.tables import (
    Store,
    Version,
    Warehouse,
    literal_table,
    isolate_rare_partitions,
)

log = logging.getLogger(__name__)

PRICES = "silver_prices"
INDEX = "silver_index"
RATES = "silver_rates"
GOLD_TABLES = (*(dimension.table for dimension in star.DIMENSIONS), star.FACT_TABLE)
QUARANTINE = "quarantine"
ASSERTION_RESULTS = "assertion_results"

# Maps each silver table to its bronze source table and its date column.
_LINEAGE = {
    PRICES: (ingest.PRICES, "price_date"),
    INDEX: (ingest.INDEX, "cpi_month_num"),
    RATES: (ingest.RATES, "rate_month_date"),
}


@dataclass(frozen=True)
class CleaningPolicy:
    """Optional cleaning steps. By default the layers mirror the source data and the assertions report every issue.

    `dedupe` keeps only the latest report for each observation, and `positive_rates` drops zero and negative rates.
    `quarantine` quarantines incomplete prices and keeps one row per dimension key and per rate month.
    """

    dedupe: bool = False
    positive_rates: bool = False
    quarantine: bool = False


PASSTHROUGH_POLICY = CleaningPolicy()


def build_silver(
    bronze: Mapping[str, DataFrame],
    rules: RegionRules,
    silver: Store,
    policy: CleaningPolicy = PASSTHROUGH_POLICY,
    as_of: datetime | None = None,
) -> None:
    """Clean the bronze data and atomically replace the three silver tables."""
    prices = clean_prices(bronze[ingest.PRICES], rules)
    rates = clean_rates(bronze[ingest.RATES])
    tables = {
        PRICES: (
            get_latest_reports(prices).drop("n_versions") if policy.dedupe else prices
        ),
        INDEX: clean_index(bronze[ingest.INDEX], rules),
        RATES: positive_rates(rates) if policy.positive_rates else rates,
    }
    silver.replace(_add_audit_columns(tables, as_of or datetime.now(UTC)))


def reconcile_silver(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Count input rows, output rows, dropped rows and output rows with a null date for each silver table."""
    dfs = []
    for name, (source_table, date_col) in _LINEAGE.items():
        table_name_col = lit(name).alias("table_name")
        dfs += [
            bronze[source_table].select(table_name_col, lit(True).alias("went_in")),
            silver[name].select(table_name_col, isnull(date_col).alias("undated")),
        ]
    return (
        add_placeholder_rows(union_by_name(dfs), "table_name", list(_LINEAGE))
        .groupBy("table_name")
        .agg(
            count("went_in").alias("rows_in"),
            count("undated").alias("rows_out"),
            (count("went_in") - count("undated")).alias("rows_dropped"),
            count_if("undated").alias("undated_rows"),
        )
    )


def build_gold(
    silver: Mapping[str, DataFrame],
    rules: RegionRules,
    warehouse: Warehouse,
    policy: CleaningPolicy = PASSTHROUGH_POLICY,
    as_of: datetime | None = None,
) -> None:
    """Write the four dimensions and then the fact table to the candidate store, without publishing them to gold."""
    as_of = as_of or datetime.now(UTC)
    candidate = warehouse.candidate
    prices, rates = silver[PRICES], silver[RATES]
    # Keep empty months so the basket covers every region in the index, avoiding a second scan of the index.
    steps = {
        "basket": partial(weigh, compute_basket_index(silver[INDEX], keep_empty=True))
    }
    if policy.quarantine:
        (prices, invalid_prices), rates = split_quarantine(prices), get_monthly_rates(
            rates
        )
        steps[QUARANTINE] = partial(
            warehouse.audit.replace,
            _add_audit_columns({QUARANTINE: invalid_prices}, as_of),
        )
    else:
        # Scan the prices once for all four dimensions. Regions are derived from the market members.
        steps["members"] = partial(
            materialize,
            star.get_distinct_members(prices, (star.COMMODITY, star.MARKET, star.DATE)),
        )
    results = run_concurrently(warehouse.spark, steps)
    basket = results["basket"]
    members = results.get("members", prices)
    dimensions = star.dimensions(
        members, basket.table, rules, latest_only=policy.quarantine
    )
    dimension_versions = candidate.stage(_add_audit_columns(dimensions, as_of))

    facts = star.build_price_facts(
        prices, basket.as_join_side().filter("n_values > 0"), rates
    )
    if policy.quarantine:
        facts = isolate_rare_partitions(facts, "price_year", counted=prices)
    else:
        staged_dimensions = {
            name: candidate.open(version)
            for name, version in dimension_versions.items()
        }
        facts = star.repeat_per_variant(facts, star.count_variants(staged_dimensions))
        date_members = members.filter(col("table_name") == star.DATE.table)
        facts = isolate_rare_partitions(
            facts, "price_year", counted=date_members, weight="n_prices"
        )
    fact_versions = candidate.stage(
        _add_audit_columns({star.FACT_TABLE: facts}, as_of), partition_by=["price_year"]
    )
    candidate.publish(dimension_versions | fact_versions)
    warehouse.policy.append(asdict(policy))


def _add_audit_columns(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    return {name: add_audit_timestamp(df, as_of) for name, df in tables.items()}


def check_tables(tables: Mapping[str, DataFrame], audit: Store) -> bool:
    """Run the assertions for the given tables, store the results, and return whether all passed."""
    assertions = {name: checks for name, checks in ASSERTIONS.items() if name in tables}
    n_checks = audit.replace({ASSERTION_RESULTS: run_assertions(tables, assertions)})[
        ASSERTION_RESULTS
    ].rows
    # Safe to collect: at most one row per assertion.
    failed_checks = audit.read(ASSERTION_RESULTS).filter("NOT passed").collect()
    for row in failed_checks:
        log.warning(
            "%s of %s.%s fails %d times",
            row.check_name,
            row.table_name,
            row.column_name,
            row.failures,
        )
    log.info(
        "%d assertions passed, %d failed",
        n_checks - len(failed_checks),
        len(failed_checks),
    )
    return not failed_checks


def check_warehouse(warehouse: Warehouse) -> bool:
    """Run `check_tables` on silver and the latest candidate star schema, excluding prices quarantined by its policy."""
    tables = warehouse.silver.read_all() | warehouse.candidate.read_all()
    if missing_tables := ASSERTIONS.keys() - tables.keys():
        raise FileNotFoundError(
            f"the warehouse lacks {', '.join(sorted(missing_tables))}"
        )
    if CleaningPolicy(**warehouse.policy.latest()).quarantine:
        tables[PRICES], _ = split_quarantine(tables[PRICES])
    return check_tables(tables, warehouse.audit)


def publish_gold(warehouse: Warehouse) -> None:
    """Atomically publish the five candidate tables to gold."""
    warehouse.gold.publish(warehouse.candidate.versions())
    log.info("published gold")


def validate_and_publish_gold(
    silver: Mapping[str, DataFrame], rules: RegionRules, warehouse: Warehouse
) -> bool:
    """Quarantine invalid prices, build the star schema, and publish it if all checks pass. Return True if published."""
    build_gold(silver, rules, warehouse, CleaningPolicy(quarantine=True))
    passed = check_tables(warehouse.candidate.read_all(), warehouse.audit)
    if passed:
        publish_gold(warehouse)
    return passed


def build_table_report(
    versions: Mapping[str, Version], results: DataFrame
) -> DataFrame:
    """Return each table's row count, as recorded at write time, and its number of failed checks in `results`."""
    row_counts = ((name, version.rows) for name, version in versions.items())
    counts_df = literal_table(
        results.sparkSession, row_counts, "table_name string, row_count long"
    )
    return (
        union_by_name(
            [
                counts_df,
                results.filter(col("table_name").isin(*versions)).select(
                    "table_name", "passed"
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            count_if(~col("passed")).cast("int").alias("failed_checks"),
        )
    )
