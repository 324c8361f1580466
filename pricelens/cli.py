"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pricelens import presets
from pricelens.jobs import (
    incremental,
    ingest,
    layers,
    ledgers,
    markets,
    restate,
    studies,
)
from pricelens.jobs.refresh import STAGES, refresh, build_run_report
from pricelens.operators.comparison import ISLAND_GROUPS
from pricelens.operators.enrichment import compute_basket_index, enrich_prices
from pricelens.operators.forecasting import RICE
from pricelens.operators.regions import RegionRules
from pricelens.operators.star import FACT_TABLE
from pricelens.session import build_session
from pricelens.sources.archive import read_rules
from pricelens.sources.export import write_export
from pricelens.sources.landing import land_deliveries
from pricelens.sources.rate_files import read_rate_history
from pricelens.sources.workbooks import INDEX_WORKBOOKS
from pricelens.storage.scratch import lookup_side
from pricelens.storage.tables import Store, Warehouse, list_superseded_versions
from pricelens.streaming import prices as price_streams
from pricelens.streaming.inbox import watch
from pricelens.streaming.rates import update_rate_history

log = logging.getLogger(__name__)

PHILIPPINES = "philippines"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricelens").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        success = args.run(spark or build_session(args.master), args) is not False
    except Exception:
        log.exception("%s stopped on an error", args.command)
        return 1
    log.info(
        "%s %s after %.1f s",
        args.command,
        "finished" if success else "found faults",
        time.monotonic() - start_time,
    )
    return 0 if success else 1


def _load_region_rules(spark: SparkSession, source: str) -> RegionRules:
    return (
        presets.philippines(spark)
        if source == PHILIPPINES
        else read_rules(spark, source)
    )


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Unpack the new deliveries of an archive into a raw folder."""
    land_deliveries(spark, args.archive, args.raw)


def _run_ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load all deliveries into the bronze tables."""
    deliveries = ingest.Deliveries(args.raw, args.archive, args.workbooks)
    return not any(
        result.errors
        for result in ingest.ingest(deliveries, Warehouse(spark, args.warehouse).bronze)
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild bronze, silver and gold, test them, and publish gold if all is well."""
    success = refresh(
        spark,
        args.raw,
        args.warehouse,
        args.run_date,
        archive_dir=args.archive,
        rules=_load_region_rules(spark, args.rules) if args.rules else None,
        policy=layers.CleaningPolicy(args.dedupe, args.positive_rates, args.quarantine),
        workbook_pattern=args.workbooks,
        resume=args.resume,
        stop_after=args.stop_after,
    )
    if args.stop_after == STAGES[-1]:
        build_run_report(Warehouse(spark, args.warehouse)).orderBy("table_name").show()
    return success


def _run_check(spark: SparkSession, args: Namespace) -> bool:
    """Run the assertions on the stored silver tables and the last built star."""
    return layers.check_warehouse(Warehouse(spark, args.warehouse))


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the published fact as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.unchecked:
        prices, index, rates = map(
            warehouse.silver.read, (layers.PRICES, layers.INDEX, layers.RATES)
        )
        export_df = enrich_prices(
            prices, lookup_side(compute_basket_index(index)), rates
        )
    else:
        export_df = warehouse.gold.read(FACT_TABLE)
    log.info("exported to %s", write_export(export_df, args.export, args.gzip))


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL query from the published tables of a warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Carry a warehouse's index and rates into a table of enriched prices, which the first call fills from silver."""
    silver = Warehouse(spark, args.warehouse).silver
    prices, index, rates = map(silver.read, (layers.PRICES, layers.INDEX, layers.RATES))
    if restate.get_enriched_table(spark, args.table).parts():
        _write_or_show(
            restate.restate(compute_basket_index(index), rates, args.table), args.output
        )
    else:
        restate.init_enriched_table(
            enrich_prices(prices, lookup_side(compute_basket_index(index)), rates),
            args.table,
        )


def _run_market_history(spark: SparkSession, args: Namespace) -> None:
    """Store the dated versions of every market, and the silver prices with their version."""
    markets.build_market_history(
        Warehouse(spark, args.warehouse).silver.read(layers.PRICES),
        Store(spark, args.output),
    )


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the version folders that nothing refers to any more."""
    for path in list_superseded_versions(spark, args.folder):
        print(path)


def _run_rate_study(spark: SparkSession, args: Namespace) -> None:
    """Store the profile, trend, correlation and regression tables of an export."""
    studies.run_exchange_rate_study(spark, args.export, args.report, args.islands).show(
        vertical=True, truncate=False
    )


def _run_forecast_study(spark: SparkSession, args: Namespace) -> None:
    """Store the gap tables, forecasts and key findings of an export."""
    studies.run_inflation_forecast_study(
        spark, args.export, args.report, args.staple
    ).show(truncate=False)


def _merge(spark: SparkSession, args: Namespace) -> bool:
    """Merge a folder of price files into a table of current prices."""
    n_unreadable = incremental.merge_price_files(
        spark, args.files, _load_region_rules(spark, args.rules), args.table
    )
    if n_unreadable:
        log.error(
            "%d files in %s are unreadable and were left out", n_unreadable, args.files
        )
    return not n_unreadable


def _run_load_sheets(spark: SparkSession, args: Namespace) -> bool:
    """Load folders of plain workbooks into typed tables."""
    folders = dict(entry.split("=", 1) for entry in args.sheets)
    result = ledgers.load_sheets(ledgers.read_sheets(spark, folders), args.output)
    result.types.show(100, truncate=False)
    return not result.failed


def _run_stream_price_files(spark: SparkSession, args: Namespace) -> bool:
    """Clean the price files that have arrived into a silver table."""
    price_streams.append_price_files(
        spark, args.inbox, _load_region_rules(spark, args.rules), args.table
    )
    unreadable_files = price_streams.find_unreadable_price_files(
        spark, args.inbox, args.table
    )
    if count := unreadable_files.count():
        log.error(
            "%d files in %s are unreadable; take them out and deliver them under new names",
            count,
            args.inbox,
        )
        unreadable_files.show(truncate=False)
    return not count


def _run_stream_gap_trend(spark: SparkSession, args: Namespace) -> None:
    """Update the regional gaps from the price reports that have arrived."""
    basket = lookup_side(
        compute_basket_index(Warehouse(spark, args.warehouse).silver.read(layers.INDEX))
    )
    reports = watch(spark, args.inbox, "price_reports")
    price_streams.update_gap_trend(
        reports, _load_region_rules(spark, args.rules), basket, args.table
    )


def _run_stream_latest_prices(spark: SparkSession, args: Namespace) -> None:
    """Update the board of latest prices from the price reports that have arrived."""
    price_streams.update_latest_prices(
        watch(spark, args.inbox, "price_reports"),
        _load_region_rules(spark, args.rules),
        args.table,
    )


def _run_stream_delivery_quality(spark: SparkSession, args: Namespace) -> None:
    """Update the counts of bad and late records from the price reports that have arrived."""
    price_streams.update_delivery_quality(
        watch(spark, args.inbox, "price_reports"), args.table
    )


def _run_stream_rate_history(spark: SparkSession, args: Namespace) -> None:
    """Extend a stored rate history from the quotes that have arrived."""
    update_rate_history(
        watch(spark, args.inbox, "rate_quotes"),
        read_rate_history(spark, args.history),
        args.table,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on an archive."""
    _write_or_show(args.name(spark, args.archive), args.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"pricelens.plans.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise ArgumentTypeError(
            f"pricelens.plans has no query {name}; name one like gaps.region_gap"
        ) from None


_ARGUMENT_HELP = {
    "archive": "folder of archived Parquet tables",
    "raw": "folder of landed files",
    "warehouse": "folder of the bronze, silver and gold layers",
    "rules": f"folder of the three region rule tables, or '{PHILIPPINES}'",
    "export": "folder of the CSV export",
    "report": "folder of the result tables",
    "files": "folder of tagged price CSV files",
    "inbox": "folder in which new files arrive",
    "table": "folder of the table to keep current",
    "history": "CSV file or folder of the rate history to start from",
    "folder": "a layer of a warehouse, a report, an export or a table",
    "output": "folder to write to",
    "statement": "a query that names tables such as fact_prices",
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pricelens", description="Food-price analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(
                argument, help=_ARGUMENT_HELP[argument.removeprefix("--")]
            )
        return subparser

    add_command("land", _run_land, "archive", "raw")
    ingest_parser = add_command(
        "ingest", _run_ingest, "warehouse", "--raw", "--archive"
    )
    refresh_parser = add_command(
        "refresh", _run_refresh, "warehouse", "--raw", "--archive", "--rules"
    )
    for command_parser in (ingest_parser, refresh_parser):
        command_parser.add_argument(
            "--workbooks",
            default=INDEX_WORKBOOKS,
            help="names of index workbooks (%(default)s)",
        )
    refresh_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd (today)",
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages finished for this run date",
    )
    refresh_parser.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    refresh_parser.add_argument(
        "--dedupe", action="store_true", help="keep the last report of each observation"
    )
    refresh_parser.add_argument(
        "--positive-rates", action="store_true", help="drop exchange rates up to zero"
    )
    refresh_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside what would fail the assertions",
    )
    add_command("check", _run_check, "warehouse")
    add_command("sql", _run_sql, "warehouse", "statement", "--output")
    add_command("restate", _run_restate, "warehouse", "table", "--output")
    add_command("market-history", _run_market_history, "warehouse", "output")
    export_parser = add_command("export", _run_export, "warehouse", "export")
    export_parser.add_argument(
        "--unchecked",
        action="store_true",
        help="export all silver prices, enriched, instead",
    )
    export_parser.add_argument(
        "--gzip",
        action="store_true",
        help="write .csv.gz files, about a fifth of the size",
    )
    rate_parser = add_command("rate-study", _run_rate_study, "export", "report")
    rate_parser.add_argument(
        "--islands", nargs="+", default=ISLAND_GROUPS, help="the island groups to show"
    )
    forecast_parser = add_command(
        "forecast-study", _run_forecast_study, "export", "report"
    )
    forecast_parser.add_argument(
        "--staple", default=RICE, help="the commodity to forecast (%(default)s)"
    )
    add_command("merge", _merge, "files", "rules", "table")
    add_command("load-sheets", _run_load_sheets, "output").add_argument(
        "sheets", nargs="+", metavar="table=folder"
    )
    add_command(
        "stream-price-files", _run_stream_price_files, "inbox", "rules", "table"
    )
    add_command(
        "stream-gap-trend",
        _run_stream_gap_trend,
        "inbox",
        "rules",
        "warehouse",
        "table",
    )
    add_command(
        "stream-latest-prices", _run_stream_latest_prices, "inbox", "rules", "table"
    )
    add_command(
        "stream-delivery-quality", _run_stream_delivery_quality, "inbox", "table"
    )
    add_command(
        "stream-rate-history", _run_stream_rate_history, "inbox", "history", "table"
    )
    add_command("superseded", _run_superseded, "folder")
    query_parser = add_command("query", _run_query, "archive", "--output")
    query_parser.add_argument(
        "name",
        type=_resolve_plan,
        help="module and function in pricelens.plans, like gaps.region_gap",
    )
    return parser
