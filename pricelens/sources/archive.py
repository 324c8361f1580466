"""Readers for the archive, a directory of Parquet tables with historical and newly landed deliveries and region rules."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.regions import RULE_SCHEMAS, RegionRules
from pricelens.storage.files import literal_path

# Maps column names in tagged price files to string columns in the archive.
PRICE_FIELDS = {
    "DATE": "obs_date",
    "ADM1+NAME": "adm1_name",
    "ADM2+NAME": "adm2_name",
    "LOC+MARKET+NAME": "loc_market_name",
    "GEO+LAT": "geo_lat",
    "GEO+LON": "geo_lon",
    "ITEM+TYPE": "item_type",
    "ITEM+NAME": "item_name",
    "ITEM+UNIT": "item_unit",
    "ITEM+PRICE+TYPE": "item_price_type",
    "VALUE": "value_php",
    "VALUE+USD": "value_usd",
}

CELL_SCHEMA = "source_file string, row_idx int, col_idx int, cell_text string"

SCHEMAS = {
    "price_reports": "source_file string, line_no bigint, landed_at timestamp_ntz, "
    + ", ".join(f"{field} string" for field in PRICE_FIELDS.values()),
    "price_files": "source_file string, landed_at timestamp_ntz, content string",
    "index_cells": CELL_SCHEMA,
    "index_workbooks": "source_file string, landed_at timestamp_ntz, content binary",
    "rate_history": "month_date string, year_num int, month_num int, month_name string, usd_php_rate double, "
    "num_trading_days int, source_label string",
    "rate_quotes": "quote_id bigint, fetched_at timestamp_ntz, body string",
    "ledger_cells": f"{CELL_SCHEMA}, target_table string",
    **RULE_SCHEMAS,
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        literal_path(table_path(folder, table_name))
    )


def read_rules(spark: SparkSession, folder: str) -> RegionRules:
    """Read the three region rule tables from `folder`."""
    return RegionRules(
        *(read_table(spark, folder, table_name) for table_name in RULE_SCHEMAS)
    )
