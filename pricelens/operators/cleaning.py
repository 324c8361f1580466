"""Clean raw bronze records into typed silver rows. The price operators are row-wise and also support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    month,
    upper,
    when,
)

from pricelens.functions.dates import month_index, month_number
from pricelens.functions.numbers import is_finite, safe_cast
from pricelens.functions.text import is_tag, extract_item_code, normalize_text
from pricelens.operators.crosstab import (
    ANNUAL_AVERAGE,
    attach_labels,
    extract_header_and_label_cells,
    resolve_header,
    resolve_row_labels,
)
from pricelens.operators.frames import with_columns_no_pushdown
from pricelens.operators.regions import (
    RegionRules,
    canonicalize_exact,
    canonicalize_patterns,
    add_island_group,
)

# Rejection reasons that drop a record during cleaning. Records with any other reason fail an assertion in silver.
DROP_REASONS = ("tag_row", "no_date", "no_price", "bad_price", "nonpositive_price")

_INDEX_COLUMNS = (
    "source_file",
    "row_idx",
    "col_idx",
    "region_name",
    "commodity_description",
    "commodity_code",
    "cpi_year",
    "cpi_month",
    "cpi_month_num",
    "cpi_value",
)


def drop_tag_rows(records: DataFrame, column: str = "obs_date") -> DataFrame:
    """Drop header rows embedded in the data. Records with a null date are kept."""
    return records.filter(~is_tag(column))


def prefilter_from_year(records: DataFrame, year: int) -> DataFrame:
    """Keep raw records that may be from `year` or later, using a string predicate pushed down to the Parquet scan."""
    return records.filter(
        (col("obs_date") >= f"{year:04d}") | col("obs_date").startswith(" ")
    )


def clean_prices(records: DataFrame, rules: RegionRules) -> DataFrame:
    """Cast and normalize price records, adding canonical region names and island groups.

    Records must have a non-null date string and a positive price. Unparseable dates are kept as null so that the data
    quality assertions report them.
    """
    parsed = with_columns_no_pushdown(
        drop_tag_rows(records).filter("obs_date IS NOT NULL AND value_php IS NOT NULL"),
        price_date=safe_cast("obs_date", "date"),
        price_php=safe_cast("value_php", "double"),
    )
    canonical = canonicalize_exact(
        parsed.filter("price_php > 0"), "adm1_name", rules.aliases
    )
    if rules.spelling_islands is None:
        enriched = add_island_group(
            canonical, "region_name", rules.islands, rules.default_island
        )
    else:
        enriched = add_island_group(
            canonical,
            normalize_text("adm1_name", "upper"),
            rules.spelling_islands,
            rules.default_island,
        )
    return enriched.select(
        "source_file",
        "line_no",
        "landed_at",
        "price_date",
        F.year("price_date").alias("price_year"),
        month("price_date").alias("price_month"),
        "region_name",
        "island_group",
        normalize_text("adm2_name").alias("province_name"),
        normalize_text("loc_market_name").alias("market_name"),
        safe_cast("geo_lat", "double").alias("latitude"),
        safe_cast("geo_lon", "double").alias("longitude"),
        normalize_text("item_type", "title").alias("commodity_category"),
        normalize_text("item_name").alias("commodity_name"),
        normalize_text("item_unit", "upper").alias("unit"),
        normalize_text("item_price_type", "title").alias("price_type"),
        "price_php",
        safe_cast("value_usd", "double").alias("price_usd"),
    )


def clean_index(records: DataFrame, rules: RegionRules) -> DataFrame:
    """Clean CPI records, adding canonical region names, item codes and month numbers.

    Drops annual averages and records missing a region, item or value. Unrecognized months are kept with a null number.
    """
    return _clean_months(
        _clean_labels(records.filter("cpi_value IS NOT NULL"), rules)
    ).select(*_INDEX_COLUMNS)


def clean_index_sheets(
    cells: DataFrame, rules: RegionRules, item_pattern: str = "%"
) -> DataFrame:
    """Build the `clean_index` output directly from sheet cells, cleaning each label once instead of once per value.

    Only rows whose uppercased item matches the SQL LIKE pattern `item_pattern` are joined.
    """
    label_cells = extract_header_and_label_cells(cells)
    row_labels = _clean_labels(
        resolve_row_labels(label_cells).filter(upper("commodity").like(item_pattern)),
        rules,
    )
    return attach_labels(
        cells, row_labels, _clean_months(resolve_header(label_cells))
    ).select(*_INDEX_COLUMNS)


def _clean_labels(df: DataFrame, rules: RegionRules) -> DataFrame:
    labelled = df.filter("region IS NOT NULL AND commodity IS NOT NULL")
    canonical = canonicalize_patterns(
        labelled, "region", rules.patterns, whole_words=rules.whole_words
    )
    return canonical.withColumns(
        {
            "commodity_description": col("commodity"),
            "commodity_code": extract_item_code("commodity"),
        }
    )


def _clean_months(df: DataFrame) -> DataFrame:
    return df.filter(col("cpi_month") != ANNUAL_AVERAGE).withColumn(
        "cpi_month_num", month_number("cpi_month")
    )


def clean_rates(history: DataFrame) -> DataFrame:
    """Clean the rate history, requiring a date string and a finite rate. Duplicates and non-positive rates are kept."""
    return history.filter(isnotnull("month_date") & is_finite("usd_php_rate")).select(
        safe_cast("month_date", "date").alias("rate_month_date"),
        col("year_num").alias("rate_year"),
        col("month_num").alias("rate_month"),
        normalize_text("month_name").alias("rate_month_name"),
        "usd_php_rate",
        "num_trading_days",
        normalize_text("source_label").alias("data_source"),
    )


def positive_rates(rates: DataFrame) -> DataFrame:
    """Keep only rows with a positive exchange rate."""
    return rates.filter("usd_php_rate > 0")


def _validate_records(records: DataFrame) -> DataFrame:
    """Add the parsed date and price, the first failed check (`reason`) and a `dropped` flag to raw price records."""
    parsed = with_columns_no_pushdown(
        records,
        _date=safe_cast("obs_date", "date"),
        _price=safe_cast("value_php", "double"),
    )
    reason = (
        when(is_tag("obs_date"), "tag_row")
        .when(isnull("obs_date"), "no_date")
        .when(isnull("value_php"), "no_price")
        .when(isnull("_price"), "bad_price")
        .when(col("_price") <= 0, "nonpositive_price")
        .when(isnull("_date"), "bad_date")
        .when(isnull("adm1_name"), "no_region")
        .when(isnull("item_name"), "no_commodity")
    )
    return parsed.withColumn("reason", reason).withColumn(
        "dropped", col("reason").isin(*DROP_REASONS)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return raw price records that cleaning drops or that would fail an assertion, with `reason` and `dropped`."""
    return (
        _validate_records(records).filter("reason IS NOT NULL").drop("_date", "_price")
    )


def split_quarantine(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned prices into valid rows for the gold layer and quarantined rows with a `reason`."""
    reason = (
        when(isnull("price_date"), "bad_date")
        .when(isnull("region_name"), "no_region")
        .when(isnull("commodity_name"), "no_commodity")
    )
    return prices.filter(isnull(reason)), prices.withColumn("reason", reason).filter(
        "reason IS NOT NULL"
    )


def summarize_delivery_quality(
    records: DataFrame, late_after_months: int = 2
) -> DataFrame:
    """Count total, dropped, failing and late-arriving records per source file."""
    delay_months = month_index("landed_at") - month_index("_date")
    is_retained = ~coalesce("dropped", lit(False))
    return (
        _validate_records(records)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_records"),
            count_if("dropped").alias("n_dropped"),
            count_if(~col("dropped")).alias("n_failing"),
            count_if(is_retained & (delay_months >= late_after_months)).alias("n_late"),
        )
    )
