"""Parse live exchange-rate quotes and use them to extend the monthly rate history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    month,
    monthname,
    rlike,
    struct,
    to_date,
    when,
    xxhash64,
    year,
)

from pricelens.functions.dates import month_start
from pricelens.functions.numbers import is_finite, percent_change
from pricelens.operators.dedupe import earliest_per_key
from pricelens.operators.frames import with_columns_no_pushdown

HISTORY_LABEL = "historical_file"
LIVE_LABEL = "live_api"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json_object(column: str) -> Column:
    """Check whether the column holds exactly one valid JSON object.

    Spark stops parsing after the first value, so it accepts trailing content. To detect that, the text is parsed as
    the first element of an array whose second element must be a sentinel, a hash that the text itself cannot forge.
    """
    sentinel = xxhash64(column).cast("string")
    wrapped = concat(lit("["), column, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON)
    return coalesce(
        rlike(column, lit(r"\A\s*\{")) & (get(elements, 1)["seal"] == sentinel),
        lit(False),
    )


def parse_quotes(
    quotes: DataFrame, base: str = "usd", currency: str = "php"
) -> DataFrame:
    """Parse the exchange rate from each API response.

    `status` is 'malformed' unless the body is one JSON object, 'ok' if it has a finite number at `base.currency`,
    and 'no_rate' otherwise. A quote is assigned to the month in which it was fetched.
    """
    rate = from_json("body", f"{base} struct<{currency}: double>", _STRICT_JSON)[base][
        currency
    ]
    parsed = with_columns_no_pushdown(
        quotes, _valid=_is_json_object("body"), _rate=rate
    )
    has_valid_rate = col("_valid") & is_finite("_rate")
    return parsed.select(
        "quote_id",
        "fetched_at",
        month_start("fetched_at").alias("quote_month"),
        when(has_valid_rate, "ok")
        .when(col("_valid"), "no_rate")
        .otherwise("malformed")
        .alias("status"),
        when(has_valid_rate, col("_rate")).alias("usd_php_rate"),
    )


def get_first_monthly_quotes(quotes: DataFrame) -> DataFrame:
    """Return each month's earliest valid quote as a history row, including its `quote_id` and `fetched_at`."""
    valid_quotes = (
        parse_quotes(quotes).filter("usd_php_rate IS NOT NULL").drop("status")
    )
    return earliest_per_key(
        valid_quotes, ["quote_month"], ["fetched_at", "quote_id"]
    ).select(
        col("quote_month").cast("string").alias("month_date"),
        year("quote_month").alias("year_num"),
        month("quote_month").alias("month_num"),
        monthname("quote_month").alias("month_name"),
        F.round("usd_php_rate", 4).alias("usd_php_rate"),
        lit(1).alias("num_trading_days"),
        lit(LIVE_LABEL).alias("source_label"),
        "quote_id",
        "fetched_at",
    )


def compute_monthly_averages(quotes: DataFrame) -> DataFrame:
    """Return each month's average daily mean rate and the percent error of its first quote, which the history uses."""
    first_quote = F.min(struct("fetched_at", "quote_id", "usd_php_rate"))
    return (
        parse_quotes(quotes)
        .filter("usd_php_rate IS NOT NULL")
        .distinct()
        .groupBy("quote_month", to_date("fetched_at"))
        .agg(avg("usd_php_rate").alias("daily_rate"), first_quote.alias("first"))
        .groupBy("quote_month")
        .agg(
            count("*").alias("n_days"),
            avg("daily_rate").alias("mean_rate"),
            F.min("first")["usd_php_rate"].alias("first_rate"),
        )
        .withColumn("first_rate_error_pct", percent_change("mean_rate", "first_rate"))
    )


def filter_new_periods(
    history: DataFrame, incoming: DataFrame, key: str = "month_date"
) -> DataFrame:
    """Return incoming rows for periods not yet in the history. The first write wins, so reruns are idempotent."""
    existing_keys = history.select(col(key).alias("_known"))
    return incoming.join(existing_keys, col(key).eqNullSafe(col("_known")), "left_anti")


def fill_source_label(history: DataFrame, label: str = HISTORY_LABEL) -> DataFrame:
    """Fill null `source_label` values with `label`, leaving existing labels unchanged."""
    return history.fillna({"source_label": label})
