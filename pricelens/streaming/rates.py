"""Streaming job that extends the monthly exchange rate history with live quotes."""

from pyspark.sql import DataFrame

from pricelens.operators.dedupe import earliest_per_key
from pricelens.operators.frames import union_by_name
from pricelens.operators.rates import get_first_monthly_quotes, filter_new_periods
from pricelens.storage.tables import Store
from pricelens.streaming.inbox import catch_up

HISTORY_TABLE = "rate_history"


def update_rate_history(
    quotes: DataFrame, starting_history: DataFrame, folder: str
) -> DataFrame:
    """Add a row for each month missing from `starting_history`; added rows carry their `quote_id`.

    Each month uses its earliest valid quote, which replaces any later quote that arrived first.
    The seed rows from `starting_history` never change.
    """
    store = Store(quotes.sparkSession, folder)
    if HISTORY_TABLE not in store.versions():
        seed_history = starting_history.selectExpr(
            "*", "bigint(NULL) quote_id", "CAST(NULL AS timestamp_ntz) fetched_at"
        )
        store.replace({HISTORY_TABLE: seed_history})

    def write_batch(batch_df: DataFrame, _: int) -> None:
        history = store.read(HISTORY_TABLE)
        seed_rates = history.filter("quote_id IS NULL")
        live_rates = history.filter("quote_id IS NOT NULL")
        candidates = union_by_name(
            [
                live_rates,
                filter_new_periods(seed_rates, get_first_monthly_quotes(batch_df)),
            ]
        )
        earliest_quotes = earliest_per_key(
            candidates, ["month_date"], ["fetched_at", "quote_id"]
        )
        store.replace({HISTORY_TABLE: union_by_name([seed_rates, earliest_quotes])})

    catch_up(quotes, folder, write_batch)
    return store.read(HISTORY_TABLE)
