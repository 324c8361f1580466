import json
from datetime import datetime

import pytest
from pricelens.operators.rates import parse_quotes
from pricelens.sources.archive import SCHEMAS
from pricelens.storage.tables import Store, literal_table
from tests.odd_rows import QUOTE_BODIES

HISTORY_CSV = "\r\n".join(
    [
        "date,year,month,name,rate,days,source",
        "2018-01-01,2018,1,Jan,50.25,21,",
        "2018-02-01,2018,2,Feb,,1,live_api",
    ]
)
HISTORY_ROWS = [
    ("2018-01-01", 2018, 1, "Jan", 50.25, 21, "historical_file"),
    ("2018-02-01", 2018, 2, "Feb", None, 1, "live_api"),
]


def make_quote_lines(*quotes: tuple[int, str, object]) -> str:
    return "".join(
        json.dumps(
            {
                "quote_id": quote_id,
                "fetched_at": fetched_at,
                "body": json.dumps({"usd": {"php": rate}}),
            }
        )
        + "\n"
        for quote_id, fetched_at, rate in quotes
    )


@pytest.fixture
def bronze(spark, tmp_path):
    return Store(spark, str(tmp_path / "bronze"))


def test_parse_quotes_requires_numeric_rate_in_single_valid_json_object(spark):
    rows = [
        (quote_id, datetime(2024, 1, 1), body)
        for quote_id, body in enumerate(QUOTE_BODIES)
    ]
    parsed = (
        parse_quotes(literal_table(spark, rows, SCHEMAS["rate_quotes"]))
        .orderBy("quote_id")
        .collect()
    )
    assert {
        body: (row.status, row.usd_php_rate) for body, row in zip(QUOTE_BODIES, parsed)
    } == QUOTE_BODIES
