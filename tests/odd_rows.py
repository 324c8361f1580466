"""Edge-case rows for every archive table. The data is synthetic and intentionally malformed."""

import math
from datetime import datetime, timedelta
from random import Random

from tests.building import (
    LANDED_AT,
    TAG_ROW,
    grid_to_cells,
    month,
    make_report_rows,
    workbook,
)

_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-3",
        "12",
        " 12.50 ",
        "+7.",
        ".5",
        "1E2",
        "2e-1",
        "1e999",
        "1e-999",
    ),
    *(
        "\t9",
        "9\n",
        "NaN",
        "Infinity",
        "45d",
        "1f",
        "0x1p3",
        "1,250",
        "1_000",
        "٣",
        ".",
        "e5",
        "--1",
    ),
]

_PRICE_FIELDS = {
    "source_file": ["odd.csv", "Odd.csv", "ödd.csv", ""],
    "landed_at": [
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2023, 1, 1),
        datetime(2023, 7, 1),
        LANDED_AT,
    ],
    "obs_date": [
        *(
            None,
            "",
            "#date",
            " #date",
            "2019-02-30",
            "2019-03",
            "2019-3-5",
            "2019-03-05T00",
            "\t2019-03-15",
        ),
        *(
            "0000-01-15",
            "0001-01-01",
            "1582-10-10",
            "2017-12-31",
            " 2018-01-01 ",
            "2020-02-29",
            "2031-05-15",
        ),
    ],
    "adm1_name": [
        None,
        "",
        " region vi ",
        "REGION IV-A",
        "Capital District (CD)",
        "Region I",
        "National",
        "b-c",
        "c",
    ],
    "adm2_name": [None, "", " Far Province "],
    "loc_market_name": [
        None,
        "",
        "a",
        "a-b",
        ' "Old", Market\r\nshed\\ ',
        "Cañada",
        "Cañada",
        "\tMarket A",
        "𝕄",
        "ｍ",
    ],
    "geo_lat": _NUMBERS,
    "geo_lon": _NUMBERS,
    "item_type": [None, "", " MEAT,  fish ", "non-food", "éclairs (a/b)"],
    "item_name": [None, "", "rice", "Rice (regular, milled)", " Rice "],
    "item_unit": [None, "", " 500 g", "sack"],
    "item_price_type": [None, "", "FARM GATE", "promo"],
    "value_php": _NUMBERS,
    "value_usd": _NUMBERS,
}

_SHEET = [
    ["Title"],
    [],
    [None, None, None, " 2019\n", None, "2020p", "0", "2020", "1234567890", 999999999],
    [
        "Jan",
        "Jan",
        "Jan",
        "Mar",
        "Ave",
        " Feb\t",
        "Jan",
        "Feb",
        "JAN",
        "Dec",
        "None",
        "",
    ],
    [None, "01 - FOOD", 1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
    ["region vi (west)"],
    ["None", "NON-FOOD", 1, " 98.5\t", 3, "..", 5, 0, "1e2", "NaN"],
    [" ", "Jan", 1, 2, 3, 4],
    ["REGION I or REGION II", "The Consumer Price Index", 1, 2, 3, 4],
    [None, " seafood\n", 1, "-5", 3, "101.2 r", 5, "+.5", "1e999"],
    ["Whole Country", "- Food -", 1, 100, 3, 101],
    ["Whole Country (all)", "Fuel", 1, 100],
    ["Area (a+b)*", "food", 1, 100],
]

_LEDGER = [
    ["Id", "id", "Id", "", "Paid", "Day", "Big", "Void", "a.b `c`"],
    [1, "007", "x", "y", "TRUE", "2020-02-29", "00012345678901234", None, "z" * 51],
    [
        2147483648,
        "-2147483648",
        "x",
        "y",
        "FALSE",
        "",
        "-0001234567890123.456",
        "",
        "é" * 50,
    ],
]

QUOTE_BODIES = {
    '{"usd": {"php": 52.123456}}': ("ok", 52.123456),
    ' {\n"usd"\t:{"x": [1, {"php": 2}], "php": -5e1}, "seal": 1} ': ("ok", -50.0),
    '{"a": 1, "a": 2, "usd": {"php": 0}}': ("ok", 0.0),
    '{"usd": {"php": "52.1"}}': ("no_rate", None),
    '{"usd": {"php": "NaN"}}': ("no_rate", None),
    '{"usd": {"php": 1e999}}': ("no_rate", None),
    '{"usd": {"php": null}}': ("no_rate", None),
    '{"usd": {"php": true}}': ("no_rate", None),
    '{"usd": {"php": [52]}}': ("no_rate", None),
    '{"usd": {"php": {"php": 52}}}': ("no_rate", None),
    '{"usd": {"PHP": 52}}': ("no_rate", None),
    '{"usd": [{"php": 52}]}': ("no_rate", None),
    '{"usd": "{\\"php\\": 52}"}': ("no_rate", None),
    '{"usd": 1, "php": 52}': ("no_rate", None),
    "{}": ("no_rate", None),
    '{"usd": {"php": 52}': ("malformed", None),
    '{"usd": {"php": 52}} trailing': ("malformed", None),
    '{"usd": {"php": 52}}]}': ("malformed", None),
    '{"usd": {"php": 52}}, {"seal": "1"}': ("malformed", None),
    '{"usd": {"php": 52}}{"usd": {"php": 53}}': ("malformed", None),
    '[{"usd": {"php": 52}}]': ("malformed", None),
    "{'usd': {'php': 52}}": ("malformed", None),
    '{"usd": {"php": 052}}': ("malformed", None),
    '{"note": "line\nbreak", "usd": {"php": 52}}': ("malformed", None),
    "<html>busy</html>": ("malformed", None),
    "52": ("malformed", None),
    "": ("malformed", None),
    None: ("malformed", None),
}


def _make_price_reports() -> list[tuple]:
    rng = Random(7)
    fuzzed_reports = [
        {
            name: rng.choice(values)
            for name, values in _PRICE_FIELDS.items()
            if rng.random() < 0.35
        }
        for _ in range(400)
    ]
    constant_price_reports = [
        {
            "obs_date": str(month(n)),
            "loc_market_name": "Still Market",
            "item_name": name,
            "value_php": "0.1",
        }
        for name, n_months in (("Salt", 11), ("Tea", 12), ("Lime", 40))
        for n in range(n_months)
        for _ in range(n % 3 + 1)
    ]
    return make_report_rows(fuzzed_reports + constant_price_reports)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    record = (
        "2020-01-15,Region I,North Province,Market A,18.2,120.6,cereals,Rice,kg,retail"
    )
    files = {
        "_hidden 100%41+[a]:b.csv": f"caption\n{TAG_ROW}\n{record},41,0.8\n\n{record},43,NA,surplus\n{TAG_ROW}\n,\n \n",
        "../up.csv": '"caption\r\n#VALUE,##Date,#x.y z,,\r\n" 7 ","2020-01-15"\r\n"""a"",\r\nb\\",""\r\n\r\nNone',
        "later.csv.gz": f"caption\n{TAG_ROW}\n{record},42,0.8",
        "twice.csv": "caption\n#date,#a b,#A-B\n2020-01-15,1,2\n",
        "undated.csv": "caption\n#value\n1\n",
        "short.csv": "caption",
        "empty.csv": "",
    }
    end_of_january = datetime(2030, 1, 31, 23, 59, 59, 999999)
    timestamps = (
        end_of_january + timedelta(days=n // 2 * 20) for n in range(len(QUOTE_BODIES))
    )
    quotes = [
        (-i, timestamp, body)
        for i, (timestamp, body) in enumerate(zip(timestamps, QUOTE_BODIES), 1)
    ]
    return {
        "price_reports": _make_price_reports(),
        "price_files": [(name, LANDED_AT, content) for name, content in files.items()],
        "index_cells": [
            *grid_to_cells("odd.xlsx", _SHEET),
            *grid_to_cells("headless.xlsx", [[]] * 4 + _SHEET[4:]),
        ],
        "index_workbooks": [
            ("cpi_odd.xlsx", LANDED_AT, workbook([["draft"]], _SHEET, active=1)),
            ("CPI_other.xlsx", LANDED_AT, workbook(_SHEET)),
            ("cpi_broken.xlsx", LANDED_AT, b"PK not a workbook"),
            ("cpi_empty.xlsx", LANDED_AT, b""),
        ],
        "rate_history": [
            (None,) * 7,
            ("", 2020, 2, "", 0.0, 1, ""),
            (" 2031-05-01 ", 2031, 5, " May ", -2.5, None, ' by "hand", late\n'),
            ("2030-02-01", 2030, 2, "Feb", math.nan, 1, None),
            ("2030-03-01", 2030, 13, "Mar", math.inf, 1, None),
            ("soon", 20300, 0, None, 1e-7, 1, None),
        ],
        "rate_quotes": quotes + quotes[:3],
        "ledger_cells": [
            *((*cell, "ledger_e") for cell in grid_to_cells("odd.xlsx", _LEDGER)),
            *((*cell, "ledger_z") for cell in grid_to_cells("other.xlsx", _LEDGER)),
        ],
        "region_patterns": [(-1, "holds", "(A+B)*", None, "Brackets")],
    }
