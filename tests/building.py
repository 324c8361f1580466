"""Builders for small test inputs. All prices, locations and files in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.archive import CELL_SCHEMA, PRICE_FIELDS, SCHEMAS
from pricelens.storage.tables import literal_table

LANDED_AT = datetime(2024, 2, 1, 6)
TAG_ROW = ",".join(f"#{name.lower()}" for name in PRICE_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_REPORT = {
    "source_file": "prices.csv",
    "line_no": None,
    "landed_at": LANDED_AT,
    "obs_date": "2020-01-15",
    "adm1_name": "Region I",
    "adm2_name": "North Province",
    "loc_market_name": "Market A",
    "geo_lat": "18.2",
    "geo_lon": "120.6",
    "item_type": "cereals",
    "item_name": "Rice",
    "item_unit": "kg",
    "item_price_type": "retail",
    "value_php": "40",
    "value_usd": "0.8",
}


def make_report_rows(overrides: Iterable[Mapping]) -> list[tuple]:
    """Build sequentially numbered raw price records by applying each set of overrides to the default record."""
    return [
        tuple((_DEFAULT_REPORT | {"line_no": line} | dict(fields)).values())
        for line, fields in enumerate(overrides)
    ]


def make_reports_table(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return literal_table(spark, make_report_rows(overrides), SCHEMAS["price_reports"])


def grid_to_cells(name: str, grid: Sequence[Sequence]) -> list[tuple]:
    """Flatten a sheet's rows of values into cell records, skipping None values."""
    return [
        (name, r, c, str(value))
        for r, row in enumerate(grid)
        for c, value in enumerate(row)
        if value is not None
    ]


def make_cell_table(spark: SparkSession, **grids: Sequence[Sequence]) -> DataFrame:
    return literal_table(
        spark,
        [cell for name, grid in grids.items() for cell in grid_to_cells(name, grid)],
        CELL_SCHEMA,
    )


def month(offset: int, day: int = 15) -> date:
    """Return the given day of the month that is `offset` months after January 2018."""
    return date(2018 + offset // 12, offset % 12 + 1, day)


def make_series_table(
    spark: SparkSession, day: int = 15, **series: Iterable[tuple[float, float | None]]
) -> DataFrame:
    """Build a DataFrame of monthly (price, rate) series, keyed by `name`."""
    rows = [
        (name, month(n, day), y, rate)
        for name, points in series.items()
        for n, (y, rate) in enumerate(points)
    ]
    return literal_table(spark, rows, "name string, ds date, y double, rate double")


def write_archive(
    folder: Path, tables: Mapping[str, Sequence[tuple]], base: str | None = None
) -> str:
    """Write an archive containing the rows of the `base` archive, if any, followed by the given rows."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        parts = [pq.read_table(f"{base}/{name}.parquet").cast(schema)] if base else []
        parts.append(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in tables.get(name, ())], schema
            )
        )
        pq.write_table(pa.concat_tables(parts), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def get_parquet_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
    }


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(
    *grids: Sequence[Sequence], active: int = 0, inline: bool = False
) -> bytes:
    """Build an .xlsx file with one sheet per grid of strings, numbers, booleans and dates."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{_to_column_letters(c)}{number}", value)
            for c, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    sheets = [
        "".join(render_row(number, values) for number, values in enumerate(grid, 1))
        for grid in grids
    ]
    return workbook_from_xml(sheets, "".join(shared_strings), active)


def _to_column_letters(column: int) -> str:
    return (_to_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def workbook_from_xml(
    sheets: Sequence[str], shared_strings: str = "", active: int = 0
) -> bytes:
    """Build an .xlsx file from the XML of its sheet rows and shared strings."""
    parts = {
        f"sheet{number}": (
            "worksheet",
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        )
        for number, rows in enumerate(sheets)
    }
    tabs = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in parts)
    book = f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{tabs}</sheets>'
    styles = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    parts["texts"] = ("sharedStrings", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
    parts["looks"] = ("styles", f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>")
    rels = (
        f'<Relationship Id="{key}" Type="{_RELATIONSHIPS_NS}/{parts[key][0]}" Target="{key}.xml"/>'
        for key in parts
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as package:
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{book}</workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(rels)}</Relationships>",
        )
        for key, (_, xml) in parts.items():
            package.writestr(f"xl/{key}.xml", xml)
    return buffer.getvalue()


def make_valid_raw_files() -> dict[str, str | bytes]:
    """Build raw files that pass all assertions: two years of one rice series, with matching CPI and exchange rates."""
    months = [month(n) for n in range(24)]
    series = "Region I,North,Market A,18.2,120.6,cereals,Rice,kg,retail"
    prices = (f"{day},{series},{40 + n},1" for n, day in enumerate(months))
    php_rates = [0, *(50 + n % 5 for n in range(1, 24))]
    rates = (
        f"{day:%Y-%m}-01,{day.year},{day.month},{day:%b},{rate},20,file"
        for day, rate in zip(months, php_rates)
    )
    sheet = [
        [],
        [],
        [None, None, *(day.year for day in months)],
        [None, None, *(f"{day:%b}" for day in months)],
        ["Region I (Ilocos)", "01 - FOOD", *range(100, 124)],
    ]
    return {
        "prices/rice.csv": "\n".join(["caption", TAG_ROW, *prices]),
        "index/cpi_food.xlsx": workbook(sheet),
        "rates/history/rates.csv": "\n".join(
            ["date,year,month,name,rate,days,source", *rates]
        ),
    }
