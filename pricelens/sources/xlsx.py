"""Extract the cells of one .xlsx sheet as text. The values are interpreted downstream in Spark."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

_VALID_INDEX_RANGE = range(2**31)

# IDs of the built-in .xlsx number formats that represent dates.
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}


def sheet_cells(
    content: bytes, first_sheet: bool = False, dates: bool = False
) -> Iterator[tuple[int, int, str]]:
    """Yield the zero-based row index, column index and text of each non-empty cell in the active sheet.

    With `first_sheet`, the first sheet is read instead. With `dates`, date-formatted numbers are rendered as
    yyyy-MM-dd. The sheet is streamed row by row, so a corrupt file may raise after some cells have been yielded.
    """
    with ZipFile(BytesIO(content)) as package:
        workbook = fromstring(package.read("xl/workbook.xml"))
        ns = workbook.tag.removesuffix("workbook")
        relationships = fromstring(package.read("xl/_rels/workbook.xml.rels"))
        by_id = {rel.attrib["Id"]: _resolve_part_path(rel) for rel in relationships}
        by_type = {
            posixpath.basename(rel.attrib["Type"]): _resolve_part_path(rel)
            for rel in relationships
        }

        view = workbook.find("{*}bookViews/{*}workbookView")
        sheet = workbook.findall("{*}sheets/{*}sheet")[
            0 if first_sheet or view is None else int(view.get("activeTab", 0))
        ]
        [sheet_id] = (value for name, value in sheet.items() if name.endswith("}id"))

        strings = (
            _iter_elements(package, by_type["sharedStrings"], ns + "si")
            if "sharedStrings" in by_type
            else ()
        )
        shared_strings = [_extract_string(item, ns) for item in strings]
        date_styles = (
            _find_date_styles(fromstring(package.read(by_type["styles"])))
            if dates and "styles" in by_type
            else ()
        )

        row_idx = -1
        for row in _iter_elements(package, by_id[sheet_id], ns + "row"):
            row_idx, col_idx = int(row.get("r", row_idx + 2)) - 1, -1
            for cell in row:
                col_idx = (
                    _parse_column_index(cell.get("r")) if cell.get("r") else col_idx + 1
                )
                text = _extract_cell_text(cell, ns, shared_strings)
                if text and cell.get("s") in date_styles and cell.get("t", "n") == "n":
                    text = (
                        (_get_date_epoch(workbook) + timedelta(days=float(text)))
                        .date()
                        .isoformat()
                    )
                if (
                    row_idx not in _VALID_INDEX_RANGE
                    or col_idx not in _VALID_INDEX_RANGE
                ):
                    raise ValueError("a cell lies outside the sheet")
                if text:
                    yield row_idx, col_idx, text


def _resolve_part_path(rel: Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/")


def _iter_elements(package: ZipFile, path: str, tag: str) -> Iterator[Element]:
    with package.open(path) as part:
        for _, element in iterparse(part):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_column_index(cell_ref: str) -> int:
    col_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return col_number - 1


def _extract_string(item: Element, ns: str) -> str:
    """Return the plain text or concatenated rich text runs of a string item, excluding phonetic hints."""
    return "".join(
        element.findtext(ns + "t", "") for element in (item, *item.findall(ns + "r"))
    )


def _extract_cell_text(cell: Element, ns: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_string(item, ns) for item in cell.findall(ns + "is"))
    value = cell.findtext(ns + "v", "")
    if not value:
        return ""
    if cell_type == "n":
        return _format_number(value)
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    return shared_strings[int(value)] if cell_type == "s" else value


def _format_number(number: str) -> str:
    """Format a stored number as its shortest decimal string, with no exponent or trailing '.0'."""
    if number.removeprefix("-").isdigit():
        return str(int(number))
    text = repr(float(number) + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _find_date_styles(styles: Element) -> set[str]:
    format_ids = _BUILT_IN_DATE_FORMATS | {
        custom_format.get("numFmtId")
        for custom_format in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyDY]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")),
        )
    }
    return {
        str(i)
        for i, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if style.get("numFmtId") in format_ids
    }


def _get_date_epoch(workbook: Element) -> datetime:
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    return datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
