"""Normalization and matching of manually entered text."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    ltrim,
    startswith,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from pricelens.functions import ColumnOrName, as_column

# All Unicode whitespace characters; U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_CASE_TRANSFORMS = {"keep": lambda text: text, "upper": upper, "title": initcap}


def normalize_text(
    text: ColumnOrName, case: Literal["keep", "upper", "title"] = "keep"
) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and optionally convert to upper or title case."""
    return _CASE_TRANSFORMS[case](trim(text))


def strip(text: ColumnOrName) -> Column:
    """Trim all leading and trailing whitespace, including tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def text_matches(
    text: ColumnOrName, equals: Sequence[str] = (), contains: Sequence[str] = ()
) -> Column:
    """Match text exactly against `equals` or by substring against `contains`. Case-sensitive; propagates nulls."""
    return reduce(
        or_,
        (F.contains(text, lit(substring)) for substring in contains),
        as_column(text).isin(*equals),
    )


def extract_item_code(description: ColumnOrName) -> Column:
    """Extract the item code before the first dash, as in '01.1 - FOOD'. Returns null if there is no dash."""
    return when(
        F.contains(description, lit("-")), trim(substring_index(description, "-", 1))
    )


def is_tag(text: ColumnOrName) -> Column:
    """Check whether the text is a column tag such as '#date'. Returns false for null input."""
    return coalesce(startswith(text, lit("#")), lit(False))


def column_name(tag: ColumnOrName) -> Column:
    """Convert a tag to a column name: strip leading '#', uppercase, and replace spaces, dashes and dots with '_'."""
    return translate(upper(ltrim(tag, lit("#"))), " -.", "___")
