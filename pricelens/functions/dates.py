"""Date part and label expressions. Labels are always in English."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_format,
    find_in_set,
    lit,
    make_date,
    nullif,
    trunc,
    try_divide,
    year,
)

from pricelens.functions import ColumnOrName

MONTH_LABELS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def month_number(label: ColumnOrName) -> Column:
    """Map 'Jan' through 'Dec' to 1 through 12, returning null if there is no exact match."""
    return nullif(find_in_set(label, lit(MONTH_LABELS)), lit(0))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for counting calendar months between dates."""
    return year(date_col) * 12 + F.month(date_col)


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as a month label such as 'Jan 2018'."""
    return date_format(date_col, "MMM yyyy")


def month_name(month: ColumnOrName) -> Column:
    """Return the full name ('January' to 'December') for a month number."""
    return date_format(make_date(lit(2000), month, lit(1)), "MMMM")


def quarter_label(month: ColumnOrName) -> Column:
    """Return the quarter label ('Q1' to 'Q4') for a month number."""
    return concat(lit("Q"), ceil(try_divide(month, lit(3))).cast("string"))
