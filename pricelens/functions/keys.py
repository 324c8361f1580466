"""Deterministic hash keys that any task can compute without coordination."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnull, lit, md5, xxhash64

from pricelens.functions import ColumnOrName, as_column

# Placeholder for nulls in a surrogate key. Changing it would invalidate existing keys.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with dashes."""
    return md5(
        concat_ws(
            "-",
            *(
                coalesce(as_column(col).cast("string"), lit(NULL_KEY_PLACEHOLDER))
                for col in cols
            )
        )
    )


def fingerprint(*cols: ColumnOrName) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain `xxhash64`, it distinguishes ('a', null) from (null, 'a')."""
    return xxhash64(*cols, *map(isnull, cols))
