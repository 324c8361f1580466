"""Spark config overrides for operators that shuffle the whole corpus or pass it through Python workers."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

_SPARK_CONF = {
    # Each step materializes its output, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds several batches at once; at Spark's default of 64 MiB they dominate its memory usage.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def in_bulk[T](operator: Callable[..., T]) -> Callable[..., T]:
    """Apply the config overrides while the decorated operator runs, then restore the session's previous values."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> T:
        conf = df.sparkSession.conf
        original_conf = {key: conf.get(key) for key in _SPARK_CONF}
        try:
            for key, value in _SPARK_CONF.items():
                conf.set(key, value)
            return operator(df, *args, **kwargs)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)

    return wrapper
