"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table there truncates its lineage, makes it resilient to executor loss and reveals its actual size.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from pricelens.parallel import run_concurrently
from pricelens.storage.files import ManagedFolder, literal_path

BROADCAST_LIMIT_SETTING = "spark.pricelens.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_roots: dict[tuple[str, str | None], ManagedFolder] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`. It lasts as long as the `scratch_scope`, or else the application."""
    return f"{(_scope.get() or _get_scratch_root(spark)).path}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Use for jobs that persist their results elsewhere."""
    folder = ManagedFolder(spark, _get_scratch_root(spark).path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


class IterationScratch:
    """Scratch space for iterative algorithms in which each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = (_scope.get() or _get_scratch_root(spark)).path
        self._last: ManagedFolder | None = None

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Delete the previous iteration's tables once this block has written its own."""
        folder = ManagedFolder(self._spark, self._parent)
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
        if self._last:
            self._last.remove()
        self._last = folder


def _get_scratch_root(spark: SparkSession) -> ManagedFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = ManagedFolder(
                spark, checkpoint_dir or _get_local_temp_dir(spark)
            )
            _roots[key].remove_on_exit()
        return _roots[key]


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


class ObservedTable(NamedTuple):
    """A materialized table and the metrics observed while writing it."""

    table: DataFrame
    metrics: dict


def materialize(df: DataFrame, **write_options: object) -> DataFrame:
    """Write the DataFrame to scratch space and read it back. The `partition_by` option lists partition columns."""
    return _store(df, scratch_folder(df.sparkSession, "table"), **write_options)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        path = scratch_folder(df.sparkSession, "table")
        with scratch_scope(df.sparkSession):
            return _store(operator(df, *args, **kwargs), path)

    return wrapper


def _store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **write_options: object
) -> DataFrame:
    df.write.partitionBy(list(partition_by)).options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    writes = {str(i): partial(materialize, df) for i, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, writes).values())


def measure(df: DataFrame, **aggregates: Column) -> ObservedTable:
    """Materialize the DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return ObservedTable(table, observation.get)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this in-memory size is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


class SizedTable(NamedTuple):
    """A materialized table with its row count and estimated in-memory size."""

    table: DataFrame
    rows: int
    size_bytes: int

    def as_join_side(self) -> DataFrame:
        """Hint a broadcast join if the table fits, otherwise a sort-merge join, where Spark handles skewed keys."""
        return self.table.hint(
            "broadcast"
            if fits_broadcast(self.table.sparkSession, self.size_bytes)
            else "merge"
        )


def weigh(df: DataFrame) -> SizedTable:
    """Materialize the DataFrame, counting its rows and estimating its size in the same pass."""
    row_bytes = sum(
        map(_variable_width_bytes, filter(_has_variable_width, df.schema)),
        lit(8 * (len(df.schema) + 1)),
    )
    table, metrics = measure(df, rows=count("*"), size=zeroifnull(F.sum(row_bytes)))
    return SizedTable(table, metrics["rows"], metrics["size"])


def lookup_side(df: DataFrame) -> DataFrame:
    """Prepare a derived table for a join to a much larger one: materialize it, size it and broadcast it if small.

    Otherwise Spark learns the size of an aggregate only after it has also shuffled the large side.
    """
    return weigh(df).as_join_side()


def prepare_lookup_tables(*dfs: DataFrame) -> list[DataFrame]:
    """Apply `lookup_side` to several DataFrames concurrently."""
    writes = {str(i): partial(lookup_side, df) for i, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, writes).values())


def _has_variable_width(field: StructField) -> bool:
    return isinstance(field.dataType, StringType | BinaryType) or not isinstance(
        field.dataType, AtomicType
    )


def _variable_width_bytes(field: StructField) -> Column:
    value = (
        field.name if isinstance(field.dataType, AtomicType) else to_json(field.name)
    )
    return zeroifnull(octet_length(value))
