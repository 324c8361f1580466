"""Versioned Parquet tables with atomic replacement.

New data always goes to a new folder, and a journal records which folders are current. Readers therefore never see
a partial write, a failed job leaves the existing tables intact, and a table can be rebuilt from itself.
Nothing is deleted: `list_superseded_versions` lists the folders that their owner may expire.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, desc, lit, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.parallel import run_concurrently
from pricelens.storage.files import Journal, Location, escape_name, literal_path
from pricelens.storage.scratch import measure, scratch_scope

log = logging.getLogger(__name__)

# Journal names: one for the versions visible to readers, one for the versions awaiting validation.
CURRENT, CANDIDATE = "_current", "_candidate"

_VERSION = re.compile("v-[0-9a-f]{16}")

# Each open file buffers a row group, so together these bound per-task memory in a partitioned write.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Snappy, Spark's default codec, cannot compress hexadecimal keys or dictionary codes.
COMPACT_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# A DataFrame to write, or a callable that builds it. Callables let builds that trigger Spark jobs run concurrently.
TableSource = DataFrame | Callable[[], DataFrame]


def generate_version_name() -> str:
    """Return a unique folder name for a new table version."""
    return f"v-{uuid.uuid4().hex[:16]}"


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer, unlike one created from a Python list."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_table(spark, [], schema)


@contextmanager
def _concurrent_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks keep one file open per partition, avoiding the default sort before the write.

    Spark only exposes this as a session config. It is set for the duration of the block, unless the caller has set it.
    """
    conf = df.sparkSession.conf
    if not partition_by or conf.get(_MAX_OPEN_FILES_SETTING, None) is not None:
        yield df.write.partitionBy(list(partition_by))
        return
    conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield df.write.partitionBy(list(partition_by)).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
    finally:
        conf.unset(_MAX_OPEN_FILES_SETTING)


def isolate_rare_partitions(
    df: DataFrame, column: str, counted: DataFrame, weight: str | None = None
) -> DataFrame:
    """Rebalance rows with rare `column` values before a partitioned write, using the value frequencies in `counted`.

    A task that hits the open file limit sorts all its remaining rows, which a few rare values can trigger. Rows with
    the most frequent values therefore stay in place, and only the rest are shuffled into small, separate tasks.

    If `counted` is pre-aggregated, `weight` names the column holding the number of rows that each row represents.
    """
    counts = counted.groupBy(column).agg(
        (F.sum(weight) if weight else count("*")).alias("count")
    )
    top_counts = counts.orderBy(desc("count"), column).take(_MAX_OPEN_FILES)
    if len(top_counts) < _MAX_OPEN_FILES:
        return df
    values = [row[column] for row in top_counts[:-1]]
    is_frequent = coalesce(
        col(column).isin([value for value in values if value is not None]),
        lit(None in values),
    )
    return df.where(is_frequent).union(df.where(~is_frequent).hint("rebalance", column))


@dataclass(frozen=True)
class Version:
    """Metadata for one complete write of a table; `path` is relative to its store."""

    path: str
    schema: str
    rows: int


class Store:
    """A folder of named tables, such as one layer of the warehouse."""

    def __init__(self, spark: SparkSession, folder: str, journal: str = CURRENT):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/{journal}")
        self._publishing = threading.Lock()

    def versions(self) -> dict[str, Version]:
        """Return the current version of each table."""
        return {
            name: Version(**entry) for name, entry in self._journal.latest().items()
        }

    def read(self, name: str) -> DataFrame:
        versions = self.versions()
        if name not in versions:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.folder}"
            )
        return self.open(versions[name])

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from one consistent snapshot."""
        return {name: self.open(version) for name, version in self.versions().items()}

    def replace(self, tables: Mapping[str, TableSource]) -> dict[str, Version]:
        """Write the tables concurrently, then publish them atomically."""
        versions = self.stage(tables)
        self.publish(versions)
        return versions

    def stage(
        self, tables: Mapping[str, TableSource], partition_by: Sequence[str] = ()
    ) -> dict[str, Version]:
        """Write versions that readers do not see until they are published."""
        writes = {
            name: partial(self._write, name, source, partition_by)
            for name, source in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Atomically make the given versions current, leaving other tables unchanged."""
        with self._publishing:
            self._journal.append(
                self._journal.latest()
                | {name: asdict(entry) for name, entry in versions.items()}
            )

    def open(self, version: Version) -> DataFrame:
        """Read a version, whether or not it has been published."""
        schema = StructType.fromJson(json.loads(version.schema))
        df = self.spark.read.schema(schema).parquet(
            literal_path(f"{self.folder}/{version.path}")
        )
        return df if df.columns == schema.names else df.select(schema.names)

    def _write(
        self, name: str, source: TableSource, partition_by: Sequence[str]
    ) -> Version:
        df = source if isinstance(source, DataFrame) else source()
        path = f"{escape_name(name)}/{generate_version_name()}"
        observation = Observation()
        codec = self.spark.conf.get(_CODEC_SETTING, COMPACT_CODEC)
        with _concurrent_writer(
            df.observe(observation, count("*").alias("rows")), partition_by
        ) as writer:
            writer.option("compression", codec).parquet(f"{self.folder}/{path}")
        version = Version(path, df.schema.json(), observation.get["rows"])
        log.info("wrote %d rows of %s", version.rows, name)
        return version


class Warehouse:
    """The warehouse layers under one output folder.

    `candidate` and `gold` share their files: a new star schema is written as the candidate, validated there, and
    published by recording the same versions in `gold` (write-audit-publish).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.bronze = Store(spark, f"{folder}/bronze")
        self.silver = Store(spark, f"{folder}/silver")
        self.candidate = Store(spark, f"{folder}/gold", journal=CANDIDATE)
        self.gold = Store(spark, f"{folder}/gold")
        self.audit = Store(spark, f"{folder}/audit")
        self.progress = Journal(spark, f"{folder}/_progress")
        self.policy = Journal(spark, f"{folder}/_policy")

    def register_views(self) -> dict[str, str]:
        """Register every published bronze, silver and gold table as a temp view, and return each table's layer.

        A view stays pinned to the version it was registered with until this is called again.
        """
        layers = {}
        for layer, store in {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
        }.items():
            for name, table in store.read_all().items():
                table.createOrReplaceTempView(name)
                layers[name] = layer
        return layers


class PartitionedTable:
    """A table that applies changes by rewriting only the affected partitions.

    `part` is the partition expression. It must yield a non-null, low-cardinality integer, such as a month or a year.
    It is not required for reads.
    """

    def __init__(self, spark: SparkSession, folder: str, part: Column | None = None):
        self.spark = spark
        self.folder = folder
        self._part = part
        self._journal = Journal(spark, f"{folder}/{CURRENT}")

    def create_if_missing(self, schema: StructType) -> None:
        if not self._journal.latest():
            self._publish(schema, {})

    def parts(self) -> dict[str, str]:
        """Return the current folder of each partition, relative to the table."""
        return self._journal.latest().get("parts", {})

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        manifest = self._journal.latest()
        if not manifest:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        selected = (
            manifest["parts"].keys()
            if partitions is None
            else manifest["parts"].keys() & map(str, partitions)
        )
        paths = [
            literal_path(f"{self.folder}/{manifest['parts'][partition]}")
            for partition in sorted(selected)
        ]
        schema = StructType.fromJson(manifest["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def replace_parts(self, df: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the partitions present in `df` with its rows.

        Set `in_ranges` to skip the shuffle when each task already holds an even share of rows from few partitions.
        """
        version = generate_version_name()
        keyed_df = df.withColumn("_part", self._part)
        # Rebalancing gives small partitions one file each and spreads a skewed partition over many tasks.
        output_df = keyed_df if in_ranges else keyed_df.hint("rebalance", "_part")
        output_df.write.partitionBy("_part").parquet(f"{self.folder}/{version}")
        self._publish(df.schema, self._parts_in(version))

    def replace_large_parts(
        self, df: DataFrame, counted: DataFrame, weight: str | None = None
    ) -> None:
        """Like `replace_parts`, but avoid a full shuffle when a few partitions, such as years, hold nearly all rows.

        Only rows in rare partitions are shuffled; see `isolate_rare_partitions` for `counted` and `weight`.
        """
        version = generate_version_name()
        keyed_df = df.withColumn("_part", self._part)
        output_df = isolate_rare_partitions(
            keyed_df, "_part", counted.withColumn("_part", self._part), weight
        )
        with _concurrent_writer(output_df, ["_part"]) as writer:
            writer.parquet(f"{self.folder}/{version}")
        self._publish(df.schema, self._parts_in(version))

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(their existing rows, changes)`."""
        with scratch_scope(self.spark):
            changes, metrics = measure(changes, parts=to_json(collect_set(self._part)))
            if partitions := json.loads(metrics["parts"]):
                self.replace_parts(merge_fn(self.read(partitions), changes))

    def _parts_in(self, version: str) -> dict[str, str]:
        folders = Location(self.spark, f"{self.folder}/{version}").names("_part=*")
        return {name.removeprefix("_part="): f"{version}/{name}" for name in folders}

    def _publish(self, schema: StructType, partitions: dict[str, str]) -> None:
        self._journal.append(
            {"schema": schema.jsonValue(), "parts": self.parts() | partitions}
        )


class BatchTable:
    """A merge-on-read table to which a stream appends each micro-batch as a new segment.

    `merge_fn` combines the rows of several batches, for example by summing or keeping the latest row per key, and is
    applied on read. Once `fan_in` or more of the newest segments total at least as many rows as the one before them,
    they are compacted with it, so write amplification and journal size grow only logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self._resolve, self._fan_in = merge_fn, fan_in
        self._journal = Journal(spark, f"{folder}/{CURRENT}")

    def create_if_missing(self, schema: StructType) -> None:
        if not self._journal.latest():
            self._journal.append(
                {"schema": schema.jsonValue(), "last_batch": -1, "parts": []}
            )

    def read(self) -> DataFrame:
        manifest = self._journal.latest()
        if not manifest:
            raise FileNotFoundError(f"no table has been published in {self.folder}")
        return self._resolved(manifest["schema"], manifest["parts"])

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch's pre-merged rows and return whether the batch was new. Batches must arrive in ID order."""
        manifest = self._journal.latest()
        if batch_id <= manifest["last_batch"]:
            return False
        segments = [*manifest["parts"], self._write(df)]
        for start, (_, size) in enumerate(segments[: -self._fan_in]):
            if size <= sum(newer_size for _, newer_size in segments[start + 1 :]):
                segments[start:] = [
                    self._write(self._resolved(manifest["schema"], segments[start:]))
                ]
                break
        self._journal.append(manifest | {"last_batch": batch_id, "parts": segments})
        return True

    def _write(self, df: DataFrame) -> tuple[str, int]:
        version = generate_version_name()
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self.folder}/{version}"
        )
        return version, observation.get["rows"]

    def _resolved(self, schema: dict, segments: Sequence[tuple[str, int]]) -> DataFrame:
        struct = StructType.fromJson(schema)
        paths = [literal_path(f"{self.folder}/{path}") for path, _ in segments]
        df = (
            self.spark.read.schema(struct).parquet(*paths)
            if paths
            else empty_table(self.spark, struct)
        )
        return self._resolve(df) if self._resolve and len(paths) > 1 else df


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the version folders of a layer, report, export or table that are no longer referenced.

    Call this only while no job is writing to the folder, since an in-progress version is also unreferenced.
    """
    manifests = [
        Journal(spark, f"{folder}/{name}").latest() for name in (CURRENT, CANDIDATE)
    ]
    if not any(manifests):
        raise FileNotFoundError(f"nothing has been published in {folder}")
    manifests_json = json.dumps(manifests)
    tables = [
        f"{folder}/{name}"
        for name in Location(spark, folder).names("[!_]*")
        if not _VERSION.fullmatch(name)
    ]
    return sorted(
        f"{parent}/{name}"
        for parent in (folder, *tables)
        for name in Location(spark, parent).names("v-*")
        if _VERSION.fullmatch(name) and name not in manifests_json
    )
