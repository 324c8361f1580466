"""Path helpers and lightweight file operations for any file system that Spark is configured to use."""

import json
import re
import secrets
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import explode, lit

# Matches separators, anything outside printable ASCII, and characters that make Spark skip or decompress a file.
_UNSAFE_IN_NAME = re.compile(
    r"[%/\\:]|[^ -~]|\A[._]|_\Z|\.(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\Z)"
)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_name(name: str) -> str:
    """Percent-encode (%XX) any character that is unsafe in the name of a regular, non-hidden file."""
    return _UNSAFE_IN_NAME.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), name
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that never commits files left behind by a killed job.

    By default Hadoop stages all jobs under the same attempt ID and commits everything it finds there.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file, including empty ones, as `path`. The listing stays in the JVM."""
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df._jdf.inputFiles())).alias("path")
    )


def iter_input_sizes(df: DataFrame) -> Iterator[int]:
    """Lazily look up the size in bytes of each of the DataFrame's input files."""
    return (
        Location(df.sparkSession, unquote(uri)).size() for uri in df._jdf.inputFiles()
    )


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def count(self, pattern: str) -> int:
        """Count the folder entries matching the glob."""
        return len(self._entries(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching the glob. Calls the JVM for each entry, so use only on small folders."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob, or None if nothing matches."""
        statuses = self._fs.globStatus(
            self._path_class(f"{literal_path(self._path.toString())}/{pattern}")
        )
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def move_to(self, path: str) -> None:
        """Rename to a path that must not exist yet."""
        target = self._path_class(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(f"cannot move {self.qualified()} to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to the file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _entries(self, pattern: str):
        if not self.exists():
            return []
        return self._fs.listStatus(
            self._path, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )


class ManagedFolder(Location):
    """A new, randomly named folder under `parent`. These folders are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/pricelens-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@dataclass(frozen=True)
class Journal:
    """An append-only log of versioned JSON entries in a folder. The latest entry is the current state.

    An entry is assigned a version only once fully written, so a failed job leaves the previous entry in effect.
    Supports a single writer and any number of concurrent readers.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        version = self._last_number()
        return (
            json.loads(Location(self.spark, self._note(version)).read_text())
            if version
            else {}
        )

    def append(self, entry: dict) -> None:
        temp_file = Location(self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(entry, indent=1))
        temp_file.move_to(self._note(self._last_number() + 1))

    def _last_number(self) -> int:
        latest_name = Location(self.spark, self.folder).last_name("[0-9]*.json")
        return int(latest_name.removesuffix(".json")) if latest_name else 0

    def _note(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
