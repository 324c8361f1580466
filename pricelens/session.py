"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Deliveries consist of many small files; Spark's default file open cost packs too few of them into a task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A refresh compiles several hundred generated classes, and streams and iterative fits reuse the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pricelens").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
