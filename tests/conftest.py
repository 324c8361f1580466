import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pricelens import presets
from pricelens.operators.regions import RegionRules
from pricelens.session import build_session
from tests.building import write_archive
from tests.odd_rows import make_edge_case_rows

pytest.register_assert_rewrite("tests.comparing")

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark configs for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written as Parquet during one test."""
    dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (dfs.append(self._df), write(self, path)),
    )
    return dfs


@pytest.fixture(scope="session")
def rules(spark) -> RegionRules:
    return presets.philippines(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """Return a copy of the sample archive with edge-case rows added to every table."""
    return write_archive(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), base=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})
