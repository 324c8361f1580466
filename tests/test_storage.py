from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from pricelens.sources.export import EXPORT_COLUMNS, read_export, write_export
from pricelens.storage import scratch
from pricelens.storage.files import Journal, Location
from pricelens.storage.tables import (
    PartitionedTable,
    Store,
    Warehouse,
    literal_table,
    list_superseded_versions,
)
from tests.building import write_files
from tests.comparing import assert_rows


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "if(id = 7, raise_error('a task fails'), id) AS id"
    )


def test_journal_returns_latest_entry_after_older_entries_expire(spark, tmp_path):
    journal_dir = tmp_path / "odd [name] {1} 100%"
    journal = Journal(
        spark,
        write_files(
            journal_dir, {"00000007.json": '{"n": 7}', "cut-off.draft": '{"n"'}
        ),
    )
    for version in range(7, 30):
        assert journal.latest() == {"n": version}
        journal.append({"n": version + 1})


def test_multi_table_replace_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(PySparkException):
        store.replace({"a": spark.range(5), "b": make_failing_df(spark)})
    assert {name: df.count() for name, df in store.read_all().items()} == {
        "a": 1,
        "b": 2,
    }


def test_rebuilding_table_from_itself_keeps_previous_snapshot_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.replace({"../a": spark.range(2)})
    snapshot_df = store.read("../a")
    assert store.replace({"../a": snapshot_df.union(snapshot_df)})["../a"].rows == 4
    assert (snapshot_df.count(), store.read("../a").count()) == (2, 4)
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_staged_table_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.stage({"a": spark.range(1)})
    with pytest.raises(FileNotFoundError):
        store.read("a")


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), expr("id div 4"))
    table.replace_parts(spark.range(6))
    paths_before = table.parts()
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(6, 9),
            lambda existing_df, _: existing_df.union(make_failing_df(spark)),
        )
    assert table.parts() == paths_before

    table.merge(
        spark.range(6, 9), lambda existing_df, updates_df: existing_df.union(updates_df)
    )
    assert_rows(table.read(), spark.range(9).collect())
    assert [
        partition
        for partition, path in table.parts().items()
        if paths_before.get(partition) == path
    ] == ["0"]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_paths = [
            path
            for df in scratch.materialize_all(outer_df, outer_df)
            for path in df.inputFiles()
        ]
    assert scoped_paths and not any(
        Location(spark, path).exists() for path in scoped_paths
    )
    assert outer_df.count() == scratch.materialize(outer_df).count() == 1


def test_versions_are_superseded_once_no_journal_references_them(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old, published, _ = (
        warehouse.candidate.replace({"a": spark.range(1)}) for _ in range(3)
    )
    warehouse.gold.publish(published)
    assert list_superseded_versions(spark, warehouse.gold.folder) == [
        f"{warehouse.gold.folder}/{old['a'].path}"
    ]
    with pytest.raises(FileNotFoundError):
        list_superseded_versions(spark, f"{warehouse.gold.folder}/a")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "table")


def test_size_estimate_uses_byte_length_of_strings(spark):
    stats = scratch.weigh(
        literal_table(spark, [(1, "é" * 500), (2, None)], "n int, text string")
    )
    assert (stats.rows, stats.size_bytes) == (2, 2 * 24 + 1000)


def test_export_round_trips_values_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#x",
        "\x00",
        "\ufeffé𝕄",
        "null",
    ]
    numbers = [None, 0.1 + 0.2, 1e-320, -1.7976931348623157e308]
    samples = [
        {
            "string": text,
            "double": numbers[n % 4],
            "date": date(1 + n * 700, 2, 28),
            "int": n,
            "bigint": 2**62 + n,
        }
        for n, text in enumerate(texts)
    ]
    rows = [
        tuple(sample[data_type] for data_type in EXPORT_COLUMNS.values())
        for sample in samples
    ]
    rows.append((None,) * len(EXPORT_COLUMNS))
    df = literal_table(spark, rows, ", ".join(map(" ".join, EXPORT_COLUMNS.items())))
    write_export(df, str(tmp_path))
    files = Path(write_export(df, str(tmp_path))).glob("*.csv")
    assert all(
        file.read_text().startswith("SOURCE_FILE,LINE_NO,PRICE_DATE,") for file in files
    )
    assert sorted(
        map(tuple, read_export(spark, str(tmp_path)).collect()), key=repr
    ) == sorted(rows, key=repr)
