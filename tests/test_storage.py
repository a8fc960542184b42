"""Tests for atomic table writes, CSV exports and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spokework.frames import parallel_map
from spokework.schemas import LONG, STRING, make_schema
from spokework.storage import scratch, versions
from spokework.storage.csv_export import export_csv, read_export
from spokework.storage.snapshots import SnapshotTable, TableSet, count_rows_by_table
from tests.support import make_df, collect_sorted_rows


def make_failing_df(spark):
    return spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS id")


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


def test_table_set_commits_atomically(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with tables.new_edition() as version:
        version.write(a=lambda: spark.range(1), b=lambda: spark.range(0))
    with pytest.raises(PySparkException), tables.new_edition() as version:
        version.write(a=lambda: spark.range(5), b=lambda: make_failing_df(spark))
    stored_tables = {name: tables.read(name) for name in tables.names()}
    assert collect_sorted_rows(count_rows_by_table(stored_tables)) == [
        ("a", 1),
        ("b", 0),
    ]


def test_csv_export_writes_single_sorted_file_that_round_trips(spark, tmp_path):
    schema = make_schema(key=LONG, text=STRING)
    path = f"{tmp_path}/list.csv"
    texts = [
        None,
        "",
        " padded\t",
        'a "quote", a comma',
        "two\nlines",
        "\r\n",
        "\r",
        r"\N",
        "ü",
    ]
    df = make_df(
        spark, schema, ({"key": key, "text": text} for key, text in enumerate(texts))
    )
    export_csv(df.limit(0), path, "key")
    assert Path(path).read_text() == "key,text\n"
    export_csv(df.repartition(3), path, "key")
    assert read_export(spark, path, schema).collect() == list(enumerate(texts))
    assert [entry.name for entry in tmp_path.iterdir()] == ["list.csv"]


def test_csv_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(IsADirectoryError):
        export_csv(spark.range(1), f"{tmp_path}/kept", "id")
    assert (tmp_path / "kept").is_dir()


def test_scratch_path_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    assert Path(scratch.scratch_path(spark, "label")).parent == tmp_path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_cleans_up_only_data_staged_by_its_threads(spark):
    outer_df = scratch.staged(spark.range(1))
    with scratch.scratch_space(spark):
        (inner_df,) = parallel_map(spark, scratch.staged, [spark.range(2)])
        scratch_dir = Path(inner_df.inputFiles()[0].removeprefix("file:")).parents[1]
        assert inner_df.count() == 2
    assert not scratch_dir.exists()
    assert outer_df.count() == scratch.staged(spark.range(1)).count() == 1


def test_version_ranges_merge_consecutive_versions_and_respect_limit():
    exact = capped = []
    for version in [*range(1, 100), 110, 112, 200]:
        exact = versions.add_to_ranges(exact, version)
        capped = versions.add_to_ranges(capped, version, 3)
    assert exact == [[1, 99], [110, 110], [112, 112], [200, 200]]
    assert capped == [[1, 99], [110, 112], [200, 200]]
    assert versions.expand_ranges(capped[1:]) == [110, 111, 112, 200]
