from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from modelyard.filesystem import Folder
from modelyard.sources import folder_trees
from modelyard.sources.csv_files import read_csv
from modelyard.sources.folder_trees import read_folder_tree
from modelyard.sources.keyed_table import KeyedTable
from modelyard.sources.tables import write_result
from tests.support.comparison import rows
from tests.support.tables import read_file_tree


def test_csv_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,age.years,name,deck,ticket\r\n1,1.5,"x ""q"", y",7D,12\r\n2,NA,back\\ ,8F,A 3\r\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        *["string"] * 3,
    ]
    assert rows(df) == [
        (1, 1.5, 'x "q", y', "7D", "12"),
        (2, None, "back\\ ", "8F", "A 3"),
    ]


def test_write_result_requires_explicit_overwrite(spark, out_dir):
    write_result(spark.range(9), out_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        write_result(spark.range(2), out_dir, "csv")
    write_result(spark.range(2), out_dir, "json", mode="overwrite")
    assert rows(spark.read.json(out_dir)) == [(0,), (1,)]


def test_folder_tree_includes_hidden_empty_and_nested_files(spark, out_dir):
    files = [
        ("", "top.gz", b"not compressed"),
        ("_a", ".hidden", b"1"),
        ("a/50%20+ [é]", "_empty", b""),
        ("a/b/c/d/e", "deep", b"2"),
    ]
    for folder, name, content in files:
        Folder(f"file://{out_dir}/{folder}").write(name, content)
    assert len(read_file_tree(out_dir)) == len(files)
    tree_df = read_folder_tree(spark, out_dir)
    assert rows(tree_df.drop("modified_at", "scan_path")) == files
    assert rows(tree_df.select("scan_path").dropna()) == [
        (f"{out_dir}/a/b/c/d/e/deep",),
        (f"{out_dir}/top.gz",),
    ]


def test_folder_write_rejects_path_traversal(out_dir):
    with pytest.raises(ValueError, match="leads out"):
        Folder(out_dir).write("a/../../b", b"")


@pytest.fixture
def table(spark, out_dir):
    schema = "id int, version int, note string"
    return KeyedTable(spark, out_dir, schema, ["id"], ["version"], max_change_sets=2)


def test_keeps_highest_version_across_merges_and_compactions(spark, table):
    assert rows(table.read()) == []
    merged_rows, snapshots = [], []
    for version in (3, 1, 5, 5, 2, 4):
        batch = [(0, version, None if version == 5 else "old"), (version, 1, "new")]
        table.merge(spark.createDataFrame(batch * 2, table.schema))
        merged_rows += batch
        latest_by_id = {
            row[0]: row for row in sorted(merged_rows, key=lambda row: row[:2])
        }
        snapshots.append((table.read(), list(latest_by_id.values())))
    for snapshot_df, expected in snapshots:
        assert rows(snapshot_df) == expected


def test_failed_merge_leaves_table_unchanged(spark, table):
    initial_df = spark.createDataFrame([(1, 1, "kept")], table.schema)
    table.merge(initial_df)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(
            initial_df.withColumn(
                "note", raise_error("stopped on purpose").cast("string")
            )
        )
    assert rows(table.read()) == [(1, 1, "kept")]


def test_expired_parts_are_deleted_unless_written_by_another_process(spark, table):
    other_process_dir = Path(table.path, "rows-of-an-earlier-process")
    other_process_dir.mkdir(parents=True)
    for version in range(4):
        table.merge(spark.createDataFrame([(1, version, "x")], table.schema))
    assert len(table.superseded()) == 5
    replace(table, retention_seconds=0).merge(
        spark.createDataFrame([(2, 0, "y")], table.schema)
    )
    assert table.superseded() == [str(other_process_dir)]
    assert rows(table.read()) == [(1, 3, "x"), (2, 0, "y")]


def test_large_directory_is_listed_in_chunks(tmp_path, monkeypatch):
    monkeypatch.setattr(folder_trees, "FILES_PER_TASK", 100)
    for i in range(250):
        (tmp_path / str(i)).touch()
    root_batch = pa.RecordBatch.from_pylist(
        [{"folder": "", "file_name": "", "is_file": False}],
        folder_trees._ENTRY_ARROW_SCHEMA,
    )
    chunks = folder_trees._expand_folders(
        Folder(str(tmp_path)), True, iter([root_batch])
    )
    assert [len(chunk) for chunk in chunks if len(chunk)] == [100, 100, 50]
