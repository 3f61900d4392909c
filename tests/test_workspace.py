from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from modelyard.filesystem import Folder
from modelyard.sources.keyed_table import KeyedTable
from modelyard.workspace import (
    CHECKPOINT_DIR_SETTING,
    JobOutputs,
    materialize,
    qualify_path,
    release,
    get_shared_root,
    store,
)


def cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = Mock(conf=settings, sparkContext=context)
    session.sql().collect.return_value = [SimpleNamespace(value="hdfs://names:8020/")]
    return session


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///a/"}))
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_root(cluster_session({}))


def test_materialize_writes_files_under_shared_root(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_job_outputs_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "report").write_text("someone's own")
    with pytest.raises(FileExistsError):
        JobOutputs(spark, str(tmp_path), "job")


def test_path_without_scheme_resolves_to_default_filesystem_on_cluster():
    session = cluster_session({CHECKPOINT_DIR_SETTING: "/shared"})
    assert get_shared_root(session) == "hdfs://names:8020/shared"
    assert (
        KeyedTable(session, "/t", "id int", ["id"], ["id"]).path
        == "hdfs://names:8020/t"
    )
    assert qualify_path(session, "s3a://bucket/out") == "s3a://bucket/out"
    with pytest.raises(ValueError, match="must be absolute"):
        JobOutputs(session, "out", "job")


def test_release_deletes_only_intermediate_tables(spark, out_dir):
    tables = materialize(spark.range(3), "numbers"), store(spark.range(3), out_dir)
    files = [Path(Folder(table.inputFiles()[0]).root) for table in tables]
    release(*tables)
    assert [file.exists() for file in files] == [False, True]
