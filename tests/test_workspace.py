"""Tests for folders, workspaces and append-only tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from swipesieve.errors import TableExistsError, TableNotFoundError, UnsafeLocationError
from swipesieve.storage import folders
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import (
    materialize,
    scratch_folder,
    get_checkpoint_folder,
    temporary_results,
)
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.storage.workspace import Workspace
from tests.support import Interruption, assert_same_rows

SPEC = TableSpec(
    "numbers",
    StructType().add("id", "long"),
    "It's a table",
    properties={"quality": "gold"},
)


def test_listing_includes_names_with_special_characters(spark, tmp_path):
    names = ["_hidden", "a b", "c,d", "e}"]
    assert (
        Folder(spark, str(tmp_path)).names()
        == Folder(spark, str(tmp_path / "absent")).names()
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == names


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    def fail_mid_write(staging_folder):
        staging_folder.make()
        raise Interruption

    folder = Folder(spark, str(tmp_path))
    with pytest.raises(Interruption):
        folder.publish("note", fail_mid_write)
    assert folder.publish_text("note", "first")
    assert not folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


@pytest.mark.parametrize("name", ["..", "a/b", "", "*"])
def test_drop_table_rejects_unsafe_names(workspace, name):
    with pytest.raises(UnsafeLocationError):
        workspace.drop_table(name)


def test_unowned_folders_cannot_be_removed(spark, workspace, tmp_path):
    for unowned_folder in (Folder(spark, str(tmp_path)), get_checkpoint_folder(spark)):
        for remove in (Folder.remove, workspace.discard):
            with pytest.raises(UnsafeLocationError):
                remove(unowned_folder)
        assert unowned_folder.exists()


def test_new_process_resets_workspace_without_deleting_existing_files(
    spark, workspace, tmp_path, monkeypatch
):
    table = AppendTable.create(workspace, SPEC)
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    root = str(tmp_path / "workspace")
    reopened_workspace = Workspace.open(spark, root, workspace.database)
    assert AppendTable.exists(reopened_workspace, SPEC.name)
    reopened_workspace.drop_database()
    reopened_workspace.retire()
    assert table.folder.exists()
    assert not AppendTable.exists(
        Workspace.open(spark, root, workspace.database), SPEC.name
    )


def test_drop_from_new_process_persists(spark, workspace, tmp_path, monkeypatch):
    AppendTable.create(workspace, SPEC).append(spark.range(3))
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    files_before = set(tmp_path.rglob("*"))
    workspace.drop_table(SPEC.name)
    assert not AppendTable.exists(workspace, SPEC.name)
    assert AppendTable.create_if_absent(workspace, SPEC).read().isEmpty()
    workspace.drop_database()
    assert not spark.catalog.databaseExists(workspace.database) and files_before <= set(
        tmp_path.rglob("*")
    )


def test_table_is_created_and_reopened_at_external_location(spark, workspace, tmp_path):
    custom_workspace = Workspace.open(
        spark,
        str(tmp_path / "workspace"),
        workspace.database,
        {SPEC.name: str(tmp_path / "far")},
    )
    AppendTable.create(custom_workspace, SPEC).append(spark.range(3))
    assert AppendTable.open(workspace, SPEC.name).read().count() == 3
    workspace.drop_table(SPEC.name)
    assert (
        spark.read.parquet(str(tmp_path / "far"), recursiveFileLookup=True).count() == 3
    )


def test_scratch_folder_is_under_checkpoint_folder_and_removed_on_exit(spark):
    with scratch_folder(spark) as scratch:
        materialized_df = materialize(spark.range(3), scratch)
        assert_same_rows(materialized_df, [(0,), (1,), (2,)])
        assert get_checkpoint_folder(spark).contains(scratch)
        assert {
            Path(file).parents[1].name for file in materialized_df.inputFiles()
        } == {Path(scratch.path).name}
    assert not scratch.exists()


def test_temporary_results_keeps_only_final_output_on_exit(spark):
    names_before = get_checkpoint_folder(spark).names()
    with temporary_results(spark) as outer_folder:
        with temporary_results(spark) as inner_folder:
            intermediate_df = materialize(materialize(spark.range(3)), inner_folder)
        result_df = materialize(intermediate_df, outer_folder)
    assert (
        result_df.count() == 3
        and len(get_checkpoint_folder(spark).names()) == len(names_before) + 1
    )


def test_cluster_requires_configured_checkpoint_dir():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(UnsafeLocationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(stub_spark)


def test_table_is_created_once_with_catalog_metadata(spark, workspace):
    with pytest.raises(TableNotFoundError):
        AppendTable.open(workspace, SPEC.name)
    table = AppendTable.create(workspace, SPEC)
    with pytest.raises(TableExistsError):
        AppendTable.create(workspace, SPEC)
    assert spark.catalog.getTable(table.qualified_name).description == SPEC.comment
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table.qualified_name}").collect())[
            "quality"
        ]
        == "gold"
    )


def test_appends_are_idempotent(spark, workspace):
    table = AppendTable.create(workspace, SPEC)
    for end in (6, 8):
        table.append(spark.range(2), "first")
        table.append_new(spark.range(4), ["id"])
        table.append_new(spark.range(3, end), ["id"])
        assert_same_rows(
            spark.table(table.qualified_name), [(row_id,) for row_id in range(end)]
        )
    assert_same_rows(table.read("first"), [(0,), (1,)])
