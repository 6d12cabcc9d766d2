"""KeyedTable upserts, versioning and compaction."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import SchemaMismatchError, TableNotFoundError
from swipesieve.operators.reshape import create_local_df
from swipesieve.storage import keyed_table
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import TableSpec
from tests.support import Interruption, assert_same_rows, get_physical_plan

COLUMNS = "id bigint, amount double, note string"


@pytest.fixture
def table(workspace):
    return KeyedTable.create(
        workspace,
        TableSpec("payments", StructType.fromDDL(COLUMNS), "Payments", ["id"]),
    )


@pytest.fixture
def rows(spark):
    return lambda *values, columns=COLUMNS: create_local_df(spark, values, columns)


def assert_table_rows(table, expected):
    """Assert that reads through both the Python API and the SQL catalog return the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.qualified_name), expected)


def test_merge_inserts_new_keys_and_overwrites_matched_rows(table, rows):
    assert_table_rows(table, [])
    table.seed(rows((1, 1.0, "kept"), (2, 2.0, "replaced")))
    table.merge(rows((2, math.nan, None), (3, None, None)))
    assert_table_rows(table, [(1, 1.0, "kept"), (2, math.nan, None), (3, None, None)])


def test_merge_matches_columns_by_name_and_drops_extras(table, rows):
    table.merge(
        rows(("n", 1, 5, 7), columns="NOTE string, label int, amount int, id int")
    )
    assert_table_rows(table, [(7, 5.0, "n")])
    with pytest.raises(SchemaMismatchError, match="amount, note"):
        table.merge(rows((1,), columns="id bigint"))


def test_merge_fails_atomically_on_conflicting_duplicates_or_null_keys(table, rows):
    table.merge(rows((1, math.nan, None), (1, math.nan, None)))
    with pytest.raises(PySparkException, match="differing rows for the key"):
        table.merge(rows((5, 0.0, ""), (2, 1.0, "a"), (2, 1.0, "b")))
    with pytest.raises(PySparkException, match="null key"):
        table.merge(rows((5, 0.0, ""), (None, 1.0, "a")))
    assert_table_rows(table, [(1, math.nan, None)])


def test_merge_is_idempotent_per_token_and_later_seed_is_insert_only(table, rows):
    assert table.merge(rows((1, 1.0, "first")), "monday")
    assert not table.merge(rows((1, 2.0, "again")), "monday")
    seed_df = rows((1, 0.0, "older"), (9, 9.0, "new"))
    assert table.seed(seed_df) and not table.seed(seed_df)
    assert_table_rows(table, [(1, 1.0, "first"), (9, 9.0, "new")])


def test_sequence_column_overrides_merge_order_even_after_compaction(workspace, rows):
    spec = TableSpec(
        "sequenced",
        StructType.fromDDL(COLUMNS),
        "Payments",
        ["id"],
        sequence_by=["amount"],
    )
    table = KeyedTable.create(workspace, spec)
    table.merge(rows((1, 5.0, "newest"), (1, 3.0, "older"), (2, 1.0, "older")))
    table.compact()
    table.merge(rows((1, 4.0, "late"), (2, 2.0, "newest")))
    assert_table_rows(table, [(1, 5.0, "newest"), (2, 2.0, "newest")])


def test_patch_preserves_stored_values_for_omitted_fields(table, rows):
    table.seed(rows((1, 1.0, "stored"), (2, 2.0, "stored")))
    updates_df = rows(
        (1, math.nan, 1),
        (1, None, 2),
        (3, None, 3),
        columns="id bigint, amount double, step int",
    )
    table.patch(updates_df, ["step"])
    assert_table_rows(
        table, [(1, math.nan, "stored"), (2, 2.0, "stored"), (3, None, None)]
    )


def test_merge_columns_evolves_stored_schema(table, rows, workspace):
    table.seed(rows((1, 1.0, "a"), (2, 2.0, "b")))
    table.merge_columns(rows((1, 10), columns="id bigint, visits int"))
    assert_table_rows(
        KeyedTable.open(workspace, "payments"), [(1, 1.0, "a", 10), (2, 2.0, "b", None)]
    )
    assert "Exchange" not in get_physical_plan(table.read())


def test_mixed_writes_match_in_memory_reference(table, rows):
    rng, snapshots = random.Random(5), {0: {}}
    for op in (
        "merge",
        "merge",
        "delete",
        "compact",
        "merge",
        "restore",
        "merge",
        "compact",
        "restore",
        "delete",
    ):
        expected = dict(snapshots[table.version()])
        batch = {key: (key, rng.random(), op) for key in rng.sample(range(9), 4)}
        if op == "merge":
            table.merge(rows(*batch.values()))
            expected |= batch
        elif op == "delete":
            table.delete(rows(*batch.values()))
            expected = {key: row for key, row in expected.items() if key not in batch}
        elif op == "restore":
            expected = snapshots[table.version() - 2]
            table.restore(table.version() - 2)
        else:
            assert table.compact() and not table.compact()
        snapshots[table.version()] = expected
        assert_table_rows(table, expected.values())
    for version, expected in snapshots.items():
        assert_same_rows(table.read(version=version), expected.values())
    with pytest.raises(TableNotFoundError):
        table.restore(table.version() + 1)


def test_interrupted_merge_or_compaction_leaves_table_unchanged(table, rows):
    def raise_interruption(*args):
        raise Interruption

    table.merge(rows((1, 1.0, "a")))
    for write in (table.compact, lambda: table.merge(rows((1, 2.0, "b")))):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Interruption):
            patch.setattr(Folder, "reveal", raise_interruption)
            write()
        assert_table_rows(KeyedTable.open(table.workspace, "payments"), [(1, 1.0, "a")])
    assert table.compact()


def test_lookup_and_compaction_prune_files_by_key(table, rows, spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "FILE_BYTES", 24_000)
    table.seed(
        spark.range(10_000)
        .selectExpr("id", "0D AS amount", "'' AS note")
        .repartition(3)
    )
    files_before = set(table.read().inputFiles())
    updates_df = rows((5, 1.0, "early"), (9990, 1.0, "late"), (10**6, 1.0, "new"))
    assert (
        len(files_before) == 10
        and len(table.find(updates_df.select("id")).inputFiles()) == 2
    )
    table.merge(updates_df)
    table.compact()
    assert len(files_before & set(table.read().inputFiles())) == 8
    assert_table_rows(
        table,
        [
            *updates_df.collect(),
            *((key, 0.0, "") for key in range(10_000) if key not in (5, 9990)),
        ],
    )


def test_old_versions_expire_and_stale_reader_catches_up(workspace, rows):
    spec = TableSpec(
        "brief", StructType.fromDDL(COLUMNS), "Payments", ["id"], retained_versions=1
    )
    table = KeyedTable.create(workspace, spec)
    table.seed(rows((-7, 0.0, "never touched")))
    reader = KeyedTable.open(workspace, "brief")
    for step in range(5):
        table.merge(rows((1, float(step), "")))
        table.compact()
    assert [commit.version for commit in table.history()] == [0, 3, 4, 4, 5, 5]
    assert_table_rows(reader, [(-7, 0.0, "never touched"), (1, 4.0, "")])
    assert_same_rows(reader.read(["amount"], version=4), [(-7, 0.0), (1, 3.0)])
    with pytest.raises(TableNotFoundError):
        table.restore(3)


def test_read_shuffles_only_merged_rows(table, rows, spark):
    table.seed(rows((1, 1.0, "a")))
    table.merge(rows((1, 2.0, "b")))
    table.merge(rows((2, 3.0, "c")))
    for df in (table.read(), spark.table(table.qualified_name)):
        assert get_physical_plan(df).count("Exchange hashpartitioning") == 1


def test_lookup_pushes_down_key_range_filters(table, rows, spark):
    table.seed(
        spark.range(1000).selectExpr("id", "double(id) AS amount", "'seeded' AS note")
    )
    table.merge(rows((4, 0.0, "merged"), (5, 0.0, "merged")))
    keys_df = rows((3,), (4,), (900,), (None,), columns="id bigint")
    matched_df = table.find(keys_df, ["note"])
    assert get_physical_plan(matched_df).count(
        "GreaterThanOrEqual(id,3)"
    ) == get_physical_plan(matched_df).count("FileScan")
    assert_same_rows(matched_df, [(3, "seeded"), (4, "merged"), (900, "seeded")])
    assert_same_rows(table.find(keys_df, ["note"], F.col("id") > 4), [(900, "seeded")])
