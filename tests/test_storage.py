import operator
from types import SimpleNamespace

import pytest

from tarnhouse.operators.merge import upsert_latest, with_last_outcome
from tarnhouse.storage.filesystem import Folder
from tarnhouse.storage.scratch import WorkingFolder, new_shared_folder_path
from tarnhouse.storage.tables import AppendTable, KeyedTable, VersionedTable
from tests.support.checks import reopen_lakehouse, rows, stopped_at
from tests.support.tables import make_df


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, "key BIGINT, value STRING", records)


def test_working_folder_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with WorkingFolder(spark, "step") as folder:
        folder.touch("marker")
        assert spark.conf.get("spark.checkpoint.dir") in folder.uri
    assert not folder.exists()


def test_shared_folder_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


@pytest.mark.parametrize("name", ["events", "gold.events", "raw.../events"])
def test_save_rejects_invalid_table_names(house, pairs, name):
    with pytest.raises(ValueError, match="<layer>.<table>"):
        house.save(name, pairs())


def test_view_reflects_overwritten_table(house, pairs):
    house.save("raw.pairs", pairs((1, "old")))
    house.create_view(
        "modeled.named", f"SELECT * FROM {house.sql_name('raw.pairs')}", ["k", "v"]
    )
    house.save("raw.pairs", pairs((2, "new")))

    assert rows(house.table("modeled.named"), "k", "v") == [(2, "new")]


def test_uncommitted_batch_is_invisible_and_retry_is_idempotent(house, pairs):
    table = AppendTable(house, "raw.pairs")
    table.append(1, pairs((1, "a")))
    with stopped_at(Folder, "touch"):
        table.append(2, pairs((2, "b")))

    table = AppendTable(reopen_lakehouse(house), "raw.pairs")
    assert rows(table.read()) == [(1, "a", 1)]
    for _ in range(2):
        table.append(2, pairs((2, "b")))
        assert rows(table.read()) == [(1, "a", 1), (2, "b", 2)]


def test_versioned_table_supports_self_referencing_overwrite(house, pairs):
    table = VersionedTable(house, "modeled.pairs")
    table.replace(pairs((1, "a")))
    for _ in range(3):
        table.replace(table.read().selectExpr("key * 2 AS key", "value"))
    with stopped_at(Folder, "touch"):
        table.replace(pairs())

    table = VersionedTable(reopen_lakehouse(house), "modeled.pairs")
    assert (table.version, rows(table.read())) == (4, [(8, "a")])
    with pytest.raises(ValueError, match="at version 4"):
        table.replace(pairs(), version=4)


def test_keyed_table_applies_upserts_and_deletes_across_compactions(house, pairs):
    batches = [
        ({1: "a", 2: "a", 3: "a"}, []),
        ({2: "b"}, [3]),
        ({4: None}, [1]),
        ({3: "back"}, [9]),
        ({}, [2]),
    ]
    expected = {}
    for batch_no, (upserts, deleted_keys) in enumerate(batches, 1):
        table = KeyedTable(
            reopen_lakehouse(house), "conformed.pairs", ["key"], compact_after=2
        )
        table.apply(
            batch_no,
            pairs(*upserts.items()),
            pairs(*((key, None) for key in deleted_keys)),
        )

        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert rows(table.read(), "key", "value") == sorted(expected.items())
        assert rows(table.changes(batch_no)) == sorted(upserts.items())
    with pytest.raises(ValueError, match="at batch 5"):
        table.apply(5, pairs())


def test_upsert_keeps_latest_row_and_writes_only_incoming_keys(spark, house):
    table = KeyedTable(house, "conformed.items", ["key"])
    batches = [
        [
            (1, 1, "untouched", 1),
            (2, None, "old", 1),
            (3, 5, "newer", 1),
            (4, 1, "first", 1),
        ],
        [(2, 1, None, 2), (3, 4, "late", 2), (4, 1, "tied", 2), (5, 1, "new", 2)],
    ]
    for batch_no, records in enumerate(batches, 1):
        batch = make_df(
            spark, "key BIGINT, version BIGINT, value STRING, n BIGINT", records
        )
        upsert_latest(table, batch_no, batch, ["version"], combine={"n": operator.add})

    assert rows(with_last_outcome(table)) == [
        (1, 1, "untouched", 1, "kept"),
        (2, 1, None, 3, "updated"),
        (3, 5, "newer", 3, "stale"),
        (4, 1, "first", 3, "stale"),
        (5, 1, "new", 2, "inserted"),
    ]
    assert rows(table.changes(2), "key", "previous.value") == [
        (2, "old"),
        (3, "newer"),
        (4, "first"),
        (5, None),
    ]


@pytest.mark.parametrize("records", [[], [(1, "007"), (2, None)]])
def test_saved_table_is_readable_by_name_after_restart(house, pairs, records):
    house.save("modeled.pairs", pairs(*records), partition_by=["value"])

    assert rows(reopen_lakehouse(house).table("modeled.pairs")) == records
