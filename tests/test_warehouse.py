"""Tests for warehouse tables, versioned documents and the shared checkpoint directory."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from termwise.errors import MissingInputError, TooLargeError
from termwise.session import collect_at_most, create_local_df, materialized
from termwise.sources import warehouse as storage
from termwise.sources.warehouse import MicroBatch, VersionedDocument, Warehouse
from tests.support.rows import values


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "k string, v int")


def test_reading_missing_table_raises(store):
    assert not store.table("t").exists()
    with pytest.raises(MissingInputError):
        store.table("t").read()


def test_failed_write_leaves_table_unchanged(spark, store, pairs):
    store.table("t").replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        store.table("t").replace(
            spark.range(9).selectExpr(
                "'b' AS k", "int(if(id < 8, id, raise_error('stop'))) AS v"
            )
        )
    assert values(store.table("t").read(), "k", "v") == [("a", 1)]


def test_existing_reader_keeps_snapshot_after_overwrite(store, pairs):
    before_df = store.table("t").replace(pairs(("a", 1)))
    after_df = store.table("t").replace(before_df.selectExpr("k", "v + 1 AS v"))
    assert (values(before_df, "v"), values(after_df, "v")) == ([1], [2])


def test_upsert_is_last_write_wins_including_null_keys(store, pairs):
    table = store.table("t", ["k"])
    for rows in (
        [("a", 9), ("b", 9), (None, 9)],
        [("a", 2), (None, 2)],
        [("a", 1), ("c", 1)],
    ):
        table.upsert(pairs(*rows))
    assert values(store.table("t").read(), "k", "v") == [
        (None, 2),
        ("a", 1),
        ("b", 9),
        ("c", 1),
    ]


def test_precedence_overrides_write_order_and_survives_compaction(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_UPSERTS", 2)
    table = store.table("t", ["k"], precedence="v")
    for value in (3, 7, 5, 4):
        table.upsert(pairs(("a", value)))
    assert values(table.read(), "v") == [7]
    assert len(table.folders()) == 2


def test_upserts_do_not_read_or_rewrite_unaffected_partitions(
    store, pairs, monkeypatch, capsys
):
    monkeypatch.setattr(storage, "MAX_PENDING_UPSERTS", 2)
    table = store.table("t", ["k"], precedence="v", part="left(k, 1)")
    table.replace(pairs(("a1", 1), ("a2", 1), ("b1", 1), ("/1", 1)))
    (unaffected_folder,) = [
        folder for folder in table.folders() if folder.endswith("=b")
    ]
    table.upsert(pairs(("a1", 2), ("/1", 2)), deleted=pairs(("a2", None)))
    assert not any(
        "part=b" in path for path in table.read_around(pairs(("a9", 0))).inputFiles()
    )
    table.read().explain("formatted")
    assert (
        sum(
            "Location" in line and "snapshots" in line
            for line in capsys.readouterr().out.splitlines()
        )
        == 1
    )

    table.upsert(pairs(("a1", 0), ("c1", 3)))
    assert values(table.read(), "k", "v") == [
        ("/1", 2),
        ("a1", 2),
        ("b1", 1),
        ("c1", 3),
    ]
    assert unaffected_folder in table.folders() and len(table.folders()) == 4
    assert len(table.superseded_folders()) == 4


def test_partition_overwrite_preserves_other_rows_of_previously_unpartitioned_table(
    store, pairs
):
    store.table("t").replace(pairs(("a", 1), ("b", 1)))
    for value in (2, 3):
        store.table("t", part="k").replace_part("a", pairs(("a", value)))
    assert values(store.table("t").read(), "k", "v") == [("a", 3), ("b", 1)]


@pytest.mark.parametrize(
    "add", [storage.Table.append, lambda table, df: table.replace_part("c", df)]
)
def test_subsequent_writes_preserve_pending_upserts(store, pairs, add):
    table = store.table("t", ["k"], part="k")
    table.replace(pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("a", 2)), deleted=pairs(("b", None)))
    add(table, pairs(("c", 3)))
    assert values(table.read(), "k", "v") == [("a", 2), ("c", 3)]


def test_append_compaction_preserves_interleaved_partition_overwrite(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SEPARATE_APPENDS", 2)
    table = store.table("t", part="k")
    table.append(pairs(("a", 1)))
    table.replace_part("b", pairs(("b", 2)))
    table.append(pairs(("c", 3)))
    assert values(table.read(), "k", "v") == [("a", 1), ("b", 2), ("c", 3)]


def test_single_multi_partition_append_does_not_trigger_compaction(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SEPARATE_APPENDS", 2)
    table = store.table("t", part="k")
    table.append(pairs(("a", 1), ("b", 2), ("c", 3)))
    assert table.superseded_folders() == []


def test_append_is_idempotent_for_replayed_micro_batch(store, pairs):
    table = store.table("t")
    for batch in (
        MicroBatch("s", 0),
        MicroBatch("s", 1),
        MicroBatch("s", 1),
        MicroBatch("other", 0),
    ):
        table.append(pairs(batch), batch)
    assert values(table.read(), "k", "v") == [("other", 0), ("s", 0), ("s", 1)]


def test_append_compaction_supersedes_original_folders(store, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_SEPARATE_APPENDS", 2)
    table = store.table("t")
    for value in range(5):
        table.append(pairs(("a", value)))
    assert values(table.read(), "v") == [0, 1, 2, 3, 4]
    assert (len(table.folders()), len(table.superseded_folders())) == (3, 4)


def test_retry_recovers_append_interrupted_before_commit(
    store, pairs, monkeypatch, tmp_path
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedDocument, "write", raise_interrupted)
        store.table("t").append(pairs(("a", 1)), MicroBatch("s", 0))
    assert not store.table("t").exists()
    store.table("t").append(pairs(("a", 1)), MicroBatch("s", 0))
    assert values(store.table("t").read(), "v") == [1]
    assert len(list((tmp_path / "t" / "appends").iterdir())) == 1


def test_document_read_returns_latest_version(store):
    document = store.document("d")
    assert document.read() is None
    document.write({"edges": []})
    document.write({"edges": [-math.inf, 0.1, math.inf], "name": "Études"})
    assert document.read() == {"edges": [-math.inf, 0.1, math.inf], "name": "Études"}


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialized(spark.range(3)).inputFiles()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        collect_at_most(spark.range(4), 3, "rows")
