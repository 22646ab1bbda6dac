from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinfold import (
    Archive,
    ConcurrentWriteError,
    FolderSource,
    FrameSource,
    InvalidCall,
    Layout,
    Seed,
    TableStore,
    open_source,
    scratch,
)
from kinfold.jobs.cascade import write_retained
from kinfold.jobs.extracts import snapshot_table
from kinfold.sources.keyed import KeyedTable
from kinfold.sources.log import LogEntry, RunLog
from tests.support import collect_multiset, get_query_plan


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_snapshot_preserves_types_and_values(spark, chain_dir, store):
    source = open_source(spark, chain_dir)
    for name in ("CUSTOMERS", "Orders"):
        snapshot = snapshot_table(source, name, store)
        assert snapshot.dtypes == source[name].dtypes and collect_multiset(
            snapshot
        ) == collect_multiset(source[name])
    with pytest.raises(InvalidCall):
        snapshot_table(source, "nowhere", store)


def test_folder_source_reads_orc_tables(spark, frame, tmp_path):
    frame("a int", (1,)).write.orc(str(tmp_path / "Items"))
    assert FolderSource(spark, str(tmp_path), file_format="orc")["items"].collect() == [
        (1,)
    ]


def test_staged_rows_are_invisible_and_earlier_versions_stay_readable(
    spark, frame, store
):
    first_version = store.put("t", frame("a int", (1,)))
    staged = store.stage("t", frame("a int", (2,)))
    assert TableStore(spark, store.root)["t"].collect() == [(1,)]
    store.publish({"t": staged}, "second", {"why": "test"})
    reopened = TableStore(spark, store.root)
    assert reopened["t"].collect() == [(2,)] and first_version.collect() == [(1,)]
    assert (
        reopened.note("second") == {"why": "test"}
        and len(list(reopened.superseded())) == 1
    )


def test_concurrent_write_is_rejected(spark, frame, store):
    second_writer = TableStore(spark, store.root)
    store.put("t", frame("a int", (1,)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.put("t", frame("a int", (2,)))
    second_writer.discard_staged()
    assert second_writer["t"].collect() == [(1,)] and not list(
        second_writer.superseded()
    )


def test_partitions_preserve_special_strings_and_are_pruned(
    frame, store, tmp_path, capsys
):
    values = [None, "", " ", "web", "Web", "a/b", "__HIVE_DEFAULT_PARTITION__", "007"]
    store.put(
        "t", frame("channel string", *zip(values)), Layout(divide_by=("channel",))
    )
    web_partition = store.read("t", division={"channel": "Web"})
    assert web_partition.collect() == [
        ("Web",)
    ] and "PartitionFilters: [" in get_query_plan(web_partition, capsys)
    retained = write_retained(
        store, Seed.equals(store, "t", "channel", "web"), str(tmp_path / "new")
    )
    assert collect_multiset(retained["t"]) == Counter(
        (value,) for value in values if value != "web"
    )
    assert retained.layout("t") == store.layout("t")


@pytest.mark.parametrize(
    "output", ["orders.parquet", "orders.parquet/out", ".", "x/../orders.parquet"]
)
def test_output_path_overlapping_an_input_is_rejected(spark, chain, chain_dir, output):
    for source in (chain, FrameSource(spark, {"orders": chain["orders"]})):
        with pytest.raises(InvalidCall):
            write_retained(source, Seed("orders"), f"{chain_dir}/{output}")


def test_path_traversal_in_table_name_is_rejected(frame, store):
    with pytest.raises(InvalidCall):
        store.put("../elsewhere", frame("a int"))


def test_archive_matches_columns_by_name_and_overwrites_run_on_retry(frame, archive):
    archive.put("t", frame("b string, a int, run_id bigint", ("old", 0, 4)))
    assert archive.next_run_id("t") == 5
    archive.add("t", frame("a int, c int", (1, 1)), 5)
    archive.add("t", frame("a int, b string", (2, "x")), 6)
    archive.add("t", frame("c int, a int", (3, 4)), 5)
    assert set(collect_multiset(archive["t"])) == {
        ("old", 0, 4, None),
        ("x", 2, 6, None),
        (None, 4, 5, 3),
    }
    archive.add("t", frame("a int"), 6)
    assert archive.read_run("t", 6).isEmpty()


@pytest.mark.parametrize("schema", ["a string", "a int, RUN_ID int"])
def test_archive_rejects_conflicting_columns(frame, archive, schema):
    archive.add("t", frame("a int", (1,)), 1)
    with pytest.raises(InvalidCall):
        archive.add("t", frame(schema), 2)


def test_remove_run_rewrites_directories_shared_with_other_runs(frame, archive):
    archive.put("t", frame("a int, run_id bigint", (1, 1), (2, 2), (3, None)))
    archive.add("t", frame("a int", (4,)), 3)
    archive.add("t", frame("a int", (5,)), 4)
    archive.remove_run(3, ["t"])
    assert len(list(archive.superseded())) == 1
    archive.remove_run(1, ["t"])
    assert set(collect_multiset(archive["t"])) == {(2, 2), (3, None), (5, 4)}


def test_upserts_keep_the_latest_row_and_are_compacted(frame, store):
    table = KeyedTable(store, "t", ["key"], max_parts=2)
    for rows in ([(1, "a"), (2, "b")], [(1, None)], [(3, "c")], [(2, "d")]):
        store.publish({"t": table.stage_upsert(frame("key int, value string", *rows))})
    assert sorted(table.read().collect()) == [(1, None), (2, "d"), (3, "c")]
    assert len(store.parts("t")) == 2


def test_run_log_writes_are_idempotent(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    assert log.read().isEmpty()
    entries = [LogEntry.rows("selected", "t", 3), LogEntry.no_path("t", "u")]
    log.record(1, entries)
    log.record(1, entries)
    log.record(1, [*entries, LogEntry.finished("done")])
    log.record(2, entries)
    assert collect_multiset(log.read().select("run_id")) == {(1,): 3, (2,): 2}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope():
        saved = scratch.save(spark.range(5), top=F.max("id"))
        scratch_dir = Path(saved.folder.path)
        assert (saved.n_rows, saved.measures) == (5, {"top": 4})
        assert scratch_dir.is_dir() and scratch_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()
