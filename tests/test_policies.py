import json
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kinfold import (
    Archive,
    Catalogue,
    FrameSource,
    InvalidCall,
    Run,
    RunPaused,
    Seed,
    TableStore,
    Warehouse,
    archive_cascade,
    restore_run,
    seed_rows,
)
from kinfold.jobs import export, extracts, policies, restore, sweeps, upkeep
from kinfold.operators.batching import assign_batches
from tests.support import collect_multiset, collect_tables, sizes


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a factory that creates run 1 on a warehouse containing the given tables."""
    return lambda **tables: Run(
        Warehouse(FrameSource(spark, tables), str(tmp_path / "warehouse")), 1
    )


def test_hold_retains_held_rows_and_parents_but_not_siblings(
    chain, catalogue, warehouse
):
    run = Run(warehouse, 1, read_back=True)
    seed = Seed.equals(chain, "customers", "name", "Ada")
    blocked = policies.archive_with_holds(
        run, catalogue, seed, Seed.equals(chain, "details", "product", "b")
    )
    assert sizes(blocked) == {"customers": 1, "orders": 1, "details": 1}
    assert sizes(run.archive) == {"customers": 0, "orders": 1, "details": 2}


def test_expiring_partition_does_not_rewrite_other_partitions(catalogue, warehouse):
    run = Run(warehouse, 1)
    policies.archive_aged(run, catalogue, "orders", "placed", date(2021, 1, 1), "year")
    assert collect_multiset(run.archive["details"].select("product", "year")) == {
        ("a", 2019): 2,
        ("b", 2020): 1,
    }
    parts = run.archive.parts("details")
    assert upkeep.expire_partitions(run.archive, "year", below=2020) == {
        "orders": 1,
        "details": 2,
    }
    assert sizes(run.archive) == {"orders": 1, "details": 1}
    assert run.archive.parts("details") == parts
    assert ["year=2019" in path for path in run.archive.superseded()] == [True, True]
    assert restore_run(run) == {"orders": 1, "details": 1}


def test_archive_hierarchy_terminates_on_cycle(frame, run_on):
    accounts_df = frame(
        "id int, parent int", (1, 3), (2, 1), (3, 2), (3, None), (4, 4), (5, None)
    )
    run = run_on(accounts=accounts_df)
    root_seed = Seed.equals(run.live, "accounts", "id", 1)
    hierarchy_df = policies.archive_hierarchy(
        run, Catalogue([]), root_seed, "id", "parent"
    )
    assert dict(hierarchy_df.collect()) == {1: 0, 2: 1, 3: 2}
    assert set(collect_multiset(run.live["accounts"])) == {(4, 4), (5, None)}


def test_batch_assignment_matches_cumulative_sum(spark, configure):
    weights_df = spark.range(5000, numPartitions=4).withColumn(
        "weight", F.col("id") % 7 * F.col("id") + 1
    )
    *prefix_sums, total = accumulate(
        (key % 7 * key + 1 for key in range(5000)), initial=0
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    batches = dict(assign_batches(weights_df, "id", 5).drop("weight").collect())
    assert batches == {
        key: 1 + 5 * prefix_sum // total for key, prefix_sum in enumerate(prefix_sums)
    }


def test_paused_batches_resume_from_stored_plan(chain, catalogue, warehouse):
    def pause_in_second_batch(step, table):
        if warehouse.live.version == 1:
            raise RunPaused()

    job_args = catalogue, Seed("customers"), catalogue.relations[0], 2
    with pytest.raises(RunPaused):
        policies.archive_in_batches(
            Run(warehouse, 1, on_step=pause_in_second_batch), *job_args
        )
    run = Run(Warehouse(chain, warehouse.root), 1)
    policies.archive_in_batches(run, *job_args)
    batches_df = run.archive["customers"].select("customerid", "run_id")
    assert sorted(batches_df.collect()) == [(1, 1), (2, 1), (3, 2), (4, 2)]
    assert sizes(run.live) == {"customers": 0, "orders": 2, "details": 1}


def test_late_arriving_children_are_archived_and_restored_with_parent_run(
    frame, chain, catalogue, warehouse
):
    first_run = Run(warehouse, 1)
    archive_cascade(first_run, catalogue, Seed.equals(chain, "orders", "orderid", 10))
    late_df = frame("orderid bigint, product string", (10, "late"), (11, "fine"))
    warehouse.live.publish({"details": warehouse.live.stage_append("details", late_df)})
    for run_id, expected_count in ((2, 1), (3, 0)):
        sweep_args = (
            Run(warehouse, run_id),
            catalogue.relations,
            "orders",
            first_run.archive["orders"],
        )
        assert (
            sweeps.archive_late_children(*sweep_args)["details"].n_archived
            == expected_count
        )
    restore_run(first_run, catalogue.relations)
    assert collect_multiset(warehouse.live["details"]) == collect_multiset(
        chain["details"].union(late_df)
    )
    assert first_run.archive["details"].isEmpty()


def test_extract_includes_parents_but_not_siblings(spark, chain, catalogue, tmp_path):
    store = TableStore(spark, str(tmp_path))
    order_seed = Seed.equals(chain, "orders", "orderid", 10)
    extracts.extract_with_parents(chain, catalogue.relations, order_seed, store)
    flags = {
        table: collect_multiset(df.select(extracts.IN_CASCADE))
        for table, df in store.items()
    }
    assert flags == {
        "customers": {(False,): 1},
        "orders": {(True,): 1},
        "details": {(True,): 2},
    }


def test_export_includes_full_rows_and_rejects_oversized_documents(
    chain, catalogue, tmp_path
):
    export_args = chain, catalogue.relations, Seed("customers"), "customerid"
    exported_df = export.export_documents(
        *export_args, str(tmp_path / "whole"), {"ids": ("orders", "orderid")}
    )
    jsonl = "".join(path.read_text() for path in (tmp_path / "whole").glob("part-*"))
    documents = {
        record["customerid"]: record["document"]
        for record in map(json.loads, jsonl.splitlines())
    }
    assert documents[1]["customers"][0]["consents"] == {"mail": "yes", "calls": None}
    placed = "2021-01-01T00:00:00.000000"
    expected_order = {
        "orderid": 12,
        "customerid": 2,
        "total": None,
        "placed": placed,
        "receipt": None,
    }
    assert documents[2]["orders"] == [expected_order]
    assert [
        len(documents[1][table]) for table in ("customers", "orders", "details")
    ] == [1, 2, 3]
    assert exported_df.filter("customerid = 1").drop("document").collect() == [
        (1, 6, [10, 11])
    ]

    with pytest.raises(InvalidCall, match="too many for a document"):
        export.export_documents(*export_args, str(tmp_path / "refused"), max_bytes=150)
    assert not (tmp_path / "refused").exists()


def test_merge_into_archive_is_idempotent(spark, frame, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.put(
        "t",
        frame("id int, v string, run_id bigint", (1, "a", 1), (1, "b", 2), (2, "c", 1)),
    )
    incoming_df = frame(
        "id int, seen int, v string, tags map<string, int>",
        (2, None, "z", None),
        (2, 1, None, [("x", 1)]),
        (3, 1, "d", None),
    )
    actions_df = upkeep.merge_into_archive(
        archive, "t", incoming_df, 3, "id", ["seen"], ["run_id"]
    )
    assert dict(actions_df.collect()) == {1: "kept", 2: "updated", 3: "inserted"}
    merged_rows = collect_multiset(archive["t"])
    assert {row[:3] for row in merged_rows} == {(1, "b", 2), (2, None, 3), (3, "d", 3)}
    upkeep.merge_into_archive(archive, "t", incoming_df, 4, "id", ["seen"], ["run_id"])
    assert collect_multiset(archive["t"]) == merged_rows


def test_compacted_archive_supports_purge_and_restore(chain, catalogue, warehouse):
    for run_id, product in enumerate("abc", start=1):
        archive_cascade(
            Run(warehouse, run_id),
            catalogue,
            Seed.equals(chain, "details", "product", product),
        )
    archive = warehouse.archive("archive")
    tables_before = collect_tables(archive)
    assert upkeep.compact_archive(archive, "details", sort_by=["orderid"]) == (3, 1)
    assert not list(archive.superseded())
    assert (
        collect_tables(archive) == tables_before and len(archive.parts("details")) == 1
    )
    upkeep.purge_archive(archive, Seed.equals(archive, "details", "orderid", 12))
    restore_run(Run(warehouse, 1))
    assert archive["details"].collect() == [(11, "b", 2)]


def test_maintenance_is_rejected_while_run_is_paused(chain, catalogue, warehouse):
    def pause(step, table):
        raise RunPaused()

    seed = Seed.equals(chain, "customers", "customernumber", 181)
    with pytest.raises(RunPaused):
        archive_cascade(Run(warehouse, 1, on_step=pause), catalogue, seed)
    archive = Archive(warehouse.spark, warehouse.archive("archive").root)
    for job in (
        lambda: upkeep.compact_archive(archive, "details"),
        lambda: upkeep.purge_archive(archive, Seed("details")),
        lambda: upkeep.expire_partitions(archive, "year", below=2020),
        lambda: upkeep.merge_into_archive(
            archive, "details", chain["details"], 2, "orderid", [], []
        ),
    ):
        with pytest.raises(InvalidCall, match="run 1 has not finished"):
            job()
    archive_cascade(Run(warehouse, 1), catalogue, seed)
    upkeep.compact_archive(archive, "details")
    assert archive["details"].count() == 3


def test_purged_rows_stay_purged_when_another_run_is_removed(spark, frame, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.put("t", frame("id int, run_id bigint", (1, 1), (2, 2)))
    archive.add("t", frame("id int", (3,), (4,)), 3)
    upkeep.purge_archive(archive, Seed.equals(archive, "t", "id", 3))
    assert len(list(archive.superseded())) == 1
    archive.remove_run(1, ["t"])
    assert sorted(archive["t"].collect()) == [(2, 2), (4, 3)]


@pytest.fixture
def old_run(frame, run_on):
    run = run_on(
        orders=frame("id int, owner int, channel string", (1, 7, "web"))
    ).following(100)
    archived_rows = [(1, 7, 1), (2, 7, 1), (2, 7, 2), (2, 8, 3), (3, 8, 2), (4, 8, 4)]
    run.archive.put("old", frame("id int, owner int, run_id bigint", *archived_rows))
    return run


def test_restore_records_skips_live_records_and_is_idempotent(old_run):
    seed = Seed.equals(old_run.archive, "old", "owner", 7)
    for run in (old_run, old_run, old_run.following()):
        restore.restore_records(run, seed, "orders", "id", ["run_id"])
        assert collect_multiset(run.live["orders"]) == {
            (1, 7, "web"): 1,
            (2, 7, None): 1,
        }
        assert sorted(run.archive["old"].collect()) == [
            (1, 7, 1),
            (2, 8, 3),
            (3, 8, 2),
            (4, 8, 4),
        ]


def test_rollback_of_unfinished_runs_loses_no_records(frame, old_run):
    log_df = frame(
        "runid bigint, logmessage string",
        (1, "finished "),
        (2, None),
        (3, "finished"),
        (None, "x"),
    )
    for _ in range(2):
        actions_df = restore.roll_back_unfinished(
            old_run, log_df, "orders", "old", "id"
        )
    assert sorted(
        actions_df.select("id", "n_withdrawn", "run_id", "action").collect()
    ) == [
        (1, 1, 1, "still_live"),
        (2, 2, 2, "still_archived"),
        (3, 1, 2, "restored"),
    ]
    assert sorted(old_run.live["orders"].select("id").collect()) == [(1,), (3,)]
    assert sorted(old_run.archive["old"].collect()) == [(2, 8, 3), (4, 8, 4)]
    assert old_run.warehouse.log.read().count() == 2


def test_dormant_seed_ignores_null_timestamps(frame):
    old_ts = datetime(2020, 1, 1)
    recent_ts = datetime(2022, 1, 1)
    tables = {
        "people": frame(
            "id int, created timestamp_ntz",
            (1, old_ts),
            (1, recent_ts),
            (2, old_ts),
            (3, None),
            (4, old_ts),
        ),
        "visits": frame(
            "id int, at timestamp_ntz",
            (1, None),
            (1, old_ts),
            (2, recent_ts),
            (None, recent_ts),
        ),
    }
    seed = policies.build_dormant_seed(
        tables, "people", "id", "created", {"visits": "at"}, recent_ts.date()
    )
    assert sorted(seed_rows(tables, seed).collect()) == [(1, old_ts), (4, old_ts)]
