from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kinfold import (
    Catalogue,
    FolderSource,
    FrameSource,
    InvalidCall,
    Layout,
    Relation,
    Run,
    RunPaused,
    Seed,
    VerificationError,
    Warehouse,
    archive_cascade,
    archive_schema,
    archive_table,
    restore_run,
)
from kinfold.jobs.restore import find_restore_conflicts
from tests.support import (
    CHAIN_TABLES,
    collect_multiset,
    collect_tables,
    sizes,
    write_tables,
)

ARCHIVE_ARGS = ("customers", "customernumber", "181")
ARCHIVED_COUNTS = {"customers": 1, "orders": 2, "details": 3}
REMAINING_COUNTS = {"customers": 3, "orders": 3, "details": 2}


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.source, warehouse.root)


def count_log_events(warehouse):
    return Counter(row.event for row in warehouse.log.read().collect())


def make_failing_callback(error, *failing_step):
    def on_step(*step):
        if step == failing_step:
            raise error

    return on_step


def test_archive_and_restore_round_trip(chain, catalogue, warehouse):
    outcomes = archive_schema(
        warehouse, catalogue, "", *ARCHIVE_ARGS, "Vault", run_id=1, prefix="old_"
    )
    assert {
        table: outcome.n_archived for table, outcome in outcomes.items()
    } == ARCHIVED_COUNTS
    archived = collect_tables(warehouse.archive("vault"), "run_id")
    live = collect_tables(warehouse.live)
    assert {
        table: archived[f"old_{table}"] + live[table] for table in chain
    } == collect_tables(chain)

    for expected_counts in (ARCHIVED_COUNTS, {}):
        run = Run(reopen_warehouse(warehouse), 1, "vault")
        assert restore_run(run, catalogue.relations) == expected_counts
        assert collect_tables(run.live) == collect_tables(chain) and not any(
            sizes(run.archive).values()
        )
    assert all(run.live[table].dtypes == chain[table].dtypes for table in chain)


def test_premature_or_interrupted_restore_does_not_lose_or_duplicate_rows(
    chain, catalogue, warehouse, monkeypatch
):
    run = Run(warehouse, 2)
    archive_cascade(
        Run(warehouse, 1), catalogue, Seed.equals(chain, "details", "product", "none")
    )
    assert restore_run(run) == {}
    archive_cascade(run, catalogue, Seed.equals(chain, "details", "product", "a"))
    monkeypatch.setattr(run.archive, "remove_run", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        restore_run(run)

    run = Run(reopen_warehouse(warehouse), 2)
    restore_run(run)
    assert (
        collect_multiset(run.live["details"]) == collect_multiset(chain["details"])
        and run.archive["details"].isEmpty()
    )


def test_copies_children_first_and_deletes_only_after_copying(
    chain, catalogue, warehouse
):
    steps = []
    run = Run(
        warehouse,
        1,
        on_step=lambda *step: steps.append((*step, warehouse.live.version)),
    )
    archive_cascade(
        run, catalogue, Seed.equals(chain, *ARCHIVE_ARGS), check_orphans=True
    )
    assert steps[:3] == [
        ("copied", table, 0) for table in ("details", "orders", "customers")
    ]
    assert [(step, version) for step, _, version in steps[3:]] == [("stored", 0)] * 3


def test_delete_skips_archiving_and_logs_unreachable_tables(catalogue, warehouse):
    outcomes = archive_schema(
        warehouse, catalogue, "delete", "orders", "orderid", 10, "vault", run_id=1
    )
    assert {table: outcome.n_deleted for table, outcome in outcomes.items()} == {
        "details": 2,
        "orders": 1,
    }
    assert sizes(warehouse.live) == {"customers": 4, "orders": 4, "details": 3}
    assert not warehouse.archive("vault") and warehouse.live.reads_base("customers")
    assert count_log_events(warehouse) == {"no_path": 1, "deleted": 2, "finished": 1}


def test_seed_without_matches_does_not_rewrite_tables(chain, catalogue, warehouse):
    archive_schema(
        warehouse, catalogue, None, "customers", "name", "nobody", "vault", run_id=1
    )
    assert all(warehouse.live.reads_base(table) for table in chain)
    assert warehouse.archive("vault")["orders"].columns == [
        *chain["orders"].columns,
        "run_id",
    ]


@pytest.mark.parametrize(
    "call",
    [
        ("truncate", *ARCHIVE_ARGS, "vault"),
        ("archive", "customers", "customernumber", "181 OR 1=1", "vault"),
        ("archive", "nowhere", "customernumber", "181", "vault"),
        ("archive", *ARCHIVE_ARGS, "../vault"),
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    catalogue, warehouse, tmp_path, call
):
    with pytest.raises(InvalidCall):
        archive_schema(warehouse, catalogue, *call, run_id=1)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "moment", [("copied", "details"), ("copied", "customers"), ("stored", "orders")]
)
def test_paused_run_resumes_without_recopying(chain, catalogue, warehouse, moment):
    seed = Seed.equals(chain, *ARCHIVE_ARGS)
    with pytest.raises(RunPaused):
        archive_cascade(
            Run(warehouse, 1, on_step=make_failing_callback(RunPaused(), *moment)),
            catalogue,
            seed,
        )
    original_part = warehouse.archive("archive").part_of("details", 1)
    assert reopen_warehouse(warehouse).live.version == 0
    with pytest.raises(InvalidCall):
        restore_run(Run(reopen_warehouse(warehouse), 1))

    for _ in range(2):
        run = Run(reopen_warehouse(warehouse), 1)
        archive_cascade(run, catalogue, seed)
    assert (sizes(run.archive), sizes(run.live)) == (ARCHIVED_COUNTS, REMAINING_COUNTS)
    assert run.archive.part_of("details", 1) == original_part
    assert count_log_events(run.warehouse) == {"archived": 3, "finished": 1}


def test_resumed_run_discards_copies_invalidated_by_another_run(
    chain, catalogue, warehouse
):
    seed = Seed.equals(chain, *ARCHIVE_ARGS)
    pause_callback = make_failing_callback(RunPaused(), "copied", "details")
    with pytest.raises(RunPaused):
        archive_cascade(Run(warehouse, 1, on_step=pause_callback), catalogue, seed)
    archive_cascade(
        Run(warehouse, 2), catalogue, Seed.equals(chain, "orders", "orderid", 10)
    )
    archive_cascade(Run(warehouse, 1), catalogue, seed)
    assert collect_multiset(warehouse.archive("archive")["details"]) == {
        (10, "a", 2): 2,
        (11, "b", 1): 1,
    }
    assert find_restore_conflicts(Run(warehouse, 2), catalogue.relations).collect() == [
        (1, 1, 1, 1)
    ]
    assert find_restore_conflicts(Run(warehouse, 1), catalogue.relations).isEmpty()


def test_run_id_cannot_be_reused_with_different_arguments(chain, catalogue, warehouse):
    archive_cascade(
        Run(warehouse, 1), catalogue, Seed.equals(chain, "details", "product", "a")
    )
    with pytest.raises(InvalidCall):
        archive_cascade(
            Run(warehouse, 1), catalogue, Seed.equals(chain, "details", "product", "b")
        )


def test_failed_archive_is_rolled_back_logged_and_retryable(
    chain, catalogue, warehouse
):
    job_args = (
        Seed.equals(chain, *ARCHIVE_ARGS),
        catalogue.relations,
        "details",
        "old_details",
    )
    failing_callback = make_failing_callback(OSError("disk full"), "stored", "details")
    with pytest.raises(OSError):
        archive_table(Run(warehouse, 1, on_step=failing_callback), *job_args)
    reopened = reopen_warehouse(warehouse)
    assert collect_tables(reopened.live) == collect_tables(chain) and sizes(
        reopened.archive("archive")
    ) == {"old_details": 0}
    assert not list(reopened.superseded())
    assert "disk full" in reopened.log.read().first().message

    assert archive_table(Run(reopened, 1), *job_args).n_archived == 3
    assert sizes(reopened.live) == {"customers": 4, "orders": 5, "details": 2}
    assert count_log_events(reopened) == {"failed": 1, "archived": 1, "finished": 1}


@pytest.mark.parametrize("fault", ["lose", "alter"])
def test_corrupted_split_is_not_published(
    chain, catalogue, warehouse, fault, monkeypatch
):
    original_write = Layout.write

    def write_corrupted(layout, df, path, first_by=()):
        corrupted_df = df.dropna() if fault == "lose" else df.fillna(0)
        original_write(layout, corrupted_df if first_by else df, path, first_by)

    monkeypatch.setattr(Layout, "write", write_corrupted)
    run = Run(warehouse, 1, read_back=fault == "alter")
    with pytest.raises(VerificationError):
        archive_cascade(run, catalogue, Seed.equals(chain, "details", "product", "a"))
    assert not run.is_published() and sizes(run.archive) == {"details": 0}


@pytest.mark.parametrize("operation", ["archive", "delete"])
def test_only_files_with_selected_rows_are_rewritten(
    spark, catalogue, tmp_path, operation
):
    for table in ARCHIVED_COUNTS:
        schema, rows = CHAIN_TABLES[table]
        write_tables(
            tmp_path / "in put" / table,
            {f"row{i}": (schema, [row]) for i, row in enumerate(rows)},
        )
    source = FolderSource(spark, str(tmp_path / "in put"))
    warehouse = Warehouse(source, str(tmp_path / "warehouse"))

    archive_schema(warehouse, catalogue, operation, *ARCHIVE_ARGS, "vault", run_id=1)
    assert sizes(reopen_warehouse(warehouse).live) == REMAINING_COUNTS
    assert (
        Counter(Path(path).parent.name for path in warehouse.superseded())
        == ARCHIVED_COUNTS
    )
    archive_schema(
        warehouse, catalogue, operation, "customers", "name", "Lee", "vault", run_id=2
    )
    assert sizes(warehouse.live) == {**REMAINING_COUNTS, "customers": 2}
    assert len(list(warehouse.superseded())) == sum(ARCHIVED_COUNTS.values()) + 1
    assert sizes(source) == {"customers": 4, "orders": 5, "details": 5}

    (tmp_path / "alias").symlink_to(tmp_path / "in put")
    with pytest.raises(InvalidCall):
        Warehouse(FolderSource(spark, str(tmp_path / "alias")), warehouse.root).live[
            "orders"
        ]


def test_successive_runs_skip_unaffected_files_and_keep_pointer_size_constant(
    spark, tmp_path
):
    write_tables(
        tmp_path / "in" / "t",
        {f"f{n}": ("id int", [(n,), (100 + n,)]) for n in range(8)},
    )
    warehouse = Warehouse(
        FolderSource(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    for run_id in range(4):
        archive_cascade(
            Run(warehouse, run_id),
            Catalogue([]),
            Seed.equals(warehouse.live, "t", "id", run_id),
        )
    assert [part.n_rows for part in warehouse.live.parts("t")] == [1] * 4
    assert sorted(Path(path).stem for path in warehouse.superseded()) == [
        "f0",
        "f1",
        "f2",
        "f3",
    ]
    assert reopen_warehouse(warehouse).live["t"].count() == 12
    for store in ("live", "archives/archive"):
        pointer_files = sorted((tmp_path / "out" / store / "_pointers").glob("0*"))
        assert pointer_files[-1].stat().st_size == pointer_files[1].stat().st_size


def test_table_is_joined_to_key_set_only_once(spark, no_broadcast, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: rows_scanned.add(1) or key, "bigint")
    tables = {
        "parents": spark.range(1000),
        "children": spark.range(1000).withColumn("payload", counting_udf("id")),
    }
    run = Run(Warehouse(FrameSource(spark, tables), str(tmp_path)), 1, read_back=True)
    catalogue = Catalogue([Relation.on("parents", "children", "id")])
    assert (
        archive_cascade(run, catalogue, Seed("parents", F.col("id") < 500))[
            "children"
        ].n_archived
        == 500
    )
    assert rows_scanned.value == 1000


def test_run_id_cannot_be_reused_with_different_key_list(
    frame, chain, catalogue, warehouse
):
    def delete_customers(*customer_numbers):
        seed = Seed.among(
            chain, "customers", frame("customernumber bigint", *zip(customer_numbers))
        )
        return archive_cascade(Run(warehouse, 1), catalogue, seed, operation="delete")

    assert delete_customers(181) == delete_customers(181, 181, None)
    with pytest.raises(InvalidCall):
        delete_customers(182)
