from datetime import date, datetime, timedelta
from itertools import count

import pytest

from kinfold import Run, TableStore
from kinfold.operators.requests import REQUEST_SCHEMA
from kinfold.sources.keyed import KeyedTable
from kinfold.streaming import children, monitors
from kinfold.streaming.distances import maintain_shortest_distances
from kinfold.streaming.inbox import run_available_now, read_inbox, upsert_changes
from kinfold.streaming.requests import process_requests
from tests.support import (
    collect_multiset,
    make_cascade_request,
    brute_force_distances,
    sizes,
    write_tables,
)

LOG_MESSAGE_SCHEMA = (
    "logid bigint, runid bigint, loggedat timestamp_ntz, logmessage string"
)
EDGE_SCHEMA = "src string, dst string, cost int"
NOON = datetime(2024, 3, 3, 12)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a batch to each of a job's inboxes and runs the job on all available input."""
    file_ids = count()

    def run(job, *batches):
        streams = []
        for index, (schema, *rows) in enumerate(batches):
            inbox = write_tables(
                tmp_path / f"inbox{index}", {f"file{next(file_ids)}": (schema, rows)}
            )
            streams.append(read_inbox(spark, inbox, schema))
        run_available_now(job(*streams), str(tmp_path / "checkpoint"))

    return run


def test_run_status_deduplicates_redelivered_messages(deliver, store):
    status = KeyedTable(store, "status", ["runid"])

    def job(messages):
        return upsert_changes(monitors.aggregate_run_status(messages), status)

    copy_message = (2, 1, NOON, "copied table=t rows=5 ms=1")
    deliver(
        job,
        (
            LOG_MESSAGE_SCHEMA,
            copy_message,
            (3, 1, None, "failed code=7 x"),
            (4, None, NOON, "finished"),
        ),
    )
    assert status.read().collect() == [(1, 2, NOON, NOON, None, 5, 0, "failed")]
    assert "RocksDB" in store.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    started_at = datetime(2019, 1, 1)
    deliver(
        job,
        (
            LOG_MESSAGE_SCHEMA,
            copy_message,
            (1, 1, started_at, "started master=m"),
            (5, 1, NOON, "finished"),
        ),
    )
    assert status.read().collect() == [(1, 4, started_at, NOON, "m", 5, 0, "finished")]


def test_late_warning_updates_its_event_time_week(deliver, store):
    weekly_warnings = KeyedTable(
        store, "weeks", ["week_start", "master_table", "table_name"]
    )

    def job(messages):
        return upsert_changes(
            monitors.count_weekly_path_warnings(messages), weekly_warnings
        )

    warning = "no path from=a to=b"
    monday = datetime(2024, 3, 4)
    deliver(
        job,
        (
            LOG_MESSAGE_SCHEMA,
            (1, 1, monday, warning),
            (2, 1, NOON, warning),
            (3, 1, None, warning),
        ),
    )
    deliver(
        job,
        (LOG_MESSAGE_SCHEMA, (4, None, monday - timedelta(microseconds=1), warning)),
    )
    counts = dict(weekly_warnings.read().select("week_start", "n_warnings").collect())
    assert counts == {date(2024, 2, 26): 2, date(2024, 3, 4): 1}


def test_inventory_counts_distinct_values_across_batches(deliver, store):
    inventory = KeyedTable(store, "owners", ["owner"])

    def job(archived_rows):
        return upsert_changes(
            monitors.aggregate_archive_inventory(
                archived_rows, "owner", "at", n_ids="id"
            ),
            inventory,
        )

    schema = "owner int, id int, at timestamp_ntz"
    deliver(job, (schema, (1, 1, None), (1, 1, None), (None, 1, NOON)))
    deliver(job, (schema, (1, 1, NOON), (1, 2, None), (1, None, None)))
    assert inventory.read().collect() == [(1, 5, 2, NOON, NOON)]


def test_late_parent_clears_orphan_flags_within_one_day_inclusive(deliver, store):
    def job(lines, orders):
        return children.monitor_orphans(lines, orders, "id", "at", store)

    schema = "id int, at timestamp_ntz"
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    non_orphans = [(1, NOON - day), (1, NOON + day), (1, NOON), (1, None), (None, NOON)]
    orphans = [(1, NOON - day - microsecond), (1, NOON + day + microsecond), (2, NOON)]
    deliver(job, (schema, *non_orphans, *orphans), (schema, (2, None)))
    assert children.read_flagged_orphans(store).count() == 6
    deliver(job, (schema,), (schema, (1, NOON), (1, NOON)))
    deliver(job, (schema, *non_orphans, *orphans), (schema,))
    assert collect_multiset(children.read_flagged_orphans(store)) == dict.fromkeys(
        orphans, 2
    )


def test_batch_replay_after_crash_is_idempotent(deliver, store, monkeypatch):
    def job(lines, orders):
        return children.monitor_orphans(lines, orders, "id", "at", store)

    def publish_and_crash(*args):
        TableStore.publish(store, *args)
        raise OSError("lost before the checkpoint was written")

    schema = "id int, at timestamp_ntz"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost before"):
        patch.setattr(store, "publish", publish_and_crash)
        deliver(job, (schema, (1, NOON)), (schema,))
    deliver(job, (schema, (2, NOON)), (schema,))
    assert collect_multiset(children.read_flagged_orphans(store)) == {
        (1, NOON): 1,
        (2, NOON): 1,
    }


def test_distances_match_brute_force_after_every_batch(deliver, store):
    distances = KeyedTable(store, "distances", ["node"], max_parts=2)
    received_edges = []
    for batch in (
        [("b", "c", 1), ("c", "b", 1), ("a", "x", 0)],
        [("a", "b", 9), ("c", "a", 1)],
        [("a", "d", 1), ("d", "b", 1), ("b", "c", 5)],
    ):
        deliver(
            lambda edges: maintain_shortest_distances(edges, "a", distances),
            (EDGE_SCHEMA, *batch),
        )
        received_edges += batch
        assert sorted(distances.read().collect()) == sorted(
            brute_force_distances(received_edges, "a").items()
        )


def test_requests_cascade_to_rows_whose_parents_were_already_removed(
    deliver, frame, catalogue, warehouse
):
    def job(requests):
        return process_requests(requests, Run(warehouse, 1), catalogue.relations)

    orders = warehouse.live["orders"]
    warehouse.live.put("orders", orders.filter("orderid <> 10"))
    delete_request = (
        1,
        None,
        *make_cascade_request(masterkeyval=182, operation="delete"),
    )
    deliver(job, (REQUEST_SCHEMA, delete_request, (2, None, "schema", "{", None)))
    deliver(job, (REQUEST_SCHEMA, delete_request, (3, None, *make_cascade_request())))
    assert sizes(warehouse.live) == {"customers": 2, "orders": 2, "details": 1}
    assert sizes(warehouse.archive("cold")) == {
        "customers": 1,
        "orders": 1,
        "details": 3,
    }
    assert sizes(warehouse.records) == {
        "accepted_requests": 2,
        "quarantined_requests": 1,
    }


def test_requests_leave_no_orphans_among_appended_rows(
    deliver, frame, catalogue, warehouse
):
    live = warehouse.live
    new_rows = {
        "orders": frame("orderid bigint, customerid bigint", (77, 1)),
        "details": frame("orderid bigint", (77,)),
    }
    live.publish(
        {table: live.stage_append(table, df) for table, df in new_rows.items()}
    )
    request_batch = REQUEST_SCHEMA, (1, None, *make_cascade_request())
    deliver(
        lambda requests: process_requests(
            requests, Run(warehouse, 1), catalogue.relations
        ),
        request_batch,
    )
    assert set(collect_multiset(live["details"])) == {(12, "c"), (None, "d")}


def test_small_batch_does_not_rewrite_unaffected_orphan_flags(deliver, store):
    def job(lines, orders):
        return children.monitor_orphans(lines, orders, "id", "at", store)

    schema = "id int, at timestamp_ntz"
    later = NOON + timedelta(days=30)
    deliver(job, (schema, *((n, NOON) for n in range(500))), (schema,))
    deliver(job, (schema, (1, later), (2, later)), (schema,))
    deliver(job, (schema,), (schema, (1, later)))
    assert [part.n_rows for part in store.parts("flagged")] == [500, 2, 1]
    assert children.read_flagged_orphans(store).count() == 501


def test_small_edge_batch_writes_only_changed_distances(
    deliver, store, saved_sizes, monkeypatch
):
    monkeypatch.setattr("kinfold.graph.traversal.WORTH_PICKING", 0)
    distances = KeyedTable(store, "distances", ["node"])

    def job(edges):
        return maintain_shortest_distances(edges, "a", distances)

    deliver(job, (EDGE_SCHEMA, *(("a", f"n{n}", 5) for n in range(500))))
    saved_sizes.clear()
    deliver(job, (EDGE_SCHEMA, ("n1", "new", 1)))
    assert max(saved_sizes) == 1
    assert [part.n_rows for part in store.parts("distances")] == [501, 1]
    assert distances.read().filter("node = 'new'").collect() == [("new", 6)]
