"""Tests for request validation and execution. All requests are synthetic, and many are deliberately invalid."""

import json

import pytest
from pyspark.sql import functions as F

from kinfold import (
    FrameSource,
    InvalidCall,
    Relation,
    Run,
    Seed,
    Warehouse,
    restore_run,
)
from kinfold.functions.names import to_storage_name
from kinfold.jobs.requests import (
    apply_requests,
    apply_structured_requests,
    apply_table_requests,
    store_requests,
)
from kinfold.jobs.upkeep import purge_archive
from kinfold.operators.queue import request_overlap, count_rows_per_request
from kinfold.operators.requests import (
    MAX_TEXT_LENGTH,
    REQUEST_SCHEMA,
    validate_cascade_requests,
    validate_structured_requests,
    validate_table_requests,
)
from tests.support import collect_multiset, make_cascade_request, sizes

ORDERS_JOIN_CONDITION = " AND customers.customerid=orders.customerid"
DETAILS_JOIN_CONDITION = " AND orders.orderid=details.orderid"


def make_table_request(join_path, target_table="details", key_value=181, name="old"):
    source = {
        "masterkeydetails": {
            "keytable": "customers",
            "keycolumn": "customernumber",
            "keyvalue": key_value,
        },
        "archtabledetails": {"tablename": target_table},
        "tablerelationpath": join_path,
    }
    return (
        "table",
        json.dumps(source),
        json.dumps({"schema": "cold", "tablename": name}),
    )


def make_padded_request(length):
    entrypoint, source, target = make_cascade_request()
    return entrypoint, source.ljust(length), target


@pytest.fixture
def queue(frame):
    return lambda *requests: frame(
        REQUEST_SCHEMA, *((i, None, *request) for i, request in enumerate(requests))
    )


def test_cascade_request_validation_reports_first_error(queue, chain):
    cases = [
        (
            "valid",
            make_cascade_request(operation=None, mastertable="CUSTOMERS", extra=[1]),
        ),
        ("valid", make_padded_request(MAX_TEXT_LENGTH)),
        ("too_long", make_padded_request(MAX_TEXT_LENGTH + 1)),
        ("bad_entrypoint", (None, None, None)),
        ("bad_entrypoint", ("Schema", *make_cascade_request()[1:])),
        ("bad_json", ("schema", make_cascade_request()[1], '{"schema": cold}')),
        ("bad_json", ("schema", None, "{}")),
        ("bad_json", ("schema", '{"masterkeyval": ' + "[" * 30_000, "{}")),
        ("bad_operation", make_cascade_request(operation="DELETE", mastertable="")),
        ("missing_field", make_cascade_request(masterkeyval="")),
        ("missing_field", make_cascade_request(schema=None)),
        ("missing_field", make_cascade_request(schema=[])),
        ("long_name", make_cascade_request(mastertable="t" * 101)),
        ("unknown_table", make_cascade_request(mastertable="t" * 100)),
        ("unknown_column", make_cascade_request(masterkeycolumn="address")),
        ("bad_value", make_cascade_request(masterkeyval="181 OR 1=1")),
        ("bad_value", make_cascade_request(masterkeyval="'181'")),
        ("bad_value", make_cascade_request(masterkeyval=-1)),
        ("bad_value", make_cascade_request(masterkeycolumn="name", masterkeyval=True)),
    ]
    validated_df = validate_cascade_requests(
        queue(*(request for _, request in cases), make_table_request("")), chain
    )
    assert [row.status for row in validated_df.orderBy("requestid").collect()] == [
        status for status, _ in cases
    ]


def test_key_values_are_parsed_by_column_type(queue, chain):
    requests_df = queue(
        make_cascade_request(masterkeyval="00181", operation=""),
        make_cascade_request(masterkeycolumn="Name", masterkeyval="'O''Neil'"),
        make_cascade_request(masterkeycolumn="name", masterkeyval=-7),
    )
    validated_df = validate_cascade_requests(requests_df, chain).select(
        "operation", "key_column", "key_value"
    )
    assert validated_df.collect() == [
        ("archive", "customernumber", "181"),
        ("archive", "name", "O'Neil"),
        ("archive", "name", "-7"),
    ]


def test_join_path_must_be_single_chain_of_relations(queue, chain, catalogue):
    cases = [
        (
            [1, 2],
            make_table_request(DETAILS_JOIN_CONDITION + ORDERS_JOIN_CONDITION.upper()),
        ),
        ([1], make_table_request(ORDERS_JOIN_CONDITION, "Orders")),
        ([], make_table_request(None, "customers")),
        (None, make_table_request("", "orders")),
        (None, make_table_request(DETAILS_JOIN_CONDITION)),
        (
            None,
            make_table_request(
                ORDERS_JOIN_CONDITION + DETAILS_JOIN_CONDITION, "orders"
            ),
        ),
        (
            None,
            make_table_request(ORDERS_JOIN_CONDITION + ORDERS_JOIN_CONDITION, "orders"),
        ),
        (
            None,
            make_table_request(
                ORDERS_JOIN_CONDITION + DETAILS_JOIN_CONDITION + " OR 2>1"
            ),
        ),
        (None, make_table_request("1=1" + ORDERS_JOIN_CONDITION, "orders")),
        (
            None,
            make_table_request(" AND orders.customerid=customers.customerid", "orders"),
        ),
        (None, make_table_request(ORDERS_JOIN_CONDITION * 700, "orders")),
    ]
    validated_df = validate_table_requests(
        queue(*(request for _, request in cases)), chain, catalogue.relations
    )
    assert [row.route for row in validated_df.orderBy("requestid").collect()] == [
        route for route, _ in cases
    ]


def test_overlapping_requests_move_rows_once_and_archive_overrides_delete(
    queue, chain, catalogue, warehouse
):
    unsafe_schema = "../Cold Store " * 30
    requests_df = queue(
        make_cascade_request(operation="delete"),
        make_cascade_request(
            mastertable="orders",
            masterkeycolumn="orderid",
            masterkeyval=10,
            schema=unsafe_schema,
        ),
        make_cascade_request(
            mastertable="orders", masterkeycolumn="orderid", masterkeyval="10"
        ),
        make_cascade_request(masterkeyval=999),
        make_cascade_request(operation="truncate"),
    )
    run = Run(warehouse, 1, read_back=True)
    accepted_df, quarantined_df = store_requests(
        run, validate_cascade_requests(requests_df.union(requests_df), chain)
    )
    assert quarantined_df.collect() == [
        (4, "bad_operation", *make_cascade_request(operation="truncate"))
    ]

    overlap_df = request_overlap(chain, catalogue.relations, accepted_df).drop(
        "operation"
    )
    assert sorted(overlap_df.collect()) == [
        (0, 6, 3, 3),
        (1, 3, 0, 3),
        (2, 3, 0, 3),
        (3, 0, 0, 0),
    ]
    for _ in range(2):
        outcomes = apply_requests(run, catalogue.relations, accepted_df)
    row_counts = {table: outcome[1:] for table, outcome in outcomes.items()}
    assert row_counts == {"customers": (0, 1), "orders": (1, 1), "details": (2, 1)}
    assert sizes(run.live) == {"customers": 3, "orders": 3, "details": 2}
    target_archive = warehouse.archive(to_storage_name(unsafe_schema))
    assert collect_multiset(target_archive["details"]) == {
        (10, "a", unsafe_schema, 1): 2
    }

    with pytest.raises(InvalidCall):
        store_requests(
            run, validate_cascade_requests(queue(make_cascade_request()), chain)
        )
    with pytest.raises(InvalidCall):
        apply_requests(run, catalogue.relations, accepted_df.filter("requestid > 0"))

    purge_archive(target_archive, Seed("details"))
    assert restore_run(Run(warehouse, 1, to_storage_name(unsafe_schema))) == {
        "orders": 1
    }


def test_table_request_archives_only_target_table(queue, chain, catalogue, warehouse):
    requests_df = queue(
        make_table_request(
            ORDERS_JOIN_CONDITION + DETAILS_JOIN_CONDITION, name="first"
        ),
        make_table_request(
            DETAILS_JOIN_CONDITION + ORDERS_JOIN_CONDITION, name="second"
        ),
        make_table_request(ORDERS_JOIN_CONDITION, "orders", 182),
    )
    run = Run(warehouse, 1, read_back=True)
    accepted_df = store_requests(
        run, validate_table_requests(requests_df, chain, catalogue.relations)
    ).accepted
    report_df = apply_table_requests(run, catalogue.relations, accepted_df)
    counts_df = report_df.select("requestid", "n_selected", "n_taken")
    assert sorted(counts_df.collect()) == [(0, 3, 3), (1, 3, 0), (2, 1, 1)]
    assert sizes(warehouse.archive("cold")) == {"first": 3, "old": 1}
    assert sizes(run.live) == {"customers": 4, "orders": 4, "details": 2}
    assert restore_run(Run(Warehouse(chain, warehouse.root), 1, "cold")) == {
        "details": 3,
        "orders": 1,
    }


def hop(left, right, left_keys, right_keys=None):
    return {
        "lefttable": left,
        "leftkeys": left_keys,
        "righttable": right,
        "rightkeys": right_keys or left_keys,
    }


def make_structured_request(hops, target_table="b", **overrides):
    source = {
        "sourceschema": "North",
        "masterkeydetails": {"keytable": "a", "keycolumn": "id", "keyvalue": 1},
        "archtabledetails": {"tablename": target_table},
        "tablerelationpath": hops,
    }
    return (
        "table",
        json.dumps(source | overrides),
        json.dumps({"schema": "cold", "tablename": f"old_{target_table}"}),
    )


@pytest.fixture
def pairs(spark, frame):
    schema = "id bigint, x int, y int, note string"
    a_df = frame(schema, (1, 1, 1, ""), (1, 2, 2, ""), (2, 7, 2, ""), (3, 9, 9, ""))
    b_df = frame(schema, (5, 1, 1, ""), (5, 1, 1, ""), (6, 1, 2, ""), (7, None, 1, ""))
    return FrameSource(spark, {"a": a_df, "b": b_df})


def test_structured_request_validation_reports_first_error(queue, pairs):
    cases = [
        ("valid", make_structured_request([hop("A", "b", ["X", "y"])])),
        ("valid", make_structured_request(None, "a")),
        ("valid", (*make_structured_request([], "a", operation="delete")[:2], "{}")),
        ("missing_field", (*make_structured_request([], "a")[:2], "{}")),
        ("bad_json", ("table", "{", "{}")),
        ("bad_operation", make_structured_request([], "a", operation="drop")),
        ("unknown_schema", make_structured_request([], "a", sourceschema="west")),
        ("unequal_keys", make_structured_request([hop("a", "b", ["x", "y"], ["x"])])),
        ("unequal_keys", make_structured_request([hop("a", "b", [])])),
        ("unknown_key", make_structured_request([hop("a", "b", ["x OR 1=1"])])),
        ("unknown_key", make_structured_request([hop("a", "b", ["x"], ["note"])])),
        ("unknown_key", make_structured_request([hop("a", "c", ["x"])], "c")),
        ("bad_path", make_structured_request([hop("b", "a", ["x"])])),
        ("bad_path", make_structured_request([])),
        ("bad_path", make_structured_request(" AND a.x=b.x")),
    ]
    validated_df = validate_structured_requests(
        queue(*(request for _, request in cases)), {"north": pairs}
    )
    assert [row.status for row in validated_df.orderBy("requestid").collect()] == [
        status for status, _ in cases
    ]


def test_structured_requests_apply_to_their_source_schema(queue, pairs, tmp_path):
    north = Warehouse(pairs, str(tmp_path / "north"))
    runs = {
        "north": Run(north, 1),
        "south": Run(Warehouse(pairs, str(tmp_path / "south"), north), 2),
    }
    requests_df = queue(
        make_structured_request([hop("a", "b", ["x"])], operation="delete"),
        make_structured_request([hop("a", "b", ["x", "y"])]),
        make_structured_request(
            [hop("a", "b", ["x"]), hop("b", "a", ["y"])], "a", sourceschema="south"
        ),
    )
    validated_df = validate_structured_requests(requests_df, dict.fromkeys(runs, pairs))
    report_df = apply_structured_requests(
        runs, store_requests(runs["north"], validated_df).accepted
    )
    assert sorted(report_df.collect()) == [(0, 3, 1), (1, 2, 2), (2, 3, 3)]
    assert [sizes(run.live) for run in runs.values()] == [
        {"a": 4, "b": 1},
        {"a": 1, "b": 4},
    ]
    assert sizes(north.archive("cold")) == {"old_a": 3, "old_b": 2}


def test_queue_without_valid_requests_is_noop(queue, chain, catalogue, warehouse):
    first_run = Run(warehouse, 1)
    second_run = Run(warehouse, 2)
    requests_df = queue(("table", "", ""))
    accepted_df = store_requests(
        first_run, validate_cascade_requests(requests_df, chain)
    ).accepted
    assert count_rows_per_request(chain, catalogue.relations, accepted_df).isEmpty()
    apply_requests(first_run, catalogue.relations, accepted_df)
    validated_df = validate_table_requests(requests_df, chain, catalogue.relations)
    accepted_df = store_requests(second_run, validated_df, "table_requests").accepted
    assert apply_table_requests(second_run, catalogue.relations, accepted_df).isEmpty()
    assert sizes(warehouse.live) == sizes(chain)


def test_cyclic_relations_do_not_cascade_back_to_master_table(
    spark, frame, queue, tmp_path
):
    df = frame("id bigint, other bigint", (1, 3), (2, 1), (3, 2))
    tables = FrameSource(spark, {"a": df, "b": df})
    relations = [
        Relation("a", ("id",), "b", ("other",), 1),
        Relation("b", ("id",), "a", ("other",), 2),
    ]
    requests_df = queue(
        *(
            make_cascade_request(mastertable=t, masterkeycolumn="id", masterkeyval=1)
            for t in "ab"
        )
    )
    accepted_df = validate_cascade_requests(requests_df, tables).filter(
        F.col("status") == "valid"
    )
    run = Run(Warehouse(tables, str(tmp_path)), 1)
    apply_requests(run, relations, accepted_df)
    assert run.live["a"].collect() == run.live["b"].collect() == [(3, 2)]
