from datetime import date, datetime

from kinfold import Relation, orphan_rows, reconcile
from kinfold.operators.history import monthly_record_counts
from kinfold.operators.integrity import orphan_report, newly_orphaned_report
from kinfold.operators.profiling import relation_profile
from tests.support import collect_multiset


def test_null_foreign_key_is_not_reported_as_orphan(chain, catalogue):
    assert [
        row.orderid for row in orphan_rows(chain, catalogue.relations[0]).collect()
    ] == [14]
    assert orphan_report(chain, catalogue.relations).collect() == [(1, 99, "orders", 1)]
    assert orphan_report(chain, []).isEmpty()


def test_mixed_type_keys_are_reported_as_strings(chain, catalogue):
    composite = Relation(
        "customers", ("customerid", "name"), "details", ("orderid", "product"), 3
    )
    report_df = orphan_report(chain, [*catalogue.relations, composite])
    assert {(1, "99", "orders", 1), (3, '["10","a"]', "details", 2)} < set(
        collect_multiset(report_df)
    )


def test_row_is_newly_orphaned_only_when_last_parent_is_removed(frame):
    removed = {"p": frame("k int", (1,), (2,), (None,))}
    retained = {
        "p": frame("k int", (2,)),
        "c": frame("k int", (1,), (1,), (2,), (3,), (None,)),
    }
    assert newly_orphaned_report(
        removed, retained, [Relation.on("p", "c", "k")]
    ).collect() == [(0, 1, "c", 2)]


def test_reconcile_detects_missing_duplicated_and_modified_rows(frame):
    schema = "n_before int, tags array<map<string, int>>"
    original_row = (1, [[("a", 1), ("b", None)]])
    reordered_row = (1, [[("b", None), ("a", 1)]])
    before_df = frame(schema, original_row, (2, None), (2, None), (3, None), (None, []))
    archived_df = frame(schema, reordered_row, (3, None))
    retained_df = frame(schema, (2, None), (3, None), (3, None), (None, None))
    assert reconcile(before_df, archived_df, retained_df).collect() == [(5, 2, 4, 2, 3)]
    assert reconcile(*[frame(schema)] * 3).collect() == [(0, 0, 0, 0, 0)]


def test_relation_profile_handles_empty_tables(frame):
    tables = {"p": frame("k int"), "c": frame("k int")}
    assert relation_profile(tables, [Relation.on("p", "c", "k")]).collect() == [
        (0,) * 9
    ]


def test_monthly_counts_include_records_from_month_after_creation(frame):
    lifetimes_df = frame(
        "placed_at timestamp_ntz, left_at timestamp_ntz",
        (datetime(2001, 1, 1), None),
        (datetime(2020, 1, 1), datetime(2020, 2, 1)),
        (datetime(2020, 1, 31, 23, 59), datetime(2019, 1, 1)),
        (None, datetime(2019, 1, 1)),
        (datetime(2030, 1, 1), None),
    )
    monthly_counts = sorted(
        monthly_record_counts(
            lifetimes_df, date(2020, 1, 1), date(2020, 3, 1)
        ).collect()
    )
    assert [(row.as_of.month, *row[1:]) for row in monthly_counts] == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 2),
    ]
