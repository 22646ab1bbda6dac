"""Test approximate and nondeterministic shop jobs against exact results and error bounds."""

import json
import math
from collections import Counter
from datetime import date, datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from kinfold import Relation, Seed, TableStore
from kinfold.learning import dormancy, durations
from kinfold.operators import bloom, sketches
from kinfold.operators.estimates import approx_impact
from kinfold.shop import (
    estimates,
    estimates_sql,
    links,
    links_sql,
    retention,
    retention_sql,
    streams,
    streams_sql,
)
from tests.support import run_sql


def index_by_key(rows, n_key_columns=1):
    result = {
        (row[0] if n_key_columns == 1 else tuple(row[:n_key_columns])): tuple(
            row[n_key_columns:]
        )
        for row in rows
    }
    assert len(result) == len(rows)
    return result


def query_exact_results(data_dir, sql, n_key_columns=1):
    return index_by_key(run_sql(data_dir, sql)[1], n_key_columns)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_impact_estimate_is_within_ten_percent(spark, large):
    exact = query_exact_results(large, estimates_sql.RETAIL_IMPACT)
    actual = index_by_key(estimates.approx_impact(spark, large).collect())
    assert actual.keys() == exact.keys() and actual["products"][1] == 0
    for table, (n_total, n_selected) in exact.items():
        assert actual[table][0] == n_total and is_within_tolerance(
            actual[table][1], n_selected, 0.1, 50
        )


def test_selective_seed_is_resampled_until_estimate_is_accurate(spark):
    tables = {
        "p": spark.range(1000),
        "c": spark.range(200_000).select((F.col("id") % 1000).alias("id")),
    }
    report = approx_impact(
        tables, [Relation.on("p", "c", "id")], Seed("p", F.col("id") == 3)
    )
    assert index_by_key(report.collect()) == {"p": (1000, 1), "c": (200_000, 200)}


def test_key_cardinality_estimates_are_within_tolerance(spark, large):
    exact = query_exact_results(large, estimates_sql.RELATION_KEYS, 3)
    actual = index_by_key(estimates.approx_relation_keys(spark, large).collect(), 3)
    assert actual.keys() == exact.keys()
    for relation, (parents, children, shared) in exact.items():
        assert is_within_tolerance(
            actual[relation][0], parents, 0.05, 5
        ) and is_within_tolerance(actual[relation][1], children, 0.05, 5)
        assert abs(actual[relation][2] - shared) <= max(
            0.1 * max(parents, children), 10
        )


def test_fanout_quantile_rank_error_is_within_half_a_percent(spark, large):
    exact = query_exact_results(large, estimates_sql.SORTED_FANOUTS)
    actual = index_by_key(estimates.approx_fanout_quantiles(spark, large).collect(), 2)
    assert actual.keys() == {(relation, p) for relation in exact for p in (50, 90, 99)}
    for (relation, percentile), (n_keys, fanout) in actual.items():
        (fanouts,) = exact[relation]
        ranks = [n for n, value in enumerate(fanouts, 1) if value == fanout]
        assert n_keys == len(fanouts)
        assert (
            min(abs(rank - n_keys * percentile / 100) for rank in ranks)
            <= 0.005 * n_keys + 1
        )


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, large):
    exact = query_exact_results(large, estimates_sql.CHILDREN_PER_KEY, 2)
    actual = index_by_key(estimates.approx_hot_keys(spark, large).collect(), 2)
    assert (
        actual.keys()
        >= {
            key
            for key, (frequency, total) in exact.items()
            if frequency >= 0.005 * total
        }
        != set()
    )
    for key, (estimate, n_rows) in actual.items():
        frequency, total = exact[key]
        assert (
            n_rows == total
            and frequency >= 0.0025 * total
            and abs(estimate - frequency) <= 0.0025 * total
        )


def test_sketches_handle_empty_tables(frame):
    tables = {"p": frame("k bigint"), "c": frame("k bigint", (None,))}
    relations = [Relation.on("p", "c", "k")]
    assert sketches.approx_relation_keys(tables, relations).collect() == [
        (0, "p", "c", 0, 0, 0)
    ]
    assert sketches.approx_fanout_quantiles(tables, relations).isEmpty()
    assert sketches.approx_hot_keys(tables, relations).isEmpty()


def test_archive_lookup_has_no_false_negatives(spark, large):
    exact = query_exact_results(large, estimates_sql.LINES_PER_ORDER)
    actual = index_by_key(estimates.approx_archive_lookup(spark, large).collect())
    archived = {order for order, (_, is_archived) in exact.items() if is_archived}
    assert archived <= actual.keys() and len(actual) - len(archived) <= 0.01 * (
        len(exact) - len(archived)
    )
    assert all(n_lines == exact[order][0] for order, (n_lines,) in actual.items())


def test_stored_bloom_filter_uses_under_four_bytes_per_key(spark, tmp_path):
    keys = spark.range(200_000)
    bloom_filter = TableStore(spark, str(tmp_path)).put(
        "t", bloom.build_bloom_filter(keys.union(keys), "id")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*")) < 4 * 200_000
    assert bloom.might_contain(bloom_filter, keys, "id").count() == 200_000
    assert bloom.might_contain(
        bloom.build_bloom_filter(spark.range(0), "id"), keys, "id"
    ).isEmpty()


def test_dependant_counts_are_within_tolerance(spark, small):
    exact = query_exact_results(small, links_sql.DEPENDANT_COUNTS)
    actual = index_by_key(links.approx_dependant_counts(spark, small).collect())
    assert actual.keys() == exact.keys()
    for node, (n_children, n_reachable) in exact.items():
        assert actual[node][0] == n_children and is_within_tolerance(
            actual[node][1], n_reachable, 0.15, 2
        )


def test_ten_percent_sample_is_deterministic_and_includes_all_dependants(spark, small):
    exact = query_exact_results(small, retention_sql.ROWS_PER_CUSTOMER)
    first, second = (
        index_by_key(retention.sample_with_dependants(spark, small).collect())
        for _ in range(2)
    )
    assert first == second and first.items() <= exact.items()
    assert abs(len(first) - len(exact) / 10) <= 1.5 * math.sqrt(len(exact)) + 1


def test_each_exported_document_contains_exactly_its_customers_rows(spark, small):
    actual = Counter()
    for customer, n_rows, order_ids, json_text in retention.export_customer_records(
        spark, small
    ).collect():
        document = json.loads(json_text)
        actual.update(
            (customer, t, next(iter(row.values())))
            for t in document
            for row in document[t]
        )
        assert n_rows == sum(map(len, document.values()))
        assert order_ids == sorted(
            {row["orderid"] for row in document["customer_orders"]}
        )
    assert actual == Counter(run_sql(small, retention_sql.EXPORTED_ROWS)[1])


def test_streamed_requests_remove_the_rows_selected_by_the_full_queue(spark, small):
    exact = query_exact_results(small, streams_sql.SERVED_REQUEST_BOUNDS, 4)
    actual = index_by_key(streams.stream_archive_requests(spark, small).collect(), 4)
    assert actual.keys() == exact.keys()
    assert all(
        lower <= actual[totals][0] <= upper for totals, (lower, upper) in exact.items()
    )


def test_duration_predictions_halve_the_median_baseline_error(spark, small):
    copies = run_sql(small, estimates_sql.COPY_DURATIONS)[1]
    actual = index_by_key(estimates.predict_copy_duration(spark, small).collect(), 4)
    assert actual.keys() == {copy[:4] for copy in copies if not copy[4]}
    baseline_ms = median(ms for *_, ms, is_past in copies if is_past)
    errors = [
        (
            abs(math.log1p(predicted) - math.log1p(ms)),
            abs(math.log1p(baseline_ms) - math.log1p(ms)),
        )
        for (*_, ms), (predicted,) in actual.items()
    ]
    assert mean(error for error, _ in errors) <= mean(error for _, error in errors) / 2


@pytest.mark.parametrize(
    "past", [[], [("t", 5, 0)], [("t", n, 10 + n) for n in range(40)]]
)
def test_duration_predictions_are_finite_and_non_negative(frame, past):
    model = durations.fit_durations(
        frame("table_name string, n_rows bigint, ms bigint", *past)
    )
    planned = frame(
        "table_name string, n_rows bigint", ("unseen", 0), ("t", 999_999_999)
    )
    predicted = [
        row.predicted_ms
        for row in durations.predict_durations(model, planned).collect()
    ]
    assert len(predicted) == 2 and all(0 <= ms < math.inf for ms in predicted)


def test_dormant_customers_score_higher_than_active_customers(spark, small):
    actual = index_by_key(estimates.predict_dormancy(spark, small).collect(), 4)
    assert (
        actual.keys()
        == query_exact_results(small, estimates_sql.CUSTOMER_DORMANCY, 4).keys()
    )
    dormant, active = (
        [s for row, (s,) in actual.items() if row[3] == is_dormant]
        for is_dormant in (True, False)
    )
    assert 0 <= min(active) and max(dormant) <= 1
    assert mean((d > a) + (d == a) / 2 for d in dormant for a in active) >= 0.75


def test_future_events_do_not_leak_into_scores_even_without_history(frame):
    schema = "owner int, at timestamp_ntz"
    as_of = date(2024, 1, 1)
    past_events = [(1, datetime(2023, 12, 31, 23, 59)), (2, datetime(2023, 6, 1))]
    scores = []
    for events in (
        frame(schema, *past_events),
        frame(schema, *past_events, (1, datetime(2024, 1, 1))),
    ):
        model = dormancy.fit_dormancy(events, as_of)
        scored = dormancy.score_dormancy(
            model, dormancy.build_activity_features(events, as_of)
        )
        scores.append(sorted(scored.select("owner", "n_events", "score").collect()))
    assert scores[0] == scores[1] and len(scores[0]) == 2


def test_suggest_relations_finds_foreign_keys_and_ignores_spurious_overlaps(
    spark, large
):
    actual = {
        (row.tablename, *row.columnname, row.referredtablename, *row.referredcolumnname)
        for row in estimates.suggest_relations(spark, large).collect()
    }
    expected = {
        ("customers", "customerid", "archived_orders", "customerid"),
        ("customers", "customernumber", "key_lists", "keyvalue"),
        ("orderdetails", "linenumber", "orderid", "refunds", "linenumber", "orderid"),
    }
    assert expected <= actual and len(actual) <= 2 * len(expected)
    assert not {"runid", "productid", "quantity"} & {
        suggestion[-1] for suggestion in actual
    }
