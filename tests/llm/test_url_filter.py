"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from kinfold.llm.corpus import URL_RULES
from kinfold.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    compute_host_ranks,
    classify_urls,
    apply_url_rules,
)
from tests.support import get_query_plan

PAGE_SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "http://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "x://example.com/EN/?u=a://b": ("example.com", "/EN/", "com/", ALLOW),
        "http://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", BLOCK),
        "http://a.com?x=/y": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_url_rules(frame("url string", *zip(cases)), URL_RULES)
    assert {row.url: row[1:] for row in result_df.collect()} == cases


def test_ranks_solve_the_pagerank_equations(frame):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3)]
    adjacency = np.zeros((5, 5))
    adjacency[tuple(zip(*edges))] = 1

    def solve_pagerank(matrix, seed):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(np.eye(5) - 0.4 * transition_matrix.T, np.eye(5)[seed])

    seeds_df = frame("host int, trusted boolean", (0, True), (3, False), (3, False))
    ranks_df = compute_host_ranks(
        frame("src int, dst int", *edges),
        seeds_df,
        PropagationConfig(damping=0.4, tolerance=0.002),
    )
    expected = np.column_stack(
        [range(5), solve_pagerank(adjacency, 0), solve_pagerank(adjacency.T, 3)]
    )
    assert np.array(sorted(ranks_df.collect())) == pytest.approx(expected, abs=0.002)


def test_host_without_matching_rule_is_classified_by_links(frame, capsys):
    def make_page(host, *targets):
        return f"http://{host}.test/", "".join(
            f"<A class=x HREF='//{target}.TEST/p'>link</a>" for target in targets
        )

    pages = [
        make_page("good", "press"),
        make_page("spam", "victim"),
        make_page("farm", "spam"),
        make_page("feeder", "farm"),
    ]
    pages += [
        make_page("press", "spam"),
        make_page("victim"),
        make_page("victim"),
        (None, make_page("", "spam")[1]),
        ("x://y", None),
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]
    classified_df = classify_urls(
        frame(PAGE_SCHEMA, *pages).selectExpr(
            "*", "0 AS trust", "0 AS host", "0 AS verdict"
        ),
        rules,
    )
    assert classified_df.count() == len(pages) and "Python" not in get_query_plan(
        classified_df, capsys
    )
    assert {row.host for row in classified_df.collect() if row.verdict != ALLOW} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_link_farm_around_blocked_host_is_blocked_regardless_of_size(frame):
    def make_page(host, *targets):
        return f"http://{host}.test/", "".join(
            f"<a href='//{target}.test/'>link</a>" for target in targets
        )

    farms = [f"farm{n}" for n in range(300)]
    pages = [
        make_page("spam"),
        *(make_page(farm, "spam") for farm in farms),
        make_page("feeder", "farm0"),
    ]
    pages += [
        make_page("good", "press"),
        make_page("press", "spam"),
        make_page("index", "spam", *(f"site{n}" for n in range(30))),
    ]
    classified_df = classify_urls(
        frame(PAGE_SCHEMA, *pages),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
    )
    blocked = {row.host for row in classified_df.collect() if row.verdict == BLOCK}
    assert blocked == {f"{host}.test" for host in ("spam", "feeder", *farms)}


def test_empty_input_returns_no_verdicts(frame):
    assert classify_urls(frame(PAGE_SCHEMA), URL_RULES).collect() == []
