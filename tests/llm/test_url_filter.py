"""Test URL rules against explicit cases and link propagation against a matrix power series. All hosts are synthetic."""

import random

import numpy as np
import pytest

from offerloom.llm import url_filter
from offerloom.llm.queries import URL_RULES
from offerloom.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    extract_host_links,
    classify_hosts,
    classify_urls,
    match_rules,
)
from tests.llm.made_up import has_python_udf, table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_parses_host_and_path_and_matches_longest_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, None),
        "x://com/de/#a://b": ("com", "/de/", "com/de/", "block"),
        "http://É.example.com:80/fr/\n": ("É.example.com:80", "/fr/\n", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = table(
        spark, [(n, url, None) for n, url in enumerate(cases)], PAGES_SCHEMA
    )
    assert [
        row[1:] for row in match_rules(pages_df, URL_RULES).orderBy("page_id").collect()
    ] == list(cases.values())
    tied_df = match_rules(
        pages_df, [UrlRule("allow", "org"), UrlRule("block", "org")]
    ).filter("page_id = 0")
    assert tied_df.first().ruled == "block"


def test_extracts_only_followable_external_anchor_links(spark):
    html = """<a href="/own">x</a><A class=k HREF='HTTP://One.test/p'>x</A>
        <a href=//two.test>x</a><a href="//two.test/b">
        <a href="http://no.test" rel="ugc nofollow"></a><!-- <a href="http://no.test"> --><a data-href="http://no.test">
        <script>"<a href='http://no.test'>"</script><link href="http://no.test"><a href="https://self.test/">"""
    links_df = extract_host_links(
        table(spark, [(1, "http://self.test/", html), (2, None, html)], PAGES_SCHEMA)
    )
    assert sorted(links_df.collect()) == [
        ("self.test", "one.test"),
        ("self.test", "two.test"),
    ]


def test_scores_match_power_series(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LINKS_PER_SLICE", 4)
    rng = random.Random(0)
    num_hosts = 25
    num_steps = 5
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)} | {
        (n, 2) for n in range(3, num_hosts)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1

    def sum_power_series(matrix, seeds):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return sum(
            np.linalg.matrix_power(transition, n)[seeds].sum(axis=0)
            for n in range(num_steps + 1)
        )

    seeds = [("0", "allow"), ("1", "allow"), ("2", "block"), ("2", "allow")]
    seeds = table(spark, seeds, "host string, verdict string")
    links_df = table(
        spark, [(str(a), str(b)) for a, b in links] * 2, "source string, target string"
    )
    actual = classify_hosts(
        links_df, seeds, PropagationConfig(most_steps=num_steps, tolerance=0.0)
    ).collect()
    actual.sort(key=lambda row: int(row.host))
    assert [row.trust for row in actual] == pytest.approx(
        sum_power_series(adjacency, [0, 1])
    )
    assert [row.distrust for row in actual] == pytest.approx(
        sum_power_series(adjacency.T, [2])
    )


def test_extrapolation_converges_to_linear_system_solution_in_few_iterations(
    spark, monkeypatch
):
    steps = []
    original_progress = url_filter._progress
    monkeypatch.setattr(
        url_filter,
        "_progress",
        lambda kind, rate: steps.append(kind) or original_progress(kind, rate),
    )
    adjacency = (np.random.default_rng(0).random((60, 60)) < 0.3) & ~np.eye(
        60, dtype=bool
    )
    adjacency[57:] = False

    def solve_linear_system(matrix, seeds):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.inv(np.eye(60) - transition)[seeds].sum(axis=0)

    seeds_df = table(
        spark,
        [("0", "allow"), ("1", "allow"), ("2", "block")],
        "host string, verdict string",
    )
    links_df = table(
        spark,
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    actual = sorted(
        classify_hosts(links_df, seeds_df).collect(), key=lambda row: int(row.host)
    )
    error_bound = PropagationConfig.tolerance * 0.85 / 0.15
    assert (
        np.abs(
            [row.trust for row in actual] - solve_linear_system(adjacency, [0, 1])
        ).sum()
        <= error_bound
    )
    assert (
        np.abs(
            [row.distrust for row in actual] - solve_linear_system(adjacency.T, [2])
        ).sum()
        <= error_bound
    )
    assert (
        steps.count("block") <= 12 < np.log(PropagationConfig.tolerance) / np.log(0.85)
    )


def test_small_scores_propagate_after_high_fan_out(spark):
    links = [
        link
        for n in range(1_000)
        for link in ((f"{n}.test", "spam.test"), ("hub.test", f"{n}.test"))
    ]
    seeds_df = table(spark, [("spam.test", "block")], "host string, verdict string")
    hub = (
        classify_hosts(table(spark, links, "source string, target string"), seeds_df)
        .filter("host = 'hub.test'")
        .first()
    )
    assert (hub.distrust, hub.verdict) == (pytest.approx(0.85**2), "block")


def test_propagation_runs_to_convergence_and_allows_tied_hosts(spark):
    links = [("1", f"spam{n}") for n in range(10)] + [
        (str(n + 1), str(n)) for n in range(1, 21)
    ]
    links += [("good", "torn"), ("torn", "spam10")]
    seeds = [("good", "allow"), *((f"spam{n}", "block") for n in range(11))]
    seeds = table(spark, seeds, "host string, verdict string")
    verdicts_df = classify_hosts(
        table(spark, links, "source string, target string"), seeds
    )
    actual = {row.host: row[1:] for row in verdicts_df.collect()}
    assert actual["21"] == (0, pytest.approx(10 * 0.85**21), "block") and actual[
        "torn"
    ] == (0.85, 0.85, "allow")


def test_blocks_hosts_linking_to_spam_unless_trusted_or_allowed_by_rule(spark):
    def make_anchors(*hosts):
        return "".join(f'<a href="http://{host}/">x</a>' for host in hosts)

    rows = [
        (1, "http://good.example.org/", make_anchors("vouched.test")),
        (2, "http://vouched.test/", make_anchors("big-casino.test")),
        (3, "http://big-casino.test/", make_anchors("victim.test")),
        (4, "http://victim.test/", "<p>" * 100_000),
        (5, "http://farm.example.com/en/", make_anchors("big-casino.test")),
        (5, "http://farm.example.com/en/", make_anchors("big-casino.test")),
        (6, "http://farm.example.com/fr/", None),
        (7, "http://feeder.test/", make_anchors("farm.example.com")),
        (None, None, make_anchors("big-casino.test")),
    ]
    actual = classify_urls(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), URL_RULES
    )
    assert not has_python_udf(actual)
    actual = actual.collect()
    assert len(actual) == len(rows)
    assert sorted(row.page_id for row in actual if row.verdict == "block") == [
        3,
        5,
        5,
        7,
    ]


def test_empty_table_and_no_rules(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), []).collect() == []
