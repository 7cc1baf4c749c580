import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import duckdb_sql, jobs, link_graph
from tallyhouse.llm.link_graph import propagate_trust
from tallyhouse.llm.url_filter import (
    UrlRule,
    build_host_edges,
    classify_urls,
    match_rules,
)
from tallyhouse.operators.skew import HotKeys
from tests.llm.samples import assert_agrees_with_sql, to_multiset, collect_by_id
from tests.support import make_df

EDGE_SCHEMA = "source string, target string, weight int"
SEED_SCHEMA = "host string, is_trust boolean"


def make_pages(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], jobs.SCHEMAS["pages"]
    )


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/1#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?next=/en/": ("example.com", "", None, None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "ftp://net/es/http://b.com/": ("net", "/es/http://b.com/", "net/es/", "block"),
        "http://É.net/fr\n/": ("É.net", "/fr\n/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    matched = collect_by_id(
        match_rules(
            make_pages(spark, [(url, None) for url in expected]), jobs.URL_RULES
        )
    )
    assert {url: matched[n][1:] for n, url in enumerate(expected)} == expected


def test_equal_length_rules_resolve_to_first_listed(spark):
    rules = [UrlRule("block", "b.org", "/x/"), UrlRule("allow", "a.b.org")]
    assert (
        match_rules(make_pages(spark, [("http://a.b.org/x/", "")]), rules)
        .first()
        .verdict
        == "block"
    )


def test_host_edges_include_only_followable_external_links(spark):
    html = (
        make_links_html("B.org", "b.org", "a.org")
        + "<A class=x HREF=//c.org>"
        + '<a href="/local"><img src="http://img.org/">'
        f"<!-- {make_links_html('comment.org')} --><script>{make_links_html('script.org')}</script>"
        '<a href="http://paid.org" rel="nofollow">'
        + "<p>long</p>" * 100_000
        + make_links_html("last.org")
    )
    edges = build_host_edges(
        make_pages(
            spark,
            [
                ("http://a.org/1", html),
                ("http://a.org/2", make_links_html("b.org")),
                (None, html),
            ],
        )
    )
    assert set(to_multiset(edges)) == {
        ("a.org", "b.org", 2),
        ("a.org", "c.org", 1),
        ("a.org", "last.org", 1),
    }


def test_scores_match_power_iteration_on_graph_with_hub(spark, scattered):
    rng, n_hosts = random.Random(3), 400
    weights = np.zeros((n_hosts, n_hosts))
    weights[0, 1:] = 1
    for _ in range(600):
        weights[rng.randrange(n_hosts), rng.randrange(n_hosts)] = rng.randint(1, 5)
    edges = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    seeds = [("0", True), ("0", True), ("5", True), ("9", False)]
    scores = collect_by_id(
        propagate_trust(
            make_df(EDGE_SCHEMA, edges), make_df(SEED_SCHEMA, seeds), tolerance=0.05
        )
    )

    transitions = [
        matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for matrix in (weights, weights.T)
    ]
    seed_ranks = np.array(
        [np.isin(np.arange(n_hosts), hosts) for hosts in ([0, 5], [9])], float
    )
    prev_ranks, ranks = 0, seed_ranks
    while (ranks - prev_ranks).max() > 0.05:
        prev_ranks, ranks = ranks, seed_ranks + 0.85 * np.array(
            [rank @ transition for rank, transition in zip(ranks, transitions)]
        )
    for column, rank in zip(("trust", "distrust"), ranks):
        assert [scores[str(n)][column] for n in range(n_hosts)] == pytest.approx(rank)


def test_scores_on_cycle_converge_to_exact_solution():
    cycle = make_df(EDGE_SCHEMA, [("a", "b", 1), ("b", "a", 1)])
    seed = make_df(SEED_SCHEMA, [("a", True)])
    scores = collect_by_id(propagate_trust(cycle, seed, damping=0.2))
    assert [scores[host].trust for host in "ab"] == pytest.approx(
        [1 / 0.96, 0.2 / 0.96], abs=0.001
    )
    with pytest.raises(ValueError, match="converge"):
        propagate_trust(cycle, seed, damping=1)


def test_distrust_from_multiple_seeds_propagates_to_end_of_long_chain():
    blocked_hosts = [f"spam{n}" for n in range(10)]
    edges = [("1", host, 1) for host in blocked_hosts] + [
        (str(n + 1), str(n), 1) for n in range(1, 22)
    ]
    scores = collect_by_id(
        propagate_trust(
            make_df(EDGE_SCHEMA, edges),
            make_df(SEED_SCHEMA, [(host, False) for host in blocked_hosts]),
        )
    )
    assert scores["22"].distrust == pytest.approx(10 * 0.85**22)


def test_propagation_step_shuffles_scores_but_not_edges(spark, scattered, capsys):
    edges = spark.range(1, 900).selectExpr(
        "string(if(id % 3 = 0, 0, -id)) source", "string(id) target", "1 weight"
    )
    links = link_graph._links(edges)
    scores = make_df(f"{SEED_SCHEMA}, score double", [("0", True, 1.0)])
    hot_keys = HotKeys(links, ["is_trust", "host"])
    with link_graph._partitioned_edges(links, hot_keys) as partitioned_edges:
        link_graph._propagate_step(scores, partitioned_edges, hot_keys, 0.85).explain()
    edge_side_plan = (
        capsys.readouterr().out.split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
    )
    assert (
        hot_keys.found
        and "Exchange" not in edge_side_plan
        and "Sort" not in edge_side_plan
    )
    assert not partitioned_edges.is_cached


def test_falls_back_to_link_graph_when_no_rule_matches(spark):
    expected = {
        ("http://news.com/", make_links_html("vouched.org")): "allow",
        ("http://casino.org/", make_links_html("victim.org")): "block",
        ("http://casino.com/", None): "allow",
        ("http://farm.org/", make_links_html("casino.org")): "block",
        ("http://feeder.org/", make_links_html("farm.org")): "block",
        ("http://vouched.org/", make_links_html("casino.org")): "allow",
        ("http://victim.org/", ""): "allow",
        (None, make_links_html("casino.org")): "allow",
    }
    pages = make_pages(spark, list(expected)).withColumns(
        dict.fromkeys(["host", "rule", "verdict", "trust"], F.lit(1))
    )
    classified = classify_urls(pages.union(pages), jobs.URL_RULES)
    assert to_multiset(classified, "page_id", "verdict") == dict.fromkeys(
        enumerate(expected.values()), 2
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, []), []).collect() == []


def test_job_matches_reference_sql(spark, samples):
    data_dir = f"{samples}/sf0.01"
    assert_agrees_with_sql(
        jobs.url_verdicts(spark, data_dir), duckdb_sql.URL_RULE_MATCHES, data_dir
    )
