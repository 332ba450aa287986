"""Tests for URL classification by rule, falling back to propagated trust and distrust scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import PAGES_SCHEMA, collect_by_id
from tests.plans import explain_plan
from tests.rows import table, collect_sorted_tuples
from tickloom.llm.graphs import personalised_pagerank
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import (
    PropagationConfig,
    host_edges,
    classify_urls,
    create_rule_table,
)

# Maps each URL to its expected (host, path, rule, verdict).
URLS = {
    "HTTP://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", "block"),
    "http://bare.com?/en/": ("bare.com", "", None, "allow"),
    "://Ü.org/a\nb": ("Ü.org", "/a\nb", None, "allow"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" HREF="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    rules = create_rule_table(
        spark, [*URL_RULES, ("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    )
    pages = table(spark, PAGES_SCHEMA, [(None, url) for url in 2 * list(URLS)])
    conflicting_df = pages.withColumns(
        dict.fromkeys(["host", "rules", "verdict", "trust"], F.lit(0))
    )
    actual = classify_urls(conflicting_df, rules, PropagationConfig(steps=1)).collect()
    assert len(actual) == 2 * len(URLS)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == URLS


def test_trust_propagates_forward_and_distrust_backward(spark):
    rows = [
        (0, "http://casino.test/", make_links_html("victim.test")),
        (
            1,
            "http://promoter.test/",
            "x" * 500_000 + make_links_html("Casino.test", "casino.test"),
        ),
        (2, "http://feeder.test/", make_links_html("promoter.test")),
        (3, "http://victim.test/", None),
        (4, "http://trusted.com/", make_links_html("press.test")),
        (5, "http://press.test/", make_links_html("poker.test")),
        (6, "http://poker.test/", ""),
    ]
    rules = create_rule_table(spark, URL_RULES)
    seed_rows = [
        ("Casino.test", "block"),
        ("poker.test", "block"),
        ("poker.test", "allow"),
        (None,),
    ]
    seeds = table(spark, "host string, verdict string", seed_rows)
    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, rows), rules, PropagationConfig(steps=2), seeds
    )
    rows_by_id = collect_by_id(classified_df, "page_id")
    assert {
        page_id for page_id, row in rows_by_id.items() if row.verdict == "block"
    } == {0, 1, 2, 6}
    assert [rows_by_id[page_id].distrust for page_id in range(4)] == pytest.approx(
        [1, 0.85, 0.85**2, 0]
    )
    assert rows_by_id[5].trust == rows_by_id[5].distrust == 0.85


def test_hot_host_triggers_skew_join(skewed):
    host = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    url = F.format_string(
        "http://%s.net/es/%s", host, F.sha1(F.col("id").cast("string"))
    )
    pages = skewed.range(6000, numPartitions=4).select(
        url.alias("url"), F.lit("").alias("html")
    )
    classified_df = classify_urls(
        pages, create_rule_table(skewed, URL_RULES), PropagationConfig(steps=0)
    )
    assert {row.verdict for row in classified_df.collect()} == {"block"}
    assert "skew=true" in explain_plan(classified_df, "simple")


def test_host_exceeding_label_limit_has_edge_to_parent_domain(spark):
    host = "x." * 200 + "test"
    edges = collect_sorted_tuples(
        host_edges(table(spark, PAGES_SCHEMA, [(0, f"http://{host}/")]))
    )
    assert (host, "x." * 126 + "test") in edges and len(edges) == 2 * 126


def test_host_edges_come_from_external_links_and_parent_domains(spark):
    html = "<a href=//b.test>1</a> <a href='/own'>2</a> <a data-href='//c.test'>"
    rows = [
        (0, "http://m.a.test/", html + make_links_html("m.a.test")),
        (1, "http://10.0.0.1/"),
    ]
    edges = host_edges(table(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(edges) == [
        ("a.test", "m.a.test"),
        ("m.a.test", "a.test"),
        ("m.a.test", "b.test"),
    ]


def test_pagerank_matches_transition_matrix_power_series(spark):
    adjacency = np.random.default_rng(1).random((30, 30)) < 0.08
    edges = [("g", *map(int, pair)) for pair in np.argwhere(adjacency)]
    seeds = table(spark, "graph string, node long", [("g", 0), ("g", 1)])
    graph = table(spark, "graph string, src long, dst long", edges)
    ranks = personalised_pagerank(graph, seeds, damping=0.8, steps=5)
    transition = (
        0.8 * (adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)).T
    )
    expected = sum(
        np.linalg.matrix_power(transition, k)[:, :2].sum(axis=1) for k in range(6)
    )
    actual = {row.node: row["rank"] for row in ranks.collect()}
    assert [actual.get(node, 0) for node in range(30)] == pytest.approx(expected)
