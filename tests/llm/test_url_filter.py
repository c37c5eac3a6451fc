from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    build_host_edges,
    compute_host_seeds,
    classify_urls,
    propagate_trust,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import physical_plan
from tests.support import rows

EDGES = "src string, dst string, weight bigint"
SEEDS = "host string, trust double, distrust double"


def make_pages_df(spark, *pages):
    records = [(page_id, *page) for page_id, page in enumerate(pages)]
    return create_local_df(spark, records, "page_id bigint, url string, html string")


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x=/es/#top": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, None),
        "http://a.com/de/\nx": ("a.com", "/de/\nx", "com/de/", BLOCK),
        "http://a.com/DE/": ("a.com", "/DE/", None, None),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "://ÄB.com/fr/": ("Äb.com", "/fr/", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_pages_df(spark, *((url, None) for url in expected)), URL_RULES
    )
    assert {
        row[0]: row[1:]
        for row in rows(result_df, "url", "host", "path", "rule", "verdict")
    } == expected


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark):
    rules = [Rule("a.net", "/", ALLOW), Rule("net", "/xy", BLOCK)]
    assert rows(
        apply_rules(make_pages_df(spark, ("http://a.net/xy", None)), rules), "rule"
    ) == [("net/xy",)]


def test_edges_count_linking_pages_and_connect_hosts_to_parent_domains(spark):
    pages_df = make_pages_df(
        spark,
        (
            "http://a.net/1",
            make_links_html("b.net", "B.NET", "a.net")
            + "<a href='/relative'><A HREF=//x.c.net>",
        ),
        ("http://a.net/2", "x" * 2_000_000 + make_links_html("b.net", "10.0.0.1")),
        ("http://d.net/", None),
        (None, make_links_html("b.net")),
    )
    assert rows(build_host_edges(pages_df)) == [
        ("a.net", "10.0.0.1", 1),
        ("a.net", "b.net", 2),
        ("a.net", "x.c.net", 1),
        ("c.net", "x.c.net", 1),
        ("x.c.net", "c.net", 1),
    ]


def test_scores_match_power_iteration_on_graph_with_hub(cluster_like_spark):
    rng = np.random.default_rng(1)
    num_hosts = 40
    steps = 6
    weights = rng.integers(1, 4, (num_hosts, num_hosts)) * (
        rng.random((num_hosts, num_hosts)) < 0.06
    )
    weights[0], weights[:, 0] = 1, 2
    np.fill_diagonal(weights, 0)
    trust_seed = np.eye(num_hosts)[1]
    distrust_seed = np.eye(num_hosts)[2] + 0.5 * np.eye(num_hosts)[3]

    def run_power_iteration(matrix, seed, excluded_mask):
        scores = seed
        for _ in range(steps):
            scores = (
                0.15 * seed
                + 0.85
                * scores
                @ (matrix / matrix.sum(axis=1, keepdims=True))
                * ~excluded_mask
            )
        return scores

    links = [
        (f"{src:02d}", f"{dst:02d}", int(weights[src, dst]))
        for src, dst in zip(*np.nonzero(weights), strict=True)
    ]
    edges_df = create_local_df(
        cluster_like_spark,
        [*links, (None, "01", 1), ("01", "05", None), ("01", "01", 9)],
        EDGES,
    )
    seeds_df = create_local_df(
        cluster_like_spark,
        [("01", 1.0, None), ("02", 0.0, 1.0), ("03", None, 0.5)],
        SEEDS,
    )
    actual = np.array(
        [row[1:] for row in rows(propagate_trust(edges_df, seeds_df, steps=steps))]
    )
    assert actual[:, 0] == pytest.approx(
        run_power_iteration(weights, trust_seed, distrust_seed == 1), abs=1e-11
    )
    assert actual[:, 1] == pytest.approx(
        run_power_iteration(weights.T, distrust_seed, np.zeros(num_hosts, bool)),
        abs=1e-11,
    )


def test_blocks_hosts_linking_to_blocked_host_unless_linked_from_trusted_host(spark):
    pages_df = make_pages_df(
        spark,
        ("http://casino.net/", make_links_html("victim.net")),
        ("http://farm.net/", make_links_html("casino.net")),
        ("http://feeder.net/", make_links_html("farm.net")),
        ("http://victim.net/", ""),
        ("http://library.org/", make_links_html("news.net")),
        ("http://news.net/", make_links_html("casino.net")),
        ("http://poker.com/fr/", None),
        (None, None),
    )
    host_scores_df = propagate_trust(
        build_host_edges(pages_df), compute_host_seeds(pages_df, URL_RULES), steps=4
    )
    conflicting_df = pages_df.withColumns(
        {name: F.lit("kept") for name in ("host", "trust", "verdict", "salt", "page")}
    )
    classified_df = classify_urls(
        conflicting_df.union(conflicting_df), URL_RULES, host_scores_df
    )

    expected_verdicts = [BLOCK, BLOCK, BLOCK, ALLOW, ALLOW, ALLOW, ALLOW, ALLOW]
    assert rows(classified_df, "page_id", "verdict") == sorted(
        [*enumerate(expected_verdicts)] * 2
    )
    assert set(rows(classified_df, "salt", "page")) == {("kept", "kept")}
    assert not re.search("Python|Arrow|Pandas", physical_plan(classified_df))


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark)
    assert (
        rows(
            classify_urls(
                pages_df,
                [],
                propagate_trust(
                    build_host_edges(pages_df),
                    compute_host_seeds(pages_df, [], []),
                    steps=1,
                ),
            )
        )
        == []
    )
