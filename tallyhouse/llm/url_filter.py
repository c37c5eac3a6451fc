"""Allow or block URLs by explicit rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along links, by personalised PageRank (Gyöngyi, Garcia-Molina and
Pedersen, "Combating web spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts
to the hosts that link to them (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).
Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys, lookup_join
from tallyhouse.sinks.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Words in host names that are typical of gambling, pill-selling, pornographic and advertising sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_MAX_HOSTNAME_LENGTH = 253
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, matching on the prefix ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    Block rules win ties. If no rule matches, ``rule`` and ``verdict`` are null. A null URL, or one
    without ``://``, has an empty host and path. Existing columns with these four names are overwritten.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})

    rule_names, verdicts = [], []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_names.append(F.when(is_match, rule.host + rule.path))
        verdicts.append(F.when(is_match, rule.verdict))
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(*rule_names, null_string),
            "verdict": F.coalesce(*verdicts, null_string),
        }
    )


def compute_host_seeds(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return seed ``trust`` and ``distrust`` per ``host``: the fractions of its pages that rules allow and block.

    A host with one of the ``abuse_words`` in its name gets a trust of 0 and a distrust of 1.
    """
    host_words = F.split("host", "[^a-z]+")
    is_abusive = F.arrays_overlap(
        host_words, F.array(*map(F.lit, abuse_words)).cast("array<string>")
    )
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return (
        apply_rules(pages.select("url"), rules)
        .groupBy("host")
        .agg(
            F.when(is_abusive, 0.0).otherwise(allow_rate).alias("trust"),
            F.when(is_abusive, 1.0).otherwise(block_rate).alias("distrust"),
        )
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the host graph's edge list (``src``, ``dst``, ``weight``) from pages with ``url`` and ``html``.

    An edge's weight is the number of pages on ``src`` that link to ``dst``. Each host is also connected to
    its parent domain by a weight-1 edge in each direction, excluding top-level domains.
    """
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_HREF_HOST_PATTERN), 1
    )
    # Add a self-loop for each page's host, so that a single scan yields both the links and all hosts.
    targets = F.array_union(F.array("host"), F.transform(linked_hosts, _lower_ascii))
    links = (
        apply_rules(pages.select("url", "html"), [])
        .filter("host != ''")
        .select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    links = Scratch(pages.sparkSession, "host-links").keep(links)
    return links.filter("src != dst").unionByName(
        _build_domain_edges(links.select(F.col("dst").alias("host")))
    )


def _build_domain_edges(hosts: DataFrame) -> DataFrame:
    n_labels = F.size(F.split("host", re.escape(".")))
    is_hostname = (F.length("host") <= _MAX_HOSTNAME_LENGTH) & F.col("host").rlike(
        "[a-z]"
    )
    host_depths = hosts.filter(is_hostname & (n_labels > 2)).select(
        "host", F.explode(F.sequence(F.lit(3), n_labels)).alias("depth")
    )
    pairs = host_depths.selectExpr(
        "substring_index(host, '.', -depth) AS child",
        "substring_index(host, '.', 1 - depth) AS parent",
    ).distinct()
    return pairs.selectExpr(
        "stack(2, child, parent, parent, child) AS (src, dst)", "1L AS weight"
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, *, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds within ``steps`` hops.

    In each iteration a host distributes ``damping`` times its score in proportion to edge weight, and receives
    ``1 - damping`` times its seed score. Scores stay on the seeds' scale, so thresholds are independent of
    graph size. A host seeded with a distrust of 1 receives no trust from inbound links.

    Duplicate edges and seeds are summed; those with a null or a non-positive weight are ignored.
    """
    spark = edges.sparkSession
    with Scratch(spark, "propagation") as scratch:
        transitions = scratch.keep(
            edges.filter("src != dst AND weight > 0").selectExpr(
                "stack(2, true, src, dst, false, dst, src) AS (is_trust, host, receiver)",
                "weight",
            )
        )
        join_keys = ["is_trust", "host"]
        hot_keys = HotKeys.find(transitions, join_keys, row_id="receiver")
        out_weights = transitions.groupBy(join_keys).agg(F.sum("weight").alias("total"))
        share = (damping * F.col("weight") / F.col("total")).alias("share")
        transitions = scratch.keep(
            hot_keys.join(transitions, out_weights, "inner").select(
                *join_keys, "receiver", share
            )
        )

        unpivot_expr = "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, score)"
        scores = scratch.keep(
            seeds.selectExpr(unpivot_expr, "host").filter(
                "score > 0 AND host IS NOT NULL"
            )
        )
        distrusted_hosts = scores.filter("NOT is_trust AND score >= 1").selectExpr(
            "true AS is_trust", "host AS receiver"
        )
        transitions = scratch.keep(
            lookup_join(
                transitions,
                distrusted_hosts,
                ["is_trust", "receiver"],
                row_id="host",
                how="left_anti",
            )
        )

        teleport_scores = scores.withColumn("score", (1 - damping) * F.col("score"))
        for step in range(1, steps + 1):
            contributions = hot_keys.join(transitions, scores, "inner").selectExpr(
                "is_trust", "receiver AS host", "score * share AS score"
            )
            scores = (
                contributions.unionByName(teleport_scores)
                .groupBy(join_keys)
                .agg(F.sum("score").alias("score"))
            )
            if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
                scores = scratch.keep(scores)

        # Round away floating-point noise from nondeterministic summation order, so reruns give the same verdicts.
        host_scores = scores.groupBy("host").agg(
            F.expr("round(sum(if(is_trust, score, 0)), 12) AS trust"),
            F.expr("round(sum(if(is_trust, 0, score)), 12) AS distrust"),
        )
        return Scratch(spark, "host-standing").keep(host_scores)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    host_scores: DataFrame,
    *,
    max_distrust_share: float = 0.8,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return all ``pages`` with the columns from :func:`apply_rules` and their host's ``trust`` and ``distrust``.

    If no rule matches, the ``verdict`` is to block when the host's distrust in ``host_scores`` is at least
    ``min_distrust`` and exceeds ``max_distrust_share`` of its combined trust and distrust. Other unmatched URLs
    are allowed, including those with no host or a host unreachable from any seed. Duplicate rows are
    preserved, and empty input gives empty output.
    """
    pages_with_rules = apply_rules(pages, rules)
    packed = pages_with_rules.select(
        F.struct("*").alias("page"), "host", F.xxhash64("page_id", "url").alias("salt")
    )
    scored = lookup_join(packed, host_scores, ["host"], row_id="salt").fillna(
        0.0, ["trust", "distrust"]
    )

    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= min_distrust) & (
        distrust > max_distrust_share * (trust + distrust)
    )
    page_columns = [
        F.col("page")[name].alias(name)
        for name in pages_with_rules.drop("trust", "distrust").columns
    ]
    return scored.select(*page_columns, trust, distrust).withColumn(
        "verdict", F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
