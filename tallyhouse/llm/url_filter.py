"""URL filtering by explicit allow and block rules, falling back to the host's trust scores in the link graph.

Uses only DataFrame functions. Only a page's id, host and path are shuffled, never its HTML.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    ascii_lower,
    nested_literal,
    extract_matches,
    coalesce_empty,
)
from tallyhouse.llm.link_graph import propagate_trust
from tallyhouse.operators.skew import lookup_join

# A host whose name contains any of these words becomes a blocked seed.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Captures the host of an absolute link. Comments, scripts and nofollow/ugc/sponsored links match first and capture nothing.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a\s[^<>]*?\brel\s*+=[^=<>]*?\b(?:nofollow|ugc|sponsored)\b"
    r"|a\s[^<>]*?(?<![\w-])href\s*+=\s*+[\"']?\s*+(?:https?:)?//([^/?#\s\"'<>]++))"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties on length go to the rule listed first.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = nested_literal(
        [vars(rule) for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.col("host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    path = F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, 2)
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    )
    rule_matches = parsed_urls.withColumn(
        "best", F.get(F.filter(rule_array, matches_rule), 0)
    )
    return rule_matches.select(
        *parsed_urls.columns,
        F.concat("best.host", "best.path").alias("rule"),
        "best.verdict"
    )


def _extract_host() -> Column:
    return ascii_lower(
        F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the edges between different hosts: ``source``, ``target`` and ``weight``, the number of linking pages."""
    linked_hosts = F.array_distinct(
        F.transform(
            extract_matches(coalesce_empty("html"), _LINKED_HOST_PATTERN, 1),
            ascii_lower,
        )
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode(linked_hosts).alias("target")
    )
    cross_host_links = links.where("source != '' AND target != '' AND source != target")
    return cross_host_links.groupBy("source", "target").agg(
        F.count("*").alias("weight")
    )


def select_seed_hosts(
    rule_matches: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Select seed hosts from the output of ``match_rules``, returning ``host`` and ``is_trust``.

    A host is blocked if its name contains a spam word or the rules block over two thirds of its pages. Otherwise it is
    trusted if they allow over two thirds. This keeps a rule against one section of a site from penalizing the rest.
    """
    hosts = (
        rule_matches.where("host != ''")
        .groupBy("host")
        .agg(
            *(
                (3 * F.count_if(F.col("verdict") == verdict) > 2 * F.count("*")).alias(
                    verdict
                )
                for verdict in ("allow", "block")
            )
        )
    )
    has_spam_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), nested_literal(list(spam_words), "array<string>")
    )
    is_blocked = has_spam_word | F.col("block")
    return hosts.where(is_blocked | F.col("allow")).select(
        "host", (~is_blocked).alias("is_trust")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
) -> DataFrame:
    """Return the ``match_rules`` columns for each page, with a non-null ``verdict`` and the host's trust scores.

    A matching rule takes precedence. Otherwise a page is blocked if its host's ``distrust`` is at least
    ``min_distrust`` and exceeds its ``trust``; ties are allowed. ``seeds`` defaults to the output of ``select_seed_hosts``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty HTML has no links, and
    long HTML is not truncated. Duplicate rows are each classified and each count toward edge weights. Other columns are
    ignored, and empty input returns no rows.
    """
    rule_matches = match_rules(pages, rules)
    scores = propagate_trust(
        build_host_edges(pages),
        select_seed_hosts(rule_matches) if seeds is None else seeds,
    )
    scored_pages = lookup_join(
        rule_matches, scores, ["host"], F.struct("page_id", F.spark_partition_id())
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    return (
        scored_pages.fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", verdict)
        .select(*rule_matches.columns, "trust", "distrust")
    )
