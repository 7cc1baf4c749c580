"""Sample sources to match target mixture weights using hierarchical token budgets.

The token budget is allocated top-down over a domain, language and source hierarchy, and split among siblings by
weight. If a node cannot fill its allocation, the remainder is redistributed to its siblings, and to its parent's
siblings only once those are exhausted. Each leaf then samples its documents in epochs, each with its own seeded
order, up to and including the document that fills its budget.

Planning shuffles only token counts. The sampling plan has one row per leaf and is applied as a filter.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    nested_literal,
    count_matches,
    coalesce_empty,
)
from tallyhouse.operators.skew import lookup_join, broadcast_if_small
from tallyhouse.sources.scratch import scratch_table

_HIERARCHY_LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture weights, relative to each node's siblings. Unlisted and null names default to 1; 0 excludes.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus. No document is sampled more than
    ``max_epochs`` times, even if that leaves the budget unfilled.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_share: float = 1.0
    budget_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = [self.budget_share, self.budget_tokens or 0]
        values += [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        if min(values) < 0 or self.max_epochs < 1:
            raise ValueError(
                "Weights and budgets cannot be negative, and there must be at least one epoch"
            )

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                _HIERARCHY_LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def _lookup_with_default(
    mapping: Mapping[str, object], key: Column, default: object, value_type: str
) -> Column:
    return F.coalesce(
        nested_literal(dict(mapping), f"map<string, {value_type}>")[key], F.lit(default)
    )


def _level_weight(config: MixtureConfig, level: str) -> Column:
    return _lookup_with_default(config.weights[level], F.col(level), 1.0, "double")


def _path_join_key(path: list[str]) -> Column:
    """Encode a hierarchy path as a single null-safe join key."""
    return F.to_json(F.array(*path))


def _assign_leaves(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Return each input ``row`` with its hierarchy path, ``leaf`` key, ``n_tokens`` and ``identity`` hash for sampling."""
    token_count = (
        count_matches(coalesce_empty("text"), WORD_PATTERN)
        if token_count is None
        else token_count
    )
    annotated = docs.select(
        F.struct("*").alias("row"),
        _lookup_with_default(
            config.domain_of_source, F.col("source"), config.default_domain, "string"
        ).alias("domain"),
        "lang",
        "source",
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    return annotated.withColumn("leaf", _path_join_key(_HIERARCHY_LEVELS))


def _allocate_budgets(nodes: DataFrame, parent_path: list[str]) -> DataFrame:
    """Split each parent's budget among its children by water-filling: ``budget = min(capacity, level * weight)``.

    Nodes saturate in order of capacity per unit weight. Assuming that all preceding nodes are saturated gives each
    node a lower bound on the level. The maximum of these bounds is the level that uses up the parent's budget.
    """
    sibling_window = Window.partitionBy(F.lit(0), *parent_path)
    ordered_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), _HIERARCHY_LEVELS[len(parent_path)]
    )
    preceding_capacity = F.zeroifnull(
        F.sum("capacity").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    preceding_weight = F.zeroifnull(
        F.sum("weight").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.greatest(
        F.sum("weight").over(sibling_window) - preceding_weight, "weight"
    )
    level_bounds = nodes.withColumn(
        "level", (F.col("parent_budget") - preceding_capacity) / remaining_weight
    )
    return level_bounds.withColumn(
        "budget",
        F.least("capacity", F.max("level").over(sibling_window) * F.col("weight")),
    )


def _compute_leaf_budgets(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    size_aggs = [F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")]
    leaves = scratch_table(
        doc_stats.groupBy("leaf", *_HIERARCHY_LEVELS).agg(*size_aggs)
    )
    total_budget = config.budget_tokens
    if total_budget is None:
        total_budget = config.budget_share * (
            leaves.agg(F.sum("supply")).first()[0] or 0
        )

    eligible_leaves = leaves.where(
        F.least(
            "supply", *(_level_weight(config, level) for level in _HIERARCHY_LEVELS)
        )
        > 0
    )
    budgets = None
    for depth, level in enumerate(_HIERARCHY_LEVELS):
        parent_path = _HIERARCHY_LEVELS[:depth]
        path = _HIERARCHY_LEVELS[: depth + 1]
        nodes = eligible_leaves.groupBy(*path).agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total_budget)))
        else:
            nodes = nodes.join(
                budgets.toDF("parent", "parent_budget"),
                _path_join_key(parent_path) == F.col("parent"),
            )
        allocated = _allocate_budgets(
            nodes.withColumn("weight", _level_weight(config, level)), parent_path
        )
        budgets = allocated.select(_path_join_key(path).alias("node"), "budget")
    leaf_budgets = leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left")
    return leaf_budgets.withColumn(
        "budget", F.zeroifnull(F.round("budget")).cast("bigint")
    )


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the token ``supply`` and the ``budget`` that ``mix_sources`` targets per ``domain``, ``lang`` and ``source``."""
    return _compute_leaf_budgets(
        _assign_leaves(docs, config, token_count), config
    ).drop("leaf")


def _shuffle_key(config: MixtureConfig, epoch: Column) -> Column:
    """Return a seeded hash that determines a document's sort order within an epoch."""
    return F.xxhash64(F.lit(config.seed), epoch.cast("int"), "identity")


def _find_budget_cutoff(token_totals: DataFrame, order_col: str) -> DataFrame:
    """Return the row per leaf where the running token sum reaches ``missing``, with the budget left before that row."""
    preceding_window = (
        Window.partitionBy("leaf")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = token_totals.withColumn(
        "missing",
        F.col("missing") - F.zeroifnull(F.sum("n_tokens").over(preceding_window)),
    )
    return remaining.where("0 < missing AND missing <= n_tokens").select(
        "leaf", order_col, "missing"
    )


def _join_on_leaf(df: DataFrame, leaves: DataFrame) -> DataFrame:
    return lookup_join(df, leaves, ["leaf"], F.col("identity"), "inner")


def _build_sampling_plan(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``full_epochs`` per ``leaf`` and the cutoff shuffle key (``last_turn``) of its partial epoch, if any.

    A leaf with n documents is split into about sqrt(n) buckets by shuffle key range. A running sum over the buckets,
    then another within the cutoff bucket, finds the exact cutoff without moving a large leaf into a single task.
    """
    leaves = scratch_table(
        _compute_leaf_budgets(doc_stats, config)
        .where("budget > 0")
        .selectExpr(
            "leaf",
            "budget div supply AS full_epochs",
            "budget % supply AS missing",
            "ceil(sqrt(n_docs)) AS n_buckets",
        )
    )
    candidates = _join_on_leaf(doc_stats, leaves.where("missing > 0")).withColumn(
        "turn", _shuffle_key(config, F.col("full_epochs"))
    )
    candidates = candidates.withColumn(
        "bucket", F.floor(F.col("turn") / 2.0**64 * F.col("n_buckets"))
    )
    n_tokens = F.sum("n_tokens").alias("n_tokens")

    cutoff_buckets = _find_budget_cutoff(
        candidates.groupBy("leaf", "missing", "bucket").agg(n_tokens), "bucket"
    )
    cutoff_bucket_docs = candidates.drop("missing").join(
        broadcast_if_small(cutoff_buckets), ["leaf", "bucket"]
    )
    cutoff_keys = _find_budget_cutoff(
        cutoff_bucket_docs.groupBy("leaf", "missing", "turn").agg(n_tokens), "turn"
    )
    return leaves.join(cutoff_keys, "leaf", "left").select(
        "leaf", "full_epochs", F.col("turn").alias("last_turn")
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: the input ``row``, ``domain``, ``n_tokens``, ``epoch`` and ``turn``.

    Sort by ``epoch`` and ``turn`` (the shuffle key) to get the read order. ``token_count`` defaults to the number of
    words separated by ASCII whitespace. A leaf overshoots its budget by less than the size of its last document.

    A null language or source forms its own node. Null and empty texts count as zero tokens and are sampled like any
    other, but a leaf with no tokens gets no budget. Texts are never truncated. Rows with the same ID and text each
    count toward the budget and share a shuffle key, so they are sampled together. Input column names cannot collide
    with the added columns. Empty input returns no rows.
    """
    leaf_docs = _assign_leaves(docs, config, token_count)
    docs_with_plan = _join_on_leaf(
        leaf_docs, _build_sampling_plan(scratch_table(leaf_docs.drop("row")), config)
    )
    doc_epochs = docs_with_plan.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("full_epochs").cast("int")))
    )
    sampled = doc_epochs.withColumn("turn", _shuffle_key(config, F.col("epoch"))).where(
        "epoch < full_epochs OR turn <= last_turn"
    )
    return sampled.select("row", "domain", "n_tokens", "epoch", "turn")
