"""Document quality metrics and a bitmask of rule failures, using only DataFrame functions.

``compute_quality_metrics`` scans the texts once and records every metric plus one failure bit per rule. Policies and
ablations use only that metrics table, so changing a policy or measuring a rule's impact never rescans the texts. Most
rules follow the published heuristics of Rae et al. (2021) and Raffel et al. (2020).
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    extract_matches,
    coalesce_empty,
)

# Rule name to failure condition. A rule's position determines its bit, so only append, to keep stored bitmasks valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "few_lettered_words": "100 * n_lettered_words < 80 * n_words",
    "shouting": "2 * n_capital_words > n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

_RULE_BITMASKS = {name: 1 << position for position, name in enumerate(RULES)}
_NGRAM_SIZE = 3
_POSITION_BITS = 31
# Characters that are rare in prose, all extracted in a single pass. Broken characters are non-whitespace control
# characters and the Unicode replacement character, which decoders emit for invalid bytes.
_RARE_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_broken_chars": "".join(rf"\x{code:02X}" for code in (*range(9), *range(14, 32)))
    + r"\uFFFD",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules, any of which rejects a document that fails it."""

    version: int
    rules: frozenset[str]

    @property
    def mask(self) -> int:
        return sum(_RULE_BITMASKS[name] for name in self.rules)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy(1, frozenset({"too_few_words", "repeated_phrases"}))
STANDARD_POLICY = QualityPolicy(
    2, frozenset(RULES) - {"too_many_words", "unfinished_lines"}
)
STRICT_POLICY = QualityPolicy(3, frozenset(RULES))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                [key(F.get(sorted_items, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings. Candidate duplicates are therefore found by sorting hashes,
    each packed with its trigram's start position in the low bits, and only the candidates are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def hash_with_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def build_phrase(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), hash_with_position
    )
    candidates = _keep_duplicates(
        hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    phrases = F.transform(
        candidates,
        lambda packed: build_phrase(
            packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ),
    )
    starts = _keep_duplicates(phrases, lambda candidate: candidate["phrase"])["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + (_NGRAM_SIZE - 1)))
    )
    return F.when(
        F.size(words) > _NGRAM_SIZE, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _count_matching(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _word_metrics(text: Column, words: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lettered_words": F.size(words)
        - count_matches(F.concat(F.lit(" "), text), r"\s[^\s\p{L}]++(?!\S)"),
        "n_capital_words": count_matches(text, r"\p{Lu}{2}\S*+"),
    }


def _line_metrics(lines: Column) -> dict[str, Column]:
    endings = F.transform(
        lines, lambda line: F.right(F.rtrim(line, F.lit(string.whitespace)), F.lit(3))
    )
    return {
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count_matching(lines, r"\A\s*+[-*•‣◦·]\s"),
        "n_ellipsis_lines": _count_matching(endings, r"(?:\.\.\.|…)\z"),
        "n_finished_lines": _count_matching(endings, r"[.!?\"'”’»。！？]\z"),
    }


def _rare_char_metrics(rare: Column) -> dict[str, Column]:
    return {
        name: F.length(F.regexp_replace(rare, f"[^{chars}]+", ""))
        for name, chars in _RARE_CHARS.items()
    }


def _expand_metrics(
    value: Column, metrics_fn: Callable[[Column], dict[str, Column]]
) -> Column:
    """Expand the metrics of ``value`` into one column each.

    Unlike a projection, a generator is never inlined into downstream expressions, so the value is evaluated only once.
    """

    def to_struct(bound_value: Column) -> Column:
        return F.struct(
            *(
                metric.cast("bigint").alias(name)
                for name, metric in metrics_fn(bound_value).items()
            )
        )

    return F.inline(F.transform(F.array(value), to_struct))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, all metrics over the full text and ``failure_bits`` for each row, without a shuffle.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Null text is treated as empty: every metric
    is 0 and only ``too_few_words`` fails. A value exactly at a threshold passes. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    text = coalesce_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    rare_chars = F.array_join(
        extract_matches(text, f"[{''.join(_RARE_CHARS.values())}]+"), ""
    )
    failure_bits = sum(
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("bigint")
        for name, bit in _RULE_BITMASKS.items()
    )
    return (
        docs.select(
            "doc_id",
            "text",
            _expand_metrics(
                extract_matches(text, WORD_PATTERN), partial(_word_metrics, text)
            ),
        )
        .select("*", _expand_metrics(non_blank_lines, _line_metrics))
        .select("*", _expand_metrics(rare_chars, _rare_char_metrics))
        .drop("text")
        .withColumn("failure_bits", failure_bits)
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version``, ``kept`` and the rejection ``reasons``, listed in rule order."""
    reasons = [
        F.when(policy.failures().bitwiseAND(bit) != 0, name)
        for name, bit in _RULE_BITMASKS.items()
    ]
    return metrics.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(),
            "reasons": F.array_compact(F.array(*reasons)),
        }
    )


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report for each ``rule`` whether it is ``enforced``, its ``n_failed`` documents and the impact of toggling it.

    ``n_changed`` and ``words_changed`` count the documents that fail this rule but no other rule in the policy, and
    their words. They would be kept if the rule were disabled, or rejected if it were enabled. The metrics are
    pre-aggregated to one row per distinct bitmask.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )

    def summarize_rule(name: str, bit: int) -> Column:
        fails_rule = F.col("failure_bits").bitwiseAND(bit) != 0
        is_only_failure = F.col("failure_bits").bitwiseAND(policy.mask | bit) == bit
        return F.struct(
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("enforced"),
            F.zeroifnull(F.sum(F.when(fails_rule, F.col("n_docs")))).alias("n_failed"),
            F.zeroifnull(F.sum(F.when(is_only_failure, F.col("n_docs")))).alias(
                "n_changed"
            ),
            F.zeroifnull(F.sum(F.when(is_only_failure, F.col("n_words")))).alias(
                "words_changed"
            ),
        )

    summaries = F.array(
        *(summarize_rule(name, bit) for name, bit in _RULE_BITMASKS.items())
    )
    return bitmask_counts.agg(summaries.alias("summaries")).select(
        F.inline("summaries")
    )
