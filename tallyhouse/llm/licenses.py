"""Rule-based license detection using only built-in DataFrame functions, with no shuffle.

A single-pass keyword prefilter selects the signatures to run on each text. Signatures are stored in one array literal
rather than one column each, so even hundreds of them add no cost for texts that contain no keywords.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    ascii_lower,
    bind_once,
    nested_literal,
    extract_matches,
    coalesce_empty,
)
from tallyhouse.llm.license_rules import SIGNATURES, Signature

# List characters explicitly: the JVM regex engine checks them in one lookup, but checks ranges sequentially.
_WORD_PATTERN = rf"[{string.digits}{string.ascii_lowercase}\P{{ASCII}}]+"
_RULE_SCHEMA = "struct<rule int, label string, priority int, pinned boolean, keywords array<string>, regex string>"


def _prefilter_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules whose keywords all appear in ``words``."""
    if not all(signature.keywords for signature in signatures):
        raise ValueError("Every signature needs a keyword")
    rules = [
        {
            "rule": rule_id,
            "label": signature.label,
            "priority": signature.priority,
            "pinned": signature.pinned,
            "keywords": signature.keywords,
            "regex": f" ({signature.regex})(?= )",
        }
        for rule_id, signature in enumerate(signatures)
    ]
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )

    def filter_by_keywords(found_keywords: Column) -> Column:
        # The slice is empty when no keyword was found, so most texts skip iterating over the rules.
        n_rules = F.when(F.size(found_keywords) > 0, len(rules)).otherwise(0)
        candidates = F.slice(
            nested_literal(rules, f"array<{_RULE_SCHEMA}>"), 1, n_rules
        )
        return F.filter(
            candidates,
            lambda rule: F.forall(
                rule["keywords"], lambda word: F.array_contains(found_keywords, word)
            ),
        )

    return bind_once(
        F.array_intersect(words, nested_literal(keywords, "array<string>")),
        filter_by_keywords,
    )


def _match_rule(normalized_text: Column, rule: Column) -> Column:
    """Return one detection per match of ``rule``. Matches are marked with angle brackets, which words never contain."""

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = (
            rule[name].alias(name) for name in ("rule", "label", "priority", "pinned")
        )
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    def extract_spans(marked_words: Column) -> Column:
        def find_positions(marker: str) -> Column:
            # The text starts with a space, so the first word is at index 1.
            return F.array_compact(
                F.transform(
                    marked_words,
                    lambda word, index: F.when(word.contains(marker), index - 1),
                )
            )

        return F.zip_with(find_positions("<"), find_positions(">"), build_detection)

    marked_text = F.regexp_replace(normalized_text, rule["regex"], F.lit(" <$1>"))
    return bind_once(
        F.split(
            F.when(F.rlike(normalized_text, rule["regex"]), marked_text).otherwise(""),
            " ",
        ),
        extract_spans,
    )


def _suppresses(other: Column, detection: Column) -> Column:
    """Return whether ``other`` overlaps ``detection`` with higher priority, or contains it with equal priority."""
    overlaps = (other["first_word"] <= detection["last_word"]) & (
        detection["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= detection["first_word"]) & (
        detection["last_word"] <= other["last_word"]
    )
    same_span = (other["first_word"] == detection["first_word"]) & (
        detection["last_word"] == other["last_word"]
    )
    wins_tie = (
        (other["priority"] == detection["priority"])
        & contains
        & (~same_span | (other["rule"] < detection["rule"]))
    )
    return overlaps & ((other["priority"] > detection["priority"]) | wins_tie)


def _resolve_overlaps(ordered: Column) -> Column:
    """Add a ``suppressed`` flag to each detection in an array sorted by ``first_word``.

    Each rule starts at most one detection per word, so overlapping detections are a bounded distance apart in the
    array. Checking only that window keeps the runtime linear, even for a text that consists entirely of notices.
    """
    max_span_length = F.array_max(
        F.transform(
            ordered,
            lambda detection: detection["last_word"] - detection["first_word"] + 1,
        )
    )

    def flag_detections(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                ordered, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            has_suppressor = F.exists(
                neighbors, lambda other: _suppresses(other, detection)
            )
            return detection.withField(
                "suppressed", ~detection["pinned"] & has_suppressor
            )

        return F.transform(ordered, flag_detection)

    return bind_once(
        max_span_length * F.size(F.array_distinct(ordered["rule"])), flag_detections
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels of ``detections``."""
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``detections``, the unsuppressed ``labels`` and a ``score`` per input row.

    Each detection has a rule, a label, zero-based first and last word positions and a ``suppressed`` flag. The score
    is 0 if there are no labels and 0.5 if there are only hints; each higher priority halves the distance to 1.

    Null and empty texts have no words or detections, and long texts are not truncated. Duplicate rows and null IDs
    are preserved, other columns are ignored, and empty input returns no rows.
    """

    def scan_words(words: Column) -> Column:
        normalized_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        rule_matches = bind_once(
            normalized_text,
            lambda text: F.transform(
                _prefilter_rules(words, signatures), lambda r: _match_rule(text, r)
            ),
        )
        detections = bind_once(F.sort_array(F.flatten(rule_matches)), _resolve_overlaps)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    # Unlike a projection, a generator is never inlined into downstream expressions, so each text is scanned only once.
    scanned = docs.select(
        "doc_id",
        F.inline(
            F.transform(
                F.array(
                    extract_matches(ascii_lower(coalesce_empty("text")), _WORD_PATTERN)
                ),
                scan_words,
            )
        ),
    )
    unsuppressed = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    score = F.zeroifnull(1 - F.pow(0.5, F.array_max(unsuppressed["priority"]) + 1))
    return scanned.withColumns(
        {"labels": distinct_labels(unsuppressed), "score": score}
    )
