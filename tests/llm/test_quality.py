import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm import duckdb_sql, jobs
from tallyhouse.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from tests.llm.samples import (
    assert_agrees_with_sql,
    to_multiset,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

LINES = [prose(n, 20) for n in range(5)]
VALID_TEXT = "\n".join(LINES)
# Synthetic texts, some deliberately corrupted, that each fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": prose(0, 49),
    "repeated_phrases": " ".join([LINES[0]] * 4),
    "too_many_words": prose(0, 100_001),
    "short_words": " ".join(word[:2] for word in VALID_TEXT.split()) + ".",
    "long_words": " ".join(word * 4 for word in VALID_TEXT.split()),
    "many_symbols": VALID_TEXT.replace(" ", "% ", 11),
    "repeated_lines": VALID_TEXT + "\nMore." * 6,
    "few_lettered_words": VALID_TEXT.replace(" ", " - ", 30),
    "shouting": VALID_TEXT.upper(),
    "many_digits": VALID_TEXT.replace(" ", "1234 "),
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "trailing_ellipses": VALID_TEXT.replace(".", "...", 2),
    "broken_encoding": VALID_TEXT.replace("e", "\ufffd"),
    "unfinished_lines": VALID_TEXT.replace(".", ""),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "b ",
        "A ",
        "é🙂",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
        "\x1c",
        "#<",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a a",
        "a a a a",
        "x\n\nx\nx \nx",
        prose(1, 60_000, "ab"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (None, VALID_TEXT), (None, VALID_TEXT)]
    metrics = compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert (
        to_multiset(
            metrics,
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        == expected
    )


def test_each_rule_sets_a_distinct_bit_and_boundary_values_pass(spark):
    boundary_texts = [
        prose(0, 50),
        VALID_TEXT.replace(" ", "% ", 10),
        f"{prose(7, 25)} {prose(8, 50)} {prose(7, 25)}",
    ]
    metrics = compute_quality_metrics(
        make_documents(spark, [*FAILING_TEXT_BY_RULE.values(), None, *boundary_texts])
    )
    results = collect_by_id(apply_policy(metrics, STRICT_POLICY))
    expected = (
        [(1 << bit, [name]) for bit, name in enumerate(RULES)]
        + [(1, ["too_few_words"])]
        + [(0, [])] * 3
    )
    assert [
        (results[n].failure_bits, results[n].reasons) for n in sorted(results)
    ] == expected


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [
        VALID_TEXT,
        VALID_TEXT.upper(),
        VALID_TEXT.upper(),
        LINES[0].upper(),
        FAILING_TEXT_BY_RULE["unfinished_lines"],
    ]
    compute_quality_metrics(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics = spark.read.parquet(str(tmp_path / "ledger"))
    policies = BASE_POLICY, STANDARD_POLICY, STRICT_POLICY
    assert [
        apply_policy(metrics, policy).where("kept").count() for policy in policies
    ] == [4, 2, 1]
    ablation = collect_by_id(ablate_rules(metrics))
    assert ablation["shouting"][1:] == (True, 3, 2, 200)
    assert ablation["too_few_words"][1:] == (True, 1, 0, 0)
    assert ablation["unfinished_lines"][1:] == (False, 1, 1, 100)


def test_empty_input_returns_no_metrics(spark):
    metrics = compute_quality_metrics(make_documents(spark, []))
    assert metrics.collect() == [] and to_multiset(
        ablate_rules(metrics), "n_failed"
    ) == {(0,): len(RULES)}


def test_job_matches_reference_sql_and_labels(spark, samples):
    data_dir = f"{samples}/sf0.01"
    results = jobs.document_quality(spark, data_dir)
    assert_agrees_with_sql(results, duckdb_sql.QUALITY_MEASUREMENTS, data_dir)
    labelled = results.where("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in labelled.collect()]) > 0.99
