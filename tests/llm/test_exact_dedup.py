import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import duckdb_sql, exact_dedup, jobs
from tallyhouse.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.samples import (
    ascii_lower,
    assert_agrees_with_sql,
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)

LONG_TEXT = prose(0, 50_000)
EDGE_CASE_ROWS = [
    (1, "Same text"),
    (7, "SAME TEXT"),
    (7, "SAME TEXT"),
    (None, "same text"),
    (2, "same text "),
    (3, "Äpfel"),
    (4, "äpfel"),
    (5, "ÄPFEL"),
    (6, None),
    (8, ""),
    (None, "nameless"),
    (None, "nameless"),
    (9, LONG_TEXT + "a"),
    (10, LONG_TEXT + "b"),
    (11, LONG_TEXT.upper() + "A"),
    (9, "an id used twice"),
    (12, "\u212a"),
    (13, "k"),
]
SHARED_PREFIX = "a long opening that hundreds of texts of one size have in common "
SKEWED_ROWS = [
    (100 + n, f"{SHARED_PREFIX}{n % 3 if n < 600 else n:04}") for n in range(900)
] + [(5000, "twin")] * 400


def expected_duplicate_flags(rows, select_id):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[ascii_lower(text)].append(doc_id)
    expected = Counter()
    for content, ids in ids_by_content.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS + SKEWED_ROWS], ids=["odd", "crowded"]
)
def test_keeps_one_row_per_distinct_text(spark, scattered, rows, keep, best):
    docs = make_documents(spark, rows)
    expected = expected_duplicate_flags(rows, best)
    assert to_multiset(mark_duplicates(docs, keep)) == expected
    assert to_multiset(drop_duplicates(docs, keep), "doc_id") == Counter(
        (row[0],) for row in expected if row[3]
    )


def test_skewed_text_is_spread_across_partitions(spark, scattered, settings):
    settings({"spark.sql.shuffle.partitions": "30"})
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', md5(string(id))) AS text"
    )
    sorted_docs, _ = exact_dedup._sort_by_content(docs, [F.col("doc_id")])
    assert (
        max(
            to_multiset(
                sorted_docs.select(F.spark_partition_id().alias("task"), "run")
            ).values()
        )
        < 1000
    )


def test_preserves_extra_columns_and_breaks_ties_deterministically(spark):
    rows = [(1, "text", "en", "a"), (1, "text", "en", "b"), (1, "TEXT", "en", "c")]
    dfs = [
        with_conflicting_columns(make_documents(spark, ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    ]
    deduplicated = [drop_duplicates(df).collect() for df in dfs]
    assert (
        deduplicated[0] == deduplicated[1]
        and len(deduplicated[0]) == 1
        and deduplicated[0][0] in dfs[0].collect()
    )
    assert to_multiset(mark_duplicates(dfs[0]), "kept") == {(True,): 1, (False,): 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_duplicates(make_documents(spark, [])).collect()
        == drop_duplicates(make_documents(spark, [])).collect()
        == []
    )


def test_job_matches_reference_sql(spark, samples):
    data_dir = f"{samples}/sf0.01"
    assert_agrees_with_sql(
        jobs.exact_duplicates(spark, data_dir), duckdb_sql.EXACT_DUPLICATES, data_dir
    )
