"""Small synthetic documents and helpers for the corpus tests."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tests.support import run_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row content digest fingerprint kept score n_words n_tokens leaf epoch length ids _slice a.b".split()

_UPPER_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, rows, partitions=3):
    """Build a DataFrame from texts (assigned IDs from 0) or from ``(doc_id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in tuples]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows_with_defaults, partitions), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def prose(seed, n_words, letters="etaoinshr"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
        )
        + "."
    )


def ascii_lower(text):
    return (text or "").translate(_UPPER_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def assert_agrees_with_sql(result, sql, data_dir):
    """Assert that the result matches the SQL query on the columns the query returns, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert to_multiset(
        result, *(column[0] for column in expected.description)
    ) == Counter(expected.fetchall())
