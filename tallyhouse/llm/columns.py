"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace is only the ASCII space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def coalesce_empty(col_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # lower() is many times faster than translate() and gives the same result for ASCII-only text.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regex, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference inside a lambda, for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal, so that large rule tables do not bloat the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and the input row as a ``row`` struct, to avoid column name collisions."""
    return docs.select(
        "doc_id", coalesce_empty("text").alias("text"), F.struct("*").alias("row")
    )


def row_hash() -> Column:
    """Hash the ``row`` struct, for use as a deterministic tiebreaker between rows with the same id."""
    return F.unhex(F.md5(F.to_json("row")))
