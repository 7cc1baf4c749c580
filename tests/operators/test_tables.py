"""Tests for the dimension, constraint and ranking operators."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.operators import constraints, dimensions, ranking
from tests.support import make_df, collect_sorted


def test_drop_key_conflicts_drops_duplicate_and_existing_keys_but_keeps_nulls():
    df = make_df(
        "key int, value string",
        [(1, "b"), (1, "a"), (2, "c"), (None, "d"), (None, "d")],
    )
    existing_df = make_df("key int", [(2,), (None,)])
    accepted_df = dimensions.drop_key_conflicts(
        df, ["key"], ranking.ascending("value"), existing_df
    )
    assert collect_sorted(accepted_df) == [(1, "a"), (None, "d"), (None, "d")]


def test_with_defaults_fills_only_missing_columns():
    filled_df = dimensions.with_defaults(
        make_df("a int", [(None,)]), {"a": F.lit(1), "b": F.lit(2)}
    )
    assert collect_sorted(filled_df) == [(None, 2)]


def test_ambiguous_lookup_raises_only_when_strict_and_key_is_referenced():
    dimension_df = make_df(
        "id long, key string", [(2, "twice"), (1, "twice"), (3, None)]
    )
    df = make_df("key string", [("twice",), ("absent",), (None,)])
    non_strict_df = dimensions.lookup_surrogate_key(
        df, dimension_df, ["key"], "found", strict=False
    )
    assert collect_sorted(non_strict_df) == [("absent", None), ("twice", 1), (None, 3)]
    assert collect_sorted(
        dimensions.lookup_surrogate_key(
            df.where("key IS NULL"), dimension_df, ["key"], "found"
        )
    ) == [(None, 3)]
    with pytest.raises(SparkRuntimeException, match="Ambiguous found"):
        dimensions.lookup_surrogate_key(df, dimension_df, ["key"], "found").collect()


def test_require_reports_all_violated_constraints():
    df = make_df("key int", [(1,), (1,), (1,), (2,), (None,), (None,)])
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.require(
            constraints.check_unique_key("unique", df, ["key"]),
            constraints.check_unique_key("copies", df, ["key"], nulls_match=True),
            constraints.check_foreign_key(
                "known", df, "key", make_df("id int", [(2,), (2,), (None,)]), "id"
            ),
            constraints.check_row_conditions(
                df, filled=constraints.has_any_null("key"), small=F.col("key") > 5
            ),
        )
    assert exc_info.value.violations == {
        "unique": 2,
        "copies": 3,
        "known": 3,
        "filled": 2,
    }


def test_split_valid_invalid_reports_first_reason_and_treats_null_conditions_as_valid():
    reject_conditions = {"huge": F.col("n") > 9, "large": F.col("n") > 1}
    valid_df, invalid_df = constraints.split_valid_invalid(
        make_df("n int", [(1,), (2,), (10,), (None,)]), reject_conditions
    )
    assert (collect_sorted(valid_df), collect_sorted(invalid_df)) == (
        [(1,), (None,)],
        [(2, "large"), (10, "huge")],
    )


def test_get_latest_rows_counts_all_tied_rows():
    df = make_df("key int, time int", [(1, 5), (1, 5), (1, 4), (1, None), (2, None)])
    assert collect_sorted(ranking.get_latest_rows(df, "key", "time")) == [(1, 5, 2)]


def test_row_that_is_both_max_and_min_is_returned_once():
    df = make_df("name string, n int", [(None, 3), ("b", 3), ("a", 3)])
    assert collect_sorted(ranking.get_max_and_min_rows(df, "n", "name")) == [("a", 3)]
