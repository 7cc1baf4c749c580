"""Selection of first, latest and top-k rows. Throughout this module, null sorts as the largest value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import null_safe_join
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate


def ascending(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def descending_with_tie_breaks(column: str, *tie_break_cols: str) -> list[Column]:
    """Return a sort order of ``column`` descending, then ``tie_break_cols`` ascending."""
    return [F.desc_nulls_first(column), *ascending(*tie_break_cols)]


def top_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each key, with their row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a hot key sends few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= k)


def top_k_with_ties(
    df: DataFrame, key: Sequence[str], column: str, k: int
) -> DataFrame:
    """Return the rows whose ``rank`` within their key, by ``column`` descending, is at most ``k``.

    Any number of rows may tie, so ranks are computed from the counts of the distinct values and joined back.
    """
    df = materialize(df)
    order_by = descending_with_tie_breaks(column)
    top_values = top_k_per_key(
        df.groupBy(*key, column).count(), key, order_by, k, "_place"
    )
    rank = (
        F.sum("count").over(Window.partitionBy(*key).orderBy(*order_by))
        - F.col("count")
        + 1
    )
    ranked_values = top_values.select(
        *key, column, rank.try_cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return null_safe_join(df, ranked_values, [*key, column], "inner")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each key, ordered by ``order_by``."""
    return top_k_per_key(df, key, order_by, 1, "_place").drop("_place")


def get_latest_rows(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the distinct rows at each key's latest non-null time, each with its ``count`` of occurrences.

    Duplicates are aggregated first, and every task drops its older rows before the shuffle, so a hot key stays small.
    """
    row_counts = df.where(F.isnotnull(time_col)).groupBy(*df.columns).count()
    rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(time_col)))
    return (
        row_counts.withColumn("_rank", rank)
        .where(F.isnotnull(key) & (F.col("_rank") == 1))
        .drop("_rank")
    )


def get_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum non-null value of ``column``."""
    df, max_value = materialize_with_aggregate(df, F.max(column))
    return df.where(F.col(column) == F.lit(max_value))


def get_max_and_min_rows(df: DataFrame, column: str, tie_break_col: str) -> DataFrame:
    """Return the row with the maximum value, then the row with the minimum, or a single row if they are the same."""
    descending = descending_with_tie_breaks(column, tie_break_col)
    extremes = (
        df.orderBy(descending)
        .limit(1)
        .union(df.orderBy(ascending(column, tie_break_col)).limit(1))
    )
    return extremes.distinct().orderBy(descending)
