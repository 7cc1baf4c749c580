"""Per-key aggregation with a configurable shuffle strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import get_shuffle_partitions


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], shuffle_by: str | None = None, **totals: Column
) -> DataFrame:
    """Return one row per key with the aggregates given in ``totals``.

    When keys rarely repeat, map-side aggregation saves nothing. In that case, set ``shuffle_by`` to a key column with
    no hot values: rows that share a value are co-located and compress well, and a join on it needs no further shuffle.
    """
    if shuffle_by is None:
        return df.groupBy(*key).agg(
            *(agg_expr.alias(name) for name, agg_expr in totals.items())
        )
    # A window needs one sort, which a join can reuse; a groupBy here would hold two hash tables in each task.
    return (
        with_key_aggregates(df, key, shuffle_by, **totals)
        .where("place_in_key = 1")
        .select(*key, *totals)
    )


def with_key_aggregates(
    df: DataFrame, key: Sequence[str], shuffle_by: str, **totals: Column
) -> DataFrame:
    """Add the per-key ``totals`` to every row, plus ``place_in_key``, a 1-based row number per key in arbitrary order."""
    key_window = Window.partitionBy(*key).orderBy(shuffle_by)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = [
        agg_expr.over(unbounded_window).alias(name) for name, agg_expr in totals.items()
    ]
    # Set the partition count explicitly: partitions coalesced by compressed size would hold too many rows to sort.
    repartitioned = df.repartition(get_shuffle_partitions(df), shuffle_by)
    return repartitioned.select(
        "*", *aggregates, F.row_number().over(key_window).alias("place_in_key")
    )
