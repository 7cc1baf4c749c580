"""Gap-free row numbering in a given order, without shuffling the whole table or a hot key into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import literal_array
from tallyhouse.operators.ranking import ascending
from tallyhouse.operators.skew import (
    null_safe_join,
    broadcast_if_small,
    range_partition_and_sort,
    split_hot_keys,
)
from tallyhouse.sources.scratch import materialize

HOT_KEY_THRESHOLD = 100_000

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_sequential_id(
    materialized_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a sequential id column starting at ``after + 1``, in the existing row order.

    The input must be materialized, or be a filter of materialized rows. Rows are numbered within each partition
    and offset by the row counts of the preceding partitions.
    """
    indexed = materialized_df.withColumn("_place", F.monotonically_increasing_id())
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    last_partition = materialized_df.rdd.getNumPartitions() - 1

    # Only one count per partition is collected to the driver.
    partition_sizes = (
        dict(indexed.groupBy(partition_id).count().collect())
        if last_partition > 0
        else {}
    )
    start_ids = accumulate(
        (partition_sizes.get(i, 0) for i in range(last_partition)), initial=after + 1
    )
    start_id = literal_array(start_ids, "bigint")[partition_id]
    return indexed.select(
        (start_id + F.col("_place") % 2**_ROW_OFFSET_BITS).alias(output_col),
        *materialized_df.columns,
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "id", after: int = 0
) -> DataFrame:
    """Prepend a row number column starting at ``after + 1``, ordered by ``order_by``.

    The rows are range-partitioned and sorted. Partition bounds come from sampling, so the result is materialized
    before any numbers are assigned.
    """
    return add_sequential_id(
        materialize(range_partition_and_sort(df, order_by)), output_col, after
    )


def add_row_number_for_hot_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number each key's rows from 1, allowing a key to span any number of partitions."""
    numbered = add_global_row_number(df, [*ascending(*key), *order_by], output_col)
    key_offsets = broadcast_if_small(
        numbered.groupBy(*key).agg((F.min(output_col) - 1).alias("_before"))
    )
    with_offsets = null_safe_join(numbered, key_offsets, key, "inner")
    return with_offsets.select(
        *df.columns, (F.col(output_col) - F.col("_before")).alias(output_col)
    )


def add_row_number_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Number each key's rows from 1, using a window for regular keys and range partitioning for those above ``hot_rows``."""
    regular_df, hot_df = split_hot_keys(df, key, hot_rows)
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    numbered = regular_df.withColumn(output_col, row_number.cast("bigint"))
    return (
        numbered
        if hot_df is None
        else numbered.unionByName(
            add_row_number_for_hot_keys(hot_df, key, order_by, output_col)
        )
    )


def get_max_id(table: DataFrame | None, column: str = "id") -> int:
    """Return the maximum existing id for new rows to continue from, or 0 if there is none or ``table`` is None."""
    if table is None:
        return 0
    return table.agg(F.max(column)).first()[0] or 0
