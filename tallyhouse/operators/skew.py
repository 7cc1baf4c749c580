"""Utilities for mitigating data skew caused by hot keys or large numbers of duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

BROADCAST_BYTES = 10 * 2**20

_COPIES_PER_PIECE = 10_000
_MIN_ROWS_PER_SALT = 100

# A partition is skewed if it exceeds this multiple of the mean partition size, plus a margin for random variation.
_CROWDED_FACTOR, _CROWDED_MARGIN_ROWS = 1.2, 4000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the key columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_other_{name}" for name in key}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with a potentially skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key and would skip that shuffle, so its partitioning is discarded.
    """
    return aggregated_df.hint("rebalance")


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows globally, salting with the source partition ID to distribute ties.

    Unlike a random salt, the partition ID is stable across task retries.
    """
    salted_df = df.withColumn("_came_from", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*order_by, "_came_from")
        .drop("_came_from")
        .sortWithinPartitions(*order_by)
    )


def _measure_and_broadcast(df: DataFrame) -> tuple[DataFrame, int]:
    df = materialize(df)
    json_size = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))))
    size_bytes = df.agg(json_size).first()[0]
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df, size_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it to avoid shuffling the other side.

    If its measured size exceeds the broadcast threshold, the join falls back to a shuffle with skew handling.
    """
    join_df, _ = _measure_and_broadcast(df)
    return join_df


def split_hot_keys(
    df: DataFrame, key: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into the rows of keys with at most ``max_rows`` rows and the rows of hot keys (None if there are none)."""
    hot_keys, size_bytes = _measure_and_broadcast(
        df.groupBy(*key).count().where(F.col("count") > max_rows).drop("count")
    )
    if size_bytes == 0:
        return df, None
    return null_safe_join(df, hot_keys, key, "left_anti"), null_safe_join(
        df, hot_keys, key, "left_semi"
    )


def in_skewed_partition(df: DataFrame, *key: Column | str) -> Column:
    """Return a predicate for the rows that would land in a skewed partition if ``df`` were shuffled by ``key``.

    Eagerly scans the key columns. Only per-partition row counts are shuffled and collected.
    """
    (is_skewed,) = in_skewed_partitions(df, key)
    return is_skewed


def in_skewed_partitions(df: DataFrame, *keys: Sequence[Column | str]) -> list[Column]:
    """Compute ``in_skewed_partition`` for several keys in a single scan."""
    num_partitions = get_shuffle_partitions(df)
    partition_ids = [F.pmod(F.hash(*key), F.lit(num_partitions)) for key in keys]
    counts = (
        df.select(F.posexplode(F.array(*partition_ids)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )

    def build_skew_predicate(key_index: int) -> Column:
        sizes = {
            partition_id: size for pos, partition_id, size in counts if pos == key_index
        }
        threshold = (
            _CROWDED_FACTOR * sum(sizes.values()) / num_partitions
            + _CROWDED_MARGIN_ROWS
        )
        skewed_ids = [
            partition_id for partition_id, size in sizes.items() if size > threshold
        ]
        return partition_ids[key_index].isin(skewed_ids) if skewed_ids else F.lit(False)

    return [build_skew_predicate(key_index) for key_index in range(len(keys))]


class HotKeys:
    """Detect keys with more rows than the mean shuffle partition, and the number of salt buckets each one needs.

    There are always fewer hot keys than partitions, and only their hashes are stored, so the list is
    always small enough to broadcast.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._key_hash = F.xxhash64(*key)
        rows_per_bucket = max(
            df.count() // get_shuffle_partitions(df) + 1, _MIN_ROWS_PER_SALT
        )
        num_buckets = (
            F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("_slices")
        )
        bucket_counts = df.groupBy(self._key_hash.alias("_hot_key")).agg(num_buckets)
        self._slices = materialize(
            bucket_counts.where(F.col("_slices") > 1).repartition(1)
        )
        self.found = not self._slices.isEmpty()

    def _with_slices(self, df: DataFrame) -> DataFrame:
        if not self.found:
            return df.withColumn("_slices", F.lit(1))
        joined_df = df.join(
            F.broadcast(self._slices), self._key_hash == F.col("_hot_key"), "left"
        )
        return joined_df.drop("_hot_key").fillna({"_slices": 1})

    def scatter(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Add the bucket count ``_slices`` (1 unless the key is hot) and the salt ``_slice``, hashed from ``salt_by``."""
        return self._with_slices(df).withColumn(
            "_slice", F.pmod(F.hash(salt_by), F.col("_slices"))
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``_slice``) of its key."""
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return (
            self._with_slices(lookup_df)
            .withColumn("_slice", salt_values)
            .drop("_slices")
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` by ``salt_by`` to distribute them across tasks."""
    hot_keys = HotKeys(df, key)
    if not hot_keys.found:
        return df.join(lookup_df, list(key), how)
    return (
        hot_keys.scatter(df, salt_by)
        .join(hot_keys.replicate(lookup_df), [*key, "_slice"], how)
        .drop("_slice", "_slices")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Broadcast ``lookup_df`` to avoid shuffling ``df``, falling back to ``salted_join`` if it is too large."""
    right, size_bytes = _measure_and_broadcast(lookup_df)
    return (
        df.join(right, list(key), how)
        if size_bytes <= BROADCAST_BYTES
        else salted_join(df, right, key, salt_by, how)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks. Counts must be positive."""
    remaining = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-_COPIES_PER_PIECE))
    )
    chunks_df = df.withColumn(count_col, remaining).repartition(
        get_shuffle_partitions(df), *df.columns
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.col(count_col), F.lit(_COPIES_PER_PIECE))
    )
    return chunks_df.withColumn(count_col, F.explode(copy_indices)).drop(count_col)
