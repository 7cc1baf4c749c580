"""Table layouts for partition pruning and data skipping, analogous to indexes in a row store.

Each layout pairs a write-side partitioning or sort order with the read-side filter that takes advantage of it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import range_partition_and_sort


@dataclass(frozen=True)
class KeyLayout:
    """Layout for point lookups, partitioned by hash bucket and sorted by key within each partition.

    ``further`` holds the remaining columns of a composite key, which divide each bucket into ``splits`` partitions.
    A lookup by the first column scans one bucket, and a lookup by the full key scans a single partition.
    """

    key: str
    buckets: int = 16
    further: tuple[str, ...] = ()
    splits: int = 4
    partition = "bucket"

    def _folders_of(self, first: Column, *rest: Column) -> tuple[Column, Column]:
        """Return the inclusive range of partitions that can contain keys with the given prefix."""
        splits = self.splits if self.further else 1
        start = F.pmod(F.xxhash64(first), F.lit(self.buckets)) * splits
        if rest and len(rest) == len(self.further):
            partition_id = start + F.pmod(F.xxhash64(*rest), F.lit(splits))
            return partition_id, partition_id
        return start, start + (splits - 1)

    def arrange(self, df: DataFrame, include: Sequence[str]) -> DataFrame:
        """Select the key, ``include`` and partition columns, sorted so that each file covers a narrow key range."""
        key_columns = [self.key, *self.further]
        partition_id, _ = self._folders_of(*map(F.col, key_columns))
        return range_partition_and_sort(
            df.select(*key_columns, *include, partition_id.alias(self.partition)),
            [self.partition, *key_columns],
        )

    def lookup(self, df: DataFrame, *values: object) -> DataFrame:
        """Return the rows whose key prefix equals ``values``. ``None`` matches null."""
        key_columns = [self.key, *self.further][: len(values)]
        literals = [
            F.lit(value).cast(df.schema[name].dataType)
            for name, value in zip(key_columns, values, strict=True)
        ]
        filtered = df.where(F.col(self.partition).between(*self._folders_of(*literals)))
        for name, value in zip(key_columns, literals):
            filtered = filtered.where(
                F.when(value.isNull(), F.isnull(name)).otherwise(F.col(name) == value)
            )
        return filtered.drop(self.partition)


@dataclass(frozen=True)
class HashLayout:
    """Layout for batch key lookups on an append-only table, with files sorted by key hash."""

    key: tuple[str, ...]
    most_keys: int = 1000
    column = "key_hash"

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            df.withColumn(self.column, F.xxhash64(*self.key)), [self.column]
        )

    def narrow(self, df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Prefilter ``df`` to a superset of the rows whose key appears in ``lookup_keys``.

        Up to ``most_keys`` hashes are pushed down as a filter so that Parquet can skip non-matching pages. More keys
        than that would touch most pages anyway, so the whole table is returned.
        """
        hashes = (
            lookup_keys.select(F.xxhash64(*self.key))
            .distinct()
            .limit(self.most_keys + 1)
            .collect()
        )
        if len(hashes) <= self.most_keys:
            # Use OR because a long IN list would be pushed down only as a min/max range.
            df = df.where(
                " OR ".join(f"{self.column} = {value}L" for (value,) in hashes)
                or "false"
            )
        return df.drop(self.column)


@dataclass(frozen=True)
class MonthLayout:
    """Layout for single-day lookups, partitioned by month and sorted by date within each partition."""

    day: str
    partition = "month"

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, F.year(self.day) * 100 + F.month(self.day))

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            self.with_partition(df), [self.partition, self.day]
        )

    def lookup(self, df: DataFrame, day: date) -> DataFrame:
        in_month = F.col(self.partition) == day.year * 100 + day.month
        return df.where(in_month & (F.col(self.day) == day)).drop(self.partition)


@dataclass(frozen=True)
class QuarterLayout:
    """Layout that partitions a single year by quarter. Writing it requires no shuffle."""

    day: str
    year: int
    partition: str

    def fits(self) -> Column:
        """Return whether a row's date falls in ``year``; false for a null date."""
        return F.year(self.day).eqNullSafe(self.year)

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, F.quarter(self.day))

    def on_days(self, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return the rows for ``days``, scanning only the matching partitions."""
        in_quarters = F.col(self.partition).isin(
            sorted({(day.month + 2) // 3 for day in days})
        )
        return df.where(in_quarters & F.col(self.day).isin(list(days)))

    def between(self, df: DataFrame, start_date: date, end_date: date) -> DataFrame:
        """Return the rows from ``start_date`` to ``end_date`` inclusive, scanning only the matching partitions."""
        start_date = max(start_date, date(self.year, 1, 1))
        end_date = min(end_date, date(self.year, 12, 31))
        in_quarters = F.col(self.partition).between(
            F.quarter(F.lit(start_date)), F.quarter(F.lit(end_date))
        )
        return df.where(in_quarters & F.col(self.day).between(start_date, end_date))
