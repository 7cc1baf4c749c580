"""Validity intervals, as-of joins and sessionization.

Data collected per key has one entry per day or time slot, so its size is bounded by the time range
rather than by the key's row count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import in_skewed_partition, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize_with_aggregate


def build_validity_intervals(
    versions: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Convert one row per key and day into contiguous, non-overlapping ``date_begin`` to ``date_end`` intervals.

    Consecutive versions with the same value are merged, and each key's last interval has a null end date.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    is_unchanged = (
        F.lag(F.struct(value_col)).over(window).eqNullSafe(F.struct(value_col))
    )
    changes = versions.withColumn("_unchanged", is_unchanged).where(
        ~F.col("_unchanged")
    )
    end_date = F.date_sub(F.lead(date_col).over(window), 1)
    return changes.select(
        key, F.col(date_col).alias("date_begin"), end_date.alias("date_end"), value_col
    )


def as_of_join(
    df: DataFrame,
    as_of_col: str,
    versions: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version on or before the row's ``as_of_col``, or null if there is none.

    ``versions`` must have one row per key and day. Each row is joined to one sorted array and binary-searches it.
    The search is unrolled so that it stays in generated code, where the array is never copied.
    """
    timelines = versions.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(date_col, value_col))).alias("_timeline")
    )
    timelines, max_length = materialize_with_aggregate(
        timelines, F.max(F.size("_timeline"))
    )
    joined_df = df.join(timelines, key, "left").withColumn("_found", F.lit(-1))
    for bit in reversed(range((max_length or 0).bit_length())):
        probe_index = f"_found + {2**bit}"
        has_started = f"get(_timeline, {probe_index}).{date_col} <= {as_of_col}"
        joined_df = joined_df.withColumn(
            "_found", F.expr(f"if({has_started}, {probe_index}, _found)")
        )
    return joined_df.select(
        *df.columns, F.get("_timeline", "_found")[value_col].alias(value_col)
    )


def time_bucket(time_col: str, minutes: int) -> Column:
    """Return the index of the fixed-width bucket of ``minutes`` minutes that contains the timestamp."""
    return F.expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {minutes:d} MINUTES"
    )


def assign_session_ids(slots: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Add a ``_session`` ID to each key's disjoint ``started_at`` to ``ended_at`` intervals.

    The ID increments after each gap longer than ``gap_minutes``.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    is_new_session = F.col("started_at") > F.lag("ended_at").over(window) + F.expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    session_id = F.count_if("_after_pause").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        slots.withColumn("_after_pause", is_new_session)
        .withColumn("_session", session_id)
        .drop("_after_pause")
    )


def _aggregate_by_slot(
    events: DataFrame, key: str, slot: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``totals`` aggregates for each key and time slot."""
    return (
        events.groupBy(key, slot)
        .agg(*(agg_expr.alias(name) for name, agg_expr in totals.items()))
        .select(key, *totals)
    )


def _aggregate_distinct_by_slot(
    events: DataFrame, key: str, slot: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate events and aggregate them as ``_aggregate_by_slot`` does.

    Duplicates fall in the same slot, so one shuffle and one sort cover both deduplication and aggregation. Only rows
    in skewed partitions are deduplicated by shuffling on all columns, at the cost of a second shuffle.
    """
    is_skewed = in_skewed_partition(events, key, slot)
    slot_window = Window.partitionBy("_slot", key)
    dedup_window = slot_window.orderBy(*events.drop(key).columns)
    non_skewed_df = (
        events.where(~is_skewed)
        # A slot's rows compress well, so partitions coalesced by size under AQE would hold too many rows to sort.
        .repartition(get_shuffle_partitions(events), key, slot)
        .withColumn("_slot", slot)
        .withColumns(
            {
                "_place": F.row_number().over(dedup_window),
                "_first_copy": F.rank().over(dedup_window),
            }
        )
        .where("_place = _first_copy")
        .select(
            key,
            "_place",
            *(
                agg_expr.over(slot_window).alias(name)
                for name, agg_expr in totals.items()
            ),
        )
        .where("_place = 1")
        .drop("_place")
    )
    return non_skewed_df.unionByName(
        _aggregate_by_slot(events.where(is_skewed).distinct(), key, slot, totals)
    )


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_minutes: int,
    *,
    distinct: bool = False,
    **counters: Column,
) -> DataFrame:
    """Group each key's events into sessions, splitting on inactivity gaps longer than ``gap_minutes``.

    Returns one row per session with ``started_at``, ``ended_at`` and the number of events matching each counter's
    condition. With ``distinct``, events are deduplicated on all columns.
    Events are pre-aggregated into time slots as wide as the gap, since a session boundary cannot fall within one.
    """
    counts = {name: F.count_if(condition) for name, condition in counters.items()}
    totals = {"started_at": F.min(time_col), "ended_at": F.max(time_col), **counts}
    aggregate_fn = _aggregate_distinct_by_slot if distinct else _aggregate_by_slot
    slots = aggregate_fn(events, key, time_bucket(time_col, gap_minutes), totals)
    return (
        assign_session_ids(slots, key, gap_minutes)
        .groupBy(key, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .drop("_session")
    )
