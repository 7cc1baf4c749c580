"""Partitioning and reports for the site's event log, which may be heavily skewed by one visitor, such as a crawler."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.constraints import (
    has_any_null,
    first_failure_reason,
    exceeds_max_length,
)
from tallyhouse.operators.numbering import add_row_number_per_key
from tallyhouse.operators.ranking import ascending
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.temporal import sessionize
from tallyhouse.sources.layout import QuarterLayout

# Maximum lengths, in characters, of the partitioned log's string columns.
MAX_TEXT_LENGTHS = {"visitor_uuid": 128, "event": 128}

ORDER_EVENT = "order_submit"
NO_QUARTER_REASON = "log date fits no quarter"
REJECTED_PARTITION = 0

# 2 ** 14 registers give a standard error under one percent in at most 16 KB.
_HLL_PRECISION_BITS = 14


def build_quarter_layout(year: int) -> QuarterLayout:
    """Return the layout that partitions one year's log by the quarter of ``log_date``."""
    return QuarterLayout("log_date", year, "log_quarter")


def _rejection_reason(quarters: QuarterLayout, is_unknown_user: Column) -> Column:
    failure_conditions = {
        NO_QUARTER_REASON: ~quarters.fits(),
        "visitor or event is too long": exceeds_max_length(**MAX_TEXT_LENGTHS),
    }
    return first_failure_reason({**failure_conditions, "unknown user": is_unknown_user})


def partition_logs(
    logs: DataFrame, users: DataFrame, quarters: QuarterLayout
) -> DataFrame:
    """Assign valid rows a quarter partition and a new id. Invalid rows keep their id and go to ``REJECTED_PARTITION``.

    Ids must be unique but need not be consecutive, so each task generates them independently. The log is joined to the
    small set of unknown user ids rather than to all users, so it is normally copied without a shuffle.
    """
    user_ids = logs.where(F.isnotnull("user_id")).select("user_id").distinct()
    unknown_users = broadcast_if_small(
        user_ids.join(users, "user_id", "left_anti").selectExpr(
            "*", "0 AS salt", "true AS unknown"
        )
    )
    # Signed-out rows have a null user id and never match, so salt them to avoid skew if the join has to shuffle.
    salt = F.when(
        F.isnull("user_id"), F.hash("log_id", "datetime", F.spark_partition_id())
    ).otherwise(0)
    is_valid = _rejection_reason(quarters, F.col("unknown")).isNull()
    updated_cols = {
        "log_id": F.when(is_valid, F.monotonically_increasing_id() + 1).otherwise(
            F.col("log_id")
        ),
        quarters.partition: F.when(is_valid, F.col(quarters.partition)).otherwise(
            REJECTED_PARTITION
        ),
    }
    joined = (
        quarters.with_partition(logs)
        .withColumn("salt", salt)
        .join(unknown_users, ["user_id", "salt"], "left")
    )
    return joined.withColumns(updated_cols).select(*logs.columns, quarters.partition)


def with_rejection_reason(rejected: DataFrame, quarters: QuarterLayout) -> DataFrame:
    """Add a ``reason`` to rows from ``REJECTED_PARTITION``, defaulting to "unknown user" if no other check fails."""
    return rejected.drop(quarters.partition).withColumn(
        "reason", _rejection_reason(quarters, F.lit(True))
    )


def filter_events_by_date(logs: DataFrame, event_date: date) -> DataFrame:
    """Return the events that occurred on ``event_date``, regardless of when they were logged."""
    return logs.where(
        in_time_range(F.col("datetime"), event_date, event_date + timedelta(days=1))
    )


def get_visitor_events(logs: DataFrame, visitor_uuid: str | None = None) -> DataFrame:
    """Return the events of one visitor, or of all visitors by default, numbered chronologically per visitor."""
    visitor_filter = (
        F.isnotnull("visitor_uuid")
        if visitor_uuid is None
        else F.col("visitor_uuid") == visitor_uuid
    )
    events = logs.where(visitor_filter).select("visitor_uuid", "event", "datetime")
    numbered = add_row_number_per_key(
        events, ["visitor_uuid"], ascending("datetime", "event"), "position"
    )
    return numbered.select("visitor_uuid", "position", "event", "datetime")


def build_visitor_sessions(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each visitor's events and flag the sessions with an order. Redelivered rows are deduplicated."""
    events = logs.where(~has_any_null("visitor_uuid", "datetime"))
    count_conditions = {
        "n_events": F.lit(True),
        "ordered": F.col("event") == ORDER_EVENT,
    }
    sessions = sessionize(
        events,
        "visitor_uuid",
        "datetime",
        gap_minutes,
        distinct=True,
        **count_conditions
    )
    return sessions.withColumn("ordered", F.col("ordered") > 0)


def estimate_daily_audience(logs: DataFrame) -> DataFrame:
    """Return each day's exact row count and HyperLogLog estimates of its distinct visitors and signed-in users."""

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION_BITS))

    return (
        logs.where(F.isnotnull("log_date"))
        .groupBy("log_date")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct_count("visitor_uuid").alias("visitors"),
            estimate_distinct_count("user_id").alias("users"),
        )
    )
