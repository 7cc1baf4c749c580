"""Streaming jobs that update order statuses, the user log and the taste summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.constraints import has_any_null, split_valid_invalid
from tallyhouse.operators.skew import null_safe_join
from tallyhouse.plans.delivery import logs, tastes
from tallyhouse.plans.delivery.parameters import LOG_YEAR
from tallyhouse.plans.delivery.statuses import STATUS_COLUMNS, is_paid_status
from tallyhouse.plans.delivery.users import retype_users
from tallyhouse.sources.inputs import read_inputs, stream_input
from tallyhouse.sources.layout import QuarterLayout
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream, upsert

# Most status events are for recent orders, so partitioning by order ID range means a batch rewrites few partitions.
_IDS_PER_RUN = 1_000_000
_STATUS_PARTITIONS = 1024


def _merge_order_statuses(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("status_dt", "status_id"))
    return states.groupBy("id_run", "order_id").agg(
        latest["status_id"].alias("status_id"),
        latest["status_dt"].alias("status_dt"),
        F.max("max_status_id").alias("max_status_id"),
        F.bool_or("is_paid").alias("is_paid"),
    )


def update_order_statuses(commit: Commit, statuses: DataFrame) -> None:
    """Upsert status events into each order's state. A late event never overwrites a newer status."""
    states = statuses.withColumns(
        {
            "id_run": F.pmod(
                integer_divide(F.col("order_id"), _IDS_PER_RUN),
                F.lit(_STATUS_PARTITIONS),
            ),
            "max_status_id": F.col("status_id"),
            "is_paid": is_paid_status(),
        }
    )
    upsert(commit, "current_statuses", states, "id_run", _merge_order_statuses)


def food_order_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's current status and paid flag as status events arrive."""
    statuses = stream_input(
        spark, data_dir, "order_statuses", pace.files_per_batch
    ).select(*STATUS_COLUMNS)
    warehouse = Warehouse(spark, output_dir, owner="food_order_status_stream")
    run_stream(
        statuses.where(~has_any_null("order_id", "status_id")),
        warehouse,
        update_order_statuses,
        pace,
    )
    return warehouse.read("current_statuses").drop("id_run")


def ingest_logs(commit: Commit, user_logs: DataFrame, quarters: QuarterLayout) -> None:
    """Deduplicate and append log rows. Duplicates share a date, so only the batch's dates are scanned."""
    valid_logs, rejected_logs = split_valid_invalid(
        user_logs, {logs.NO_QUARTER_REASON: ~quarters.fits()}
    )
    commit.append("user_logs_rejected", rejected_logs)
    new_logs = valid_logs.distinct()
    stored_logs = commit.before("user_logs")
    if stored_logs is not None:
        new_logs, log_dates = materialize_with_aggregate(
            new_logs, F.collect_set("log_date")
        )
        new_logs = null_safe_join(
            new_logs,
            quarters.on_days(stored_logs, log_dates),
            user_logs.columns,
            "left_anti",
        )
    sorted_logs = quarters.with_partition(new_logs).sortWithinPartitions(
        quarters.partition, "log_date"
    )
    commit.append("user_logs", sorted_logs, quarters.partition)


def food_logs_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log_year: int = LOG_YEAR,
) -> DataFrame:
    """Ingest deduplicated user logs into quarterly partitions, and return row counts per day and event."""
    user_logs = stream_input(spark, data_dir, "user_logs", pace.files_per_batch)
    quarters = logs.build_quarter_layout(log_year)
    warehouse = Warehouse(spark, output_dir, owner="food_logs_stream")
    run_stream(user_logs, warehouse, partial(ingest_logs, quarters=quarters), pace)
    stored_logs = warehouse.read("user_logs")
    return stored_logs.groupBy(quarters.partition, "log_date", "event").agg(
        F.count("*").alias("n_rows")
    )


def _sum_portions(portions: DataFrame) -> DataFrame:
    group_keys = [tastes.SUMMARY_LAYOUT.partition, *tastes.SUMMARY_KEY]
    return portions.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in portions.drop(*group_keys).columns)
    )


def food_taste_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily portion counts of spicy, fish and meat dishes per age band as orders arrive."""
    dishes, raw_users = read_inputs(spark, data_dir, "dishes", "food_users")
    birth_dates = materialize(retype_users(raw_users).select("user_id", "birth_date"))
    layout = tastes.SUMMARY_LAYOUT
    warehouse = Warehouse(spark, output_dir, owner="food_taste_stream")

    def upsert_portions(commit: Commit, orders: DataFrame) -> None:
        portions = layout.with_partition(
            tastes.compute_taste_portions(orders, dishes, birth_dates)
        )
        upsert(commit, "taste_portions", portions, layout.partition, _sum_portions)

    order_stream = stream_input(spark, data_dir, "food_orders", pace.files_per_batch)
    run_stream(
        order_stream.select("order_dt", "user_id", "order_items"),
        warehouse,
        upsert_portions,
        pace,
    )
    return warehouse.read("taste_portions").drop(layout.partition)
