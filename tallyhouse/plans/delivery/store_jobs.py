"""Delivery jobs that write tables to ``output_dir``.

Jobs that apply routine calls initialize their tables from the inputs on the first run. Later runs are incremental
and apply only new calls to the stored tables, so retries are idempotent. If an input table has changed, its
downstream tables are rebuilt by replaying all calls, and appended ids continue from its new maximum id.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import get_max_id
from tallyhouse.operators.ranking import ascending
from tallyhouse.operators.skew import range_partition_and_sort, prepare_for_skew_join
from tallyhouse.plans.delivery import tastes, updates, users
from tallyhouse.plans.delivery.logs import build_quarter_layout
from tallyhouse.plans.delivery.orders import explode_order_lines
from tallyhouse.plans.delivery.parameters import DEFAULTS, LOG_YEAR
from tallyhouse.plans.delivery.statuses import PAID_STATUS_ID
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import input_fingerprint, read_input, read_inputs
from tallyhouse.sources.layout import KeyLayout, MonthLayout
from tallyhouse.sources.warehouse import Commit, Warehouse, count_table_rows

STORE_TABLES = [
    "users",
    "users_rejected",
    "orders",
    "payments",
    "order_statuses",
    "user_logs",
    "user_logs_rejected",
    "taste_summary",
]

LOOKUP_LAYOUTS = {
    "statuses_by_code": KeyLayout("status_id", further=("order_id",)),
    "orders_by_city": KeyLayout("city_id"),
    "users_by_city": KeyLayout("city_id"),
    "lines_by_item": KeyLayout("item"),
}


def _add_orders(commit: Commit, spark: SparkSession, data_dir: str) -> None:
    orders, calls = read_inputs(spark, data_dir, "food_orders", "routine_calls")
    updates.append_orders(
        commit, orders, input_fingerprint(spark, data_dir, "food_orders"), calls
    )


def _add_payments(commit: Commit, spark: SparkSession, data_dir: str) -> None:
    statuses, calls = read_inputs(spark, data_dir, "order_statuses", "routine_calls")
    updates.append_payments(
        commit, statuses, input_fingerprint(spark, data_dir, "order_statuses"), calls
    )


def food_store_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = DEFAULTS.today,
    log_year: int = LOG_YEAR,
) -> DataFrame:
    """Migrate the entire delivery store and return the row count of each of its eight tables.

    Users, logs and the taste summary are written first; a restart skips that step if it already completed.
    The requested orders, payments and paid statuses are then appended in a single commit.
    """
    source_tables = ("food_users", "user_logs", "food_orders", "dishes")
    raw_users, logs, orders, dishes = read_inputs(spark, data_dir, *source_tables)

    def copy_tables(commit: Commit) -> None:
        valid_users = updates.write_users(commit, raw_users)
        updates.write_taste_summary(commit, orders, dishes, valid_users, today)
        updates.write_logs(commit, logs, valid_users, log_year)

    warehouse = Warehouse(spark, output_dir)
    warehouse.run_step(
        "copy",
        f"{input_fingerprint(spark, data_dir, *source_tables)}; {today}, {log_year}",
        copy_tables,
    )
    with warehouse.commit() as commit:
        run_in_parallel(
            spark,
            *(
                partial(append, commit, spark, data_dir)
                for append in (_add_orders, _add_payments)
            ),
        )
    return count_table_rows(warehouse, STORE_TABLES, "table_name")


def food_retype_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast user columns to their target types and write the table, quarantining rows that fail to cast."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        updates.write_users(commit, read_input(spark, data_dir, "food_users"))
    return warehouse.read("users").drop("raw_user_id")


def food_append_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested orders, assigning ids that continue from the current maximum id."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        _add_orders(commit, spark, data_dir)
    return warehouse.read("orders")


def _commit_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        _add_payments(commit, spark, data_dir)
    return warehouse


def food_add_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested payments and their paid statuses, and return the payments created by routine calls."""
    added_payments = (
        _commit_payments(spark, data_dir, output_dir)
        .read("payments")
        .where(F.isnotnull("call_id"))
    )
    return added_payments.select("payment_id", "call_id", "order_id", "payment_sum")


def food_add_paid_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested payments and their paid statuses, and return the full status log."""
    return _commit_payments(spark, data_dir, output_dir).read("order_statuses")


def food_partition_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_year: int = LOG_YEAR,
) -> DataFrame:
    """Write one year of logs with new ids, partitioned by quarter, and quarantine invalid rows."""
    logs, raw_users = read_inputs(spark, data_dir, "user_logs", "food_users")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        updates.write_logs(commit, logs, users.get_accepted_ids(raw_users), log_year)
    return warehouse.read("user_logs")


def read_partitioned_logs(
    warehouse: Warehouse, start_date: date, end_date: date, log_year: int = LOG_YEAR
) -> DataFrame:
    """Read logs from ``start_date`` to ``end_date`` inclusive, pruning quarter partitions outside that range."""
    return build_quarter_layout(log_year).between(
        warehouse.read("user_logs"), start_date, end_date
    )


def food_taste_by_age(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = DEFAULTS.today,
) -> DataFrame:
    """Write the daily shares of spicy, fish and meat dishes per age band, overwriting the previous summary."""
    orders, dishes, raw_users = read_inputs(
        spark, data_dir, "food_orders", "dishes", "food_users"
    )
    birth_dates = prepare_for_skew_join(
        users.retype_users(raw_users).select("user_id", "birth_date")
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        updates.write_taste_summary(commit, orders, dishes, birth_dates, today)
    return warehouse.read("taste_summary").drop(tastes.SUMMARY_LAYOUT.partition)


def food_clustered_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "visitor_uuid",
    value: str = "7e57ab1e-20c4-4d19-8b63-5a90f2d7c002",
    include: tuple[str, ...] = ("event", "datetime"),
    order_by: str = "datetime",
    buckets: int = KeyLayout.buckets,
) -> DataFrame:
    """Return one visitor's events from a copy of the log that is bucketed and clustered by ``key``.

    The copy is written on first use and rebuilt whenever the log changes. A lookup reads a single bucket
    and skips row groups that hold only other keys, so increase ``buckets`` for large logs.
    """
    layout = KeyLayout(key, buckets)
    warehouse = Warehouse(spark, output_dir)
    table_name = f"user_logs_by_{key}"
    clustered_logs = layout.arrange(read_input(spark, data_dir, "user_logs"), include)
    fingerprint = f"{input_fingerprint(spark, data_dir, 'user_logs')}; {buckets} buckets with {', '.join(include)}"
    warehouse.run_step(
        table_name,
        fingerprint,
        lambda commit: commit.replace(table_name, clustered_logs, layout.partition),
    )
    return range_partition_and_sort(
        layout.lookup(warehouse.read(table_name), value), ascending(order_by)
    )


def write_lookup_table(
    commit: Commit,
    name: str,
    df: DataFrame,
    layout: KeyLayout,
    include: Sequence[str] | None = None,
) -> None:
    """Write ``df`` clustered by the layout's key, with the ``include`` columns (default: all non-key columns)."""
    value_columns = (
        df.drop(layout.key, *layout.further).columns if include is None else include
    )
    commit.replace(name, layout.arrange(df, value_columns), layout.partition)


def look_up(warehouse: Warehouse, table_name: str, *key: object) -> DataFrame:
    """Return the rows that match the given key prefix in a lookup table written by ``food_lookup_store``."""
    return LOOKUP_LAYOUTS[table_name].lookup(warehouse.read(table_name), *key)


def food_lookup_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_city: int = 1,
    user_city: int = 4,
    item: str = "d15b00c4e97a3f6128b5a005",
) -> DataFrame:
    """Write lookup tables for statuses, orders, users and order lines, and return the union of five lookups.

    The lookups return all paid statuses, the paid statuses of the highest paid order id, orders in
    ``order_city``, users in ``user_city`` and order lines for the dish ``item``.
    """
    statuses, orders, raw_users = read_inputs(
        spark, data_dir, "order_statuses", "food_orders", "food_users"
    )
    source_dfs = (
        statuses,
        orders,
        users.retype_users(raw_users).drop("raw_user_id"),
        explode_order_lines(orders, "order_id"),
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        for (name, layout), df in zip(LOOKUP_LAYOUTS.items(), source_dfs, strict=True):
            write_lookup_table(commit, name, df, layout)

    paid_statuses = look_up(warehouse, "statuses_by_code", PAID_STATUS_ID)
    lookup_results = {
        "paid": paid_statuses,
        "paid_order": look_up(
            warehouse,
            "statuses_by_code",
            PAID_STATUS_ID,
            get_max_id(paid_statuses, "order_id"),
        ),
        "city_orders": look_up(warehouse, "orders_by_city", order_city),
        "city_users": look_up(warehouse, "users_by_city", user_city),
        "dish_lines": look_up(warehouse, "lines_by_item", item),
    }
    labeled_dfs = (
        df.withColumn("lookup", F.lit(name)) for name, df in lookup_results.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select("lookup", "order_id", "user_id", "quantity")


def food_logs_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = DEFAULTS.today,
) -> DataFrame:
    """Return the rows logged on ``today`` from a copy of the log that is partitioned by month.

    The copy is written on first use and rebuilt whenever the log changes.
    """
    layout = MonthLayout("log_date")
    warehouse = Warehouse(spark, output_dir)
    table_name = "user_logs_by_day"
    partitioned_logs = layout.arrange(read_input(spark, data_dir, "user_logs"))
    fingerprint = input_fingerprint(spark, data_dir, "user_logs")
    warehouse.run_step(
        table_name,
        fingerprint,
        lambda commit: commit.replace(table_name, partitioned_logs, layout.partition),
    )
    return layout.lookup(warehouse.read(table_name), today)
