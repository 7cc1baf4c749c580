"""Order status queries over the status history log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import get_latest_rows
from tallyhouse.operators.skew import repeat_rows

# Names of status codes 1 to 5, in order.
STATUS_NAMES = ("created", "paid", "cooking", "delivered", "cancelled")
PAID_STATUS_ID = 2

STATUS_COLUMNS = ("order_id", "status_id", "status_dt")


def has_known_status() -> Column:
    return F.col("status_id").between(1, len(STATUS_NAMES))


def is_paid_status() -> Column:
    return F.col("status_id").eqNullSafe(PAID_STATUS_ID)


def filter_by_user(
    orders: DataFrame, statuses: DataFrame, user_id: str
) -> tuple[DataFrame, DataFrame]:
    """Filter orders and statuses to one user, so downstream aggregations process only that user's rows."""
    user_orders = orders.where(F.col("user_id") == user_id)
    return user_orders, statuses.join(user_orders, "order_id", "left_semi")


def _join_orders_with_status(
    orders: DataFrame, statuses: DataFrame, *extra_columns: str
) -> DataFrame:
    status_name = F.get(F.lit(list(STATUS_NAMES)), F.col("status_id") - 1).alias(
        "status_name"
    )
    joined = statuses.where(has_known_status()).join(orders, "order_id")
    return joined.select(
        "user_id", "order_id", "order_dt", "final_cost", status_name, *extra_columns
    )


def get_latest_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return orders with their latest status. Ties yield multiple rows; rows with unknown codes are dropped."""
    latest_statuses = get_latest_rows(
        statuses.select(*STATUS_COLUMNS), "order_id", "status_dt"
    )
    return repeat_rows(
        _join_orders_with_status(orders, latest_statuses, "count"), "count"
    )


def get_highest_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return orders with their highest status, dropping orders whose highest code is unknown."""
    return _join_orders_with_status(
        orders, statuses.groupBy("order_id").agg(F.max("status_id").alias("status_id"))
    )


def _count_statuses_per_order(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("order_id").agg(
        F.count("*").alias("n_rows"), F.bool_or(is_paid_status()).alias("paid")
    )


def get_unpaid_order_rows(
    orders: DataFrame, statuses: DataFrame, city_id: int
) -> DataFrame:
    """Return the ids of a city's unpaid orders, repeated once per status row."""
    city_orders = orders.where(F.col("city_id") == city_id)
    unpaid_orders = (
        _count_statuses_per_order(statuses)
        .where("NOT paid")
        .join(city_orders, "order_id")
    )
    return repeat_rows(unpaid_orders.select("order_id", "n_rows"), "n_rows")


def count_unpaid_orders(
    orders: DataFrame, statuses: DataFrame, city_id: int
) -> DataFrame:
    """Count a city's orders that have status rows but were never paid.

    The legacy ``n_status_rows`` column counts their status rows instead and follows SQL ``NOT IN`` semantics:
    it is 0 if any paid status has a null order id.
    """
    city_orders = orders.where(F.col("city_id") == city_id)
    is_unpaid = F.isnotnull("city_id") & ~F.col("paid")
    has_null_paid_order_id = F.bool_or(F.isnull("order_id") & F.col("paid"))
    n_status_rows = F.when(
        ~has_null_paid_order_id, F.sum(F.when(is_unpaid, F.col("n_rows")))
    )
    return (
        _count_statuses_per_order(statuses)
        .join(city_orders, "order_id", "left")
        .agg(
            F.zeroifnull(n_status_rows).alias("n_status_rows"),
            F.count_if(is_unpaid).alias("n_orders"),
        )
    )
