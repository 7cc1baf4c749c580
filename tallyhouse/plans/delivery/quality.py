"""Data quality checks for the delivery tables: key constraints and valid status codes."""

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import (
    has_any_null,
    summarize_checks,
    check_row_conditions,
    check_foreign_key,
    check_unique_key,
)
from tallyhouse.plans.delivery.orders import explode_order_lines
from tallyhouse.plans.delivery.statuses import has_known_status
from tallyhouse.plans.delivery.users import normalise_user_id

LOG_KEY = ("log_id", "log_date")


def count_delivery_violations(
    raw_users: DataFrame,
    orders: DataFrame,
    statuses: DataFrame,
    dishes: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Count violations per constraint. User foreign keys are checked against all accounts, even unparseable ones."""
    accounts = raw_users.select(normalise_user_id().alias("user_id"))
    return summarize_checks(
        check_foreign_key("order_user_fk", orders, "user_id", accounts, "user_id"),
        check_foreign_key("log_user_fk", logs, "user_id", accounts, "user_id"),
        check_foreign_key(
            "item_dish_fk", explode_order_lines(orders), "item", dishes, "object_id"
        ),
        check_foreign_key("status_order_fk", statuses, "order_id", orders, "order_id"),
        check_row_conditions(statuses, status_code=~has_known_status()),
        check_unique_key("payment_key_repeat", statuses, ["payment_id"]),
        check_row_conditions(logs, log_key_null=has_any_null(*LOG_KEY)),
        check_unique_key("log_key_repeat", logs, LOG_KEY),
    )
