"""Writers for the delivery store's tables. Each function runs within a single commit."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import check_unique_key, require
from tallyhouse.operators.dimensions import with_defaults
from tallyhouse.operators.numbering import get_max_id, add_global_row_number
from tallyhouse.operators.ranking import ascending
from tallyhouse.plans.calls import (
    ROUTINE_ARGUMENTS,
    CALL_ORDER,
    claim_pending_calls,
    resume_or_replay,
)
from tallyhouse.plans.delivery import logs, tastes, users
from tallyhouse.plans.delivery.payments import PAYMENT_COLUMNS, get_distinct_payments
from tallyhouse.plans.delivery.statuses import PAID_STATUS_ID, STATUS_COLUMNS
from tallyhouse.sources.warehouse import Commit

ORDER_COLUMNS = ("order_id", "order_dt", *ROUTINE_ARGUMENTS["add_order"])


def write_users(commit: Commit, raw_users: DataFrame) -> DataFrame:
    """Write the accepted and rejected user tables, and return the accepted users."""
    commit.replace("users", users.retype_users(raw_users))
    accepted_users = commit.read("users")
    commit.replace(
        "users_rejected", users.find_rejected_users(raw_users, accepted_users)
    )
    return accepted_users


def append_orders(
    commit: Commit, orders: DataFrame, base: str, routine_calls: DataFrame
) -> None:
    """Append newly requested orders to the orders table, which is initialised from ``orders``.

    ``base`` is the fingerprint of ``orders``. When it changes, the table is rebuilt and all requests are replayed.
    """
    calls = resume_or_replay(
        commit, base, routine_calls, ["add_order"], ["orders"], order_matters=False
    )
    max_id = get_max_id(
        commit.start_from("orders", orders.select(*ORDER_COLUMNS)), "order_id"
    )
    new_orders = add_global_row_number(
        claim_pending_calls(commit, calls, "add_order"),
        ascending(*CALL_ORDER),
        "order_id",
        max_id,
    )
    commit.append(
        "orders",
        with_defaults(new_orders, {"order_dt": F.col("called_at")}).select(
            *ORDER_COLUMNS
        ),
    )


def append_paid_statuses(
    commit: Commit, statuses: DataFrame, routine_calls: DataFrame
) -> DataFrame:
    """Append a paid status for each new payment request, and return those requests."""
    commit.start_from("order_statuses", statuses.select(*STATUS_COLUMNS))
    requests = claim_pending_calls(commit, routine_calls, "add_payment")
    paid_statuses = with_defaults(
        requests, {"status_id": F.lit(PAID_STATUS_ID), "status_dt": F.col("called_at")}
    )
    commit.append("order_statuses", paid_statuses.select(*STATUS_COLUMNS))
    return requests


def append_payments(
    commit: Commit, statuses: DataFrame, base: str, routine_calls: DataFrame
) -> None:
    """Append a payment and a paid status for each new payment request.

    ``base`` is the fingerprint of ``statuses``. When it changes, the tables are rebuilt and all requests are
    replayed. The commit fails if a newly assigned payment id is not unique. Duplicate ids already present in
    ``statuses`` cannot be fixed here, so they are only reported in ``clashing_payment_ids``.
    """
    tables = ["payments", "order_statuses", "clashing_payment_ids"]
    calls = resume_or_replay(
        commit, base, routine_calls, ["add_payment"], tables, order_matters=False
    )
    commit.start_from(
        "payments",
        get_distinct_payments(statuses).withColumn(
            "call_id", F.lit(None).cast("bigint")
        ),
    )
    requests = append_paid_statuses(commit, statuses, calls)

    existing_payments = commit.read("payments")
    id_counts = existing_payments.groupBy("payment_id").agg(
        F.count("*").alias("n_payments")
    )
    commit.start_from("clashing_payment_ids", id_counts.where("n_payments > 1"))
    max_id = get_max_id(existing_payments, "payment_id")
    new_payments = add_global_row_number(
        requests, ascending(*CALL_ORDER), "payment_id", max_id
    )
    commit.append("payments", new_payments.select(*PAYMENT_COLUMNS, "call_id"))
    written_payments = commit.read("payments").where(F.col("payment_id") > max_id)
    require(check_unique_key("payment_id_unique", written_payments, ["payment_id"]))


def write_logs(
    commit: Commit, user_logs: DataFrame, accepted_users: DataFrame, year: int
) -> None:
    """Write one year of logs partitioned by quarter and quarantine rejected rows, in a single pass over the input."""
    layout = logs.build_quarter_layout(year)
    commit.replace(
        "user_logs",
        logs.partition_logs(user_logs, accepted_users, layout),
        layout.partition,
    )
    rejected_logs = commit.withhold_partition("user_logs", logs.REJECTED_PARTITION)
    commit.replace(
        "user_logs_rejected", logs.with_rejection_reason(rejected_logs, layout)
    )


def write_taste_summary(
    commit: Commit,
    orders: DataFrame,
    dishes: DataFrame,
    accepted_users: DataFrame,
    today: date,
) -> None:
    """Write the taste shares for all days before ``today``, partitioned by month for date lookups."""
    summary = tastes.compute_taste_shares(orders, dishes, accepted_users, today)
    commit.replace(
        "taste_summary",
        tastes.SUMMARY_LAYOUT.arrange(summary),
        tastes.SUMMARY_LAYOUT.partition,
    )
