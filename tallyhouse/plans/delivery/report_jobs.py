"""Delivery report jobs: one per report, plus ``food_report_run`` to publish the daily set."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_day_first
from tallyhouse.plans.delivery import (
    behaviour,
    dishes,
    logs,
    orders,
    payments,
    quality,
    risk,
    statuses,
    users,
)
from tallyhouse.plans.delivery.parameters import DEFAULTS, ReportParameters
from tallyhouse.plans.report_sets import publish_reports
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.warehouse import Warehouse, count_table_rows

logger = logging.getLogger(__name__)


def _read_orders_and_statuses(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    orders_df, statuses_df = read_inputs(
        spark, data_dir, "food_orders", "order_statuses"
    )
    return (
        (orders_df, statuses_df)
        if user_id is None
        else statuses.filter_by_user(orders_df, statuses_df, user_id)
    )


def _read_logs_for_date(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return read_input(spark, data_dir, "user_logs").where(F.col("log_date") == today)


def _get_daily_report_jobs(
    p: ReportParameters,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "food_avg_dish_price": partial(food_avg_dish_price, today=p.today),
        "food_order_latest_status": food_order_latest_status,
        "food_users_by_surname": partial(food_users_by_surname, surnames=p.surnames),
        "food_dishes_by_prefix": partial(food_dishes_by_prefix, prefix=p.dish_prefix),
        "food_city_payment_range": partial(
            food_city_payment_range, city_id=p.payment_city
        ),
        "food_partners_in_city": partial(
            food_partners_in_city, partner_type=p.partner_type, city=p.partner_city
        ),
        "food_visitor_events": food_visitor_events,
        # For a single day, one filtered scan is cheaper than partitioning the whole log first.
        "food_logs_by_date": partial(_read_logs_for_date, today=p.today),
        "food_unpaid_order_count": partial(
            food_unpaid_order_count, city_id=p.unpaid_city
        ),
        "food_expensive_dish_share": partial(
            food_expensive_dish_share, above=p.expensive_above
        ),
        "food_birth_date_window": partial(
            food_birth_date_window,
            city_id=p.birthday_city,
            today=p.today,
            days=p.birthday_days,
        ),
        "food_category_avg_price": food_category_avg_price,
        "food_city_sales_rank": partial(
            food_city_sales_rank, start=p.ranking_start, end=p.ranking_end
        ),
        "food_user_order_count": food_user_order_count,
        "food_above_avg_dishes": food_above_avg_dishes,
    }


def food_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: ReportParameters = DEFAULTS,
) -> DataFrame:
    """Write the fifteen daily reports to ``<output_dir>/<day>`` and return their row counts.

    The reports are published in a single commit, overwriting any previous run for the same day.
    """
    reports = _get_daily_report_jobs(parameters)
    warehouse = Warehouse(spark, output_dir and f"{output_dir}/{parameters.today}")
    publish_reports(
        warehouse,
        {name: partial(job, spark, data_dir) for name, job in reports.items()},
    )
    return count_table_rows(warehouse, list(reports), "report")


def food_order_latest_status(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return orders with their latest status, optionally filtered to one user."""
    return statuses.get_latest_status(
        *_read_orders_and_statuses(spark, data_dir, user_id)
    )


def food_order_max_status(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return orders with their highest status, optionally filtered to one user."""
    return statuses.get_highest_status(
        *_read_orders_and_statuses(spark, data_dir, user_id)
    )


def food_unpaid_order_rows(
    spark: SparkSession, data_dir: str, city_id: int = DEFAULTS.unpaid_city
) -> DataFrame:
    """List a city's unpaid orders, once per status row."""
    return statuses.get_unpaid_order_rows(
        *_read_orders_and_statuses(spark, data_dir), city_id
    )


def food_unpaid_order_count(
    spark: SparkSession, data_dir: str, city_id: int = DEFAULTS.unpaid_city
) -> DataFrame:
    """Count a city's unpaid orders and their status rows."""
    return statuses.count_unpaid_orders(
        *_read_orders_and_statuses(spark, data_dir), city_id
    )


def food_city_payment_range(
    spark: SparkSession, data_dir: str, city_id: int = DEFAULTS.payment_city
) -> DataFrame:
    """Find the largest and the smallest payment in a city."""
    return payments.compute_payment_range(
        *_read_orders_and_statuses(spark, data_dir), city_id
    )


def food_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of payments per city, plus the exact min and max."""
    orders_df, statuses_df = _read_orders_and_statuses(spark, data_dir)
    return payments.estimate_payment_quantiles(
        orders_df, payments.get_distinct_payments(statuses_df)
    )


def food_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders as unpaid, underpaid, settled, overpaid or unknown."""
    orders_df, statuses_df = _read_orders_and_statuses(spark, data_dir)
    return payments.reconcile_payments(
        orders_df, payments.get_distinct_payments(statuses_df)
    )


def food_unpaid_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2021, 10, 1),
) -> DataFrame:
    """Score non-payment risk for orders on or after ``cutoff``, and write the scores and evaluation metrics."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        labelled_orders = risk.label_orders(*_read_orders_and_statuses(spark, data_dir))
        commit.replace("unpaid_risk", risk.score_orders(labelled_orders, cutoff))
        commit.replace(
            "unpaid_risk_quality", risk.evaluate_scores(commit.read("unpaid_risk"))
        )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Quality of the scores: %s",
            warehouse.read("unpaid_risk_quality").first().asDict(),
        )
    return warehouse.read("unpaid_risk")


def food_city_sales_rank(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULTS.ranking_start,
    end: str = DEFAULTS.ranking_end,
) -> DataFrame:
    """Rank cities by revenue between two times, written day.month.year with optional hours-minutes-seconds."""
    orders_df = read_input(spark, data_dir, "food_orders")
    return orders.rank_cities_by_revenue(
        orders_df, parse_day_first(start), parse_day_first(end)
    )


def food_user_order_count(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Count orders per user, or for a single user if ``user_id`` is given."""
    orders_df = read_input(spark, data_dir, "food_orders")
    return (
        orders.count_orders_per_user(orders_df)
        if user_id is None
        else orders.count_user_orders(orders_df, user_id)
    )


def food_above_avg_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dishes that sell more portions than the average item."""
    return orders.above_average_dishes(
        *read_inputs(spark, data_dir, "food_orders", "dishes")
    )


def food_order_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's total against the list prices in effect on the order date."""
    return orders.reprice_orders(*read_inputs(spark, data_dir, "food_orders", "dishes"))


def food_avg_dish_price(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULTS.today,
    rest_id_part: str | None = None,
) -> DataFrame:
    """Compute the mean dish price on a date, per restaurant or across all ids containing ``rest_id_part``."""
    dishes_df = read_input(spark, data_dir, "dishes")
    if rest_id_part is None:
        return dishes.compute_restaurant_mean_prices(dishes_df, today)
    return dishes.compute_mean_price(dishes_df, today, rest_id_part)


def food_dishes_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULTS.dish_prefix
) -> DataFrame:
    """Find the dishes whose name starts with ``prefix``, such as all salads."""
    return dishes.filter_dishes_by_prefix(read_input(spark, data_dir, "dishes"), prefix)


def food_partners_in_city(
    spark: SparkSession,
    data_dir: str,
    partner_type: str = DEFAULTS.partner_type,
    city: str = DEFAULTS.partner_city,
) -> DataFrame:
    """Find the partners of a given type in a city."""
    return dishes.find_partners_in_city(
        read_input(spark, data_dir, "dishes"), partner_type, city
    )


def food_expensive_dish_share(
    spark: SparkSession, data_dir: str, above: int = DEFAULTS.expensive_above
) -> DataFrame:
    """Compute the share of current dish prices above a threshold."""
    return dishes.compute_expensive_share(read_input(spark, data_dir, "dishes"), above)


def food_category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean current price of fish, meat and spicy dishes."""
    return dishes.compute_category_mean_prices(read_input(spark, data_dir, "dishes"))


def food_birthday_users(
    spark: SparkSession, data_dir: str, city_id: int = 4, day: str = "31-12-2023"
) -> DataFrame:
    """Find a city's users whose birthday falls on ``day``, given as day-month-year."""
    return users.find_birthday_users(
        read_input(spark, data_dir, "food_users"), city_id, parse_day_first(day)
    )


def food_birth_date_window(
    spark: SparkSession,
    data_dir: str,
    city_id: int = DEFAULTS.birthday_city,
    today: date = DEFAULTS.today,
    days: int = DEFAULTS.birthday_days,
) -> DataFrame:
    """Find a city's users whose birthday is within ``days`` days of ``today``."""
    return users.find_birthdays_in_window(
        read_input(spark, data_dir, "food_users"), city_id, today, days
    )


def food_users_by_surname(
    spark: SparkSession, data_dir: str, surnames: tuple[str, ...] = DEFAULTS.surnames
) -> DataFrame:
    """Find the users whose surname is in ``surnames``."""
    return users.find_users_by_surname(
        read_input(spark, data_dir, "food_users"), surnames
    )


def food_visitor_events(
    spark: SparkSession, data_dir: str, visitor: str | None = None
) -> DataFrame:
    """Return each visitor's events in chronological order, optionally filtered to one visitor."""
    return logs.get_visitor_events(read_input(spark, data_dir, "user_logs"), visitor)


def food_visitor_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each visitor's events using an inactivity timeout of ``gap_minutes``."""
    return logs.build_visitor_sessions(
        read_input(spark, data_dir, "user_logs"), gap_minutes
    )


def food_logs_by_timestamp(
    spark: SparkSession, data_dir: str, today: date = DEFAULTS.today
) -> DataFrame:
    """Return the events that occurred on a date, regardless of when they were logged."""
    return logs.filter_events_by_date(read_input(spark, data_dir, "user_logs"), today)


def food_daily_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily distinct counts of visitors and signed-in users."""
    return logs.estimate_daily_audience(read_input(spark, data_dir, "user_logs"))


def food_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and accepted-value violations in the delivery tables."""
    tables = read_inputs(
        spark,
        data_dir,
        "food_users",
        "food_orders",
        "order_statuses",
        "dishes",
        "user_logs",
    )
    return quality.count_delivery_violations(*tables)


def food_order_funnel(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Compute the daily session funnel from restaurant view to order submission, to show drop-off by step."""
    return behaviour.compute_order_funnel(
        read_input(spark, data_dir, "user_logs"), gap_minutes
    )


def food_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per city and month, how long orders take to be paid, cooked, delivered or cancelled."""
    return behaviour.compute_fulfilment_times(
        *_read_orders_and_statuses(spark, data_dir)
    )


def food_dish_companions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` dishes most often ordered with each dish, with confidence and lift."""
    return behaviour.find_co_ordered_dishes(
        *read_inputs(spark, data_dir, "food_orders", "dishes"), k
    )
