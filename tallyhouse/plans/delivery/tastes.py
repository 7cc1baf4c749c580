"""Daily taste preferences by customer age band."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numbers import rounded_ratio, integer_divide
from tallyhouse.plans.delivery.orders import explode_order_lines
from tallyhouse.sources.layout import MonthLayout

TASTE_FLAGS = ("spicy", "fish", "meat")

# Inclusive upper bound of each band. Higher and unknown ages fall into OLDEST_AGE_BAND.
AGE_BANDS = {"0-20": 20, "20-30": 30, "30-40": 40}
OLDEST_AGE_BAND = "40-100"

SUMMARY_KEY = ("order_date", "age")
SUMMARY_LAYOUT = MonthLayout("order_date")


def _age_band() -> Column:
    age = F.year("order_dt") - F.year("birth_date")
    return F.coalesce(
        *(F.when(age <= max_age, band) for band, max_age in AGE_BANDS.items()),
        F.lit(OLDEST_AGE_BAND),
    )


def _enrich_order_lines(
    orders: DataFrame, dishes: DataFrame, users: DataFrame
) -> DataFrame:
    """Return order lines enriched with the order date, customer age band and dish taste flags."""
    user_orders = orders.join(users.select("user_id", "birth_date"), "user_id", "left")
    lines = explode_order_lines(
        user_orders, F.to_date("order_dt").alias("order_date"), _age_band().alias("age")
    )
    return lines.join(
        dishes.select(F.col("object_id").alias("item"), *TASTE_FLAGS), "item", "left"
    )


def compute_taste_shares(
    orders: DataFrame, dishes: DataFrame, users: DataFrame, today: date
) -> DataFrame:
    """Compute the percentage of spicy, fish and meat portions per age band for each day before ``today``.

    The ``_fixed`` columns hold the correct percentages. The legacy columns divide the number of flagged lines
    by ``portions div 100`` (integer division).
    """
    portions = F.sum("quantity")
    legacy_shares = (
        rounded_ratio(F.sum(flag), integer_divide(portions, 100)).alias(flag)
        for flag in TASTE_FLAGS
    )
    fixed_shares = (
        rounded_ratio(
            100 * F.sum(F.col(flag).cast("bigint") * F.col("quantity")), portions
        ).alias(f"{flag}_fixed")
        for flag in TASTE_FLAGS
    )
    lines = _enrich_order_lines(
        orders.where(F.col("order_dt") < timestamp_ntz_literal(today)), dishes, users
    )
    return lines.groupBy(*SUMMARY_KEY).agg(
        portions.alias("portions"), *legacy_shares, *fixed_shares
    )


def compute_taste_portions(
    orders: DataFrame, dishes: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the date, age band, and total and per-flag portions of each order line with a non-null ``order_dt``."""
    portions = F.zeroifnull("quantity").cast("bigint")
    flag_portions = (
        F.when(F.col(flag) == 1, portions).otherwise(0).alias(f"{flag}_portions")
        for flag in TASTE_FLAGS
    )
    lines = _enrich_order_lines(orders.where(F.isnotnull("order_dt")), dishes, users)
    return lines.select(*SUMMARY_KEY, portions.alias("portions"), *flag_portions)
