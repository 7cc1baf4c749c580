"""Reports on orders and order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_time_range, is_valid_on
from tallyhouse.operators.numbering import add_global_row_number
from tallyhouse.operators.ranking import descending_with_tie_breaks
from tallyhouse.sources.scratch import materialize_with_aggregate


def explode_order_lines(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per order line, with the given order columns, ``item`` and ``quantity``."""
    return orders.select(*columns, F.inline("order_items"))


def count_orders_per_user(orders: DataFrame) -> DataFrame:
    """Count orders per non-null user id, including ids with no matching account."""
    return (
        orders.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_orders"))
    )


def count_user_orders(orders: DataFrame, user_id: str) -> DataFrame:
    """Return a single row with the user's order count, even if it is zero."""
    user_orders = orders.where(F.col("user_id") == user_id)
    return user_orders.select(
        F.lit(user_id).alias("user_id"), F.count("*").alias("n_orders")
    )


def rank_cities_by_revenue(
    orders: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank cities by revenue from ``start`` (inclusive) to ``end`` (exclusive). Cities sharing a name are combined."""
    orders_in_range = orders.where(
        F.isnotnull("city_name") & in_time_range(F.col("order_dt"), start, end)
    )
    totals = orders_in_range.groupBy("city_name").agg(
        F.sum("final_cost").alias("total")
    )
    ranked = add_global_row_number(
        totals, descending_with_tie_breaks("total", "city_name"), "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def above_average_dishes(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the items whose quantity sold exceeds the mean per item, summed by dish name.

    Order lines are scanned once: the inputs to the mean are collected while the per-item totals are materialized.
    """
    totals = (
        explode_order_lines(orders)
        .groupBy(F.col("item").alias("object_id"))
        .agg(F.sum("quantity").alias("total"))
    )
    totals, (total_quantity, n_items) = materialize_with_aggregate(
        totals, F.array(F.sum("total"), F.count("*"))
    )
    is_above_mean = F.col("total").cast("decimal(19,0)") * n_items > F.lit(
        total_quantity
    )
    return (
        totals.where(is_above_mean)
        .join(dishes, "object_id")
        .groupBy("name")
        .agg(F.sum("total").alias("orders_quantity"))
        .orderBy(descending_with_tie_breaks("orders_quantity", "name"))
    )


def reprice_orders(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Compute each order's total at the list prices valid on its order date, and the billed total minus that amount.

    If price periods overlap, the one with the latest start date applies, with ties broken by the highest price.
    """

    def to_price_candidate(entry: Column) -> Column:
        is_applicable = entry["price"].isNotNull() & is_valid_on(
            entry["date_begin"], entry["date_end"], F.col("day")
        )
        return F.when(
            is_applicable, F.struct(entry["date_begin"], entry["price"].alias("price"))
        )

    lines = explode_order_lines(orders, "order_id", F.to_date("order_dt").alias("day"))
    amount = F.array_max(F.transform("prices", to_price_candidate))["price"] * F.col(
        "quantity"
    )
    repriced_totals = (
        lines.join(dishes.withColumnRenamed("object_id", "item"), "item")
        .select("order_id", amount.alias("amount"))
        .groupBy("order_id")
        .agg(
            F.count("amount").cast("int").alias("n_priced"),
            F.sum("amount").alias("amount"),
        )
    )
    billed_totals = orders.select(
        "order_id",
        "total_cost",
        F.zeroifnull(F.array_size("order_items")).alias("n_lines"),
    )
    n_unpriced = F.col("n_lines") - F.zeroifnull("n_priced")
    list_total = F.zeroifnull("amount").cast("decimal(28,2)")
    difference = F.when(n_unpriced == 0, F.col("total_cost") - list_total).cast(
        "decimal(28,2)"
    )
    return billed_totals.join(repriced_totals, "order_id", "left").select(
        "order_id",
        "n_lines",
        n_unpriced.alias("n_unpriced"),
        list_total.alias("list_total"),
        difference.alias("difference"),
    )
