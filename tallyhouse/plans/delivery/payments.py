"""Reports on payments, which are embedded in the order status rows that recorded them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT_COLUMNS = ("payment_id", "order_id", "payment_sum")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _select_payment_rows(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.isnotnull("payment_id")).select(*PAYMENT_COLUMNS)


def get_distinct_payments(statuses: DataFrame) -> DataFrame:
    """Extract and deduplicate the payments from the status rows."""
    return _select_payment_rows(statuses).distinct()


def compute_payment_range(
    orders: DataFrame, statuses: DataFrame, city_id: int
) -> DataFrame:
    """Return the largest and smallest single payment in a city, pre-aggregating to one row per order for the join."""
    order_ranges = (
        _select_payment_rows(statuses)
        .groupBy("order_id")
        .agg(
            F.max("payment_sum").alias("greatest"), F.min("payment_sum").alias("least")
        )
    )
    city_order_ranges = order_ranges.join(
        orders.where(F.col("city_id") == city_id), "order_id"
    )
    return city_order_ranges.agg(
        F.max("greatest").alias("max_payment"), F.min("least").alias("min_payment")
    )


def estimate_payment_quantiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each city's exact payment range and approximate quantiles, using bounded-size sketches.

    Every quantile is an actual payment amount, provided amounts fit within a double's 15 significant digits.
    """
    approx_quantiles = F.percentile_approx(
        "payment_sum", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        payments.where(F.isnotnull("payment_sum"))
        .join(orders, "order_id")
        .groupBy("city_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.min("payment_sum").alias("min_payment"),
            F.max("payment_sum").alias("max_payment"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's total payments against its final cost, including payments for unknown orders."""
    payment_totals = (
        payments.where(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("n_payments"), F.sum("payment_sum").alias("paid"))
    )
    paid = F.zeroifnull("paid")
    cost = F.col("final_cost")
    state = (
        F.when(F.isnull("is_known"), "unknown_order")
        .when(F.isnull("n_payments"), "unpaid")
        .when(cost.isNull(), "no_cost")
        .when(paid < cost, "underpaid")
        .when(paid > cost, "overpaid")
        .otherwise("settled")
    )
    joined = orders.withColumn("is_known", F.lit(True)).join(
        payment_totals, "order_id", "full"
    )
    return joined.select(
        "order_id",
        cost,
        F.zeroifnull("n_payments").alias("n_payments"),
        paid.alias("paid"),
        state.alias("state"),
    )
