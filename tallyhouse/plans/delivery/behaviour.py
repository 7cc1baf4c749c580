"""Behavioural analytics: the order funnel, fulfilment times and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import has_any_null
from tallyhouse.operators.numbering import add_row_number_per_key
from tallyhouse.operators.ranking import descending_with_tie_breaks, top_k_per_key
from tallyhouse.operators.skew import (
    in_skewed_partitions,
    null_safe_join,
    get_shuffle_partitions,
    broadcast_if_small,
    prepare_for_skew_join,
)
from tallyhouse.operators.temporal import assign_session_ids, time_bucket
from tallyhouse.plans.delivery.statuses import PAID_STATUS_ID, STATUS_NAMES
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate

# Event names for funnel steps 1 to 5.
FUNNEL_EVENTS = ("restaurant_view", "dish_view", "cart_add", "checkout", "order_submit")
DURATION_PERCENTILES = (50, 90)

# Large baskets are split into chunks of this many dishes to spread pair generation across tasks.
_DISHES_PER_CHUNK = 64


def _compute_session_depths(
    events: DataFrame, bucket_cols: list[Column], gap_minutes: int
) -> DataFrame:
    """Return each session's visitor, ``session_date`` and the funnel ``depth`` it reaches.

    Each time bucket of a visitor's events is first reduced to a transition table from starting depth to ending depth.
    A session applies these in order, so its state is bounded by the number of buckets, even for a nonstop crawler.
    """
    steps = F.sort_array(
        F.collect_set(F.when(F.col("step") > 0, F.struct("datetime", "step")))
    )["step"]
    buckets = events.groupBy("visitor_uuid", *bucket_cols).agg(
        F.min("datetime").alias("started_at"),
        F.max("datetime").alias("ended_at"),
        steps.alias("steps"),
    )

    def apply_step(depths: Column, step: Column) -> Column:
        return F.transform(
            depths, lambda depth: F.when(step == depth + 1, step).otherwise(depth)
        )

    initial_depths = F.sequence(F.lit(0), F.lit(len(FUNNEL_EVENTS))).cast("array<int>")
    transitions = buckets.withColumn(
        "leads_to", F.aggregate("steps", initial_depths, apply_step)
    ).drop("steps")
    sorted_transitions = F.sort_array(
        F.collect_list(F.struct("started_at", "leads_to"))
    )["leads_to"]
    return (
        assign_session_ids(transitions, "visitor_uuid", gap_minutes)
        .groupBy("visitor_uuid", "_session")
        .agg(
            F.to_date(F.min("started_at")).alias("session_date"),
            F.aggregate(
                sorted_transitions,
                F.lit(0),
                lambda depth, transition: transition[depth],
            ).alias("depth"),
        )
    )


def _count_sessions_by_step(sessions: DataFrame) -> DataFrame:
    """Return one row per visitor, ``session_date`` and ``step``, with the count ``n`` of sessions reaching the step."""
    step_counts = F.array(
        *(F.count_if(F.col("depth") >= step) for step in range(len(FUNNEL_EVENTS) + 1))
    )
    visitor_days = sessions.groupBy("visitor_uuid", "session_date").agg(
        step_counts.alias("reaching")
    )
    return visitor_days.select(
        "session_date", F.posexplode("reaching").alias("step", "n")
    )


def compute_order_funnel(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute daily session counts, visitor counts and conversion from the previous step for each funnel step.

    Steps are numbered from 0 and must be reached in order. The bucket, session and day aggregations share one shuffle
    by visitor. Only events in skewed partitions, such as a crawler's, are first distributed by time bucket, at the cost
    of a second shuffle.
    """
    step = F.array_position(F.lit(list(FUNNEL_EVENTS)), F.col("event")).cast("int")
    events = logs.where(~has_any_null("visitor_uuid", "datetime")).select(
        "visitor_uuid", "datetime", step.alias("step")
    )
    # A gap-sized bucket cannot contain a session boundary. Skewed buckets are split by minute to keep groups small.
    gap_bucket = time_bucket("datetime", max(gap_minutes, 1))
    is_skewed, is_skewed_bucket = in_skewed_partitions(
        events, ["visitor_uuid"], ["visitor_uuid", gap_bucket]
    )
    bucket_cols = [gap_bucket, F.when(is_skewed_bucket, time_bucket("datetime", 1))]

    non_skewed_events = events.where(~is_skewed).repartition(
        get_shuffle_partitions(events), "visitor_uuid"
    )
    visitor_counts = _count_sessions_by_step(
        _compute_session_depths(non_skewed_events, bucket_cols, gap_minutes)
    ).unionByName(
        _count_sessions_by_step(
            _compute_session_depths(events.where(is_skewed), bucket_cols, gap_minutes)
        )
    )
    daily_counts = visitor_counts.groupBy("session_date", "step").agg(
        F.sum("n").alias("n_sessions"), F.count_if(F.col("n") > 0).alias("n_visitors")
    )
    prev_step_sessions = F.lag("n_sessions").over(
        Window.partitionBy("session_date").orderBy("step")
    )
    return daily_counts.withColumn(
        "conversion", F.try_divide("n_sessions", prev_step_sessions)
    )


def compute_fulfilment_times(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of the seconds an order takes to first reach each status after "created".

    Results are grouped by city, month and status. Negative durations (a status dated before its order) are excluded.
    Ranking is distributed, so a large city's durations are spread across many tasks.
    """
    group_cols = ["city_id", "month", "status_id"]
    later_statuses = statuses.where(
        F.col("status_id").between(PAID_STATUS_ID, len(STATUS_NAMES))
    )
    first_status_times = later_statuses.groupBy("order_id", "status_id").agg(
        F.min("status_dt").alias("status_dt")
    )
    durations = materialize(
        first_status_times.join(
            orders.withColumn("month", F.trunc(F.to_date("order_dt"), "month")),
            "order_id",
        )
        .select(
            *group_cols,
            F.expr("(status_dt - order_dt) div INTERVAL 1 MICROSECOND").alias("micros"),
        )
        .where("micros >= 0")
    )
    mean = (
        F.sum(F.col("micros").cast("decimal(28,0)")).cast("double") / F.count("*") / 1e6
    )
    group_stats = broadcast_if_small(
        durations.groupBy(*group_cols).agg(
            F.count("*").alias("n_orders"), mean.alias("mean_seconds")
        )
    )
    ranked = null_safe_join(
        add_row_number_per_key(durations, group_cols, [F.col("micros")], "place"),
        group_stats,
        group_cols,
        "inner",
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("place") >= percent * F.col("n_orders")
        return (F.min(F.when(reaches_percentile, F.col("micros"))) / 1e6).alias(
            f"p{percent}_seconds"
        )

    return ranked.groupBy(*group_cols, "n_orders", "mean_seconds").agg(
        *map(percentile, DURATION_PERCENTILES)
    )


def find_co_ordered_dishes(orders: DataFrame, dishes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` co-ordered dishes for each dish, with the association rule's confidence and lift.

    Pairs are generated once per distinct basket and partially aggregated before the shuffle.
    """
    lines = orders.select("order_id", F.explode("order_items.item").alias("object_id"))
    matched_lines = lines.join(dishes, "object_id", "left_semi")
    order_baskets = matched_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("object_id")).alias("basket")
    )
    baskets, n_baskets = materialize_with_aggregate(
        order_baskets.groupBy("basket").count(), F.sum("count")
    )
    dish_counts = prepare_for_skew_join(
        baskets.select(F.explode("basket").alias("id"), "count")
        .groupBy("id")
        .sum("count")
    )

    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("basket"), F.lit(_DISHES_PER_CHUNK))
    )
    pairs = (
        baskets.withColumn("start", chunk_starts)
        .repartition(get_shuffle_partitions(baskets), "basket", "start")
        .withColumn(
            "dish_id", F.explode(F.slice("basket", F.col("start"), _DISHES_PER_CHUNK))
        )
        .select("dish_id", F.explode("basket").alias("companion_id"), "count")
        .where("dish_id != companion_id")
        .groupBy("dish_id", "companion_id")
        .agg(F.sum("count").alias("n_together"))
    )
    confidence = F.col("n_together") / F.col("n_dish")
    return (
        top_k_per_key(
            pairs,
            ["dish_id"],
            descending_with_tie_breaks("n_together", "companion_id"),
            k,
            "place",
        )
        .join(dish_counts.toDF("dish_id", "n_dish"), "dish_id")
        .join(dish_counts.toDF("companion_id", "n_companion"), "companion_id")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence / (F.col("n_companion") / F.lit(n_baskets)),
            }
        )
        .select("dish_id", "place", "companion_id", "n_together", "confidence", "lift")
    )
