"""Venue reports. ``sales`` has one row per ``cafe_name`` and day, and is aggregated before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_mean, rounded_ratio
from tallyhouse.operators.ranking import descending_with_tie_breaks, top_k_with_ties
from tallyhouse.operators.skew import prepare_for_skew_join


def rank_venues_by_check(sales: DataFrame, venues: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` venues of each type, including ties, ranked by the unrounded mean check."""
    mean_checks = sales.groupBy(F.col("cafe_name").alias("name")).agg(
        rounded_mean("avg_check", precision=6).alias("avg_check"),
        F.try_divide(F.sum("avg_check"), F.count("avg_check")).alias("exact_mean"),
    )
    with_venue_type = mean_checks.join(venues.select("name", "cafe_type"), "name")
    return top_k_with_ties(with_venue_type, ["cafe_type"], "exact_mean", k).select(
        "name", "cafe_type", "avg_check", "rank"
    )


def compute_yearly_check_change(
    sales: DataFrame, venues: DataFrame, excluded_year: int
) -> DataFrame:
    """Return each venue's yearly mean check, the mean for its previous year with sales, and the percent change."""
    yearly_checks = (
        sales.where(F.year("report_date") != excluded_year)
        .groupBy(F.year("report_date").alias("year"), F.col("cafe_name").alias("name"))
        .agg(rounded_mean("avg_check", precision=6).alias("avg_current"))
    )
    current = F.col("avg_current")
    previous = F.col("avg_previous")
    return (
        yearly_checks.join(venues, "name")
        .select("restaurant_uuid", "year", "name", "cafe_type", "avg_current")
        .withColumn(
            "avg_previous",
            F.lag(current).over(Window.partitionBy("name").orderBy("year")),
        )
        .withColumn(
            "diff_to_prev_year",
            rounded_ratio((current - previous) * 100, previous, precision=12),
        )
    )


def rank_by_manager_count(
    tenure: DataFrame, manager_count_expr: Column, k: int
) -> DataFrame:
    """Return the top ``k`` cafes by the aggregate ``manager_count_expr``, breaking ties by ascending name."""
    counts = tenure.groupBy(F.col("cafe_name").alias("name")).agg(
        manager_count_expr.alias("n_managers")
    )
    return counts.orderBy(descending_with_tie_breaks("n_managers", "name")).limit(k)


def compute_manager_turnover(
    tenure_ranges: DataFrame, venues: DataFrame, managers: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` venues with the most managers. Managers are pre-aggregated by name to avoid join fan-out."""
    name_counts = managers.groupBy(F.col("name").alias("manager")).agg(
        F.count("*").alias("n")
    )
    venue_managers = tenure_ranges.join(
        prepare_for_skew_join(name_counts), "manager"
    ).join(venues, F.col("cafe_name") == F.col("name"))
    return rank_by_manager_count(venue_managers.drop("name"), F.sum("n"), k)


def build_venue_overview(
    venues: DataFrame, tenure: DataFrame, sales: DataFrame, yearly_checks: DataFrame
) -> DataFrame:
    """Summarise the stored tables for each venue, joining on ``restaurant_uuid``."""
    join_key = "restaurant_uuid"
    sales_summary = sales.groupBy(join_key).agg(
        F.count("*").alias("n_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.sum("avg_check").cast("decimal(18,2)").alias("check_total"),
    )
    count_columns = (
        F.zeroifnull(name).alias(name) for name in ("n_managers", "n_days", "n_years")
    )
    return (
        venues.join(
            tenure.groupBy(join_key).agg(F.count("*").alias("n_managers")),
            join_key,
            "left",
        )
        .join(sales_summary, join_key, "left")
        .join(
            yearly_checks.groupBy(join_key).agg(F.count("*").alias("n_years")),
            join_key,
            "left",
        )
        .select(
            "name",
            "cafe_type",
            *count_columns,
            "first_date",
            "last_date",
            "check_total"
        )
    )
