"""Data quality checks for the daily reports, and key constraints for the output tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    has_any_null,
    summarize_checks,
    check_row_conditions,
    check_foreign_key,
    split_valid_invalid,
    check_unique_key,
    exceeds_max_length,
)
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.plans.cafes.tables import (
    has_valid_menu,
    has_valid_venue_type,
    has_rejected_report,
)

MAX_NAME_LENGTH = 50


def _has_invalid_menu() -> Column:
    return F.isnotnull("menu") & ~has_valid_menu()


def find_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that fail venue validation, with the rejection reason."""
    rejection_rules = {
        "no cafe name": F.isnull("cafe_name"),
        "unknown venue type": ~has_valid_venue_type().eqNullSafe(True),
        "menu is not a JSON object": _has_invalid_menu(),
    }
    _, invalid_df = split_valid_invalid(reports, rejection_rules)
    return invalid_df


def find_rejected_checks(reports: DataFrame, days: DataFrame) -> DataFrame:
    """Return the reported checks excluded from the sales table, with the rejection reason.

    ``days`` is the output of ``tables.build_daily_venue_checks``. Most days with a rejected report still carry their
    original checks. Only the few that don't are joined back to ``reports``, which normally avoids shuffling it.
    """
    join_key = ["cafe_name", "report_date"]
    outcome_cols = [
        *join_key,
        F.isnull("restaurant_uuid").alias("no_venue"),
        "disputed",
        F.col("avg_check").alias("kept_check"),
    ]
    flagged_days = days.where(has_rejected_report())
    carried_checks = flagged_days.where(F.isnotnull("place_in_key")).select(
        *outcome_cols, F.col("sent_check").alias("avg_check")
    )
    aggregated_days = flagged_days.where(F.isnull("place_in_key")).select(*outcome_cols)
    joined_checks = reports.select(*join_key, "avg_check").join(
        broadcast_if_small(aggregated_days), join_key, "left"
    )
    rejection_rules = {
        "no date": F.isnull("report_date"),
        "not a venue": F.isnull("cafe_name") | F.col("no_venue"),
        "a greater check was sent for the day": F.col("disputed")
        & ~F.col("avg_check").eqNullSafe(F.col("kept_check")),
    }
    _, rejected_df = split_valid_invalid(
        carried_checks.unionByName(joined_checks), rejection_rules
    )
    return rejected_df.select(*join_key, "avg_check", "reason")


def build_entity_checks(venues: DataFrame, managers: DataFrame) -> list[DataFrame]:
    """Build uniqueness checks for the venue and manager UUIDs."""
    return [
        check_unique_key("venues_key", venues, ["restaurant_uuid"]),
        check_unique_key("managers_key", managers, ["manager_uuid"]),
    ]


def build_tenure_checks(
    tenure: DataFrame, venues: DataFrame, managers: DataFrame
) -> list[DataFrame]:
    """Build a uniqueness check on (venue, manager) and a foreign key check for each."""
    return [
        check_unique_key("tenure_key", tenure, ["restaurant_uuid", "manager_uuid"]),
        check_foreign_key(
            "tenure_venue_fk", tenure, "restaurant_uuid", venues, "restaurant_uuid"
        ),
        check_foreign_key(
            "tenure_manager_fk", tenure, "manager_uuid", managers, "manager_uuid"
        ),
    ]


def build_sales_checks(sales: DataFrame, venues: DataFrame) -> list[DataFrame]:
    """Build a uniqueness check on (date, venue) and a foreign key check on the venue."""
    return [
        # A venue's row count is bounded by the date range, so shuffling by venue creates no hot keys.
        check_unique_key(
            "sales_key",
            sales,
            ["report_date", "restaurant_uuid"],
            shuffle_by="restaurant_uuid",
        ),
        check_foreign_key(
            "sales_venue_fk", sales, "restaurant_uuid", venues, "restaurant_uuid"
        ),
    ]


def count_report_violations(reports: DataFrame) -> DataFrame:
    """Count violations of each venue and sales table constraint in the raw reports."""
    venue_variants = (
        reports.where(F.isnotnull("cafe_name"))
        .groupBy("cafe_name", "cafe_type", "longitude", "latitude")
        .agg(F.count("menu").alias("n_menus"))
    )
    venue_stats = venue_variants.groupBy("cafe_name").agg(
        F.count("*").alias("n_descriptions"), F.sum("n_menus").alias("n_menus")
    )
    return summarize_checks(
        check_row_conditions(
            reports,
            type_label=~has_valid_venue_type(),
            name_length=exceeds_max_length(
                cafe_name=MAX_NAME_LENGTH, manager=MAX_NAME_LENGTH
            ),
            menu_json=_has_invalid_menu(),
            sales_key_null=has_any_null("cafe_name", "report_date"),
        ),
        check_unique_key("sales_key_repeat", reports, ["cafe_name", "report_date"]),
        check_row_conditions(
            venue_stats,
            venue_conflict=F.col("n_descriptions") > 1,
            menu_missing=F.col("n_menus") == 0,
        ),
    )
