"""Build the cafe chain's tables from daily reports that contain duplicate and conflicting records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_text
from tallyhouse.functions.text import deterministic_uuid, with_country_code
from tallyhouse.operators.constraints import has_any_null
from tallyhouse.operators.dimensions import conform_to_schema
from tallyhouse.operators.grouping import aggregate_by_key, with_key_aggregates
from tallyhouse.operators.skew import in_skewed_partition, prepare_for_skew_join

# Allowed venue types, and the country code applied to every manager's phone number.
VENUE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")
COUNTRY_CODE = "+7"

VENUES_SCHEMA = "restaurant_uuid string, name string, cafe_type string, longitude double, latitude double, menu string"
MANAGERS_SCHEMA = "manager_uuid string, name string, phone string, phone_shared boolean"
TENURE_SCHEMA = """
    restaurant_uuid string, manager_uuid string, cafe_name string, manager string, phone string,
    start_date date, end_date date, experience string
"""
SALES_SCHEMA = (
    "report_date date, restaurant_uuid string, cafe_name string, avg_check decimal(6,2)"
)


def has_valid_venue_type() -> Column:
    return F.col("cafe_type").isin(*VENUE_TYPES)


def has_valid_menu() -> Column:
    return json_text.is_object(F.col("menu"))


def build_venues(reports: DataFrame) -> DataFrame:
    """Return one row per venue name that has been reported with a valid type and with a JSON object as its menu.

    Type and location come from the latest report with a valid type, and the menu from the latest with a valid menu.
    Undated reports are treated as oldest, and ties are broken by the smallest values.
    """
    recency_key = F.coalesce(-F.unix_date("report_date"), F.lit(2**31 - 1))
    location_sort_key = F.struct(
        recency_key,
        "cafe_type",
        F.isnull("longitude"),
        "longitude",
        F.isnull("latitude"),
        "latitude",
    )
    venue_reports = reports.withColumnRenamed("cafe_name", "name")
    latest_locations = (
        venue_reports.where(has_valid_venue_type())
        # min() over a struct uses a sort aggregate, so deduplicate the daily reports with a hash aggregate first.
        .groupBy("name", "cafe_type", "longitude", "latitude")
        .agg(F.max("report_date").alias("report_date"))
        .groupBy("name")
        .agg(F.min(location_sort_key).alias("place"))
        .select("name", "place.cafe_type", "place.longitude", "place.latitude")
    )
    latest_menus = (
        venue_reports.where(F.isnotnull("menu") & has_valid_menu())
        .groupBy("name")
        .agg(F.min(F.struct(recency_key, "menu"))["menu"].alias("menu"))
    )
    return conform_to_schema(
        latest_locations.join(latest_menus, "name").withColumn(
            "restaurant_uuid", deterministic_uuid("venue", "name")
        ),
        VENUES_SCHEMA,
    )


def get_distinct_managers(reports: DataFrame) -> DataFrame:
    """Return the distinct pairs of manager name and normalised phone, each with a deterministic UUID."""
    phone = with_country_code("manager_phone", COUNTRY_CODE)
    managers = reports.select(
        F.col("manager").alias("name"), phone.alias("phone")
    ).distinct()
    return managers.select(
        deterministic_uuid("manager", "name", "phone").alias("manager_uuid"),
        "name",
        "phone",
    )


def flag_shared_phones(managers: DataFrame) -> DataFrame:
    """Add ``phone_shared``: whether another manager has the same non-null phone."""
    shared_phones = (
        managers.groupBy("phone")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    joined = managers.join(prepare_for_skew_join(shared_phones), "phone", "left")
    return conform_to_schema(
        joined.withColumn("phone_shared", F.isnotnull("holders")), MANAGERS_SCHEMA
    )


def compute_tenure_ranges(reports: DataFrame) -> DataFrame:
    """Return the first and last report date for each cafe and manager name."""
    return (
        reports.where(~has_any_null("cafe_name", "manager"))
        .groupBy("cafe_name", "manager")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
        )
    )


def _select_venue_keys(venues: DataFrame) -> DataFrame:
    return venues.select("restaurant_uuid", F.col("name").alias("cafe_name"))


def build_tenure(
    reports: DataFrame, venues: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return each manager's tenure at each venue. The join is by name, so a name with two phones yields two rows."""
    tenure = (
        compute_tenure_ranges(reports)
        .join(_select_venue_keys(venues), "cafe_name")
        .join(managers.withColumnRenamed("name", "manager"), "manager")
        .withColumn("experience", F.datediff("end_date", "start_date"))
    )
    return conform_to_schema(tenure, TENURE_SCHEMA)


def aggregate_daily_checks(reports: DataFrame, per_report: bool = False) -> DataFrame:
    """Return one row per cafe name and day with the maximum check, flagged ``disputed`` if the reports conflict.

    With ``per_report``, return one row per report instead, including its ``sent_check`` and ``place_in_key``.
    Use that mode only for cafe names that are not hot keys.
    """
    key_columns = ["cafe_name", "report_date"]
    check = F.col("sent_check")
    reported_checks = reports.where(~has_any_null(*key_columns)).select(
        *key_columns, F.col("avg_check").alias("sent_check")
    )
    aggregates = {
        "avg_check": F.max(check),
        "least": F.min(check),
        "n_checks": F.count(check),
        "n_reports": F.count("*"),
    }
    daily_checks = (
        with_key_aggregates(reported_checks, key_columns, "cafe_name", **aggregates)
        if per_report
        else aggregate_by_key(reported_checks, key_columns, **aggregates)
    )
    is_disputed = (F.col("least") < F.col("avg_check")) | F.col("n_checks").between(
        1, F.col("n_reports") - 1
    )
    return daily_checks.withColumn("disputed", is_disputed).drop(
        "least", "n_checks", "n_reports"
    )


def has_rejected_report() -> Column:
    """Return whether a ``build_daily_venue_checks`` row is for a day with conflicting checks or no matching venue."""
    return F.col("disputed") | F.isnull("restaurant_uuid")


def build_daily_venue_checks(reports: DataFrame, venues: DataFrame) -> DataFrame:
    """Left-join ``aggregate_daily_checks`` to the venues by name for ``restaurant_uuid``, ignoring the reported type.

    The aggregation and the join share one shuffle by name, and disputed or unmatched days keep one row per report.
    Only reports in skewed partitions are pre-aggregated by day, which costs a second shuffle and leaves
    ``place_in_key`` null.
    """
    keyed_reports = reports.where(~has_any_null("cafe_name", "report_date"))
    venue_keys = _select_venue_keys(venues)
    is_skewed = in_skewed_partition(keyed_reports, "cafe_name")
    unskewed_checks = aggregate_daily_checks(
        keyed_reports.where(~is_skewed), per_report=True
    ).join(venue_keys, "cafe_name", "left")
    skewed_checks = aggregate_daily_checks(keyed_reports.where(is_skewed)).join(
        venue_keys.where(is_skewed), "cafe_name", "left"
    )
    return unskewed_checks.where(
        (F.col("place_in_key") == 1) | has_rejected_report()
    ).unionByName(skewed_checks, allowMissingColumns=True)


def build_sales(days: DataFrame) -> DataFrame:
    """Return one row per venue and day from ``build_daily_venue_checks``, dropping rows with no matching venue."""
    return conform_to_schema(
        days.where("restaurant_uuid IS NOT NULL AND coalesce(place_in_key, 1) = 1"),
        SALES_SCHEMA,
    )
