"""Transformations for work log entries and project closures."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.constraints import (
    has_any_null,
    summarize_checks,
    check_row_conditions,
    first_failure_reason,
    check_foreign_key,
    check_unique_key,
)
from tallyhouse.operators.dimensions import with_defaults
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.plans.calls import ROUTINE_ARGUMENTS, call_sort_key
from tallyhouse.sources.scratch import materialize

# Entry validation: the allowed range of hours and the thresholds that trigger a review.
LEAST_HOURS, MOST_HOURS = 1, 24
REVIEW_THRESHOLD_HOURS = 16
REVIEW_THRESHOLD_DAYS = 7

# The share of a project's saved hours awarded as a bonus, and the cap per worker.
BONUS_SHARE = Decimal("0.75")
MAX_BONUS_HOURS = 16

# Error messages for rejected calls.
PROJECT_CLOSED = "Project closed"
HOURS_OUT_OF_RANGE = "Valid hour value: 1-24"

ENTRY_COLUMNS = ("call_id", *ROUTINE_ARGUMENTS["log_work"])
LOG_COLUMNS = (
    "call_id",
    "source",
    *ROUTINE_ARGUMENTS["log_work"],
    "required_review",
    "is_paid",
)


def _hours_out_of_range() -> Column:
    return ~F.col("work_hours").between(LEAST_HOURS, MOST_HOURS)


def _is_project_closed() -> Column:
    """Return whether the project is closed. A null ``is_active`` is treated as open."""
    return F.col("is_active").eqNullSafe(False)


def with_closures(projects: DataFrame, close_calls: DataFrame) -> DataFrame:
    """Add ``closed_by``: the timestamp and id of the first close request for each open project."""
    first_calls = close_calls.groupBy(F.col("project_id").alias("id")).agg(
        F.min(call_sort_key()).alias("closed_by")
    )
    return projects.join(first_calls, "id", "left").withColumn(
        "closed_by", F.when(~_is_project_closed(), F.col("closed_by"))
    )


def apply_closures(closures: DataFrame) -> DataFrame:
    """Return the projects table with newly closed projects marked inactive."""
    return closures.withColumn(
        "is_active", F.isnull("closed_by") & F.col("is_active")
    ).drop("closed_by")


def _with_project_closed(calls: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_closed``: whether the project is inactive or, given ``closed_by``, closed by an earlier call."""
    is_closed = _is_project_closed()
    if "closed_by" in projects.columns:
        is_closed |= F.col("closed_by") < call_sort_key()
    joined = calls.join(
        projects.withColumnRenamed("id", "project_id"), "project_id", "left"
    )
    return joined.select(*calls.columns, is_closed.alias("project_closed"))


def refused_closures(close_calls: DataFrame, closures: DataFrame) -> DataFrame:
    """Return a rejection notice for each request to close an already closed project."""
    rejected = _with_project_closed(close_calls, closures).where("project_closed")
    return rejected.select(
        "call_id", "project_id", F.lit(PROJECT_CLOSED).alias("message")
    )


def with_notice_counts(projects: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``n_notices``: the number of rejected close requests per project."""
    counts = notices.groupBy(F.col("project_id").alias("id")).count()
    return projects.join(counts, "id", "left").select(
        *projects.columns, F.zeroifnull("count").alias("n_notices")
    )


def validate_entries(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Add a rejection ``message`` (null if valid) and a ``flagged`` review indicator to each entry.

    Pass the projects through ``with_closures`` to also reject entries submitted after a pending closure.
    """
    rejection_rules = {
        PROJECT_CLOSED: F.col("project_closed"),
        HOURS_OUT_OF_RANGE: _hours_out_of_range(),
    }
    days_ago = F.datediff(F.to_date("called_at"), "work_date")
    needs_review = (F.col("work_hours") > REVIEW_THRESHOLD_HOURS) | ~days_ago.between(
        0, REVIEW_THRESHOLD_DAYS
    )
    return _with_project_closed(entries, projects).select(
        *ENTRY_COLUMNS,
        needs_review.eqNullSafe(True).alias("flagged"),
        first_failure_reason(rejection_rules).alias("message")
    )


def refused_entries(validated: DataFrame) -> DataFrame:
    """Return the entries that failed validation, with their rejection messages."""
    return validated.where(F.isnotnull("message")).drop("flagged")


def _to_log_rows(df: DataFrame, source: str) -> DataFrame:
    defaults = {
        "call_id": F.lit(None).cast("bigint"),
        "source": F.lit(source),
        "required_review": F.lit(False),
        "is_paid": F.lit(False),
    }
    return with_defaults(df, defaults).select(*LOG_COLUMNS)


def normalize_imported_logs(work_logs: DataFrame) -> DataFrame:
    """Conform imported log rows, which predate all calls, to the stored log schema."""
    return _to_log_rows(work_logs, "import")


def get_accepted_entries(validated: DataFrame) -> DataFrame:
    """Return the accepted entries as unpaid log rows."""
    return _to_log_rows(
        validated.where(F.isnull("message")).withColumnRenamed(
            "flagged", "required_review"
        ),
        "entry",
    )


def compute_bonuses(closures: DataFrame, logs: DataFrame) -> DataFrame:
    """Return log rows that split each closing project's bonus for saved hours equally among its workers."""
    closing_projects = closures.where(
        ~has_any_null("closed_by", "estimated_time")
    ).withColumnRenamed("id", "project_id")
    worker_hours = materialize(
        logs.groupBy("project_id", "employee_id")
        .agg(F.sum("work_hours").alias("hours"))
        .join(closing_projects, "project_id", "left_semi")
    )
    project_totals = worker_hours.groupBy("project_id").agg(
        F.sum("hours").alias("spent"), F.count("employee_id").alias("n_workers")
    )
    saved_hours = F.col("estimated_time") - F.col("spent")
    # If all of a project's logged hours are null, saved_hours is null and the bonus falls back to the cap.
    bonus_per_worker = F.least(
        integer_divide(saved_hours * BONUS_SHARE, F.col("n_workers")),
        F.lit(MAX_BONUS_HOURS),
    )
    bonuses = (
        closing_projects.join(project_totals, "project_id")
        .where((saved_hours.isNull() | (saved_hours > 0)) & (F.col("n_workers") > 0))
        .select(
            "project_id",
            "closed_by.call_id",
            F.to_date("closed_by.called_at").alias("work_date"),
            bonus_per_worker.cast("int").alias("work_hours"),
        )
    )
    return _to_log_rows(
        worker_hours.join(prepare_for_skew_join(bonuses), "project_id"), "bonus"
    )


def count_timesheet_violations(
    employees: DataFrame, projects: DataFrame, work_logs: DataFrame
) -> DataFrame:
    """Count the violations of each constraint on the timesheet tables."""
    return summarize_checks(
        check_row_conditions(employees, rate_positive=F.col("rate") <= 0),
        check_foreign_key("log_employee_fk", work_logs, "employee_id", employees, "id"),
        check_foreign_key("log_project_fk", work_logs, "project_id", projects, "id"),
        check_row_conditions(
            work_logs,
            log_not_null=has_any_null(*ROUTINE_ARGUMENTS["log_work"]),
            hours_range=_hours_out_of_range(),
        ),
        check_unique_key("log_repeat", work_logs, work_logs.columns, nulls_match=True),
    )
