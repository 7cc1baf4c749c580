"""Build the pay rate history (one row per write to an employee's rate) and the tables derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    has_any_null,
    check_row_conditions,
    check_foreign_key,
    split_valid_invalid,
)
from tallyhouse.operators.numbering import add_global_row_number
from tallyhouse.operators.temporal import as_of_join, build_validity_intervals
from tallyhouse.plans.timesheets.rates import CHANGE_ORDER, WRITE_COLUMNS

# Default effective date of the opening rates in the history.
OPENING_DATE = date(2020, 12, 26)


def build_opening_writes(employees: DataFrame) -> DataFrame:
    """Convert the stored rates to writes with null call columns, so that they sort before all other writes."""
    return employees.selectExpr(
        "id", "bigint(rate)", "CAST(NULL AS timestamp_ntz)", "bigint(NULL)", "int(NULL)"
    ).toDF(*WRITE_COLUMNS)


def union_opening_writes(employees: DataFrame, writes: DataFrame) -> DataFrame:
    """Union the opening writes of ``employees`` with the subsequent ``writes``."""
    return build_opening_writes(employees).union(writes.select(*WRITE_COLUMNS))


def assign_effective_dates(
    writes: DataFrame, opening_day: date
) -> tuple[DataFrame, DataFrame]:
    """Add ``from_date`` and return the valid and rejected writes. Zero and negative rates are rejected."""
    dated_writes = writes.withColumn(
        "from_date", F.coalesce(F.to_date("called_at"), F.lit(opening_day))
    )
    return split_valid_invalid(
        dated_writes, {"rate is not positive": F.col("rate") <= 0}
    )


def build_history_rows(
    dated_writes: DataFrame, *extra_columns: Column, after: int = 0
) -> DataFrame:
    """Assign sequential IDs to the writes in chronological order, and select the history and ``extra_columns``."""
    sort_order = [F.asc_nulls_first(name) for name in (*CHANGE_ORDER, "employee_id")]
    return add_global_row_number(dated_writes, sort_order, after=after).select(
        "id", "employee_id", "rate", "from_date", *extra_columns
    )


def build_history_checks(history: DataFrame, employees: DataFrame) -> list[DataFrame]:
    """Build checks that every rate in the history is positive or null and references an existing employee."""
    return [
        check_row_conditions(history, history_rate_positive=F.col("rate") <= 0),
        check_foreign_key(
            "history_employee_fk", history, "employee_id", employees, "id"
        ),
    ]


def get_daily_rates(dated_writes: DataFrame) -> DataFrame:
    """Return the latest rate per employee and day, for the days that have writes."""
    latest_write = F.max(F.struct(*CHANGE_ORDER, "rate"))
    return dated_writes.groupBy("employee_id", "from_date").agg(
        latest_write["rate"].alias("rate")
    )


def build_rate_intervals(daily_rates: DataFrame) -> DataFrame:
    """Convert the output of ``get_daily_rates`` to validity intervals."""
    return build_validity_intervals(daily_rates, "employee_id", "from_date", "rate")


def compute_labour_cost(work_logs: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Aggregate hours and cost per project and month, using the rate in effect on each work date."""
    complete_logs = work_logs.select(
        "employee_id", "project_id", "work_date", "work_hours"
    ).where(~has_any_null("project_id", "work_date", "work_hours"))
    hours = F.col("work_hours")
    return (
        as_of_join(
            complete_logs, "work_date", daily_rates, "employee_id", "from_date", "rate"
        )
        .groupBy("project_id", F.trunc("work_date", "month").alias("month"))
        .agg(
            F.sum(hours).alias("hours"),
            F.sum(F.when(F.isnull("rate"), hours).otherwise(0)).alias("unrated_hours"),
            F.zeroifnull(F.sum(hours * F.col("rate"))).alias("cost"),
        )
    )
