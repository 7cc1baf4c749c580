"""Table functions for payroll and worked hours, callable from Python and Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    ascending,
    descending_with_tie_breaks,
    top_k_per_key,
)

# Above REGULAR_HOURS in a period, OVERTIME_FACTOR applies to the entire salary, not just the excess hours.
REGULAR_HOURS = 160
OVERTIME_FACTOR = "1.25"

# Message template for hours that need review; the placeholder is the employee's name.
REVIEW_WARNING = "Warning! Employee %s hours must be reviewed!"

_PERIOD_SALARY_SQL = f"""
    SELECT id, name AS employee, worked_hours,
           bigint(round(worked_hours * rate * if(worked_hours > {REGULAR_HOURS}, {OVERTIME_FACTOR}, 1))) AS salary
    FROM (SELECT employee_id AS id, sum(work_hours) AS worked_hours
          FROM {{logs}}
          WHERE work_date BETWEEN date({{start}}) AND date({{end}}) AND NOT required_review AND NOT is_paid
          GROUP BY employee_id)
    JOIN {{employees}} USING (id)"""


def period_salary(
    employees: DataFrame, logs: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each employee's salary from ``start`` to ``end``, inclusive.

    Only logs where both ``is_paid`` and ``required_review`` are false count; a null in either excludes the row.
    """
    salaries = logs.sparkSession.sql(
        _PERIOD_SALARY_SQL,
        employees=employees,
        logs=logs,
        start=str(start),
        end=str(end),
    )
    return salaries.orderBy(ascending("employee", "id"))


def review_warnings(
    employees: DataFrame, logs: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one warning per employee name with hours that need review from ``start`` to ``end``, paid or not."""
    flagged_logs = logs.where(F.col("work_date").between(start, end)).where(
        "required_review"
    )
    employee_ids = flagged_logs.select(F.col("employee_id").alias("id")).distinct()
    names = employees.join(employee_ids, "id", "left_semi").select("name").distinct()
    return names.withColumn(
        "message", F.format_string(REVIEW_WARNING, F.coalesce("name", F.lit("<NULL>")))
    )


def top_workers(
    employees: DataFrame, logs: DataFrame, k: int, project_id: str | None = None
) -> DataFrame:
    """Return the top ``k`` workers by hours for each project, or only for ``project_id`` if given.

    Hours are grouped by name, so employees with the same name are combined.
    """
    project_filter = (
        F.isnotnull("project_id")
        if project_id is None
        else F.col("project_id") == project_id
    )
    hours_by_name = (
        logs.where(project_filter)
        .groupBy("project_id", F.col("employee_id").alias("id"))
        .agg(F.sum("work_hours").alias("hours"))
        .join(employees, "id")
        .groupBy("project_id", F.col("name").alias("employee"))
        .agg(F.sum("hours").alias("work_hours"))
    )
    ranked_workers = top_k_per_key(
        hours_by_name,
        ["project_id"],
        descending_with_tie_breaks("work_hours", "employee"),
        k,
        "place",
    )
    return ranked_workers.select("project_id", "place", "employee", "work_hours")


def register_table_functions(employees: DataFrame, logs: DataFrame, k: int = 3) -> None:
    """Register ``period_salary(first_day, last_day)`` and ``top_workers(project)`` as Spark SQL table functions."""
    employees.createOrReplaceTempView("payroll_employees")
    logs.createOrReplaceTempView("payroll_logs")
    top_workers(employees, logs, k).createOrReplaceTempView("payroll_top_workers")
    function_bodies = {
        "period_salary(first_day DATE, last_day DATE)": _PERIOD_SALARY_SQL.format(
            employees="payroll_employees",
            logs="payroll_logs",
            start="first_day",
            end="last_day",
        ),
        "top_workers(project STRING)": "SELECT * FROM payroll_top_workers WHERE project_id = project",
    }
    for signature, body in function_bodies.items():
        logs.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
