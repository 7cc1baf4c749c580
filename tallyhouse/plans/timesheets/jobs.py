"""Timesheet jobs.

Jobs that apply calls store their tables in a dedicated ``output_dir``. The first run starts from the input tables.
Later runs are incremental: they apply only new calls to the stored state, so retries are idempotent. Changed input
tables or a late-arriving call trigger a full replay, so a rerun produces the same result as a first run.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.plans.calls import (
    base_marker_name,
    get_distinct_calls,
    resume_or_replay,
)
from tallyhouse.plans.timesheets import (
    history,
    payroll,
    rate_changes,
    rates,
    updates,
    work,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.inputs import input_fingerprint, read_input, read_inputs
from tallyhouse.sources.scratch import materialize, scratch_table
from tallyhouse.sources.warehouse import Commit, Warehouse, publish_table

# Default pay period, inclusive of both dates.
PERIOD_START = date(2023, 10, 1)
PERIOD_END = date(2023, 10, 31)

_RATE_CHANGE_ROUTINES = ["change_rates"]
_RATE_ROUTINES = ["change_rates", "index_rates"]
_CLOSURE_ROUTINES = ["close_project"]
_TIMESHEET_ROUTINES = ["log_work", "close_project"]


def _history_base_fingerprint(
    spark: SparkSession, data_dir: str, opening_day: date
) -> str:
    return f"{input_fingerprint(spark, data_dir, 'employees')}; opened {opening_day}"


def hr_month_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    opening_day: date = history.OPENING_DATE,
) -> DataFrame:
    """Apply all rate and timesheet calls in order, compute a period's payroll, and commit all tables atomically.

    The close is always fully recomputed from the current input tables. A rerun on unchanged input is a no-op.
    """
    table_names = ("employees", "projects", "work_logs", "routine_calls")
    employees, projects, work_logs, calls = read_inputs(spark, data_dir, *table_names)

    def write_tables(commit: Commit) -> None:
        commit.start_over()
        run_in_parallel(
            spark,
            lambda: updates.replay_rates_with_history(
                commit, employees, calls, opening_day
            ),
            lambda: updates.replay_timesheets(commit, projects, work_logs, calls),
        )
        final_state = commit.read("employees"), commit.read("work_logs")
        commit.replace("payroll", payroll.period_salary(*final_state, start, end))
        commit.replace(
            "review_warnings", payroll.review_warnings(*final_state, start, end)
        )

    warehouse = Warehouse(spark, output_dir, owner="hr_month_close")
    idempotency_token = f"{input_fingerprint(spark, data_dir, *table_names)}; {start} to {end}, opened {opening_day}"
    warehouse.run_step("month close", idempotency_token, write_tables)
    return warehouse.read("payroll")


def hr_rate_change_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON batches of rate changes into one row per change; invalid calls are quarantined in full."""
    warehouse = Warehouse(spark, output_dir, owner="hr_rate_change_items")
    with warehouse.commit() as commit:
        changes = updates.claim_rate_changes(
            commit, read_input(spark, data_dir, "routine_calls")
        )
        commit.append("rate_changes", changes)
    return warehouse.read("rate_changes")


def hr_apply_rate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the batches of percent changes to the rates, with rounding and a floor at every step."""
    employees, calls = read_inputs(spark, data_dir, "employees", "routine_calls")
    warehouse = Warehouse(spark, output_dir, owner="hr_apply_rate_changes")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            input_fingerprint(spark, data_dir, "employees"),
            calls,
            _RATE_CHANGE_ROUTINES,
        )
        current_employees = commit.before(
            "employees", default=employees.withColumn("rate_fixed", F.col("rate"))
        )
        commit.replace(
            "employees",
            rates.apply_changes(
                current_employees, updates.claim_rate_changes(commit, calls)
            ),
        )
    return warehouse.read("employees")


def hr_index_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: int = 10,
    request: str = "first",
) -> DataFrame:
    """Raise all rates by ``percent``, plus two percentage points for rates below the mean.

    ``request`` is an idempotency key: retries are safe, and each new indexation needs a new key. If the
    input table has changed, all requests so far are reapplied to it in their original order.
    """
    warehouse = Warehouse(spark, output_dir, owner="hr_index_rates")
    base_fingerprint = input_fingerprint(spark, data_dir, "employees")
    applied_requests = json.loads(warehouse.marks.get("requests", "{}"))
    if applied_requests.get(request, percent) != percent:
        raise ValueError(
            f"The request {request!r} was already applied with {applied_requests[request]}%"
        )

    requests = {**applied_requests, request: percent}
    if warehouse.marks.get("base") == base_fingerprint:
        employees = warehouse.read("employees")
        pending_percents = list(requests.values())[len(applied_requests) :]
    else:
        employees = read_input(spark, data_dir, "employees")
        pending_percents = list(requests.values())
    if pending_percents:
        for earlier_percent in pending_percents[:-1]:
            employees = scratch_table(rates.index_rates(employees, earlier_percent))
        with warehouse.commit(
            {"base": base_fingerprint, "requests": json.dumps(requests)}
        ) as commit:
            commit.replace(
                "employees", rates.index_rates(employees, pending_percents[-1])
            )
    return warehouse.read("employees")


def hr_rate_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply rate changes and company-wide indexations in call order, and store the final rates."""
    employees, calls = read_inputs(spark, data_dir, "employees", "routine_calls")
    warehouse = Warehouse(spark, output_dir, owner="hr_rate_replay")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            input_fingerprint(spark, data_dir, "employees"),
            calls,
            _RATE_ROUTINES,
        )
        updates.replay_rates(
            commit, commit.before("employees", default=employees), calls
        )
    return warehouse.read("employees")


def hr_rate_history_seed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_day: date = history.OPENING_DATE,
) -> DataFrame:
    """Seed the rate history with one row per employee, rejecting zero and negative rates.

    If the employees input changes, the history is reseeded, unless it already contains rate changes. In that case
    this job raises ``ValueError`` and ``hr_rate_history`` must be run instead.
    """

    def write_tables(commit: Commit) -> None:
        if commit.before("employees") is not None:
            raise ValueError(
                "The opening rows of a history that holds changes are out of date; run hr_rate_history"
            )
        opening_writes = history.build_opening_writes(
            read_input(spark, data_dir, "employees")
        )
        valid_writes, rejected_writes = history.assign_effective_dates(
            opening_writes, opening_day
        )
        commit.replace("rejected_rates", rejected_writes)
        commit.replace("rate_history", history.build_history_rows(valid_writes))

    warehouse = Warehouse(spark, output_dir, owner="hr_rate_history")
    warehouse.run_step(
        base_marker_name(_RATE_CHANGE_ROUTINES),
        _history_base_fingerprint(spark, data_dir, opening_day),
        write_tables,
    )
    return warehouse.read("rate_history")


def hr_rate_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_day: date = history.OPENING_DATE,
) -> DataFrame:
    """Apply the rate changes and record each in the history, in a single commit."""
    employees, calls = read_inputs(spark, data_dir, "employees", "routine_calls")
    warehouse = Warehouse(spark, output_dir, owner="hr_rate_history")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            _history_base_fingerprint(spark, data_dir, opening_day),
            calls,
            _RATE_CHANGE_ROUTINES,
        )
        current_employees = commit.before("employees", default=employees)
        writes = materialize(
            rates.build_rate_writes(
                current_employees, updates.claim_rate_changes(commit, calls)
            )
        )
        commit.replace(
            "employees", rates.apply_latest_writes(current_employees, writes)
        )
        updates.record_history(commit, current_employees, writes, opening_day)
    return warehouse.read("rate_history")


def hr_rate_replay_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_day: date = history.OPENING_DATE,
) -> DataFrame:
    """Apply rate changes and indexations in call order, and record every resulting write in the history."""
    employees, calls = read_inputs(spark, data_dir, "employees", "routine_calls")
    warehouse = Warehouse(spark, output_dir, owner="hr_rate_replay_history")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            _history_base_fingerprint(spark, data_dir, opening_day),
            calls,
            _RATE_ROUTINES,
        )
        updates.replay_rates_with_history(
            commit, commit.before("employees", default=employees), calls, opening_day
        )
    return warehouse.read("rate_history")


def hr_staff_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Merge employees and new rate changes into the warehouse. New employees are recorded as hired on ``today``."""
    warehouse = Warehouse(spark, output_dir, owner="hr_staff_load")
    return updates.merge_staff(
        warehouse, *read_inputs(spark, data_dir, "employees", "routine_calls"), today
    )


def hr_staff_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hire_day: date = date(2022, 1, 1),
) -> DataFrame:
    """Run an initial staff load followed by an incremental merge.

    The initial load covers the employees with work logs before ``hire_day`` and the rate changes before that day.
    The merge inserts the remaining employees as new hires and applies the remaining changes.
    """
    employees, logs, calls = read_inputs(
        spark, data_dir, "employees", "work_logs", "routine_calls"
    )
    initial_employee_ids = (
        logs.where(F.col("work_date") < hire_day)
        .select(F.col("employee_id").alias("id"))
        .distinct()
    )
    earlier_calls = calls.where(F.col("called_at") < timestamp_ntz_literal(hire_day))
    warehouse = Warehouse(spark, output_dir, owner="hr_staff_load")
    updates.merge_staff(
        warehouse,
        employees.join(initial_employee_ids, "id", "left_semi"),
        earlier_calls,
        hire_day,
    )
    return updates.merge_staff(warehouse, employees, calls, hire_day)


def _load_daily_rates(
    spark: SparkSession, data_dir: str, opening_day: date
) -> DataFrame:
    employees, calls = read_inputs(spark, data_dir, "employees", "routine_calls")
    changes = rate_changes.explode_changes(
        rate_changes.parse_rate_calls(get_distinct_calls(calls, "change_rates"))
    )
    writes = history.union_opening_writes(
        employees, rates.build_rate_writes(employees, materialize(changes))
    )
    valid_writes, _ = history.assign_effective_dates(writes, opening_day)
    return history.get_daily_rates(valid_writes)


def hr_rate_intervals(
    spark: SparkSession, data_dir: str, opening_day: date = history.OPENING_DATE
) -> DataFrame:
    """Convert the rate history to validity intervals for point-in-time lookups."""
    return history.build_rate_intervals(_load_daily_rates(spark, data_dir, opening_day))


def hr_project_labour_cost(
    spark: SparkSession, data_dir: str, opening_day: date = history.OPENING_DATE
) -> DataFrame:
    """Compute each project's monthly labour cost, using the rate in effect on each work date."""
    work_logs = read_input(spark, data_dir, "work_logs")
    return history.compute_labour_cost(
        work_logs, _load_daily_rates(spark, data_dir, opening_day)
    )


def hr_close_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the requested projects, and count the requests for projects that were already closed."""
    projects, calls = read_inputs(spark, data_dir, "projects", "routine_calls")
    warehouse = Warehouse(spark, output_dir, owner="hr_close_projects")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            input_fingerprint(spark, data_dir, "projects"),
            calls,
            _CLOSURE_ROUTINES,
        )
        updates.close_projects(commit, projects, calls)
    return work.with_notice_counts(
        warehouse.read("projects"), warehouse.read("refused_closures")
    )


def hr_project_bonus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the requested projects and log a share of the saved hours as worker bonuses, in a single commit."""
    projects, work_logs, calls = read_inputs(
        spark, data_dir, "projects", "work_logs", "routine_calls"
    )
    warehouse = Warehouse(spark, output_dir, owner="hr_project_bonus")
    with warehouse.commit() as commit:
        calls = resume_or_replay(
            commit,
            input_fingerprint(spark, data_dir, "projects", "work_logs"),
            calls,
            _CLOSURE_ROUTINES,
        )
        logs = commit.start_from("work_logs", work.normalize_imported_logs(work_logs))
        commit.append(
            "work_logs",
            work.compute_bonuses(updates.close_projects(commit, projects, calls), logs),
        )
    bonus_logs = warehouse.read("work_logs").where(F.col("source") == "bonus")
    return bonus_logs.select("project_id", "employee_id", "work_date", "work_hours")


def hr_log_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate submitted entries, flag suspicious ones for review and append them to the log as unpaid.

    The stored flag is returned as ``required_review_fixed``. The legacy ``required_review`` is null instead of
    false, which would exclude every unflagged entry from the payroll.
    """
    warehouse = Warehouse(spark, output_dir, owner="hr_log_work")
    with warehouse.commit() as commit:
        updates.log_work(
            commit, *read_inputs(spark, data_dir, "projects", "routine_calls")
        )
    needs_review = F.col("required_review")
    return warehouse.read("work_logs").select(
        *work.ENTRY_COLUMNS,
        F.when(needs_review, True).alias("required_review"),
        needs_review.alias("required_review_fixed"),
    )


def hr_log_work_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected entries with their rejection reasons."""
    projects, calls = read_inputs(spark, data_dir, "projects", "routine_calls")
    return work.refused_entries(
        work.validate_entries(get_distinct_calls(calls, "log_work"), projects)
    )


def hr_timesheet_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply entries and project closures in call order, and return the log rows that they added."""
    projects, work_logs, calls = read_inputs(
        spark, data_dir, "projects", "work_logs", "routine_calls"
    )
    base_fingerprint = input_fingerprint(spark, data_dir, "projects", "work_logs")
    warehouse = Warehouse(spark, output_dir, owner="hr_timesheet_replay")
    with warehouse.commit() as commit:
        updates.replay_timesheets(
            commit,
            projects,
            work_logs,
            resume_or_replay(commit, base_fingerprint, calls, _TIMESHEET_ROUTINES),
        )
    return warehouse.read("work_logs").where(F.isnotnull("call_id"))


def hr_top_project_workers(
    spark: SparkSession, data_dir: str, project_id: str | None = None, k: int = 3
) -> DataFrame:
    """Return the top ``k`` workers by hours for each project, or only for ``project_id`` if given."""
    return payroll.top_workers(
        *read_inputs(spark, data_dir, "employees", "work_logs"), k, project_id
    )


def hr_period_salary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Calculate each employee's pay for a period, and publish review warnings as a side output."""
    employees, logs = read_inputs(spark, data_dir, "employees", "work_logs")
    publish_table(
        payroll.review_warnings(employees, logs, start, end),
        output_dir,
        "review_warnings",
    )
    return payroll.period_salary(employees, logs, start, end)


def hr_review_warnings(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return warnings for the employees whose hours in a period need review."""
    return payroll.review_warnings(
        *read_inputs(spark, data_dir, "employees", "work_logs"), start, end
    )


def hr_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key, not-null and check constraint violations in the timesheet tables."""
    return work.count_timesheet_violations(
        *read_inputs(spark, data_dir, "employees", "projects", "work_logs")
    )
