"""Apply timesheet calls to a warehouse. Each function claims its calls and writes within a single commit."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import require
from tallyhouse.operators.numbering import get_max_id
from tallyhouse.plans.calls import claim_pending_calls
from tallyhouse.plans.timesheets import history, rate_changes, rates, work
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Commit, Warehouse


def claim_rate_changes(commit: Commit, routine_calls: DataFrame) -> DataFrame:
    """Return the changes from valid pending ``change_rates`` calls. Invalid calls are rejected in full."""
    parsed = materialize(
        rate_changes.parse_rate_calls(
            claim_pending_calls(commit, routine_calls, "change_rates")
        )
    )
    commit.append("rejected_rate_calls", rate_changes.get_invalid_calls(parsed))
    return rate_changes.explode_changes(parsed)


def replay_rates(
    commit: Commit, employees: DataFrame, routine_calls: DataFrame
) -> rates.ReplayResult:
    """Apply pending rate changes and indexations to ``employees`` and write the result."""
    changes = claim_rate_changes(commit, routine_calls)
    result = rates.replay_rate_calls(
        employees, changes, claim_pending_calls(commit, routine_calls, "index_rates")
    )
    commit.replace("employees", result.employees)
    return result


def record_history(
    commit: Commit, employees: DataFrame, writes: DataFrame, opening_date: date
) -> None:
    """Append writes to the rate history. On the first load, seed it with an opening row per employee."""
    existing_history = commit.before("rate_history")
    if existing_history is None:
        writes = history.union_opening_writes(employees, writes)
    accepted, rejected = history.assign_effective_dates(
        writes.select(*rates.WRITE_COLUMNS), opening_date
    )
    commit.append("rejected_rates", rejected)
    history_rows = history.build_history_rows(
        accepted, after=get_max_id(existing_history)
    )
    commit.append("rate_history", history_rows)
    require(*history.build_history_checks(history_rows, employees))


def replay_rates_with_history(
    commit: Commit, employees: DataFrame, routine_calls: DataFrame, opening_date: date
) -> None:
    """Run ``replay_rates`` and record a history row for each resulting write."""
    writes = materialize(replay_rates(commit, employees, routine_calls).writes())
    record_history(commit, employees, writes, opening_date)


def merge_staff(
    warehouse: Warehouse,
    staff: DataFrame,
    routine_calls: DataFrame,
    hire_day: date | None = None,
) -> DataFrame:
    """Insert new employees, apply pending rate changes, and return the full rate history.

    ``staff`` does not overwrite existing rates. The history is append-only, so a late call applies on arrival.
    The first load seeds the history. Later hires are dated ``hire_day`` (default: today). Retries are idempotent.
    """
    with warehouse.commit() as commit:
        existing, hires = commit.before("employees"), rates.with_bigint_rates(staff)
        if existing is None:
            employees, hire_source, start_date = hires, "opening", history.OPENING_DATE
        else:
            hires = hires.join(existing, "id", "left_anti")
            employees, hire_source, start_date = (
                existing.unionByName(hires),
                "hire",
                hire_day or date.today(),
            )
        writes = materialize(
            rates.build_rate_writes(
                employees, claim_rate_changes(commit, routine_calls)
            )
        )
        commit.replace("employees", rates.apply_latest_writes(employees, writes))

        accepted, rejected = history.assign_effective_dates(
            history.union_opening_writes(hires, writes), start_date
        )
        source = (
            F.when(F.isnull("call_id"), hire_source).otherwise("change").alias("source")
        )
        max_id = get_max_id(commit.before("rate_history"))
        commit.append("rejected_rates", rejected)
        commit.append(
            "rate_history", history.build_history_rows(accepted, source, after=max_id)
        )
    return warehouse.read("rate_history")


def close_projects(
    commit: Commit, projects: DataFrame, routine_calls: DataFrame
) -> DataFrame:
    """Apply pending close requests, record the rejected ones, and return the projects with ``closed_by``."""
    close_calls = claim_pending_calls(commit, routine_calls, "close_project")
    closures = materialize(
        work.with_closures(commit.before("projects", default=projects), close_calls)
    )
    commit.replace("projects", work.apply_closures(closures))
    commit.append("refused_closures", work.refused_closures(close_calls, closures))
    return closures


def log_work(
    commit: Commit, projects: DataFrame, routine_calls: DataFrame
) -> DataFrame:
    """Route pending entries to ``work_logs`` or ``refused_entries`` and return the new log rows."""
    validated = work.validate_entries(
        claim_pending_calls(commit, routine_calls, "log_work"), projects
    )
    accepted = work.get_accepted_entries(validated)
    commit.append("work_logs", accepted)
    commit.append("refused_entries", work.refused_entries(validated))
    return accepted


def replay_timesheets(
    commit: Commit, projects: DataFrame, work_logs: DataFrame, routine_calls: DataFrame
) -> None:
    """Apply pending entries and closures with the same result as processing them sequentially.

    Only a project's first closure matters, and it never depends on an entry. So closures are resolved first,
    entries are validated against them, and every accepted entry of a closing project counts toward its bonus.
    """
    existing_logs = commit.start_from(
        "work_logs", work.normalize_imported_logs(work_logs)
    )
    closures = close_projects(commit, projects, routine_calls)
    new_logs = log_work(commit, closures, routine_calls)
    commit.append(
        "work_logs", work.compute_bonuses(closures, existing_logs.unionByName(new_logs))
    )
