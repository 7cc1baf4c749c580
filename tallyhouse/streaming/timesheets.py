"""Streaming jobs that apply rate changes and timesheet entries from routine calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.calls import call_sort_key, filter_routine_calls
from tallyhouse.plans.timesheets import rates, updates
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.sources.layout import HashLayout, MonthLayout
from tallyhouse.sources.scratch import materialize, materialize_with_aggregate
from tallyhouse.sources.warehouse import Commit, Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_HISTORY_LAYOUT = MonthLayout("called_at")
_LATEST_WRITES_LAYOUT = HashLayout(("employee_id",))


def _recompute_history(
    employees: DataFrame, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the full history from the month of the earliest new change onward. Earlier months are unaffected."""
    month = F.col(_HISTORY_LAYOUT.partition)
    is_recent = month >= F.lit(changes.agg(F.min(month)).first()[0])
    affected_ids = changes.select("employee_id").distinct()
    affected_history = history.join(affected_ids, "employee_id", "left_semi")
    starting_rates = rates.apply_latest_writes(
        employees, affected_history.where(~is_recent)
    )
    replayed = rates.build_rate_writes(
        starting_rates,
        changes.unionByName(affected_history.where(is_recent).drop("rate")),
    )
    return replayed.unionByName(
        history.where(is_recent).join(affected_ids, "employee_id", "left_anti")
    )


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return each employee's latest write, giving precedence to the highest warehouse ``version``."""
    latest = F.max(F.struct("version", *rates.CHANGE_ORDER, "rate"))
    return (
        writes.groupBy("employee_id")
        .agg(latest.alias("last"))
        .select("employee_id", "last.*")
    )


def update_rate_history(
    commit: Commit, employees: DataFrame, routine_calls: DataFrame
) -> None:
    """Add new rate changes to the stored history.

    In-order changes build on each employee's latest write, kept in a separate lookup table, and are appended to the
    history. A late call affects every subsequent rate, so the history stores each change along with its resulting
    rate to allow replay.
    """
    changes = _HISTORY_LAYOUT.with_partition(
        updates.claim_rate_changes(commit, routine_calls)
    )
    starting_rates = employees
    has_late_calls = False
    stored_writes = commit.before("latest_writes")
    if stored_writes is not None:
        first_changes = changes.groupBy("employee_id").agg(
            F.min(call_sort_key()).alias("first_new")
        )
        latest_writes = _get_latest_writes(
            _LATEST_WRITES_LAYOUT.narrow(stored_writes, first_changes).join(
                first_changes, "employee_id", "left_semi"
            )
        )
        is_late = F.col("first_new") < call_sort_key()
        latest_writes, has_late_calls = materialize_with_aggregate(
            latest_writes.join(first_changes, "employee_id"), F.bool_or(is_late)
        )
        starting_rates = rates.apply_latest_writes(employees, latest_writes)

    if has_late_calls:
        writes = _recompute_history(employees, commit.before("rate_history"), changes)
        write_fn = commit.replace_partitions
    else:
        writes = rates.build_rate_writes(starting_rates, changes)
        write_fn = commit.append
    writes = materialize(writes)
    partition_col = _HISTORY_LAYOUT.partition
    write_fn("rate_history", writes.hint("rebalance", partition_col), partition_col)
    commit.append(
        "latest_writes",
        _LATEST_WRITES_LAYOUT.arrange(
            _get_latest_writes(writes.withColumn("version", F.lit(commit.version)))
        ),
    )


def hr_rate_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the rate history as calls arrive, recomputing the rows that follow a late-arriving call."""
    employees = read_input(spark, data_dir, "employees")
    calls = filter_routine_calls(
        stream_input(spark, data_dir, "routine_calls", pace.files_per_batch),
        "change_rates",
    )
    warehouse = Warehouse(spark, output_dir, owner="hr_rate_history_stream")
    rewrites = {
        "latest_writes": lambda writes: _LATEST_WRITES_LAYOUT.arrange(
            _get_latest_writes(writes)
        )
    }
    run_stream(
        calls,
        warehouse,
        lambda commit, batch: update_rate_history(commit, employees, batch),
        pace,
        rewrites,
    )

    from_date = F.to_date("called_at").alias("from_date")
    return warehouse.read("rate_history").select(
        "call_id", "position", "employee_id", "rate", from_date
    )


def hr_log_work_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route incoming timesheet entries to the work log or the rejected entries table, and return totals per project."""
    projects = read_input(spark, data_dir, "projects")
    calls = filter_routine_calls(
        stream_input(spark, data_dir, "routine_calls", pace.files_per_batch), "log_work"
    )
    warehouse = Warehouse(spark, output_dir, owner="hr_log_work_stream")
    run_stream(
        calls,
        warehouse,
        lambda commit, batch: updates.log_work(commit, projects, batch),
        pace,
    )

    entries = warehouse.read("work_logs").unionByName(
        warehouse.read("refused_entries"), allowMissingColumns=True
    )
    is_accepted = F.isnull("message")
    return entries.groupBy("project_id").agg(
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if("required_review").alias("n_flagged"),
        F.count("message").alias("n_refused"),
        F.zeroifnull(F.sum(F.when(is_accepted, F.col("work_hours")))).alias(
            "accepted_hours"
        ),
    )
