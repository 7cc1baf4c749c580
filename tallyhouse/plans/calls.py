"""Write requests (calls). Calls may arrive twice or late, so they are identified by id and ordered by timestamp."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_with_aggregate
from tallyhouse.sources.warehouse import Commit

logger = logging.getLogger(__name__)

CALL_ORDER = ("called_at", "call_id")

ROUTINE_ARGUMENTS = {
    "change_rates": ["rate_changes"],
    "index_rates": ["index_pct"],
    "log_work": ["employee_id", "project_id", "work_date", "work_hours"],
    "close_project": ["project_id"],
    "add_order": [
        "user_id",
        "device_type",
        "city_id",
        "total_cost",
        "discount",
        "final_cost",
    ],
    "add_payment": ["order_id", "payment_sum"],
}


def call_sort_key() -> Column:
    """Return a struct that sorts calls in the order they take effect."""
    return F.struct(*CALL_ORDER)


def filter_routine_calls(routine_calls: DataFrame, routine: str) -> DataFrame:
    """Return one routine's calls, including duplicates, without the argument columns of other routines."""
    return routine_calls.where(F.col("call_name") == routine).select(
        *CALL_ORDER, "call_name", *ROUTINE_ARGUMENTS[routine]
    )


def get_distinct_calls(routine_calls: DataFrame, routine: str) -> DataFrame:
    """Return one routine's deduplicated calls with their timestamps and arguments."""
    return filter_routine_calls(routine_calls, routine).drop("call_name").distinct()


def _ledger_table_name(routine: str) -> str:
    return f"applied_{routine}"


def claim_pending_calls(
    commit: Commit, routine_calls: DataFrame, routine: str
) -> DataFrame:
    """Return the calls of one routine that the warehouse has not applied yet.

    They are appended to a ledger table in the same commit as their effects, so retries and redeliveries are idempotent.
    """
    calls = get_distinct_calls(routine_calls, routine)
    ledger_table = _ledger_table_name(routine)
    applied_calls = commit.before(ledger_table)
    if applied_calls is not None:
        calls, (min_id, max_id) = materialize_with_aggregate(
            calls, F.array(F.min("call_id"), F.max("call_id"))
        )
        # Ids increase roughly with time, so this range filter lets the scan skip most of the ledger's history.
        calls = calls.join(
            applied_calls.where(F.col("call_id").between(min_id, max_id)),
            "call_id",
            "left_anti",
        )
    calls = materialize(calls)
    commit.append(ledger_table, calls)
    return calls


def _has_late_calls(incoming_calls: DataFrame, applied_calls: DataFrame) -> bool:
    """Return whether any pending call sorts before the latest applied call."""
    earlier_calls = incoming_calls.where(
        call_sort_key() < applied_calls.agg(F.max(call_sort_key())).scalar()
    )
    return not earlier_calls.join(applied_calls, "call_id", "left_anti").isEmpty()


def base_marker_name(routines: Sequence[str]) -> str:
    """Return the name of the marker that stores the fingerprint of the input these routines' calls were applied to."""
    return f"base of {' and '.join(routines)}"


def resume_or_replay(
    commit: Commit,
    base_fingerprint: str,
    routine_calls: DataFrame,
    routines: Sequence[str],
    tables: Sequence[str] | None = None,
    order_matters: bool = True,
) -> DataFrame:
    """Resume incrementally from the stored tables if the result would match a full run; otherwise replay all calls.

    ``base_fingerprint`` identifies the input tables that the calls apply to. If it has changed, or if ``order_matters``
    and a call arrived late, ``tables`` (all by default) are rebuilt. Returns the calls to claim from. On a replay
    these include the calls in the ledger, so calls that are no longer in the input are not lost.
    """
    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )
    ledgers = {
        routine: commit.before(_ledger_table_name(routine)) for routine in routines
    }
    applied_dfs = [
        calls.withColumn("call_name", F.lit(name))
        for name, calls in ledgers.items()
        if calls is not None
    ]
    incoming_calls = routine_calls.where(F.col("call_name").isin(*routines))

    marker_name = base_marker_name(routines)
    input_changed, commit.marks[marker_name] = (
        commit.marks.get(marker_name, base_fingerprint) != base_fingerprint,
        base_fingerprint,
    )
    if not input_changed and not (
        order_matters
        and applied_dfs
        and _has_late_calls(incoming_calls, union_all(applied_dfs))
    ):
        return incoming_calls
    logger.info(
        "Replaying all calls of %s: %s",
        routines,
        "the input has changed" if input_changed else "one came late",
    )
    commit.start_over(
        *([] if tables is None else [*tables, *map(_ledger_table_name, routines)])
    )
    return union_all([incoming_calls, *applied_dfs])
