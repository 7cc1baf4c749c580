"""Apply pay rate changes. Each step rounds to an integer rate, so steps are applied sequentially, in call order.

A *write* is a row of ``WRITE_COLUMNS``: an employee's rate after the change at a given position in a call.
"""

from dataclasses import dataclass
from decimal import Decimal
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numbers import apply_percent_change, rounded_ratio
from tallyhouse.operators.folding import OrderedSteps, pack_steps
from tallyhouse.operators.numbering import add_sequential_id, add_global_row_number
from tallyhouse.operators.ranking import ascending
from tallyhouse.operators.skew import null_safe_join, prepare_for_skew_join
from tallyhouse.plans.calls import CALL_ORDER
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import measure, new_scratch_path, scratch_table

# Minimum hourly rate after a rate change.
RATE_FLOOR = 500
# Percentage points that an indexation adds for rates below the mean.
BELOW_MEAN_EXTRA_PERCENT = 2

CHANGE_ORDER = (*CALL_ORDER, "position")
WRITE_COLUMNS = ("employee_id", "rate", *CHANGE_ORDER)


def with_bigint_rates(employees: DataFrame) -> DataFrame:
    """Cast ``rate`` to bigint, since compounded changes can overflow a 32-bit integer."""
    return employees.withColumn("rate", F.col("rate").cast("bigint"))


def _apply_rate_change(rate: Column, change: Column) -> Column:
    """Apply one change with a lower bound of ``RATE_FLOOR``. A null rate or change yields the floor."""
    return F.greatest(
        apply_percent_change(rate, change["rate_change"]), F.lit(RATE_FLOOR)
    )


def _mean_rate(n_employees: Column) -> Column:
    """Return an aggregate expression for the mean of the non-null rates, weighted by ``n_employees``."""
    weighted_sum = F.sum(F.col("rate").cast("decimal(19,0)") * n_employees).cast(
        "decimal(29,0)"
    )
    return rounded_ratio(
        weighted_sum, F.sum(F.when(F.isnotnull("rate"), n_employees)), precision=21
    )


def _indexed_rate(percent: int, mean: Decimal | None) -> Column:
    rate = F.col("rate")
    return apply_percent_change(
        rate,
        F.when(rate < F.lit(mean), percent + BELOW_MEAN_EXTRA_PERCENT)
        .otherwise(percent)
        .cast("decimal(11,0)"),
    )


def _steps(changes: DataFrame, *extra_keys: str) -> OrderedSteps:
    return pack_steps(
        changes.withColumnRenamed("employee_id", "id"),
        [*extra_keys, "id"],
        CHANGE_ORDER,
    )


def apply_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to ``rate_fixed``, and to the legacy ``rate``, which skips the first change of each call."""

    def apply_step(rates: Column, change: Column) -> Column:
        legacy_rate = F.when(change["position"] == 0, rates["rate"]).otherwise(
            _apply_rate_change(rates["rate"], change)
        )
        return F.struct(
            legacy_rate.alias("rate"),
            _apply_rate_change(rates["rate_fixed"], change).alias("rate_fixed"),
        )

    initial_rates = F.struct("rate", "rate_fixed").cast(
        "struct<rate: bigint, rate_fixed: bigint>"
    )
    state = employees.select("id", "name", initial_rates.alias("rates"))
    return (
        _steps(changes)
        .final(state, "rates", apply_step)
        .select("id", "name", "rates.*")
    )


def index_rates(employees: DataFrame, percent: int) -> DataFrame:
    """Raise all rates by ``percent``, plus ``BELOW_MEAN_EXTRA_PERCENT`` if below the mean. Also return ``old_rate``."""
    mean = employees.agg(_mean_rate(F.lit(1))).first()[0]
    return employees.select(
        "id",
        "name",
        F.col("rate").alias("old_rate"),
        _indexed_rate(percent, mean).alias("rate"),
    )


def build_rate_writes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one write per change to an existing employee, with the resulting ``rate`` even if it is unchanged."""
    return (
        _steps(changes)
        .running(with_bigint_rates(employees), "rate", _apply_rate_change)
        .withColumnRenamed("id", "employee_id")
    )


def apply_latest_writes(employees: DataFrame, writes: DataFrame) -> DataFrame:
    """Update each employee's rate from their latest write. Employees without writes keep their current rate."""
    latest_writes = writes.groupBy(F.col("employee_id").alias("id")).agg(
        F.max(F.struct(*CHANGE_ORDER, "rate")).alias("last")
    )
    rate = F.when(F.isnull("last"), F.col("rate")).otherwise(F.col("last.rate"))
    return employees.join(latest_writes, "id", "left").select(
        "id", "name", rate.alias("rate")
    )


def _epoch_start_columns(indexation: Row | None) -> dict[str, Column]:
    called_at = (
        timestamp_ntz_literal(indexation.called_at)
        if indexation
        else F.lit(None).cast("timestamp_ntz")
    )
    return {
        "called_at": called_at,
        "call_id": F.lit(indexation and indexation.call_id).cast("bigint"),
    }


@dataclass(frozen=True)
class ReplayResult:
    """Result of ``replay_rate_calls``. Indexations split the timeline into epochs, numbered from 0.

    ``states`` holds the ``opening_rate`` and final ``rate`` per ``epoch`` and ``id``. ``members`` maps each
    ``employee_id`` to its representative ``id`` in ``states``.
    """

    members: DataFrame
    states: DataFrame
    steps: OrderedSteps
    last_epoch: int

    @property
    def employees(self) -> DataFrame:
        final_state = self.members.join(
            self.states.where(F.col("epoch") == self.last_epoch), "id"
        )
        return final_state.select(F.col("employee_id").alias("id"), "name", "rate")

    def writes(self) -> DataFrame:
        """Return all writes produced by the replay. An indexation produces one write per employee."""
        opening_states = self.states.withColumn("rate", F.col("opening_rate"))
        change_writes = self.steps.running(
            opening_states, "rate", _apply_rate_change
        ).withColumnRenamed("id", "employee_id")
        indexation_writes = self.members.join(
            opening_states.where("epoch > 0"), "id"
        ).withColumn("position", F.lit(0))
        return change_writes.select(*WRITE_COLUMNS).union(
            indexation_writes.select(*WRITE_COLUMNS)
        )


def _map_to_representatives(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Map each ``employee_id`` to a representative ``id``, shared by employees with the same rate and no changes."""
    changed_ids = changes.select(
        F.col("employee_id").alias("id"), F.col("employee_id").alias("own")
    ).distinct()
    keyed_employees = (
        with_bigint_rates(employees)
        .join(changed_ids, "id", "left")
        .withColumnRenamed("id", "employee_id")
    )
    representatives = keyed_employees.groupBy("own", "rate").agg(
        F.min("employee_id").alias("id")
    )
    return null_safe_join(
        keyed_employees,
        prepare_for_skew_join(representatives),
        ["own", "rate"],
        "inner",
    ).select("employee_id", "name", "id", "rate")


def replay_rate_calls(
    employees: DataFrame, changes: DataFrame, index_calls: DataFrame
) -> ReplayResult:
    """Apply changes and company-wide indexations in call order.

    An indexation depends on the mean rate after all earlier calls, so epochs are processed sequentially. Each
    iteration reads the previous epoch's state and writes its own as a partition of one table. Indexations are
    fetched one partition at a time. Neither query plan size nor driver memory grows with the number of indexations.
    """
    spark = employees.sparkSession
    indexations = index_calls.where(F.isnotnull("index_pct"))
    events = changes.unionByName(
        indexations.select(*CALL_ORDER, "index_pct"), allowMissingColumns=True
    )
    timeline = add_global_row_number(events, ascending(*CHANGE_ORDER), "place")
    # A change's row number among all events minus its row number among changes is the count of earlier indexations.
    numbered_changes = add_sequential_id(timeline.where(F.isnull("index_pct")), "nth")
    changes_with_epoch = numbered_changes.select(
        *changes.columns, F.expr("place - nth AS epoch")
    )
    steps, members = run_in_parallel(
        spark,
        lambda: _steps(changes_with_epoch, "epoch").stored(),
        lambda: scratch_table(_map_to_representatives(employees, timeline)),
    )

    state = members.groupBy("id", "rate").agg(F.count("*").alias("n_employees"))
    states_path = new_scratch_path(spark)
    ordered_indexations = timeline.where(F.isnotnull("index_pct")).toLocalIterator()
    for epoch, (prev_indexation, next_indexation) in enumerate(
        pairwise(chain([None], ordered_indexations, [None]))
    ):
        state = state.withColumns(
            {"opening_rate": F.col("rate"), **_epoch_start_columns(prev_indexation)}
        )
        if not (
            prev_indexation
            and next_indexation
            and next_indexation.place == prev_indexation.place + 1
        ):
            epoch_steps = steps.where(F.col("epoch") == epoch)
            state = epoch_steps.final(
                state.withColumn("epoch", F.lit(epoch)), "rate", _apply_rate_change
            ).drop("epoch")
        state.write.parquet(f"{states_path}/epoch={epoch}")
        state = spark.read.schema(state.schema).parquet(f"{states_path}/epoch={epoch}")
        if next_indexation:
            mean = measure(state, _mean_rate(F.col("n_employees")))
            state = state.withColumn(
                "rate", _indexed_rate(next_indexation.index_pct, mean)
            )
    states = spark.read.schema(state.schema.add("epoch", "long")).parquet(states_path)
    return ReplayResult(members.drop("rate"), states, steps, epoch)
