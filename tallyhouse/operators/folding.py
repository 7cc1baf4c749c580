"""Ordered per-key folds for compounding updates, such as percent changes with rounding and a floor at every step.

Such steps cannot be pre-aggregated, so each key's steps are packed into sorted arrays and folded inside
the JVM. Each array (a slice) holds a bounded number of steps; a hot key is split into a chain of slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.numbering import add_row_number_for_hot_keys
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.sources.scratch import materialize_with_aggregate, scratch_table

STEPS_PER_SLICE = 50_000

# Appending to an array copies it, so running values are accumulated in blocks of this many steps.
_STEPS_PER_BLOCK = 64

# Computes the next value from the current one, which may be null, and a struct of the step's columns.
StepFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedSteps:
    """Steps packed by ``pack_steps``. The ``state`` passed to its methods must have one row per key."""

    slices: DataFrame
    key: list[str]
    has_chains: bool

    def stored(self) -> "OrderedSteps":
        """Materialize the packed steps, sorted by key within partitions, for repeated filtering with ``where``."""
        return replace(
            self, slices=scratch_table(self.slices.sortWithinPartitions(*self.key))
        )

    def where(self, condition: Column) -> "OrderedSteps":
        """Return the steps of the keys that match ``condition``."""
        return replace(self, slices=self.slices.where(condition))

    def final(self, state: DataFrame, column: str, step_fn: StepFunction) -> DataFrame:
        """Return ``state`` with ``column`` set to its value after the last step. Keys without steps are unchanged."""
        last_slices = self._with_starts(state, column, step_fn).where("_is_last")
        folded = F.aggregate("_steps", _slice_initial_state(column), step_fn)
        final_value = F.when(F.isnull("_steps"), F.col(column)).otherwise(folded)
        return (
            state.join(last_slices, self.key, "left")
            .withColumn(column, final_value)
            .select(*state.columns)
        )

    def running(
        self, state: DataFrame, column: str, step_fn: StepFunction
    ) -> DataFrame:
        """Return one row per step of each key in ``state``: the key, the step's columns and ``column`` after the step."""
        steps = F.col("_steps")
        item = F.col("_item")
        previous_value = F.col("_before")
        initial_values = F.array(previous_value).cast(
            f"array<{state.schema[column].dataType.simpleString()}>"
        )

        def explode_prefix_scan(update_fn: StepFunction) -> Column:
            """Explode the ``_item`` array, pairing each element with the value accumulated before it as ``_before``."""

            def append_next_value(acc: Column, element: Column) -> Column:
                return F.array_append(acc, update_fn(F.element_at(acc, -1), element))

            prefix_values = F.aggregate(
                F.slice(item, 1, F.size(item) - 1), initial_values, append_next_value
            )
            return F.inline(F.arrays_zip(item, prefix_values)).alias("_item", "_before")

        block_starts = F.sequence(F.lit(1), F.size(steps), F.lit(_STEPS_PER_BLOCK))
        blocks = F.transform(
            block_starts, lambda start: F.slice(steps, start, _STEPS_PER_BLOCK)
        )
        return (
            self._with_starts(state, column, step_fn)
            .join(state.select(*self.key, column), self.key)
            .select(
                *self.key,
                blocks.alias("_item"),
                _slice_initial_state(column).alias("_before"),
            )
            .select(
                *self.key,
                explode_prefix_scan(
                    lambda acc, block: F.aggregate(block, acc, step_fn)
                ),
            )
            .select(*self.key, explode_prefix_scan(step_fn))
            .select(*self.key, "_item.*", step_fn(previous_value, item).alias(column))
        )

    def _with_starts(
        self, state: DataFrame, column: str, step_fn: StepFunction
    ) -> DataFrame:
        """Return the slices with ``_start``, the initial value of each slice after the first in a chain.

        Uses fixed-point iteration. All slices are folded in parallel, the later ones from null, and each result is
        propagated to the next slice. Slices whose start changed are refolded until none changes. This converges
        to the exact result in at most one pass per slice, and in two when each slice's result is independent of
        its start, as happens once a floor is reached.
        """
        if not self.has_chains:
            return self.slices.withColumn("_start", F.lit(None))
        slice_key = [*self.key, "_slice"]
        non_final_slices = scratch_table(
            self.slices.where("NOT _is_last").select(*slice_key, "_steps")
        )
        initial_start = F.when(F.col("_slice") == 0, F.col(column)).alias("_start")
        starts = non_final_slices.join(state, self.key).select(
            *slice_key, initial_start, F.lit(True).alias("_changed")
        )
        any_changed = True
        while any_changed:
            propagated = non_final_slices.join(
                starts.where("_changed"), slice_key
            ).select(
                *self.key,
                (F.col("_slice") + 1).alias("_slice"),
                F.struct(
                    F.aggregate("_steps", F.col("_start"), step_fn).alias("value")
                ).alias("_handed"),
            )
            new_start = F.when(F.isnull("_handed"), F.col("_start")).otherwise(
                F.col("_handed.value")
            )
            changed = ~new_start.eqNullSafe(F.col("_start"))
            updated = starts.join(propagated, slice_key, "full").withColumns(
                {"_start": new_start, "_changed": changed}
            )
            starts, any_changed = materialize_with_aggregate(
                updated.drop("_handed"), F.bool_or("_changed"), scratch_table
            )
        return self.slices.join(starts.drop("_changed"), slice_key, "left")


def _slice_initial_state(column: str) -> Column:
    return F.when(F.col("_slice") == 0, F.col(column)).otherwise(F.col("_start"))


def pack_steps(
    steps: DataFrame,
    key: list[str],
    order_by: Sequence[str],
    slice_steps: int = STEPS_PER_SLICE,
) -> OrderedSteps:
    """Pack each key's steps into arrays sorted by ``order_by``, which must be unique and non-null within a key.

    ``steps`` is read more than once, so materialize it if it is expensive to compute.
    """
    payload_cols = steps.drop(*key, *order_by).columns
    sorted_steps = F.sort_array(
        F.collect_list(F.struct(*order_by, *payload_cols))
    ).alias("_steps")

    regular_df, hot_df = split_hot_keys(steps.dropna(subset=key), key, slice_steps)
    slices = (
        regular_df.groupBy(*key)
        .agg(sorted_steps)
        .withColumns({"_slice": F.lit(0), "_is_last": F.lit(True)})
    )
    if hot_df is None:
        return OrderedSteps(slices, key, has_chains=False)

    numbered = add_row_number_for_hot_keys(
        hot_df, key, [F.asc(name) for name in order_by], "_number"
    )
    sliced = numbered.withColumn(
        "_slice", integer_divide(F.col("_number") - 1, slice_steps)
    )
    hot_slices = scratch_table(sliced.groupBy(*key, "_slice").agg(sorted_steps))
    is_last = F.col("_slice") == F.max("_slice").over(Window.partitionBy(*key))
    last_flags = hot_slices.select(*key, "_slice", is_last.alias("_is_last"))
    return OrderedSteps(
        slices.unionByName(hot_slices.join(last_flags, [*key, "_slice"])),
        key,
        has_chains=True,
    )
