import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.folding import pack_steps
from tests.support import make_df, collect_sorted

INITIAL_VALUES = {"hot": 5, "unset": None, "brief": 7, "idle": 9}


def _rolling_hash_step(value, step):
    return (F.coalesce(value, F.lit(1)) * 31 + step["amount"]) % 1_000_003


@pytest.mark.parametrize("slice_steps", [70, 10_000])
def test_final_and_running_folds_match_sequential_loop(slice_steps):
    rng = random.Random(3)
    keys = ["hot"] * 280 + ["unset"] * 71 + ["brief", "unknown", None]
    steps = [
        (key, time, rng.randrange(100))
        for time, key in enumerate(rng.sample(keys, len(keys)))
    ]
    values = dict(INITIAL_VALUES)
    expected_running = []
    for key, time, amount in steps:
        if key in values:
            values[key] = (
                (1 if values[key] is None else values[key]) * 31 + amount
            ) % 1_000_003
            expected_running.append((key, time, amount, values[key]))

    state_df = make_df("key string, value long", INITIAL_VALUES.items())
    shuffled_df = make_df(
        "key string, time int, amount int", rng.sample(steps, len(steps))
    )
    packed = pack_steps(shuffled_df, ["key"], ["time"], slice_steps=slice_steps)
    assert packed.slices.agg(F.max(F.size("_steps"))).first()[0] <= slice_steps
    assert collect_sorted(
        packed.final(state_df, "value", _rolling_hash_step)
    ) == sorted(values.items())
    assert collect_sorted(
        packed.running(state_df, "value", _rolling_hash_step)
    ) == sorted(expected_running)


def test_hot_key_batches_can_be_applied_individually(spark):
    steps_df = spark.range(40).selectExpr(
        "'hot' AS key", "id AS time", "int(id >= 25) AS batch", "1 AS amount"
    )
    packed = pack_steps(steps_df, ["batch", "key"], ["time"], slice_steps=10)
    state_df = make_df("key string, batch int, value long", [("hot", 1, 100)])
    result_df = packed.where(F.col("batch") == 1).final(
        state_df, "value", lambda value, step: value + step["amount"]
    )
    assert collect_sorted(result_df) == [("hot", 1, 115)]


def test_later_slices_are_not_evaluated_from_initial_state_that_would_overflow(spark):
    steps_df = spark.range(6).selectExpr(
        "'hot' AS key", "id AS time", "if(id = 0, 0, 1000) AS factor"
    )
    state_df = make_df("key string, value long", [("hot", 10**18)])
    packed = pack_steps(steps_df, ["key"], ["time"], slice_steps=2)
    result_df = packed.final(
        state_df,
        "value",
        lambda value, step: F.greatest(value * step["factor"], F.lit(1)),
    )
    assert collect_sorted(result_df) == [("hot", 10**15)]
