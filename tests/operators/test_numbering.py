import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import add_global_row_number, add_row_number_per_key
from tallyhouse.operators.ranking import ascending
from tests.support import make_df, max_partition_share, collect_sorted


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_row_numbers_are_consecutive_for_any_partition_count(
    scattered, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    words = ["b", None, "Я", "a", "", "b", "😀", "￿", "B"]
    numbered_df = add_global_row_number(
        make_df("word string", zip(words)), ascending("word"), after=2**40
    )
    assert collect_sorted(numbered_df) == list(
        enumerate([*sorted(filter(lambda w: w is not None, words)), None], 2**40 + 1)
    )


def test_identical_rows_are_numbered_across_partitions(spark, scattered):
    numbered_df = add_global_row_number(
        spark.range(0, 8000, 1, 16).select(F.lit("same").alias("word")),
        ascending("word"),
    )
    assert collect_sorted(numbered_df, "id") == [(n,) for n in range(1, 8001)]
    assert max_partition_share(numbered_df) < 0.25


def test_hot_key_numbering_matches_window_numbering_with_less_skew(spark, scattered):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, id % 50, id % 3), 1) AS key", "-id AS value"
    )
    window_df = add_row_number_per_key(df, ["key"], ascending("value"), "n")
    range_partitioned_df = add_row_number_per_key(
        df, ["key"], ascending("value"), "n", hot_rows=100
    )
    assert collect_sorted(range_partitioned_df) == collect_sorted(window_df)
    assert (
        max_partition_share(range_partitioned_df)
        < 0.15
        < max_partition_share(window_df)
    )


def test_row_numbers_are_stable_after_shuffle_output_and_cache_loss(spark, scattered):
    numbered_df = add_global_row_number(
        spark.range(2000).selectExpr("uuid() AS token"), ascending("token")
    )
    expected = collect_sorted(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted(numbered_df) == expected
