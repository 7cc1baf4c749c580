import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    BROADCAST_BYTES,
    in_skewed_partition,
    lookup_join,
    repeat_rows,
    null_safe_join,
    broadcast_if_small,
    prepare_for_skew_join,
)
from tests.support import (
    get_executed_plan,
    make_df,
    max_partition_share,
    collect_sorted,
)


def test_prepare_for_skew_join_enables_aqe_skew_join_on_aggregate(
    spark, skew_sensitive
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(
        df.join(prepare_for_skew_join(counts_df), "key")
    )


def test_null_safe_join_matches_null_keys():
    left = make_df("key int", [(1,), (None,), (2,)])
    right = make_df("key int, value string", [(None, "x"), (1, "y")])
    assert collect_sorted(null_safe_join(left, right, ["key"], "left")) == [
        (1, "y"),
        (2, None),
        (None, "x"),
    ]


def test_repeat_rows_distributes_large_count_across_partitions():
    counts = [("a", 1), ("b", 10_000), ("c", 400_001)]
    repeated_df = repeat_rows(make_df("key string, n long", counts), "n")
    assert collect_sorted(repeated_df.groupBy("key").agg(F.count("*"))) == counts
    assert max_partition_share(repeated_df) < 0.3


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, scattered):
    def get_join_plan(text_length):
        right_df = spark.range(4).withColumn("text", F.repeat(F.lit("x"), text_length))
        return get_executed_plan(
            spark.range(10).join(broadcast_if_small(right_df), "id", "left_semi")
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(BROADCAST_BYTES // 4)


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 0], ids=["broadcast", "salted"])
def test_lookup_join_distributes_hot_key_without_aqe_skew_join(
    spark, scattered, settings, monkeypatch, limit
):
    monkeypatch.setattr("tallyhouse.operators.skew.BROADCAST_BYTES", limit)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS name")
    joined_df = lookup_join(df, lookup_df, ["key"], F.col("id"))
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )
    assert max_partition_share(joined_df) < 0.15


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_only_hot_key_partition_is_flagged_as_skewed(spark, hot):
    df = spark.range(60_000).selectExpr("id", f"if(id % 5 = 0, {hot}, id) AS key")
    skewed_df = df.where(in_skewed_partition(df, "key"))
    assert skewed_df.where(f"key <=> {hot}").count() == 12_000
    assert max_partition_share(skewed_df.repartition(8, "key")) == 1
    assert df.where(in_skewed_partition(df, "id")).isEmpty()
