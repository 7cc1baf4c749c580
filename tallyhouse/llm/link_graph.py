"""TrustRank and Anti-TrustRank on a host graph, implemented as personalized PageRank with DataFrame joins.

Trust propagates forward from trusted seeds (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates backward
from blocked seeds, because a host controls its outbound links but not its inbound links (Krishnan and Raj, 2006).
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys, get_shuffle_partitions
from tallyhouse.sources.scratch import new_scratch_path, scratch_table

_SOURCE_KEY = ["is_trust", "host"]
_SALTED_SOURCE_KEY = [*_SOURCE_KEY, "_slice"]


def _links(edges: DataFrame) -> DataFrame:
    """Materialize each edge as two ``host``-to-``receiver`` links: forward for trust and reversed for distrust."""
    forward = F.struct(
        F.lit(True).alias("is_trust"),
        F.col("source").alias("host"),
        F.col("target").alias("receiver"),
    )
    reverse = F.struct(
        F.lit(False).alias("is_trust"),
        F.col("target").alias("host"),
        F.col("source").alias("receiver"),
    )
    return scratch_table(edges.select(F.inline(F.array(forward, reverse)), "weight"))


@contextmanager
def _partitioned_edges(links: DataFrame, hubs: HotKeys) -> Iterator[DataFrame]:
    """Yield the links with their normalized weight (``share``), partitioned and sorted by salted source key.

    The result is persisted to executor disk so that each iteration shuffles only the scores. If an executor is lost,
    its partitions are recomputed from the materialized links.
    """
    total_weights = hubs.replicate(
        links.groupBy(_SOURCE_KEY).agg(F.sum("weight").alias("total"))
    )
    salted = hubs.scatter(links, F.col("receiver")).repartition(
        get_shuffle_partitions(links), *_SALTED_SOURCE_KEY
    )
    normalized = salted.join(total_weights, _SALTED_SOURCE_KEY).selectExpr(
        *_SALTED_SOURCE_KEY, "receiver", "weight / total AS share"
    )
    transitions = normalized.sortWithinPartitions(_SALTED_SOURCE_KEY).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Materialize the cache; downstream plans can only use its partitioning once it is populated.
        transitions.count()
        yield transitions
    finally:
        transitions.unpersist()


def _propagate_step(
    deltas: DataFrame, transitions: DataFrame, hubs: HotKeys, damping: float
) -> DataFrame:
    """Propagate score deltas by one hop and return the damped ``score`` that each host receives."""
    contributions = transitions.join(hubs.replicate(deltas), _SALTED_SOURCE_KEY)
    received_score = F.sum(damping * F.col("score") * F.col("share")).alias("score")
    return contributions.groupBy("is_trust", F.col("receiver").alias("host")).agg(
        received_score
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for every ``host`` reachable from a seed.

    ``edges`` are ``(source, target, weight)`` with positive weights, and ``seeds`` are ``(host, is_trust)``. Solves
    ``r = seed + damping * P r`` by power iteration until no score changes by more than ``tolerance``. Each seed has
    weight 1, and dangling nodes do not redistribute their score. The result is personalized PageRank up to a constant
    factor, on a scale that is independent of graph size, so the same threshold works for every crawl.

    Both directions share the same joins, and hub links are salted to spread them across tasks. Each iteration
    propagates only the previous iteration's deltas and appends the result to a table in shared storage, which
    truncates lineage. Seeds are deduplicated. With no edges only the seeds are scored; with no seeds the result is empty.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The scores converge only with a damping from 0 to below 1 and a positive tolerance"
        )
    spark, links = edges.sparkSession, _links(edges)
    hubs = HotKeys(links, _SOURCE_KEY)
    deltas_path = new_scratch_path(spark)
    deltas = seeds.select(*_SOURCE_KEY).distinct().withColumn("score", F.lit(1.0))
    reader = spark.read.schema(deltas.schema)

    with _partitioned_edges(links, hubs) as transitions:
        for hop in count():
            deltas.write.parquet(f"{deltas_path}/hop={hop}")
            checkpointed_deltas = reader.parquet(f"{deltas_path}/hop={hop}")
            if checkpointed_deltas.where(F.col("score") > tolerance).isEmpty():
                break
            deltas = _propagate_step(checkpointed_deltas, transitions, hubs, damping)

    return (
        reader.parquet(deltas_path)
        .groupBy("host")
        .agg(
            F.zeroifnull(F.sum(F.when(F.col("is_trust"), F.col("score")))).alias(
                "trust"
            ),
            F.zeroifnull(F.sum(F.when(~F.col("is_trust"), F.col("score")))).alias(
                "distrust"
            ),
        )
    )
