"""Write a file stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_aggregate
from tallyhouse.sources.warehouse import Commit, Rewrite, Warehouse, empty_dataframe

STREAM_STEP = "stream"


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings. Without an interval, such as "1 minute", the stream stops after all available input."""

    files_per_batch: int = 1000
    interval: str | None = None
    batches_per_compaction: int = 16


AVAILABLE_NOW = Pace()


def run_stream(
    source: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Commit, DataFrame], object],
    trigger_config: Pace,
    rewrites: Mapping[str, Rewrite] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the warehouse's checkpoint.

    Spark replays any batch whose completion was not checkpointed. The batch ID is committed atomically with the
    batch's rows, so a replayed batch is detected and skipped.

    All tables are compacted periodically, using the table's entry in ``rewrites`` if it has one, so the file count
    scales with table size rather than with how long the stream has been running.

    Spark does not push filters or projections from ``process_batch`` down to the scan, so apply them to ``source``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not warehouse.marks.get(STREAM_STEP, checkpoint_id).startswith(
            checkpoint_id
        ):
            raise RuntimeError(
                f"{warehouse.root} has lost its checkpoint; starting again would repeat stored rows"
            )
        warehouse.run_step(
            STREAM_STEP,
            f"{checkpoint_id} batch {batch_id}",
            lambda commit: process_batch(commit, batch),
        )
        if (batch_id + 1) % trigger_config.batches_per_compaction == 0:
            for table_name in warehouse.tables:
                warehouse.compact(table_name, (rewrites or {}).get(table_name))

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = source.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{warehouse.root}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not warehouse.tables:
        # No input files have arrived yet, so process an empty batch to create the tables.
        with warehouse.commit() as commit:
            process_batch(commit, empty_dataframe(warehouse.spark, source.schema))


def upsert(
    commit: Commit,
    table_name: str,
    df: DataFrame,
    partition_col: str,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge rows into a table, reading and rewriting only the affected partitions.

    ``merge`` reduces new or stored rows to one row per key. That key must determine the value of ``partition_col``.
    """
    merged = merge(df)
    stored = commit.before(table_name)
    if stored is not None:
        merged, affected_partitions = materialize_with_aggregate(
            merged, F.collect_set(partition_col)
        )
        merged = merge(
            stored.where(
                F.col(partition_col).isin(list(affected_partitions))
            ).unionByName(merged)
        )
    commit.replace_partitions(
        table_name, merged.hint("rebalance", partition_col), partition_col
    )
