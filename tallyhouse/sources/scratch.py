"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so losing an executor never loses a result.
"""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.sources import files

# This process's subdirectory of the shared checkpoint directory.
_PROCESS_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{_shared_folder(spark)}/{_PROCESS_FOLDER}/{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames that read from it become unusable."""
    files.remove(spark, f"{_shared_folder(spark)}/{_PROCESS_FOLDER}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans get accurate size statistics and can prune.

    A checkpoint from ``materialize`` inherits its plan's size estimate, which explodes in iterative joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(df: DataFrame, aggregate: Column) -> Any:
    """Collect a single small aggregate over a DataFrame that is read directly from storage."""
    # coalesce(1) tells the planner that the input has a single partition, which avoids the aggregation's shuffle.
    rows = df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df
    return rows.agg(aggregate).collect()[0][0]


def materialize_with_aggregate(
    rows: DataFrame,
    aggregate: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result along with the value of a single small aggregate over it."""
    materialized = materialize_fn(rows)
    return materialized, measure(materialized, aggregate)
