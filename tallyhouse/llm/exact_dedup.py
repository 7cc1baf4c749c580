"""Sort-based exact deduplication, using only DataFrame functions.

Texts are duplicates if they are identical after ASCII lowercasing. Spark samples partition boundaries and
range-partitions the rows, an external sort makes duplicates adjacent, and each text is compared in full with the
previous one. Equality never depends on a hash.

The range key holds only a text's prefix and byte length, so the sample that Spark collects stays small regardless of
text length. Hot keys that are too large for one task are salted; the first row of each run of duplicates in a salt
bucket is then compared with those of the other buckets in a second, much smaller sort.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.llm.columns import ascii_lower, coalesce_empty, row_hash, wrap_rows
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.scratch import scratch_table

KeepStrategy = Literal["smallest", "largest"]

_PREFIX_CHARS = 48
_RANGE_KEY = ["opening", "n_bytes", "_slice"]
_RUN_KEY = [*_RANGE_KEY, "run"]


def _keep_order(keep: KeepStrategy) -> Column:
    return {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc_id")


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sort_by_content(df: DataFrame, order_by: list[Column]) -> tuple[DataFrame, bool]:
    """Add the normalised ``content``, a ``run`` id for duplicates and a ``leads`` flag on each run's first row.

    Rows within a run are sorted by ``order_by``. Also returns whether any key was salted, in which case duplicates
    may span several runs.
    """
    prefix = ascii_lower(F.substring("text", 1, _PREFIX_CHARS))
    keyed_df = df.withColumns({"opening": prefix, "n_bytes": F.octet_length("text")})
    hot_keys = HotKeys(keyed_df, ["opening", "n_bytes"])
    # Salting with the partition id spreads even identical rows, and is stable across task retries.
    salted_df = hot_keys.scatter(keyed_df, F.struct("doc_id", F.spark_partition_id()))
    partitioned_df = salted_df.repartitionByRange(*_RANGE_KEY)
    # A wrapped row already contains the text, so read it from there to avoid shuffling it twice.
    text = coalesce_empty("row.text") if "row" in df.columns else F.col("text")

    content_window = Window.partitionBy(*_RANGE_KEY).orderBy("content", *order_by)
    runs_df = (
        partitioned_df.withColumn("content", ascii_lower(text))
        .withColumn(
            "leads", ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
        )
        .withColumn(
            "run",
            F.count_if("leads").over(
                content_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return runs_df, hot_keys.found


def _merge_salted_runs(runs_df: DataFrame, keep_order: Column) -> DataFrame:
    """Recompute ``keep_id``, ``group_size`` and ``kept`` for each duplicate group across its salt buckets."""
    group_window = Window.partitionBy("content").orderBy(keep_order, "_slice")
    groups_df = runs_df.where("kept").select(
        *_RUN_KEY,
        F.first("doc_id").over(_unbounded_frame(group_window)).alias("keep_id"),
        F.sum("group_size").over(_unbounded_frame(group_window)).alias("group_size"),
        (F.row_number().over(group_window) == 1).alias("best_run"),
    )
    joined_df = runs_df.drop("keep_id", "group_size").join(groups_df, _RUN_KEY)
    return joined_df.withColumn("kept", F.col("kept") & F.col("best_run")).drop(
        "best_run"
    )


def mark_duplicates(docs: DataFrame, keep: KeepStrategy = "smallest") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Exactly one row per duplicate group is marked as kept: the one whose id ``keep`` selects, even if that id or the
    entire row is duplicated. Null ids rank last. Null text equals empty text, and long texts are compared in full.
    The hash is computed on the normalised text. Other columns are ignored, and empty input returns no rows.
    """
    keep_order = _keep_order(keep)
    sorted_df, has_salted_keys = _sort_by_content(
        docs.select("doc_id", coalesce_empty("text").alias("text")), [keep_order]
    )
    is_salted = F.col("_slices") > 1
    pruned_df = sorted_df.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(is_salted & F.col("leads"), F.col("content")),
        }
    )
    run_window = _unbounded_frame(Window.partitionBy(*_RUN_KEY).orderBy(keep_order))
    runs_df = pruned_df.select(
        *_RUN_KEY,
        "_slices",
        "content",
        "doc_id",
        F.first("doc_id").over(run_window).alias("keep_id"),
        F.count("*").over(run_window).alias("group_size"),
        F.col("leads").alias("kept"),
        "text_sha256",
    )
    if has_salted_keys:
        runs_df = scratch_table(runs_df)
        runs_df = runs_df.where(~is_salted).unionByName(
            _merge_salted_runs(runs_df.where(is_salted), keep_order)
        )
    return runs_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_duplicates(docs: DataFrame, keep: KeepStrategy = "smallest") -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all input columns unchanged regardless of their names.

    Ties on text and id are broken by a hash of the full row.
    """
    order_by = [_keep_order(keep), F.col("digest")]
    sorted_df, has_salted_keys = _sort_by_content(
        wrap_rows(docs).withColumn("digest", row_hash()), order_by
    )
    first_rows_df = sorted_df.where("leads")
    if not has_salted_keys:
        return first_rows_df.select("row.*")
    is_salted = F.col("_slices") > 1
    row_num = F.row_number().over(Window.partitionBy("content").orderBy(*order_by))
    merged_df = (
        first_rows_df.where(is_salted).withColumn("place", row_num).where("place = 1")
    )
    return (
        first_rows_df.where(~is_salted).select("row.*").union(merged_df.select("row.*"))
    )
