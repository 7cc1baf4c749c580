"""Near-duplicate detection with SimHash (Charikar, 2002), indexed by deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment differs
by at most one bit. Each distinct segment value is indexed under every variant with one bit replaced by a wildcard, and
an equi-join on those variants finds the values that are one bit apart. Fingerprints with equal or neighbouring segment
values are then verified on all 64 bits.

Skew stays cheap: identical fingerprints are deduplicated, and at most two segment values share a variant. A hot value
is split into blocks that are verified by separate tasks, each returning a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.columns import coalesce_empty, row_hash, wrap_rows
from tallyhouse.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyhouse.operators.skew import salted_join, get_shuffle_partitions
from tallyhouse.sources.scratch import scratch_table

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BLOCK_SIZE = 512
# Tiles (pairs of blocks) with up to this many comparisons are prefiltered in the JVM, as nearly all are false positives.
_SMALL_TILE_PAIRS = 256


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()


def simhash(text: str, shingle_size: int) -> Column:
    """Compute a text column's 64-bit SimHash as a bigint, by majority vote over the XXH64 hashes of its word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_size``
    words forms a single shingle. Null or blank text returns 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_size) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprint_udf(coalesce_empty(text).cast("binary"))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, for joins where both sides grow with the corpus.

    Spark estimates size from the compressed files and ignores the rows added by ``explode``. A few megabytes of stored
    fingerprints therefore look small enough to broadcast, but a hash table of their millions of variants exhausts the heap.
    """
    return df.hint("merge")


def _split_into_segments(max_distance: int) -> Column:
    """Split the fingerprint into an array of segments, each with ``first_bit``, ``width`` and ``value``."""
    n_segments = max_distance // 2 + 1
    segments = []
    for start, stop in pairwise(
        _FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
    ):
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", _FINGERPRINT_BITS - stop),
            _FINGERPRINT_BITS - stop + start,
        )
        fields = {
            "first_bit": F.lit(start),
            "width": F.lit(stop - start),
            "value": value,
        }
        segments.append(
            F.struct(*(field.alias(name) for name, field in fields.items()))
        )
    return F.array(*segments)


def _build_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group distinct fingerprints by segment value into blocks of at most ``block_size`` ``members``."""
    sort_keys = ["first_bit", "value", "fingerprint"]
    segments = fingerprints.select(
        "fingerprint", F.inline(_split_into_segments(max_distance))
    )
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # The sort keys define a total order, so row numbering is deterministic across task retries.
    numbered = sorted_segments.withColumn(
        "block", F.expr(f"monotonically_increasing_id() div {block_size}")
    )
    grouped = numbered.groupBy("first_bit", "width", "value", "block")
    return scratch_table(
        grouped.agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )


def _candidate_value_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each segment ``value`` with every ``other_value`` one bit away, and with itself if it has several members."""
    values = blocks.groupBy("first_bit", "width", "value").agg(
        F.sum(F.size("members")).alias("n_members")
    )
    self_pairs = values.where("n_members > 1").select(
        "first_bit", "value", F.col("value").alias("other_value")
    )

    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants = values.select(
        "first_bit",
        "value",
        F.explode(F.expr("sequence(0, width - 1)")).alias("wildcard"),
    )
    signature = [
        "first_bit",
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)).alias("variant"),
    ]
    # A value can be reconstructed from its signature and the masked bit, so the values need not be shuffled.
    is_bit_clear = F.col("value").bitwiseAND(wildcard_mask) == 0
    zero_variants = variants.where(is_bit_clear).select(*signature)
    one_variants = variants.where(~is_bit_clear).select(*signature)
    matches = zero_variants.join(
        _prevent_broadcast(one_variants), ["variant", "wildcard", "first_bit"]
    )
    return self_pairs.union(
        matches.select(
            "first_bit", "variant", F.col("variant").bitwiseOR(wildcard_mask)
        )
    )


def _spanning_forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Reduce the edges between node indices ``a`` and ``b`` to a forest with the same connected components."""
    roots = nodes[local_connected_components(a, b, len(nodes))]
    return np.stack([roots, nodes])[:, roots != nodes]


def _verify_tile(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    return _spanning_forest(np.concatenate([left, right]), rows, columns + len(left))


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    ``block_size`` limits how many fingerprints are compared at once. It does not affect the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BITS - 1}")
    blocks = _build_blocks(
        fingerprints.select("fingerprint").distinct(), max_distance, block_size
    )
    other_blocks = blocks.select(
        "first_bit",
        *(F.col(name).alias(f"other_{name}") for name in ("value", "block", "members")),
    )
    tiles = (
        _candidate_value_pairs(blocks)
        .join(_prevent_broadcast(blocks), ["first_bit", "value"])
        .join(_prevent_broadcast(other_blocks), ["first_bit", "other_value"])
        .where("value != other_value OR block <= other_block")
        .where(
            f"""size(members) * size(other_members) > {_SMALL_TILE_PAIRS}
            OR exists(members, a -> exists(other_members, b -> a != b AND bit_count(a ^ b) <= {max_distance}))"""
        )
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            if edges := [
                _verify_tile(left, right, max_distance) for left, right in block_pairs
            ]:
                nodes, node_indices = np.unique(
                    np.concatenate(edges, axis=1), return_inverse=True
                )
                a, b = _spanning_forest(nodes, *node_indices.reshape(2, -1))
                yield pa.record_batch({"a": a, "b": b})

    repartitioned = tiles.select("members", "other_members").repartition(
        get_shuffle_partitions(tiles), "members", "other_members"
    )
    return repartitioned.mapInArrow(verify_batches, "a bigint, b bigint").distinct()


def _assign_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, a representative fingerprint of the row's component. Input must be unique by ``fingerprint``."""
    components = connected_components(
        build_similarity_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    grouped = fingerprints.join(_prevent_broadcast(components), "fingerprint", "left")
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component) for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and grouping is transitive.
    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate rows
    are preserved. Rows with null ids are matched too, but ``component_id`` is null only if the component has no other
    id. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = scratch_table(
        docs.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    grouped = scratch_table(_assign_groups(distinct_fingerprints, max_distance))
    component_ids = grouped.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    fingerprint_components = salted_join(
        grouped, _prevent_broadcast(component_ids), ["group"], F.col("fingerprint")
    ).drop("group", "least_id")
    labelled = salted_join(
        fingerprints,
        _prevent_broadcast(fingerprint_components),
        ["fingerprint"],
        F.struct("doc_id", F.spark_partition_id()),
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group: the one with the smallest id.

    Null ids sort last, and ties on id are broken by row hash. Input columns may have any names.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = wrap_rows(docs).withColumn("digest", row_hash())
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"
    ).alias("rank")
    fingerprints = rows.select(rank, simhash("text", shingle_size).alias("fingerprint"))
    distinct_fingerprints = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    representatives = (
        _assign_groups(distinct_fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min("rank")["digest"].alias("digest"))
    )
    # Identical rows are deduplicated map-side, and the join reuses the same shuffle.
    unique_rows = rows.select("digest", "row").dropDuplicates(["digest"])
    return unique_rows.join(
        _prevent_broadcast(representatives), "digest", "left_semi"
    ).select("row.*")
