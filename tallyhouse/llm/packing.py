"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

``tokenize_and_chunk`` tokenizes documents and splits only those longer than a sequence. ``pack_chunks`` shards the
chunks, sorts each shard by descending length in Spark, and assigns each chunk to the open sequence with the tightest
fit. ``assemble_sequences`` concatenates the token IDs of each sequence. Token IDs are stored as little-endian unsigned
32-bit integers in a binary column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_arrow_batch_size, split_batches_by_size
from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tallyhouse.operators.skew import get_shuffle_partitions

DOCS_PER_SHARD = 8192

_MAX_BATCH_TEXT_BYTES = 2**22
# Number of low bits in a sequence ID that hold the index within the shard. The high bits hold the shard ID.
_SEQUENCE_ID_BITS = 32


class CapacitySegmentTree:
    """A segment tree that indexes one shard's open sequences by remaining capacity.

    Each node counts the sequences whose remaining capacity falls in its range, so placing a chunk takes
    O(log capacity) time regardless of how many sequences are open.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence, or a new one if none fits. Return the sequence index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        remaining = self._least_room(length)
        if remaining is None:
            sequence_index = self._n_windows
            remaining = self._capacity
            self._n_windows += 1
        else:
            sequence_index = self._with_room[remaining].pop()
            self._count(remaining, -1)
        if remaining > length:
            self._with_room.setdefault(remaining - length, []).append(sequence_index)
            self._count(remaining - length, +1)
        return sequence_index, self._capacity - remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._first_leaf + remaining
        while node:
            self._counts[node] += delta
            node //= 2

    def _least_room(self, length: int) -> int | None:
        node = self._first_leaf + length
        # Move up and right to the first non-empty subtree, then descend to its leftmost non-empty leaf.
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._first_leaf


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. Null or empty text produces one chunk
    containing only ``end_id``. Duplicate rows and rows with null IDs are processed too. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_ids = np.array([end_id], TOKEN_ID_DTYPE)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_size(batches, _MAX_BATCH_TEXT_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            tokenized_docs = (
                np.concatenate([ids, eos_ids]) for ids in encoder.encode(batch["text"])
            )
            chunks = [
                (
                    row_index,
                    start,
                    min(capacity, len(ids) - start),
                    ids[start : start + capacity].tobytes(),
                    len(ids),
                )
                for row_index, ids in enumerate(tokenized_docs)
                for start in range(0, len(ids), capacity)
            ]
            row_indices, *columns = map(pa.array, zip(*chunks))
            column_names = ["doc_id", "start", "length", "ids", "doc_tokens"]
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns], column_names
            )

    texts = docs.select("doc_id", coalesce_empty("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def compute_num_shards(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> int:
    """Return a shard count that bounds the work per task. Each shard wastes about one partially filled sequence."""
    return docs.count() // docs_per_shard + 1


def pack_chunks(chunks: DataFrame, capacity: int, n_shards: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to ``capacity``.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Sequence IDs are unique but not consecutive. Sharding
    and tie-breaking use a row hash, so results are independent of partitioning and retries. Empty input returns no rows.
    """
    limit_arrow_batch_size(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    hashed = chunks.select(F.struct("*").alias("piece"), "length").withColumn(
        "draw", F.xxhash64("piece")
    )
    sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    # Assign shards to partitions round-robin; hash partitioning could put two in one task and leave another empty.
    partitioned = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(chunks)), "shard"
    )
    sorted_chunks = partitioned.sortWithinPartitions("shard", F.desc("length"), "draw")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, tree = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for row_index, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    tree = CapacitySegmentTree(capacity)
                sequence_index, offset = tree.place(length)
                assignments[:, row_index] = (
                    shard << _SEQUENCE_ID_BITS
                ) + sequence_index, offset
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    schema = (
        hashed.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_batches, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return the padded length: ``capacity``, or ``n_tokens`` if it is a power of two and so already a valid batch shape."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, padded ``ids`` and chunk metadata in ``pieces``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (
        padded_length(F.col("n_tokens"), capacity) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids,
            n_bytes,
            F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
