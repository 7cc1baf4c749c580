"""Arrow helpers that limit per-task memory usage when processing long texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about ``BATCH_BYTES``, unless the session already sets a limit.

    Each batch is copied several times off-heap, and at the default size a batch of texts is tens of megabytes.
    The output for a batch should also fit in the socket's send buffer of a few megabytes. A worker blocked on a
    write stops reading, and if its full receive buffer then drops a packet, the connection can hang indefinitely.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most ``max_bytes`` of ``text``, excluding each slice's last row.

    The ``text`` column must not contain nulls.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
            boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
            )


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, which run from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
