import pyarrow as pa
import pytest

from tallyhouse.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from tallyhouse.llm.packing import pack_chunks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def unbounded(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_limits_arrow_batch_size_without_dropping_rows(spark, unbounded):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_rows": [batch.num_rows], "n_bytes": [batch.nbytes]}
            )

    limit_arrow_batch_size(spark)
    texts = spark.range(0, 5000, 1, 1).selectExpr("repeat('word ', 200) AS text")
    batches = texts.mapInArrow(
        measure_batches, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert sum(batch.n_rows for batch in batches) == 5000
    assert max(batch.n_bytes for batch in batches) < 1.01 * BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark, unbounded):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "64k")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64k"


def test_pack_chunks_limits_arrow_batch_size(spark, unbounded):
    pack_chunks(spark.range(1, 4).toDF("length"), capacity=4, n_shards=1)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(BATCH_BYTES)
