import pyarrow as pa

from gaugeway.llm.batches import BATCH_BYTES, limit_arrow_batch_size, slice_by_bytes

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slice_by_bytes_limits_size_without_splitting_texts():
    texts = pa.array(["ab", None, "cd", "too long", "e"])
    batches = [batch.to_pylist() for batch in slice_by_bytes(texts, 4)]
    assert batches == [["ab", "", "cd"], ["too long"], ["e"]]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default = spark.newSession()
    custom = spark.newSession()
    custom.conf.set(MAX_BATCH_BYTES_KEY, 1000)
    for session in (default, custom):
        limit_arrow_batch_size(session)
    assert [
        int(session.conf.get(MAX_BATCH_BYTES_KEY)) for session in (default, custom)
    ] == [BATCH_BYTES, 1000]
