"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from smeltery.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000) AS text"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2 * BATCH_BYTES
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
