import pyarrow as pa
import pyarrow.compute as pc

from reelstar.llm.texts import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    use_small_batches,
)


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    session = spark.newSession()
    typical_length = ARROW_BATCH_BYTES // 4
    oversized_length = 2 * ARROW_BATCH_BYTES
    session.conf.unset(ARROW_BATCH_CONFIG_KEY)
    use_small_batches(session)
    texts_df = session.range(20, numPartitions=1).selectExpr(
        f"repeat('a', if(id = 7, {oversized_length}, {typical_length})) AS text"
    )
    lengths_per_batch = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<long>"
        ).collect()
    ]
    assert (
        sum(lengths_per_batch, [])
        == [typical_length] * 7 + [oversized_length] + [typical_length] * 12
    )
    assert all(sum(lengths[:-1]) <= ARROW_BATCH_BYTES for lengths in lengths_per_batch)


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_CONFIG_KEY, "32m")
    use_small_batches(session)
    assert session.conf.get(ARROW_BATCH_CONFIG_KEY) == "32m"
