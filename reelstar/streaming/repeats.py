"""Deduplicate a stream without shuffling every duplicate of a key to a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Keep one full row per key over the lifetime of the stream. Key columns must not be null.

    Unlike aggregation, streaming deduplication has no map-side combine before the shuffle, so each
    task first deduplicates its own Arrow batches.

    ``watermark`` is a timestamp column from the key and the delay after which a key's state is evicted.
    """
    key_columns = list(key)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(key_columns).to_pandas().duplicated())
            )

    locally_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    return (
        locally_deduped_df.withWatermark(*watermark)
        if watermark
        else locally_deduped_df
    ).dropDuplicates(key_columns)
