"""Monitor service failures and throttling as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from reelstar.sources.payloads import HTTP_THROTTLED, succeeded
from reelstar.streaming.repeats import deduplicate_stream
from reelstar.streaming.upserts import UpsertTable
from reelstar.tables import Table

FETCH_WINDOWS = Table(
    "fetch_windows",
    "feed string, window_start timestamp_ntz, responses bigint, failed bigint, throttled bigint",
    key=("feed", "window_start"),
)


def count_failures(
    responses: DataFrame,
    table: UpsertTable,
    window_duration: str = "10 minutes",
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Upsert counts of distinct, failed and throttled responses per feed and ``fetched_ts`` window.

    By default there is no watermark, so all late data is counted at the cost of one state key per
    response. If delivery has a known ``max_lateness``, such as '7 days', it is used as the watermark
    delay: older windows are finalized and their state is evicted.
    """
    windowed_df = responses.select(
        "*", window("fetched_ts", window_duration)
    ).selectExpr(
        "feed",
        "response_id",
        "status",
        "window.start AS window_start",
        "timestamp(window.end) AS window_end",
    )
    group_columns = [*FETCH_WINDOWS.key, "window_end"]
    watermark = ("window_end", max_lateness) if max_lateness else None
    counts = (
        deduplicate_stream(windowed_df, [*group_columns, "response_id"], watermark)
        .groupBy(*group_columns)
        .agg(
            count("*").alias("responses"),
            count_if(~succeeded()).alias("failed"),
            count_if(col("status") == HTTP_THROTTLED).alias("throttled"),
        )
    )
    return counts.writeStream.outputMode("update").foreachBatch(table.upsert)
