"""Compact landed responses to one per request, in an archive that can be loaded like any other feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
)

from reelstar.operators.keys import union_all
from reelstar.operators.pruning import (
    TimeRange,
    materialize_with_range,
    prune_to_matching,
)
from reelstar.sources.landing import ARCHIVE_TABLES, Feed, TableFolder
from reelstar.sources.payloads import RECENCY_COLUMNS, REQUEST_KEY_COLUMNS, Payload
from reelstar.sources.warehouse import append_missing
from reelstar.tables import RUNS


def select_best_responses(payload: Payload, responses: DataFrame) -> DataFrame:
    """Return each request's latest usable response, falling back to its latest response so failed pages are preserved.

    Bodies are validated map-side, and each task shuffles only one per request.
    """
    by_request = payload.parse(responses, fields=()).groupBy(*REQUEST_KEY_COLUMNS)
    best_responses = by_request.agg(
        _best_response_agg(payload),
        (count("*") - 1).alias("dropped"),
        F.sum(F.hash("response_id")).alias("checksum"),
    )
    return best_responses.select(
        *REQUEST_KEY_COLUMNS, "chosen.*", "dropped", "checksum"
    )


def compact_feed(feed: Feed, archive: TableFolder) -> None:
    """Incrementally compact all runs of ``feed``, finished or not, into ``archive``. The feed is not modified.

    A run is compacted only if its landed and archived checksums differ, so a rerun writes no responses. A run that is
    partially archived, due to an interruption or late-arriving responses, is merged with the landed rows and
    replaced atomically. The manifest is written last.

    Archived responses can be deleted from the feed: the archive keeps them until a better one lands. If a request has
    had rows deleted this way and has also received new ones, ``dropped`` is a lower bound.
    """
    for payload, table in ARCHIVE_TABLES.items():
        archive.create(table)
        responses = feed.responses(payload)
        checksums, _ = materialize_with_range(
            _compute_run_checksums(responses, archive.read(table))
        )
        if checksums.where("foreign_rows > 0").first():
            raise ValueError(
                f"{archive.root} holds landed responses, so it cannot be an archive."
            )
        new_runs, stale_runs = checksums.where("archived IS NULL"), checksums.where(
            "landed != archived"
        )
        if span := TimeRange.of_gathered(new_runs):
            archive.append(
                table,
                select_best_responses(
                    payload, prune_to_matching(responses, new_runs, "run_ts", span)
                ),
            )
        if span := TimeRange.of_gathered(stale_runs):
            landed, archived = (
                prune_to_matching(df, stale_runs, "run_ts", span)
                for df in (responses, archive.read(table, span))
            )
            archive.replace(
                table,
                _merge_best_responses(
                    payload, select_best_responses(payload, landed), archived
                ),
            )
    archive.archive_mark.make_folder()
    append_missing(archive, RUNS, feed.runs)


def read_archived_responses(archive: TableFolder) -> DataFrame:
    """Union the archive's three response tables, tagging each row with its ``feed`` name."""
    return union_all(
        archive.read(table)
        .select(lit(payload.feed).alias("feed"), *table.key, *table.values)
        .drop("checksum")
        for payload, table in ARCHIVE_TABLES.items()
    )


def _best_response_agg(payload: Payload) -> Column:
    value_columns = [
        column
        for column in (*payload.table.columns, "usable")
        if column not in REQUEST_KEY_COLUMNS
    ]
    return max_by(struct(*value_columns), struct("usable", *RECENCY_COLUMNS)).alias(
        "chosen"
    )


def _merge_best_responses(
    payload: Payload, landed: DataFrame, archived: DataFrame
) -> DataFrame:
    """Keep the better of each request's landed and archived responses. Their counts may overlap, so they are not summed."""
    by_request = union_all([landed, archived.withColumn("checksum", lit(0))]).groupBy(
        *REQUEST_KEY_COLUMNS
    )
    candidates = collect_list(struct("response_id", "dropped")).alias("sides")
    best_responses = by_request.agg(
        _best_response_agg(payload), candidates, F.sum("checksum").alias("checksum")
    )
    dropped_counts = expr(
        "transform(sides, side -> side.dropped + int(side.response_id != chosen.response_id))"
    )
    return best_responses.select(
        *REQUEST_KEY_COLUMNS,
        "chosen.*",
        array_max(dropped_counts).alias("dropped"),
        "checksum",
    )


def _compute_run_checksums(responses: DataFrame, archived: DataFrame) -> DataFrame:
    """Compute the ``landed`` and ``archived`` checksums per run. A checksum is null if that source has no rows."""
    stored_checksums = archived.selectExpr(
        "run_ts", "coalesce(checksum, 0) AS archived", "dropped IS NULL AS is_foreign"
    )
    hashes = union_all(
        [
            responses.select("run_ts", F.hash("response_id").alias("landed")),
            stored_checksums,
        ]
    )
    checksum_aggs = (F.sum(column).alias(column) for column in ("landed", "archived"))
    return hashes.groupBy("run_ts").agg(
        *checksum_aggs, count_if("is_foreign").alias("foreign_rows")
    )
