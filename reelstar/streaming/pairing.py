"""Incrementally join listing entries with movie details as both arrive.

Either side may arrive days after the other, so no watermark could safely evict the state of a
stream-stream join, and such a join cannot split a skewed key. The join state is instead stored in
tables partitioned by run date. Each micro-batch reads only the partitions it affects, and the join
for a skewed movie key is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from reelstar.functions.fields import run_date
from reelstar.operators.joins import tiled_join
from reelstar.operators.keys import union_all
from reelstar.operators.pruning import TimeRange
from reelstar.scratch import Scratch
from reelstar.sources.warehouse import Warehouse, append_missing
from reelstar.streaming.movies import parse_listing_responses, parse_detail_measures
from reelstar.tables import Table

JOIN_KEYS = ["run_ts", "id_pelicula", "id_tiempo"]
_JOIN_KEYS_DDL = "run_ts timestamp_ntz, id_pelicula bigint, id_tiempo date"

SEEN_ENTRIES = Table(
    "seen_entries",
    f"listing_response_id bigint, pos int, {_JOIN_KEYS_DDL}, puntuacion double, entry_batch bigint",
    key=("listing_response_id", "pos", "run_ts", "id_pelicula"),
    partition="id_tiempo",
)
SEEN_DETAILS = Table(
    "seen_details",
    f"detail_response_id bigint, {_JOIN_KEYS_DDL}, prom_puntuacion double, popularidad double, detail_batch bigint",
    key=("detail_response_id", "run_ts", "id_pelicula"),
    partition="id_tiempo",
)
PAIRS = Table(
    "entry_detail_pairs",
    f"listing_response_id bigint, pos int, detail_response_id bigint, {_JOIN_KEYS_DDL}, "
    "puntuacion double, prom_puntuacion double, popularidad double",
    key=(*SEEN_ENTRIES.key, "detail_response_id"),
    partition="id_tiempo",
)


def pair_entries_with_details(
    listing: DataFrame, detail: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join listing entries with details on run and movie, appending each pair to ``PAIRS`` exactly once."""
    entries = parse_listing_responses(listing).withColumnRenamed(
        "response_id", "listing_response_id"
    )
    details = parse_detail_measures(detail).withColumnRenamed(
        "response_id", "detail_response_id"
    )
    combined_df = union_all(
        [
            entries.drop("titulo", "anio"),
            details.drop("fetched_ts", "cant_votos", "recaudacion"),
        ]
    )
    return combined_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _pair_batch(batch_df, batch_id, warehouse)
    )


def _pair_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Add new rows to the state tables, tagged with the batch ID, and append the resulting new pairs."""
    metadata_columns = {
        "id_tiempo": run_date(),
        "entry_batch": lit(batch_id),
        "detail_batch": lit(batch_id),
    }
    batch_filters = {
        SEEN_ENTRIES: col("entry_batch") == batch_id,
        SEEN_DETAILS: col("detail_batch") == batch_id,
    }
    with Scratch(warehouse.spark, "pairing") as scratch:
        staged_df = scratch.stage(batch_df.withColumns(metadata_columns), "arrivals")
        date_filter = TimeRange.of(staged_df, "id_tiempo").covers("id_tiempo")
        for table in (*batch_filters, PAIRS):
            warehouse.create(table)
        is_replay = any(
            not warehouse.read(table).where(date_filter & in_batch).isEmpty()
            for table, in_batch in batch_filters.items()
        )
        for table in batch_filters:
            incoming_df = table.conform(staged_df).dropna(subset=list(table.key))
            append_missing(warehouse, table, incoming_df.distinct(), scope=date_filter)

    entries, details = (
        warehouse.read(table).where(date_filter) for table in batch_filters
    )
    pairs = union_all(
        [
            tiled_join(entries.where(batch_filters[SEEN_ENTRIES]), details, JOIN_KEYS),
            tiled_join(
                entries.where(~batch_filters[SEEN_ENTRIES]),
                details.where(batch_filters[SEEN_DETAILS]),
                JOIN_KEYS,
            ),
        ]
    )
    # The two join results are disjoint, so these pairs can already exist only if the batch is being replayed.
    if is_replay:
        append_missing(warehouse, PAIRS, pairs, scope=date_filter)
    else:
        warehouse.append(PAIRS, pairs)
