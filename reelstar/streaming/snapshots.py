"""Streaming load of crawl runs from the landing zone into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelstar.plans.extract.enrichment import ENTRY_KEY
from reelstar.plans.load.incremental import load_runs
from reelstar.scratch import Scratch
from reelstar.sources.landing import TableFolder
from reelstar.sources.warehouse import Warehouse

ARRIVAL_ORDER = ("landed_ts", *ENTRY_KEY)

log = logging.getLogger(__name__)


def stream_load_runs(
    manifest: DataFrame,
    landing: TableFolder,
    warehouse: Warehouse,
    limited: bool = False,
) -> DataStreamWriter:
    """Return a stream writer that loads the runs listed in the ``manifest`` stream.

    Each new key is inserted from the earliest-arriving run that contains it. The warehouse is the
    only state. Loads insert only missing keys, so replaying a micro-batch after a restart finishes
    any partial work without creating duplicates. Late-arriving runs keep their original run date.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(landing.spark, "arrived_runs") as scratch:
            feed = landing.feed(scratch.stage(batch_df, "runs"))
            results_df = load_runs(
                feed, warehouse, limited=limited, order=ARRIVAL_ORDER
            )
        for run in results_df.where("notice IS NOT NULL").collect():
            log.info(run.notice)

    return manifest.writeStream.foreachBatch(load_batch)
