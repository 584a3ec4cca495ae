"""Ingest listing pages from JSON Lines files, with one ``run_ts=...`` partition directory per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from reelstar.folders import StoragePath
from reelstar.scratch import stage
from reelstar.sources.payloads import HTTP_OK, LISTING
from reelstar.sources.revisions import list_partition_folders
from reelstar.sources.warehouse import Warehouse, append_missing
from reelstar.tables import Table

LINE_DDL = "run_ts timestamp_ntz, body string"
CORRUPT_LINES = Table("corrupt_lines", LINE_DDL, key=("run_ts", "body"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each non-blank line as ``body``, with the ``run_ts`` of its partition.

    The files are read as text because Spark's JSON reader treats a top-level array as multiple records
    and drops an entire page if one entry has the wrong type.
    """
    root_path = StoragePath(spark, root)
    if root_path.exists() and not list_partition_folders(root_path):
        return spark.createDataFrame([], LINE_DDL)
    return spark.read.schema(LINE_DDL).text(root).where(col("body").rlike(r"\S"))


def ingest_listing_lines(lines: DataFrame, quarantine: Warehouse) -> DataFrame:
    """Explode valid listing pages into one row per entry, and write all other lines to ``quarantine``."""
    parsed = LISTING.parse(lines.withColumn("status", lit(HTTP_OK)))
    corrupt_body = when(~col("usable"), col("body")).alias("body")
    pages = stage(
        parsed.select(
            "run_ts", LISTING.value("results").alias("entries"), corrupt_body
        ),
        "listing_lines",
    )
    append_missing(
        quarantine, CORRUPT_LINES, CORRUPT_LINES.conform(pages).dropna().distinct()
    )
    return pages.select("run_ts", posexplode("entries").alias("pos", "entry")).select(
        "run_ts", "pos", "entry.*"
    )
