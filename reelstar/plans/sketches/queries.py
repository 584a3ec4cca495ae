"""Approximate queries on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstar.operators.bloom import build_filter, probe_filter
from reelstar.plans.extract.documents import explode_entries, get_listing_pages
from reelstar.plans.sketches.summaries import (
    DAILY_SKETCHES,
    estimate_distinct_keys_by_period,
    find_frequent_keys,
    estimate_monthly_quantiles,
    build_daily_sketches,
)
from reelstar.scratch import stage
from reelstar.sources.landing import TableFolder
from reelstar.sources.payloads import LISTING
from reelstar.sources.warehouse import create_scratch_warehouse
from reelstar.tables import FACTS, MOVIES, RAW_PERSON

HOT_KEY_THRESHOLD = 0.001


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate distinct movies and directors per period from the sketches alone."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        DAILY_SKETCHES, build_daily_sketches(TableFolder(spark, data_dir).read(FACTS))
    )
    return estimate_distinct_keys_by_period(warehouse.read(DAILY_SKETCHES))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each fact measure per month."""
    return estimate_monthly_quantiles(TableFolder(spark, data_dir).read(FACTS))


def approx_hot_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the people who account for at least 0.1% of lookups and are candidates for caching."""
    lookups = TableFolder(spark, data_dir).read(RAW_PERSON)
    return find_frequent_keys(lookups, "request_key", HOT_KEY_THRESHOLD).toDF(
        "id_director", "lookups", "total_lookups"
    )


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored movie ids and probe it to identify listed movies that are definitely new."""
    folder = TableFolder(spark, data_dir)
    bloom_filter = stage(
        build_filter(folder.read(MOVIES), "id_pelicula"), "stored_movie_filter"
    )
    entries = explode_entries(get_listing_pages(folder.responses(LISTING)))
    listed_ids = entries.select("id_pelicula").dropna().distinct()
    return probe_filter(listed_ids, "id_pelicula", bloom_filter, "maybe_stored")
