"""Validate runs and select the entries within each run's row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from reelstar.operators.ranking import with_running_total
from reelstar.plans.extract.documents import explode_entries, get_page_states
from reelstar.sources.landing import Feed

PAGES_PER_SLICE = 4096


def validate_runs(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each run's pages and classify the run as 'unfinished', 'bad_page' or 'valid'."""
    page_counts = pages.groupBy("run_ts").agg(
        count("*").alias("pages"), count_if(~col("answered")).alias("bad_pages")
    )
    return manifest.join(page_counts, "run_ts", "full").select(
        "run_ts",
        coalesce("pages", lit(0)).alias("pages"),
        coalesce("bad_pages", lit(0)).alias("bad_pages"),
        when(isnull("landed_ts"), "unfinished")
        .when(col("bad_pages") > 0, "bad_page")
        .otherwise("valid")
        .alias("verdict"),
    )


def get_valid_runs(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the manifest rows of runs with no failed pages. A failed page would shift the first n entries."""
    invalid_runs = pages.where("NOT answered").select("run_ts").distinct()
    return manifest.join(invalid_runs, "run_ts", "left_anti")


def get_valid_runs_with_counts(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the same runs as :func:`get_valid_runs`, with each run's entry count in ``listed``."""
    run_stats = pages.groupBy("run_ts").agg(
        F.sum(array_size("entries")).alias("listed"),
        bool_and("answered").alias("whole"),
    )
    return (
        manifest.join(run_stats, "run_ts", "left")
        .where("whole IS NOT FALSE")
        .drop("whole")
        .fillna(0, "listed")
    )


def get_loadable_runs(feed: Feed) -> DataFrame:
    """Return the feed's valid runs, for callers that do not need their entries."""
    return get_valid_runs(feed.runs, get_page_states(feed.listing))


def rank_entries(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the entries of ``runs`` with a 1-based ``list_rank`` in listing order.

    Pages can be short or missing, so ranks are offset by the running total of preceding page sizes.
    Only page-level rows are sorted, within slices of consecutive page numbers.
    """
    pages_with_sizes = pages.join(runs, "run_ts").withColumns(
        {"size": array_size("entries"), "slice": expr(f"page DIV {PAGES_PER_SLICE}")}
    )
    pages_with_offsets = with_running_total(
        pages_with_sizes, ["run_ts"], order="page", weight="size"
    )
    return (
        explode_entries(pages_with_offsets)
        .withColumn("list_rank", expr("before + pos + 1"))
        .drop("size", "before", "total")
    )


def get_first_n_entries(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's first ``n`` entries, or all if ``n`` is null. Duplicates and null ids count toward the limit."""
    return rank_entries(pages, runs).where("n IS NULL OR list_rank <= n")


def get_entries_to_load(
    manifest: DataFrame, pages: DataFrame, limited: bool = False
) -> DataFrame:
    """Return the valid runs' entries with their manifest columns, keeping only the first ``n`` if ``limited``."""
    runs = get_valid_runs(manifest, pages)
    if limited:
        return get_first_n_entries(pages, runs).drop("list_rank")
    return explode_entries(pages.join(runs, "run_ts"))
