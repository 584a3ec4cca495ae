"""Tests that query plans stay correct at any data volume and do not skew data into a single task."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id, when

from reelstar.operators.joins import tiled_join
from reelstar.operators.pruning import MAX_NAMED
from reelstar.plans.extract.enrichment import (
    accepted,
    validate_entries,
    stage_valid_runs,
)
from reelstar.plans.extract.star import get_staged_rows
from reelstar.plans.load.audit import count_staged_rows
from reelstar.scratch import Scratch
from reelstar.tables import RUNS, STAR
from tests.support import at, entry, get_executed_plan, make_dataframe, member, rows


@pytest.mark.parametrize("count", [MAX_NAMED, MAX_NAMED + 1])
def test_feed_excludes_unfinished_run_regardless_of_run_count(landing, count):
    for day_number in range(1, count + 1):
        landing.finish(at(day_number))
    landing.person(at(5), 7)
    landing.person(at(5, 18), 8)
    folder = landing.flush()
    assert rows(folder.feed(folder.read(RUNS)).person, "request_key") == [(7,)]


def test_tiled_join_distributes_skewed_key_across_all_tasks(spark, settings):
    skewed_rows = [(1, i) for i in range(2000)]
    left_df = make_dataframe(
        spark, "movie long, entry long", [*skewed_rows, (2, 0), (3, 0), (None, 0)]
    )
    right_df = make_dataframe(
        spark,
        "movie long, detail long",
        [*skewed_rows, (2, 0), (2, 0), (4, 0), (None, 0)],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        by_partition = tiled_join(left_df, right_df, ["movie"]).groupBy(
            spark_partition_id()
        )
        _, counts, sums = zip(
            *rows(by_partition.agg(F.count("*"), expr("sum(entry * detail)")))
        )
    assert sum(counts) == 4_000_002 and sum(sums) == sum(range(2000)) ** 2
    assert len(counts) == 4 and max(counts) < 1_600_000


def test_limited_load_parses_only_required_response_bodies(spark, landing):
    landing.run(at(1), {1: 11, 2: 12, 3: 13}, n=1)
    feed = landing.feed()
    body_or_error = when(col("request_key").isin(1, 11), col("body")).otherwise(
        raise_error("parsed in vain")
    )
    feed = replace(
        feed,
        detail=feed.detail.withColumn("body", body_or_error),
        person=feed.person.withColumn("body", body_or_error),
    )
    with Scratch(spark, "test") as scratch:
        _, _, entries_df = stage_valid_runs(feed, scratch, limited=True)
        assert rows(entries_df, "id_pelicula", "id_director", "reason") == [
            (1, 11, None)
        ]


def test_limited_load_stages_runs_without_row_limit_and_skips_ranking(spark, landing):
    landing.run(at(1), {1: 11, 2: 12})
    with Scratch(spark, "test") as scratch:
        _, _, entries_df = stage_valid_runs(landing.feed(), scratch, limited=True)
        assert rows(entries_df, "id_pelicula", "id_director", "reason") == [
            (1, 11, None),
            (2, 12, None),
        ]
        assert scratch.folder_names() == ["entries", "pages"]


def test_lookup_joins_sort_both_sides_by_id_before_run(landing, settings):
    landing.run(at(1), {1: 11})
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(validate_entries(landing.feed()))
    leading_sort_keys = set(re.findall(r"Sort \[(?:coalesce\()?(\w+)", plan))
    assert {"request_key", "id_pelicula", "id_director"} <= leading_sort_keys


def test_count_staged_rows_prunes_columns_determined_by_source_document(spark, landing):
    landing.run(at(1), {1: 11, 2: 11})
    landing.page(
        at(1),
        2,
        entry(1),
        entry(1, title=None),
        entry(1, vote_average=1),
        entry(2, release_date=""),
    )
    landing.page(at(1), 3, entry(3))
    landing.movie(at(1), 3, member(11, name="Spelled otherwise"))
    with Scratch(spark, "test") as scratch:
        runs_df, _, entries_df = stage_valid_runs(landing.feed(), scratch)
        counts_df = (
            count_staged_rows(accepted(entries_df), runs_df)
            .groupBy("table_name")
            .sum("rows_staged")
        )
        expected_counts = {
            table.name: get_staged_rows(table, accepted(entries_df), runs_df).count()
            for table in STAR
        }
        assert dict(rows(counts_df)) == expected_counts and list(
            expected_counts.values()
        ) == [6, 2, 1, 3]
        assert not re.search(
            "presupuesto|nacionalidad|popularidad", get_executed_plan(counts_df)
        )
