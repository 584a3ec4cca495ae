"""Tests for resuming a load from the parsed entries cached by an earlier attempt."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from reelstar.folders import StoragePath
from reelstar.plans.extract.enrichment import stage_valid_runs
from reelstar.plans.extract.resumption import StageCache
from reelstar.plans.load.recovery import simulate_restarts, get_table_sizes
from reelstar.tables import FACTS, MOVIES
from tests.support import assert_audit_reconciles, at, day, member, rows


@pytest.fixture
def workspace(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, str(tmp_path / "workspace"))


def test_response_body_is_read_once_across_five_attempts(spark, landing, warehouse):
    landing.run(at(1), {1: 7})
    feed = landing.feed()
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda body: read_count.add(1) or body, "string")
    sizes_df = simulate_restarts(
        replace(feed, detail=feed.detail.withColumn("body", count_reads_udf("body"))),
        warehouse,
    )
    assert rows(sizes_df.groupBy("attempt").sum("n_rows")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert read_count.value == 1
    assert_audit_reconciles(warehouse)


def test_stage_cache_is_invalidated_by_late_response_or_changed_limit(
    landing, workspace
):
    def get_staged_director_ids(feed):
        return rows(
            stage_valid_runs(feed, StageCache(workspace, feed), limited=True)[2],
            "id_director",
        )

    landing.run(at(1), {1: 7, 2: 8}, n=1)
    assert get_staged_director_ids(landing.feed()) == [(7,)]
    landing.movie(at(1), 1, member(9), after=600)
    assert get_staged_director_ids(landing.feed()) == [(9,)]
    assert get_staged_director_ids(landing.feed().with_limit(2)) == [(8,), (9,)]


def test_stage_cache_reuses_only_completed_stages(spark, landing, workspace):
    feed = landing.feed()
    failing_df = spark.range(3).selectExpr(
        "IF(id < 2, id, raise_error('cut off')) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        StageCache(workspace, feed).stage(failing_df, "numbers")
    for df in (spark.range(3), failing_df):
        assert rows(StageCache(workspace, feed).stage(df, "numbers")) == [
            (0,),
            (1,),
            (2,),
        ]


def test_distinct_key_counts_are_exact_for_negative_and_sparse_keys(landing):
    ids = [-(2**63), *range(-70, 70), 2**40, 2**63 - 1]
    load_days = [date(1969, 12, 31), *map(day, range(130))]
    landing.add(MOVIES, *zip([*ids, *ids, None]))
    landing.add(
        FACTS,
        *((1, 7, load_day) for load_day in load_days),
        (1, 7, day(1)),
        (1, 8, day(1)),
        (None, 7, day(1)),
        (1, 7)
    )
    assert rows(get_table_sizes(landing.flush())) == [
        ("dim_directores", 0, 0),
        ("dim_peliculas", 287, 143),
        ("dim_tiempo", 0, 0),
        ("fact_table", 135, 132),
    ]
