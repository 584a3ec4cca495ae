"""Tests for the generic operators, including brute-force comparisons and behaviour under data skew."""

import statistics

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, max_by, spark_partition_id

from reelstar.operators import pruning
from reelstar.operators.calendars import build_date_spine, build_timeline
from reelstar.operators.copies import mark_matches
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import first_per_key, greatest_per_key, last_per_key
from reelstar.operators.pruning import TimeRange, prune_to_matching
from reelstar.operators.ranking import rank_and_median, slice_by_range
from tests.support import at, day, get_executed_plan, make_dataframe, sort_rows, rows

# Thresholds scaled down so that a few megabytes behave as terabytes would.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_first_and_last_per_key_select_whole_rows_while_greatest_aggregates_by_column(
    spark,
):
    df = make_dataframe(
        spark,
        "key int, turn int, a string, b int",
        [(1, 2, "x", None), (1, 1, None, 5), (None, 1, "y", 0)],
    )
    assert rows(first_per_key(df, ["key"], ["turn"])) == [
        (1, 1, None, 5),
        (None, 1, "y", 0),
    ]
    assert rows(last_per_key(df, ["key"], ["turn"])) == [
        (1, 2, "x", None),
        (None, 1, "y", 0),
    ]
    assert rows(greatest_per_key(df, ["key"])) == [(1, 2, "x", 5), (None, 1, "y", 0)]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, settings):
    facts_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id < 50000, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(150_000).groupBy((col("id") * 2).alias("key")).count()
    with settings(LARGE_SCALE_SPARK_CONF):
        assert "skew=true" not in get_executed_plan(
            facts_df.join(lookup_df, "key", "left").agg(max_by("payload", "count"))
        )
        joined_df = lookup_join(facts_df, lookup_df, ["key"]).agg(
            max_by("payload", "count"), count("*"), count("count")
        )
        assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.first()[1:] == (150_000, 100_000)


def test_slice_by_range_balances_single_group_with_narrow_value_range(spark, settings):
    df = spark.range(32_000).selectExpr("1 AS year", "1 + id / 1e12 AS value")
    with settings(LARGE_SCALE_SPARK_CONF):
        slice_sizes = rows(
            slice_by_range(df, ["year"], "value").groupBy("slice").count(), "count"
        )
        ranks = rows(rank_and_median(df, ["year"], "value"), "value", "rank")
    assert len(slice_sizes) == 32 and slice_sizes[-1][0] < 3_000
    assert [rank for _, rank in ranks] == list(range(32_000, 0, -1))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@example(
    values=[(None, 1.0), (None, 2.0), (1, 3.0), (1, 3.0), (1, 3.0), (1, 4.0), (2, -1.0)]
)
@given(
    values=st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(-4, 4).map(float)),
        max_size=40,
    )
)
def test_ranks_and_medians_match_brute_force(spark, values):
    values_by_group = {
        group: [value for row_group, value in values if row_group == group]
        for group, _ in values
    }
    expected = [
        (
            group,
            value,
            1 + sum(other_value > value for other_value in values_by_group[group]),
            statistics.median(values_by_group[group]),
        )
        for group, value in values
    ]
    ranked_df = rank_and_median(
        make_dataframe(spark, "year int, value double", values), ["year"], "value"
    )
    assert rows(ranked_df) == sort_rows(expected)


def test_timeline_skips_missing_dates_and_date_spine_fills_them(spark):
    dates_df = make_dataframe(
        spark, "seen date", [(day(4),), (day(1),), (day(4),), (day(2),)]
    )
    assert rows(build_timeline(dates_df, "seen")) == [
        (day(1), 0, None, day(2)),
        (day(2), 1, day(1), day(4)),
        (day(4), 2, day(2), None),
    ]
    assert rows(build_date_spine(dates_df, "seen")) == [
        (day(day_num),) for day_num in (1, 2, 3, 4)
    ]


def test_pruning_is_exact_at_and_above_in_list_limit(spark, monkeypatch):
    dates_df = make_dataframe(
        spark, "seen date", [(day(day_num),) for day_num in range(1, 9)]
    )
    target_dates = [(day(2),), (day(4),), (day(7),)]
    for limit in (3, 2):
        monkeypatch.setattr(pruning, "MAX_NAMED", limit)
        assert (
            rows(
                prune_to_matching(
                    dates_df,
                    make_dataframe(spark, "seen date", target_dates * 2),
                    "seen",
                )
            )
            == target_dates
        )
    assert prune_to_matching(dates_df, dates_df.limit(0), "seen").isEmpty()


def test_time_range_matches_timestamp_in_session_timezone_dst_gap(spark):
    dst_gap_ts = at(70, hour=2)
    runs_df = make_dataframe(
        spark, "run_ts timestamp_ntz", [(dst_gap_ts,), (at(70, hour=3),)]
    )
    assert rows(runs_df.where(TimeRange.at(dst_gap_ts).covers("run_ts"))) == [
        (dst_gap_ts,)
    ]


def test_mark_matches_pairs_duplicates_one_to_one_without_partition_skew(spark):
    df = spark.range(100_003).selectExpr("IF(id < 100000, NULL, id) AS value")
    marked_df = mark_matches(
        df,
        make_dataframe(
            spark, "value bigint", [(None,), (None,), (100_001,), (100_001,), (5,)]
        ),
        "hit",
    )
    assert rows(marked_df.groupBy("value", "hit").count()) == [
        (100_000, False, 1),
        (100_001, True, 1),
        (100_002, False, 1),
        (None, False, 99_998),
        (None, True, 2),
    ]
    assert (
        max(rows(marked_df.groupBy(spark_partition_id()).count(), "count"))[0] < 50_000
    )
