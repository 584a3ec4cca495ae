"""Tests that sketch estimates match exact results within their documented error bounds."""

import random
from collections import Counter, defaultdict

from reelstar.operators.bloom import build_filter, probe_filter
from reelstar.plans.sketches import queries
from reelstar.plans.sketches.summaries import find_frequent_keys
from reelstar.tables import FACTS, MEASURES, MOVIES, RAW_PERSON
from tests.support import at, day, entry, make_dataframe, rows


def make_facts() -> list[tuple]:
    """Generate two months of facts with director skew, duplicates, zeros and nulls, plus a month with one sparse fact."""
    rng = random.Random(1)
    facts = [
        (
            rng.randrange(50_000) * 2**20,
            rng.choice([77, rng.randrange(9_000)]),
            day(rng.choice([1, 2, 31, 32])),
            rng.choice([None, 0.0, rng.uniform(1, 10)]),
            rng.randrange(5),
            rng.paretovariate(1),
            None,
        )
        for _ in range(40_000)
    ]
    return [*facts, *facts[:500], (1, 1, day(70), 5.0, None, None, None)]


FACT_ROWS = make_facts()


def test_approx_distinct_counts_are_within_five_percent(spark, landing):
    landing.add(FACTS, *FACT_ROWS)
    keys_by_period = defaultdict(lambda: (set(), set()))
    for movie_id, director_id, fact_date, *_ in FACT_ROWS:
        for period in (
            ("day", str(fact_date)),
            ("month", str(fact_date)[:7]),
            ("all", "all"),
        ):
            keys_by_period[period][0].add(movie_id)
            keys_by_period[period][1].add(director_id)
    estimates = {
        row[:2]: row[2:]
        for row in rows(queries.approx_distinct_keys(spark, landing.flush().root))
    }
    assert estimates.keys() == keys_by_period.keys()
    for period, key_sets in keys_by_period.items():
        for estimate, exact_count in zip(estimates[period], map(len, key_sets)):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_are_stored_values_within_one_percent_rank_error(
    spark, landing
):
    landing.add(FACTS, *FACT_ROWS)
    values_by_group = defaultdict(list)
    for _, _, fact_date, *measures in FACT_ROWS:
        for measure, value in zip(MEASURES, measures):
            if value is not None:
                values_by_group[fact_date.replace(day=1), measure].append(value)
    quantiles = rows(queries.approx_measure_quantiles(spark, landing.flush().root))
    assert [row[:3] for row in quantiles] == sorted(
        (*group, pct) for group in values_by_group for pct in (50, 90, 99)
    )
    for month, measure, pct, n_values, estimate in quantiles:
        values = values_by_group[month, measure]
        assert n_values == len(values) and estimate in values
        assert 100 * sum(value < estimate for value in values) <= (pct + 1) * n_values
        assert 100 * sum(value <= estimate for value in values) >= (pct - 1) * n_values


def test_finds_frequent_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    counts = Counter(
        {**dict.fromkeys(range(100, 100_000), 1), 1: 50_000, 2: 151, 3: 74, 2**40: 200}
    )
    keys = [(key,) for key in counts.elements()]
    random.Random(1).shuffle(keys)
    frequent_keys = rows(
        find_frequent_keys(
            make_dataframe(spark, "key bigint", keys).repartition(3), "key", share=0.001
        )
    )
    assert [key for key, _, _ in frequent_keys] == [1, 2, 2**40]
    for key, estimate, total in frequent_keys:
        assert total == len(keys) and abs(estimate - counts[key]) <= 0.00025 * total


def test_duplicate_and_failed_responses_count_as_lookups(spark, landing):
    landing.add(RAW_PERSON, landing.person(at(1), 7))
    landing.respond(RAW_PERSON, at(2), 8, None, status=None)
    assert rows(queries.approx_hot_people(spark, landing.flush().root)) == [
        (7, 2, 3),
        (8, 1, 3),
    ]


def test_saved_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys_df = spark.range(400_000).selectExpr(
        "id * 4096 AS key", "id < 200000 AS stored"
    )
    build_filter(keys_df.where("stored"), "key").write.parquet(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * 200_000
    )
    probed_df = probe_filter(
        keys_df, "key", spark.read.parquet(str(tmp_path / "filter")), "hit"
    )
    hit_counts = dict(rows(probed_df.where("hit").groupBy("stored").count()))
    assert hit_counts[True] == 200_000 and hit_counts[False] < 0.005 * 200_000


def test_key_screen_returns_one_row_per_listed_id_even_with_no_stored_movies(
    spark, landing
):
    landing.page(at(1), 1, entry(1), entry(None), entry(2**40), entry(1))
    assert rows(queries.approx_stored_key_screen(spark, landing.flush().root)) == [
        (1, False),
        (2**40, False),
    ]
    landing.add(MOVIES, (2**40,), (2**40,))
    assert rows(queries.approx_stored_key_screen(spark, landing.flush().root)) == [
        (1, False),
        (2**40, True),
    ]
