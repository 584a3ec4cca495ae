from collections import Counter, defaultdict

import pytest

from reelstar.llm.mixing import plan_mix, assign_cyclic_weights
from reelstar.llm.queries import source_mix
from tests.llm.plain import WORD, documents, water_filling
from tests.support import get_executed_plan, make_dataframe, rows

WEIGHTS_SCHEMA = "source string, weight double"


def assert_meets_targets(
    report: list[tuple], weights: dict, share: float = 1, epochs: int = 3
) -> None:
    """Check ``report`` rows of (source, size, source_size, target, taken) against the water-filling targets."""
    by_source = defaultdict(list)
    for source, *metrics in report:
        by_source[source].append(metrics)
    sizes = {
        source: sum(size for size, *_ in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in water_filling(
        sizes, weights, share * sum(sizes.values()), epochs
    ).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(*by_source[source])
        assert set(source_sizes) == {sizes[source]} and list(set(targets)) == [
            pytest.approx(target)
        ]
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 1e-6
        assert all(
            sampled in range(0, epochs * size + 1, size or 1)
            for size, sampled in zip(doc_sizes, sampled_sizes)
        )


def collect_report_rows(mix) -> list[tuple]:
    return rows(mix.report(), "source", "size", "source_size", "target", "taken")


@pytest.fixture(scope="module")
def corpus(spark):
    doc_counts = {"hot": 6000, "small": 300, "tiny": 20, None: 900, "unlisted": 10}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    records = [
        (n, "word\t" * (n % 23), None, source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "wordless"),
        (None, "w " * 50_000, None, "hot"),
        *[(-2, "a b", None, "tiny")] * 2,
    ]
    return documents(spark, records + edge_cases)


def test_excess_budget_is_redistributed_and_output_matches_report(spark, corpus):
    weights = {"hot": 10, "small": 1.5, "tiny": 20, None: 2, "wordless": 5, "absent": 9}
    mix = plan_mix(corpus, make_dataframe(spark, WEIGHTS_SCHEMA, weights.items()))
    assert_meets_targets(collect_report_rows(mix), weights)
    mixed_df = mix.apply(corpus.repartition(3))
    assert mixed_df.schema == corpus.schema and "Python" not in get_executed_plan(
        mixed_df
    )
    assert Counter(n for (n,) in rows(mixed_df, "doc_id")) == Counter(
        n for n, copies in rows(mix.report(), "id", "copies") for _ in range(copies)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    weights_df = make_dataframe(spark, WEIGHTS_SCHEMA, [("hot", 1)])

    def get_copy_counts(docs_df, seed):
        return rows(
            plan_mix(docs_df, weights_df, budget_share=0.3, seed=seed).report(),
            "id",
            "copies",
        )

    assert (
        get_copy_counts(corpus.repartition(5), 1)
        == get_copy_counts(corpus, 1)
        != get_copy_counts(corpus, 2)
    )


def test_oversized_budget_caps_weighted_sources_at_max_epochs(spark, corpus):
    weights = {"small": 1, None: 1, "hot": 0}
    mix = plan_mix(
        corpus,
        make_dataframe(spark, WEIGHTS_SCHEMA, weights.items()),
        budget_share=9,
        max_epochs=2,
    )
    assert_meets_targets(collect_report_rows(mix), weights, share=9, epochs=2)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, settings):
    sources = ["", "B", "a", "a10", "a2", "é", chr(0xFFFD), "🙂", None]
    docs_df = documents(spark, [(1, "x", None, source) for source in sources[::-1] * 2])
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(assign_cyclic_weights(docs_df, (1, 2, 3, 4))) == [
            (source, 1 + n % 4) for n, source in enumerate(sources)
        ]


def test_empty_input_produces_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert rows(mix.report()) == rows(mix.apply(docs_df)) == []


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir, sample):
    records = sorted(sample("documents", "doc_id", "source", "text"))
    actual = rows(source_mix(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (n, len(WORD.findall(text))) for n, _, text in records
    ]
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted({source for _, source, _ in records}))
    }
    assert_meets_targets(
        [(source, *row[1:]) for (_, source, _), row in zip(records, actual)], weights
    )
