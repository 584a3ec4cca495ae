"""Tests that compare models with simple baselines on held-out synthetic data."""

import math
import random

import numpy as np
import pytest

from reelstar.plans.models.correlations import compute_pairwise_correlations
from reelstar.plans.models.folder import ModelFolder
from reelstar.plans.models.next_day import predict_dropout_risk, forecast_popularity
from reelstar.plans.models.revenue import estimate_revenue
from reelstar.plans.models.segments import segment_movies
from reelstar.tables import FACTS, MOVIES
from tests.support import day, make_dataframe, rows

LAST_DAY = 50
CUTOFF = day(LAST_DAY - 14)
MISSING_DAY = 42


@pytest.fixture
def new_folder(spark, tmp_path):
    return lambda name="model": ModelFolder(spark, tmp_path / name)


def make_history() -> list[tuple]:
    """Generate fact rows with weekly seasonality, brief spikes, invalid values and duplicates.

    Less popular movies are listed less often.
    """
    rng = random.Random(1)
    facts = []
    for movie_id in range(100):
        level = rng.uniform(1, 4)
        for day_num in range(1, LAST_DAY + 1):
            boost = 0.3 * (day(day_num).weekday() >= 5) + 1.5 * (rng.random() < 0.03)
            popularity = math.exp(level + boost + rng.gauss(0, 0.05))
            if day_num != MISSING_DAY and rng.random() < 0.25 * level:
                is_invalid = rng.random() < 0.03
                facts.append(
                    (
                        movie_id,
                        7,
                        day(day_num),
                        None,
                        None,
                        rng.choice([None, 0.0, -1.0]) if is_invalid else popularity,
                    )
                )
    return facts + facts[::50]


HISTORY = make_history()


def perturb_future_facts(facts: list[tuple]) -> list[tuple]:
    """Keep facts through the day after the cutoff and alter or drop later ones to detect data leakage."""
    last_unchanged_date = day(LAST_DAY - 13)
    return [
        fact if fact[2] <= last_unchanged_date else (*fact[:5], 1e6)
        for fact in facts
        if fact[2] <= last_unchanged_date or fact[0] < 30
    ]


def test_forecast_beats_naive_baseline_without_data_leakage(spark, new_folder):
    folder = new_folder()
    predictions = rows(
        forecast_popularity(make_dataframe(spark, FACTS, HISTORY), folder)
    )
    popularity = {
        (movie_id, load_day.toordinal()): value
        for movie_id, _, load_day, _, _, value in HISTORY
        if (value or 0) > 0
    }
    assert [
        (movie_id, load_day.toordinal(), current, actual)
        for movie_id, load_day, current, actual, _ in predictions
    ] == [
        (movie_id, load_day, value, popularity.get((movie_id, load_day + 1)))
        for (movie_id, load_day), value in popularity.items()
        if load_day > CUTOFF.toordinal()
    ]
    current, actual, forecast = np.log([row[2:] for row in predictions if row[3]]).T
    assert np.mean((forecast - actual) ** 2) < 0.8 * np.mean((current - actual) ** 2)
    assert folder.report().mean_squared_log_error == pytest.approx(
        np.mean((forecast - actual) ** 2)
    )

    perturbed_predictions = rows(
        forecast_popularity(
            make_dataframe(spark, FACTS, perturb_future_facts(HISTORY)),
            new_folder("other"),
        )
    )
    first_day_forecasts = [
        [row[4] for row in result if row[1] == day(LAST_DAY - 13)]
        for result in (predictions, perturbed_predictions)
    ]
    assert first_day_forecasts[0] == pytest.approx(first_day_forecasts[1])


def test_dropout_risk_beats_constant_baseline_without_data_leakage(spark, new_folder):
    folder = new_folder()
    predictions = rows(
        predict_dropout_risk(make_dataframe(spark, FACTS, HISTORY), folder)
    )
    listed_keys = {(movie_id, load_day) for movie_id, _, load_day, *_ in HISTORY}
    load_days = sorted({load_day for _, load_day in listed_keys})
    next_load_day = dict(zip(load_days, load_days[1:]))
    dropout_labels = {
        key: (key[0], next_load_day[key[1]]) not in listed_keys
        for key in listed_keys
        if key[1] in next_load_day
    }
    assert [row[:3] for row in predictions] == [
        (*key, dropout_labels.get(key))
        for key in sorted(listed_keys)
        if key[1] > CUTOFF
    ]
    assert all(0 <= row[3] <= 1 for row in predictions)
    base_rate = np.mean(
        [
            label
            for (_, load_day), label in dropout_labels.items()
            if next_load_day[load_day] <= CUTOFF
        ]
    )
    outcome, risk = np.array([row[2:] for row in predictions if row[2] is not None]).T
    assert np.mean((risk - outcome) ** 2) < 0.9 * np.mean((base_rate - outcome) ** 2)
    assert folder.report().brier_score == pytest.approx(np.mean((risk - outcome) ** 2))

    perturbed_predictions = rows(
        predict_dropout_risk(
            make_dataframe(spark, FACTS, perturb_future_facts(HISTORY)),
            new_folder("other"),
        )
    )
    first_day_risks = [
        [row[3] for row in result if row[1] == day(LAST_DAY - 13)]
        for result in (predictions, perturbed_predictions)
    ]
    assert first_day_risks[0] == pytest.approx(first_day_risks[1])


def test_revenue_model_beats_ols_baseline_without_target_leakage(spark, new_folder):
    rng = np.random.default_rng(1)
    budget, votes, popularity = np.exp(rng.normal([[16], [5], [3]], 1, (3, 700)))
    revenue = budget * votes**0.3 * np.exp(rng.normal(0, 0.5, 700))
    budget[::7], votes = 0, votes.astype(int)
    test_mask = np.arange(700) % 5 == 0
    movies_df = make_dataframe(
        spark,
        MOVIES,
        [(movie_id, *[None] * 5, amount) for movie_id, amount in enumerate(budget)]
        + [(1,)],
    )
    invalid_facts = [(700, 7, day(1)), (701, 7, day(1), None, -4, -1.0, 0.0)]

    def fit_and_predict(revenues, folder):
        facts = [
            (movie_id, 7, day(1), None, *row)
            for movie_id, row in enumerate(zip(votes, popularity, revenues))
        ]
        return rows(
            estimate_revenue(
                make_dataframe(spark, FACTS, facts + invalid_facts), movies_df, folder
            )
        )

    predictions = fit_and_predict(revenue, new_folder())
    assert [row[1] for row in predictions] == [
        *np.where(test_mask, "test", "train"),
        "unknown",
        "unknown",
    ]
    estimates = np.array([row[3] for row in predictions])
    assert np.isfinite(estimates).all()
    features = np.c_[np.ones(700), np.log1p([budget, votes, popularity]).T]
    ols_estimates = (
        features @ np.linalg.lstsq(features[~test_mask], np.log(revenue[~test_mask]))[0]
    )
    rmse, ols_rmse = (
        np.mean((x - np.log(revenue))[test_mask] ** 2) ** 0.5
        for x in (estimates[:700], ols_estimates)
    )
    assert rmse < ols_rmse and new_folder().report().rmse == pytest.approx(rmse)
    perturbed_predictions = fit_and_predict(
        np.where(test_mask, 1.0, revenue), new_folder("other")
    )
    assert [row[3] for row in perturbed_predictions] == pytest.approx(estimates)


def test_segmentation_uses_all_clusters_and_assigns_movies_to_nearest_centroid(
    spark, new_folder
):
    rng = random.Random(1)
    movies = [
        (rng.uniform(0, 10), rng.randrange(900), rng.uniform(0, 90), rng.randint(1, 9))
        for _ in range(600)
    ]
    movies += [(None, None, None, 1), (-1.0, -1, 0.0, 1)]
    facts = [
        (movie_id, 7, day(n), *row[:3])
        for movie_id, row in enumerate(movies)
        for n in [*range(row[3]), 0]
    ]
    _, day_counts, segment_ids = map(
        np.array,
        zip(*rows(segment_movies(make_dataframe(spark, FACTS, facts), new_folder()))),
    )
    features = np.nan_to_num(np.array(movies, dtype=float)).clip(0)
    assert (
        (day_counts == features[:, 3]).all()
        and set(segment_ids) == set(range(8))
        and segment_ids[-1] == segment_ids[-2]
    )

    features[:, 1:] = np.log1p(features[:, 1:])
    assert new_folder().model().stages[1].mean.toArray() == pytest.approx(
        features.mean(axis=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segment_ids
        )
        >= 0.98
    )


@pytest.mark.parametrize(("max_iterations", "warns"), [(1, True), (100, False)])
def test_segmentation_warns_when_max_iterations_is_reached(
    spark, new_folder, caplog, max_iterations, warns
):
    facts_df = make_dataframe(
        spark,
        FACTS,
        [
            (movie_id, 7, day(1), movie_id / 2, movie_id**2, 1.0, 1.0)
            for movie_id in range(20)
        ],
    )
    segment_movies(facts_df, new_folder(), segments=2, max_iterations=max_iterations)
    assert ("may not have converged" in caplog.text) == warns


def test_models_fall_back_to_defaults_with_insufficient_training_data(
    spark, new_folder
):
    facts_df = make_dataframe(spark, FACTS, [(5, 7, day(1), None, None, 1.0, 1.0)])
    assert rows(
        estimate_revenue(
            facts_df, make_dataframe(spark, MOVIES, []), new_folder("revenue")
        )
    ) == [(5, "test", 0.0, None)]
    assert rows(forecast_popularity(facts_df, new_folder("forecast"))) == [
        (5, day(1), 1.0, None, 1.0)
    ]
    assert rows(predict_dropout_risk(facts_df, new_folder("risk"))) == [
        (5, day(1), None, 0.5)
    ]
    assert rows(segment_movies(facts_df, new_folder("segments"))) == [(5, 1, 0)]


def test_models_handle_zero_variance_history(spark, new_folder):
    facts_df = make_dataframe(
        spark, FACTS, [(1, 7, day(day_num), 5.0, 5, 1.0, 1.0) for day_num in range(20)]
    )
    assert rows(
        estimate_revenue(
            facts_df, make_dataframe(spark, MOVIES, []), new_folder("revenue")
        ),
        "estimate",
    ) == [(0.0,)]
    assert set(
        rows(forecast_popularity(facts_df, new_folder("forecast")), "forecast")
    ) == {(1.0,)}
    assert set(rows(predict_dropout_risk(facts_df, new_folder("risk")), "risk")) == {
        (0.0,)
    }


def test_correlation_is_null_for_constant_or_missing_values(spark):
    facts = [
        (movie_id, 7, day(2), 0.1, movie_id, 10.0 - movie_id, 0.0)
        for movie_id in (1, 2, 3)
    ] + [(1, 7, day(1), 9.0, 99)]
    correlations = rows(
        compute_pairwise_correlations(
            make_dataframe(spark, FACTS, facts), make_dataframe(spark, MOVIES, [])
        )
    )
    by_pair = {row[:2]: row[2:] for row in correlations}
    assert len(by_pair) == 15
    assert by_pair["cant_votos", "popularidad"] == (3, pytest.approx(-1))
    assert by_pair["cant_votos", "prom_puntuacion"] == (3, None)
    assert by_pair["cant_votos", "recaudacion"] == (0, None)
