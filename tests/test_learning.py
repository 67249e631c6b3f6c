"""Tests that models outperform their baselines on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelkin import Table
from reelkin.plans import learning
from reelkin.plans.inputs_sql import cleaned_catalog_sql
from reelkin.plans.personal_sql import HELD_OUT_RATINGS
from reelkin.session import run_concurrently
from tests import brute_force, samples
from tests.comparing import assert_same_rows, rows, run_sql


def join_with_sql_result(result, query: str, data_dir: str) -> pd.DataFrame:
    """Join a job's result with a SQL query's result, asserting that their rows match one-to-one."""
    actual = result.toArrow().to_pandas()
    expected = run_sql(query, data_dir).to_pandas()
    joined = actual.merge(expected, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected)
    return joined


@pytest.mark.parametrize(
    ("job", "report", "allowed"),
    [
        (learning.learn_user_tastes, "taste_error", 0.95),
        (learning.learn_collaborative_ratings, "collaborative_error", 0.97),
    ],
)
def test_rating_models_outperform_user_mean_baseline(
    spark, medium_data, tmp_path, job, report, allowed
):
    scored = join_with_sql_result(
        job(spark, medium_data, str(tmp_path)), HELD_OUT_RATINGS, medium_data
    )
    model_rmse, baseline_rmse = (
        float(((scored[column] - scored.rating) ** 2).mean() ** 0.5)
        for column in ("predicted", "training_mean")
    )
    assert scored.predicted.between(0.5, 5).all()
    assert model_rmse <= allowed * baseline_rmse
    assert_same_rows(
        Table(spark, str(tmp_path / report)).read(),
        [(len(scored), model_rmse, baseline_rmse)],
    )


@pytest.mark.parametrize(
    "job", [learning.learn_user_tastes, learning.learn_collaborative_ratings]
)
def test_held_out_ratings_do_not_influence_predictions(spark, odd_data, tmp_path, job):
    tables = samples.generate_edge_case_tables()
    held_out = {row[:2] for row in rows(run_sql(HELD_OUT_RATINGS, odd_data))}
    valid_ratings = {half_stars / 2 for half_stars in range(1, 11)}
    tables["ratings"] = [
        (
            (*row[:2], 0.5, row[3])
            if row[:2] in held_out and row[2] in valid_ratings
            else row
        )
        for row in tables["ratings"]
    ]
    modified_data = samples.write_tables(tmp_path, tables)
    results = run_concurrently(
        spark, lambda: job(spark, odd_data), lambda: job(spark, modified_data)
    )
    assert (
        join_with_sql_result(results[0], HELD_OUT_RATINGS, odd_data)
        .predicted.between(0.5, 5)
        .all()
    )
    assert_same_rows(*[result.drop("rating") for result in results])


def test_user_preferences_include_rare_terms(spark, tmp_path):
    rng = random.Random(1)
    common_terms = [f"g{n}" for n in range(70)]
    movies = [
        (n, f"Film {n}", "|".join([*rng.sample(common_terms, 20), f"rare{n % 4}"]), n)
        for n in range(400)
    ]
    stars = [1.0, 2.0, 4.0, 5.0]
    ratings = [
        (user, n, stars[(user + n) % 4], rng.randrange(999))
        for user in range(20)
        for n in rng.sample(range(400), 250)
    ]
    data_dir = samples.write_tables(
        tmp_path / "data", {"movies": movies, "ratings": ratings}
    )
    learning.learn_user_tastes(spark, data_dir, str(tmp_path))
    metrics = Table(spark, f"{tmp_path}/taste_error").read().first()
    assert metrics.ratings == 1_000 and metrics.model_rmse < 0.5 * metrics.baseline_rmse
    assert {
        len(row.tastes) for row in Table(spark, f"{tmp_path}/tastes").read().collect()
    } == {74}


def test_purchase_model_learns_weight_for_every_category(spark, tmp_path):
    viewers = [
        (n, 30, 100, f"school {n // 5}", "Single", ["No", "Yes"][n // 5 % 2])
        for n in range(25_000)
    ]
    samples.write_table(tmp_path, "viewer_survey", viewers)
    learning.predict_purchase(spark, str(tmp_path), str(tmp_path))
    assert Table(spark, f"{tmp_path}/purchase_weights").read().count() == 5_000 + 4
    assert Table(spark, f"{tmp_path}/purchase_quality").read().first().accuracy > 0.98


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_genre_clusters_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    catalog = rows(
        run_sql(
            f"SELECT movie_id, genres FROM ({cleaned_catalog_sql('movies')})", data_dir
        )
    )
    counts = pd.DataFrame(
        {
            key: brute_force.counts(text)
            for key, text in catalog
            if brute_force.counts(text)
        }
    ).T.fillna(0)
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0).sort_index()
    assignments = (
        learning.genre_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("movie_id")
        .sort_index()
    )
    assert (
        list(assignments.index) == list(unit_vectors.index)
        and assignments.cluster_no.between(0, 19).all()
    )
    centroids = unit_vectors.groupby(assignments.cluster_no).mean()
    distances = ((unit_vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(unit_vectors)),
        centroids.index.get_indexer(assignments.cluster_no),
    ]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.45 * ((unit_vectors - unit_vectors.mean()) ** 2).to_numpy().sum()
    )


def test_genre_classifier_outperforms_majority_class_baseline(
    spark, medium_data, tmp_path
):
    movies = rows(
        run_sql(
            "SELECT movie_id, nullif(genres, '(no genres listed)') FROM movies WHERE title NOTNULL",
            medium_data,
        )
    )
    terms = {key: set(brute_force.counts(text)) for key, text in movies}
    train_ids = {key for key, labels in terms.items() if labels and key % 5}
    [(majority_class, _)] = Counter(
        term for key in train_ids for term in terms[key]
    ).most_common(1)
    predictions = learning.predict_missing_genres(
        spark, medium_data, str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(key, bool(terms[key])) for key in terms.keys() - train_ids],
    )
    assert all(row.predicted_term for row in predictions)
    test_rows = [row for row in predictions if row.held_out]
    accuracy = float(
        np.mean([row.predicted_term in terms[row.movie_id] for row in test_rows])
    )
    assert (
        accuracy
        >= np.mean([majority_class in terms[row.movie_id] for row in test_rows]) + 0.15
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/genre_accuracy").read(), [(len(test_rows), accuracy)]
    )


def test_genre_classifier_fits_on_training_titles_only(spark, tmp_path):
    train_rows = [
        (1, "Robot Dawn", "Space"),
        (2, "ROBOT robot", "Space"),
        (3, "Tears", "Drama"),
        (4, "", "Drama"),
    ]
    train_rows += [(6, "Rain", "Drama|drama"), (7, None, "War")]
    query_rows = [
        (5, "Robot", "War"),
        (-10, "Robot", "War"),
        (11, "Robot", None),
        (12, "?", "-"),
        (15, "New", "X"),
    ]
    samples.write_table(
        tmp_path,
        "movies",
        [(*row, row_no) for row_no, row in enumerate(train_rows + query_rows)],
    )
    expected = [(5, True, "space"), (-10, True, "space"), (11, False, "space")]
    expected += [(12, False, "drama"), (15, False, "drama")]
    assert_same_rows(learning.predict_missing_genres(spark, str(tmp_path)), expected)


def test_purchase_model_meets_auc_threshold(spark, medium_data, tmp_path):
    viewers = join_with_sql_result(
        learning.predict_purchase(spark, medium_data, str(tmp_path)),
        "FROM viewer_survey",
        medium_data,
    )
    is_labelled = viewers.purchased.isin(["Yes", "No"])
    expected_splits = np.select(
        [~is_labelled, viewers.respondent_id % 5 == 0], ["unlabelled", "test"], "train"
    )
    assert (viewers.role == expected_splits).all()
    positive_scores, negative_scores = (
        viewers.query(
            f"role == 'test' and purchased == '{label}'"
        ).probability.to_numpy()
        for label in ("Yes", "No")
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert viewers.probability.between(0, 1).all() and auc >= 0.68
    assert Table(
        spark, f"{tmp_path}/purchase_quality"
    ).read().first().area_under_curve == pytest.approx(auc)


@pytest.mark.parametrize("answers", [["Yes", "No"], ["Yes", "Yes"], [None, "maybe"]])
def test_purchase_model_scores_every_viewer(spark, tmp_path, answers):
    viewers = [
        (1, 30, 100, "School", "Single", answers[0]),
        (2, 60, 0, None, None, answers[1]),
        (5, None, -1, "Unseen", "", "No"),
    ]
    samples.write_table(tmp_path, "viewer_survey", viewers)
    scored = join_with_sql_result(
        learning.predict_purchase(spark, str(tmp_path)),
        "FROM viewer_survey",
        str(tmp_path),
    )
    assert scored.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "job",
    [
        learning.genre_clusters,
        learning.learn_user_tastes,
        learning.learn_collaborative_ratings,
        learning.predict_missing_genres,
        learning.predict_purchase,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
