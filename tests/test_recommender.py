from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelkin import Recommender, clean, read_table
from reelkin.operators import evaluation, personal, similarity
from reelkin.search import neighbours
from reelkin.search.pairs import count_pairs_by_score
from reelkin.search.tiles import Tiling
from reelkin.sources.tables import SCHEMAS
from tests import brute_force, samples
from tests.comparing import assert_same_rows, create_df, get_physical_plan

KEYWORDS = samples.generate_keyword_lists(random.Random(5), 180) + ["", "?"]


def create_catalog_df(session, genres: list[str]):
    return create_df(
        session,
        [(n, f"Film {n}", text, n) for n, text in enumerate(genres)],
        SCHEMAS["movies"],
    )


@pytest.fixture(scope="module")
def small_movies(spark):
    return create_df(spark, samples.SMALL_CATALOG, SCHEMAS["movies"])


@pytest.fixture(scope="module")
def recommender(small_movies):
    return Recommender(clean(small_movies))


@pytest.mark.parametrize(
    ("switched_off", "dropped"),
    [
        ({}, {5, 80, 90, 100}),
        ({"drop_nulls": False}, {5, 80}),
        ({"drop_placeholders": False}, {5, 90, 100, 110}),
        ({"drop_repeated_titles": False}, {80, 90, 100}),
    ],
)
def test_each_cleaning_rule_can_be_disabled(small_movies, switched_off, dropped):
    assert_same_rows(
        clean(small_movies, **switched_off),
        [row for row in samples.SMALL_CATALOG if row[0] not in dropped],
    )


@pytest.mark.parametrize(
    ("title", "exclude", "expected"),
    [
        ("Alpha", "first", [(10, 1.0), (40, 0.866025), (20, 0.816497)]),
        ("Charlie", "first", [(10, 1.0), (40, 0.866025), (20, 0.816497)]),
        ("Charlie", "self", [(30, 1.0), (40, 0.866025), (20, 0.816497)]),
        ("Echo", "first", [(60, 0.816497), (30, 0.0), (20, 0.0)]),
        ("Golf", "first", [(30, 0.0), (20, 0.0), (10, 0.0)]),
        ("Kilo", "first", [(20, 0.57735), (30, 0.471405), (10, 0.471405)]),
        ("alpha", "first", []),
    ],
)
def test_recommend_returns_top_matches_for_title(recommender, title, exclude, expected):
    recommendations = sorted(recommender.recommend(title, 3, exclude).collect())
    assert [(row.movie_id, round(row.score, 6)) for row in recommendations] == expected


def test_clean_pushes_down_filters_and_partially_aggregates_before_shuffle(
    spark, small_data
):
    plan = get_physical_plan(clean(read_table(spark, small_data, "movies")))
    assert (
        "PushedFilters: [IsNotNull(title), IsNotNull(genres), Not(EqualNullSafe(genres,-))]"
        in plan
    )
    assert "partial_min" in plan and plan.count("Exchange") == 1


def test_recommend_uses_no_shuffle_or_python_udf(recommender):
    plan = get_physical_plan(recommender.recommend("Alpha"))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("weighting", ["counts", "binary", "tfidf"])
def test_recommend_matches_recommend_all(small_movies, weighting):
    weighted_recommender = Recommender(clean(small_movies), weighting)
    expected_df = (
        weighted_recommender.recommend_all().filter("query_id = 110").drop("query_id")
    )
    assert_same_rows(
        weighted_recommender.recommend("Kilo").select("rank", "movie_id", "score"),
        expected_df,
    )


def test_rejects_invalid_options(small_movies, recommender):
    with pytest.raises(ValueError, match="weighting"):
        Recommender(small_movies, "idf")
    with pytest.raises(ValueError, match="exclude"):
        recommender.recommend_all(exclude="nobody")
    with pytest.raises(ValueError, match="at least 1"):
        recommender.recommend_all(k=0)


def test_evaluation_reports_full_precision_for_related_genres(spark):
    related_counts = {
        "Comedy|Thriller": 7,
        "Adventure|Comedy": 6,
        "Action|Adventure|Comedy|Thriller": 3,
        "Adventure|Comedy|Thriller": 2,
        "Adventure|Comedy|Crime|Thriller": 1,
    }
    genres = [
        "Adventure|Comedy|Thriller",
        *["Drama"] * 5,
        *[text for text, n in related_counts.items() for _ in range(n)],
    ]
    genre_recommender = Recommender(create_catalog_df(spark, genres))
    assert_same_rows(
        evaluation.list_report(genre_recommender.recommend()),
        [(*item, 19, 0, 1.0, "100%") for item in related_counts.items()],
    )
    assert_same_rows(
        evaluation.precision_per_movie(genre_recommender).filter("query_id = 0"),
        [(0, 19, 0, 1.0, 2 / 19)],
    )


@pytest.mark.parametrize(("k", "exclude"), [(1, "first"), (40, "self")])
@pytest.mark.parametrize("session", ["spark", "tiled"])
def test_keyword_recommendations_match_brute_force(request, session, k, exclude):
    vectors = [brute_force.counts(text) for text in KEYWORDS]
    expected = []
    for query_id, vector in enumerate(vectors):
        ranking = brute_force.rank_by_similarity(vector, vectors)
        candidates = (
            ranking[1:]
            if exclude == "first"
            else [entry for entry in ranking if entry[0] != query_id]
        )
        expected += [
            (query_id, rank, *entry) for rank, entry in enumerate(candidates[:k], 1)
        ]
    catalog_df = create_catalog_df(request.getfixturevalue(session), KEYWORDS)
    assert_same_rows(Recommender(catalog_df).recommend_all(k, exclude), expected)


@pytest.mark.parametrize("threshold", [0, 0.5, 1])
def test_similar_pairs_match_brute_force(tiled, threshold):
    vectors = [brute_force.counts(text) for text in KEYWORDS]
    squared_scores = {
        (a, b): brute_force.squared_cosine_similarity(vectors[a], vectors[b])
        for b in range(len(vectors))
        for a in range(b)
    }
    expected = [
        (*pair, float(value) ** 0.5)
        for pair, value in squared_scores.items()
        if value and value >= threshold**2
    ]
    pairs_df = similarity.find_similar_movie_pairs(
        Recommender(create_catalog_df(tiled, KEYWORDS)), threshold
    )
    assert_same_rows(pairs_df.select("movie_id_a", "movie_id_b", "score"), expected)


def test_finds_large_near_duplicate_family_without_enumerating_pairs(spark):
    keywords_col = F.concat(F.lit("aa|bb|cc|dd|ee|own"), "id")
    catalog_df = spark.range(20_000).select(
        "id", F.col("id").cast("string"), keywords_col, "id"
    )
    families_df = similarity.find_movie_families(
        Recommender(catalog_df.toDF("movie_id", "title", "genres", "row_no")), 0.8
    )
    assert_same_rows(families_df.drop("movie_id").distinct(), [(0, 20_000)])


def test_heavy_rater_does_not_enlarge_member_tier_of_other_users(spark, monkeypatch):
    recommender = Recommender(
        create_catalog_df(spark, ["War", "Drama", "War|Drama", "Comedy"] * 1_500)
    )
    light_rater_rows = [(1, 0, 4.0, 1), (2, 1, 4.0, 1), (2, 5, 4.0, 1)]
    heavy_rater_rows = [(3, movie, 4.0, 1) for movie in range(3_000)]
    original_member_tiers = neighbours.member_tiers
    tier_sizes = []

    def record_tier_sizes(*args):
        tiers = original_member_tiers(*args)
        tier_sizes.append([members.rows.count() for _, members, _ in tiers])
        return tiers

    monkeypatch.setattr(neighbours, "member_tiers", record_tier_sizes)
    ratings_dfs = [
        create_df(spark, ratings, SCHEMAS["ratings"])
        for ratings in (light_rater_rows, light_rater_rows + heavy_rater_rows)
    ]
    before_df, after_df = (
        personal.recommend_by_profile(
            recommender, personal.rated_movies(recommender, df)
        )
        for df in ratings_dfs
    )
    assert tier_sizes == [[20 + 21], [20 + 21, 3 * 1_500]]
    assert_same_rows(after_df.filter("user_id < 3"), before_df)
    assert_same_rows(
        after_df.filter("user_id = 3").select("movie_id"),
        [(3_002 + 4 * n,) for n in range(19)],
    )


def test_prunes_tiles_that_cannot_reach_score_threshold(spark):
    groups_df = Recommender(
        create_catalog_df(spark, ["war" + "|drama" * copies for copies in range(40)])
    ).groups
    query_df = groups_df.filter("group_id = 0").selectExpr(
        "group_id AS query_id", "vector", "norm2"
    )
    tiling = Tiling(groups_df, 2)
    assert [
        tiling.within_reach(query_df.withColumn("needed", F.lit(score))).count()
        for score in (0.0, 0.5)
    ] == [21, 2]


def test_score_histogram_is_aggregated_within_tasks(spark):
    rng = random.Random(1)
    genres = [f"g{n}" for n in range(12)]
    groups_df = Recommender(
        create_catalog_df(
            spark, ["|".join(["all", *rng.sample(genres, 5)]) for _ in range(600)]
        )
    ).groups
    pair_counts = count_pairs_by_score(groups_df).collect()
    assert sum(row.pairs for row in pair_counts) == 600**2 and len(pair_counts) < 100
