"""SQL equivalents of the jobs in :mod:`.personal`."""

from reelkin.plans.inputs_sql import (
    TERM_COUNT_CTES,
    NEIGHBOURS_EXCLUDING_SELF,
    SCORING_CTES,
    cleaned_catalog_sql,
    current_ratings,
    scoring_ctes,
)

_RATED_CTES = f"""{TERM_COUNT_CTES},
rated AS MATERIALIZED (SELECT r.*, row_no FROM ({current_ratings("ratings")}) r JOIN catalog USING (movie_id))"""


def _profiles_sql(ratings_table: str) -> str:
    return f"""
        SELECT user_id, term, sum(rating * term_count) AS weight, count(*) AS movie_count
        FROM {ratings_table} JOIN counts USING (movie_id) GROUP BY ALL"""


def _personal_list_ctes(users_table: str, profiles_sql: str, seen_table: str) -> str:
    """Build the CTEs for ``lists``: the movies most similar to each user's profile, excluding ``seen_table``."""
    return f"""
    interests AS MATERIALIZED ({profiles_sql}),
    dots AS (
        SELECT user_id, movie_id, sum(weight * term_count) AS dot FROM interests JOIN counts USING (term) GROUP BY ALL),
    scores AS (
        SELECT user_id, movie_id, catalog.row_no, coalesce(sqrt(dot * dot / (user_norm2 * norm2)), 0) AS score
        FROM (SELECT DISTINCT user_id FROM {users_table}) JOIN catalog ON true
        LEFT JOIN (SELECT user_id, sum(weight * weight) AS user_norm2 FROM interests GROUP BY ALL) USING (user_id)
        LEFT JOIN (SELECT movie_id, sum(term_count * term_count) AS norm2 FROM counts GROUP BY ALL) USING (movie_id)
        LEFT JOIN dots USING (user_id, movie_id)
        ANTI JOIN {seen_table} USING (user_id, movie_id)),
    lists AS (
        SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, row_no))::INT AS rank,
            movie_id, score
        FROM scores QUALIFY rank <= 19)"""


USER_PROFILES = f"WITH {_RATED_CTES} {_profiles_sql('rated')}"

RECOMMEND_FOR_USER = f"WITH {_RATED_CTES}, {_personal_list_ctes('rated', _profiles_sql('rated'), 'rated')} SELECT * FROM lists"

RECOMMEND_FROM_LAST_LIKED = f"""
WITH {_RATED_CTES},
likes AS (
    SELECT user_id, movie_id FROM rated WHERE rating >= 4
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, row_no) = 1),
liked_terms AS (SELECT user_id, term, term_count AS weight FROM likes JOIN counts USING (movie_id)),
{_personal_list_ctes("likes", "FROM liked_terms", "rated")}
SELECT user_id, rank, likes.movie_id AS liked_movie_id, lists.movie_id, score FROM lists JOIN likes USING (user_id)"""

_HOLDOUT_SPLIT_CTES = f"""{_RATED_CTES},
held_out AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
        <= count(*) OVER (PARTITION BY user_id) // 5),
training AS (FROM rated ANTI JOIN held_out USING (user_id, movie_id))"""

HELD_OUT_RATINGS = f"""
WITH {_HOLDOUT_SPLIT_CTES}
SELECT user_id, movie_id, rating, training_mean
FROM held_out JOIN (SELECT user_id, avg(rating) AS training_mean FROM training GROUP BY ALL) USING (user_id)"""

HOLDOUT_PRECISION = f"""
WITH {_HOLDOUT_SPLIT_CTES}, {_personal_list_ctes("training", _profiles_sql("training"), "training")}
SELECT user_id, count(*) AS liked, count(rank) AS hits,
    count(rank) / (SELECT count(*) FROM lists l WHERE l.user_id = held_out.user_id) AS "precision",
    count(rank) / count(*) AS recall
FROM held_out LEFT JOIN lists USING (user_id, movie_id) WHERE rating >= 4 GROUP BY held_out.user_id"""

MOVIE_RATING_SUMMARY = f"""
SELECT movie_id, row_no IS NOT NULL AS in_catalog, title, count(rating) AS rating_count, avg(rating) AS mean_rating
FROM movies FULL JOIN ({current_ratings("ratings")}) USING (movie_id) GROUP BY ALL"""

GENRE_RATING_BY_YEAR = rf"""
WITH {_RATED_CTES}
SELECT term, try_cast(regexp_extract(title, '\(([0-9]{{4}})\) *\z', 1) AS INT) AS release_year,
    count(DISTINCT movie_id) AS movie_count, count(rating) AS rating_count, avg(rating) AS mean_rating
FROM catalog JOIN counts USING (movie_id) LEFT JOIN rated USING (movie_id)
WHERE release_year IS NOT NULL GROUP BY ALL"""

_DAMPED_RATINGS = f"""
    WITH votes AS (SELECT *, (SELECT sum(rating) / count(*) FROM ({current_ratings("ratings")})) AS overall
        FROM ({cleaned_catalog_sql("movies")}) LEFT JOIN ({current_ratings("ratings")}) USING (movie_id))
    SELECT movie_id, title, genres, row_no, count(rating) AS rating_count,
        overall + (coalesce(sum(rating), 0) - count(rating) * overall) / (count(rating) + 10) AS damped_rating
    FROM votes GROUP BY movie_id, title, genres, row_no, overall"""

TOP_RATED_BY_GENRE = f"""
WITH {TERM_COUNT_CTES}
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY damped_rating DESC, row_no))::INT AS rank,
    movie_id, title, rating_count, damped_rating
FROM ({_DAMPED_RATINGS}) JOIN counts USING (movie_id) QUALIFY rank <= 19"""

_CATALOG_BY_RATING = f"SELECT * REPLACE (row_number() OVER (ORDER BY damped_rating DESC, row_no) AS row_no) FROM ({_DAMPED_RATINGS})"

RECOMMEND_ALL_BEST_RATED = (
    f"WITH {scoring_ctes(_CATALOG_BY_RATING)} {NEIGHBOURS_EXCLUDING_SELF}"
)

JUDGE_LISTS_BY_RATINGS = f"""
WITH {SCORING_CTES},
rated AS MATERIALIZED ({current_ratings("ratings")}),
fans AS (SELECT user_id, movie_id AS query_id FROM rated WHERE rating >= 4),
opinions AS (
    SELECT query_id, rating FROM fans JOIN lists USING (query_id) JOIN rated USING (user_id, movie_id)
    WHERE movie_id <> query_id),
counted AS (
    SELECT movie_id AS query_id, (SELECT count(*) FROM fans WHERE fans.query_id = movie_id) AS fan_count,
        (SELECT count(*) FROM opinions WHERE opinions.query_id = movie_id AND rating >= 4) AS tp,
        (SELECT count(*) FROM opinions WHERE opinions.query_id = movie_id AND rating < 4) AS fp
    FROM catalog)
SELECT *, tp / nullif(tp + fp, 0) AS precision FROM counted"""
