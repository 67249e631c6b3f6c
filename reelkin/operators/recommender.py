"""Content-based recommendations: rank movies by the cosine similarity of their genre terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.functions.text import signature, signature_terms, terms
from reelkin.functions.vectors import (
    score_sort_order,
    count_vector,
    dot_product,
    dot_with_terms,
    score,
    squared_norm,
)
from reelkin.operators.features import smoothed_idf
from reelkin.operators.ordering import top_rows
from reelkin.operators.skew import LookupTable
from reelkin.search import neighbours
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize

# A recommendation list holds positions 2 to 20 of a movie's ranking.
LIST_LENGTH = 19

WEIGHTINGS = ("counts", "binary", "tfidf")
EXCLUSIONS = ("first", "self")

# TF-IDF weights are not integers, so scores are rounded before comparison.
_TFIDF_DECIMALS = 9


def _add_count_cosine_score(
    catalog: DataFrame, query_terms: Sequence[str]
) -> DataFrame:
    """Add ``dot``, both squared norms and the cosine ``score`` against ``query_terms``, without a shuffle."""
    term_list = signature_terms("signature")
    score_components = {
        "dot": dot_with_terms(term_list, query_terms),
        "query_norm2": F.lit(
            float(sum(count * count for count in Counter(query_terms).values()))
        ),
        "norm2": squared_norm(count_vector(term_list)),
    }
    return catalog.withColumns(score_components).withColumn("score", score())


def drop_first_position(ranking: DataFrame) -> DataFrame:
    """Drop ``position`` 1, whichever row holds it, and renumber the remaining rows from 1 as ``rank``."""
    position = F.col("position")
    return (
        ranking.filter(position > 1)
        .withColumn("rank", (position - 1).cast("int"))
        .drop("position")
    )


def _validate_choice(name: str, value: str, allowed: Sequence[str]) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")


def _validate_list_options(k: int, exclude: str = "first") -> None:
    _validate_choice("exclude", exclude, EXCLUSIONS)
    if k < 1:
        raise ValueError(f"The list length must be at least 1, not {k}")


class Recommender:
    """Content-based recommender that materialises a catalog once and reuses it across queries.

    The catalog needs ``movie_id``, ``title``, ``genres`` and a unique ``row_no``, which breaks ties.
    It is used as given; see :func:`reelkin.operators.cleaning.clean`. Terms are weighted by
    frequency (``counts``), presence (``binary``) or TF-IDF (``tfidf``).

    A movie's *ranking* is the whole catalog by descending score, including the movie itself and zero scores.
    Its *recommendation list* excludes one entry. ``exclude="first"`` drops the top entry, which
    is an earlier movie if one has the same terms; ``exclude="self"`` drops the movie itself.
    """

    def __init__(self, catalog: DataFrame, weighting: str = "counts"):
        _validate_choice("weighting", weighting, WEIGHTINGS)
        term_list = (
            F.array_distinct(terms("genres"))
            if weighting == "binary"
            else terms("genres")
        )
        self.weighting = weighting
        self.catalog = materialize(
            catalog.select(
                "movie_id",
                "title",
                "genres",
                "row_no",
                signature(term_list).alias("signature"),
            )
        )

    @property
    def decimals(self) -> int | None:
        """The number of decimal places that scores are rounded to before comparison, or None for no rounding."""
        return _TFIDF_DECIMALS if self.weighting == "tfidf" else None

    def weighted_by_rarity(self) -> Recommender:
        """Return a TF-IDF-weighted copy of this recommender that shares its materialised catalog."""
        weighted = copy(self)
        weighted.weighting = "tfidf"
        vars(weighted).pop("_by_signature", None)
        return weighted

    @property
    def groups(self) -> DataFrame:
        """One row per ``signature``: ``group_id``, ``size``, ``vector`` and ``norm2``."""
        return self._by_signature.rows

    def group_lookup(self, key: str, *columns: Column | str) -> LookupTable:
        """Build a lookup table of group columns or vector entries, keyed by ``signature`` or ``group_id``."""
        return LookupTable(
            self.groups.select(key, *columns), key, part_of=self._by_signature
        )

    @cached_property
    def _by_signature(self) -> LookupTable:
        groups = (
            self.catalog.groupBy("signature")
            .agg(F.min("row_no").alias("group_id"), F.count("*").alias("size"))
            .withColumn("vector", count_vector(signature_terms("signature")))
        )
        if self.weighting == "tfidf":
            groups = self._apply_rarity(materialize(groups))
        return LookupTable(
            groups.withColumn("norm2", squared_norm("vector")), "signature"
        )

    def _apply_rarity(self, groups: DataFrame) -> DataFrame:
        entries = groups.select("group_id", "size", F.inline("vector"))
        term_idf = entries.groupBy("term").agg(
            smoothed_idf(F.sum("size"), self.catalog.count()).alias("rarity")
        )
        tfidf_entry = F.struct(
            "term", (F.col("weight") * F.col("rarity")).alias("weight")
        )
        with_idf = LookupTable(term_idf, "term").join(entries)
        vectors = with_idf.groupBy("group_id").agg(
            F.sort_array(F.collect_list(tfidf_entry)).alias("weighted")
        )
        reweighted = groups.join(vectors, "group_id", "left")
        return reweighted.withColumn("vector", F.coalesce("weighted", "vector")).drop(
            "weighted"
        )

    @cached_property
    def movies(self) -> DataFrame:
        """The catalog with each movie's ``group_id``."""
        return self.group_lookup("signature", "group_id").join(self.catalog)

    def find(self, title: str | None = None) -> Row | None:
        """Return the first movie with exactly this title, or the first catalog movie if ``title`` is None."""
        matches = (
            self.catalog
            if title is None
            else self.catalog.filter(F.col("title") == title)
        )
        return matches.orderBy("row_no").first()

    def scores(self, movie: Row | None) -> DataFrame:
        """Return every movie with its ``score`` against a result of :meth:`find`, or no rows if that is None."""
        if movie is None:
            return _add_count_cosine_score(self.catalog.limit(0), [])
        if self.weighting != "tfidf":
            return _add_count_cosine_score(self.catalog, movie.signature.split())
        query_group = self.groups.filter(F.col("signature") == movie.signature).first()
        vector = array_literal(
            (entry.asDict() for entry in query_group.vector),
            "struct<term: string, weight: double>",
        )
        scored = self.groups.select(
            "signature",
            dot_product("vector", vector).alias("dot"),
            F.lit(query_group.norm2).alias("query_norm2"),
            "norm2",
        )
        return (
            LookupTable(scored, "signature")
            .join(self.catalog)
            .withColumn("score", score())
        )

    def recommend(
        self, title: str | None = None, k: int = LIST_LENGTH, exclude: str = "first"
    ) -> DataFrame:
        """Compute recommendations for one title in a single scan. An unknown title returns no rows."""
        _validate_list_options(k, exclude)
        movie = self.find(title)
        scored = self.scores(movie)
        sort_order = [score_sort_order(self.decimals), "row_no"]
        if exclude == "self" and movie is not None:
            recommendations = top_rows(
                scored.filter(F.col("row_no") != movie.row_no), sort_order, k
            )
        else:
            recommendations = drop_first_position(
                top_rows(scored, sort_order, k + 1, "position")
            )
        return recommendations.select(
            "rank",
            F.lit(movie and movie.title).cast("string").alias("query_title"),
            F.lit(movie and movie.genres).cast("string").alias("query_genres"),
            "movie_id",
            "title",
            "genres",
            "score",
        )

    def members(
        self, max_depth: int, columns: Sequence[str] = ("movie_id",)
    ) -> LookupTable:
        """Build a lookup table of the movies that can rank in the top ``max_depth``, with the given catalog columns."""
        return neighbours.build_member_lookup(
            self.movies.select("group_id", "row_no", *columns), max_depth
        )

    def candidates(
        self,
        max_depth: int,
        columns: Sequence[str] = ("movie_id",),
        queries: DataFrame | None = None,
    ) -> DataFrame:
        """Return an unranked superset of each query's top movies; see :func:`.neighbours.exact_matches`."""
        search = partial(
            neighbours.exact_matches, self.groups, max_depth, queries, self.decimals
        )
        if queries is not None:
            return neighbours.expand_to_members_variable_depth(
                search(), self.movies.select("group_id", "row_no", *columns)
            )
        matches, members = run_concurrently(
            self.catalog.sparkSession, search, partial(self.members, max_depth, columns)
        )
        return neighbours.expand_to_members(matches, members, max_depth)

    def orderings(
        self,
        depth: int,
        columns: Sequence[str] = ("movie_id",),
        queries: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``depth`` ranked movies for each group, or for each of the given queries.

        Movies with identical terms have the same ranking, so it is computed once per group. ``query_id``
        identifies the query group, and ``group_id`` the group of the ranked movie.
        """
        return neighbours.rank(
            self.candidates(depth, columns, queries), depth, self.decimals
        )

    def group_lists(
        self, k: int = LIST_LENGTH, columns: Sequence[str] = ("movie_id",)
    ) -> DataFrame:
        """Return each group's recommendations, excluding the top entry, keyed by ``query_id`` and ``rank``."""
        _validate_list_options(k)
        return drop_first_position(self.orderings(k + 1, columns))

    def packed_lists(
        self, k: int = LIST_LENGTH, columns: Sequence[str] = ("movie_id",)
    ) -> DataFrame:
        """Return each group's recommendations as ``(group_id, entries)``.

        ``entries`` is a possibly empty array of structs holding the position, the given columns and the score.
        """
        _validate_list_options(k)
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("position", *columns, "score"))
        )
        by_group = self.orderings(k + 1, columns).groupBy(
            F.col("query_id").alias("group_id")
        )
        return by_group.agg(F.slice(sorted_entries, 2, k).alias("entries"))

    def for_each(self, query_rows: DataFrame, group_results: DataFrame) -> DataFrame:
        """Join ``query_rows`` to ``group_results``, matching ``group_id`` to ``query_id``."""
        return LookupTable(
            group_results.withColumnRenamed("query_id", "group_id"), "group_id"
        ).join(query_rows)

    def for_each_movie(self, group_results: DataFrame) -> DataFrame:
        """Expand each group's results to all its movies; ``query_id`` then holds the ``movie_id``."""
        query_movies = self.movies.select(
            "group_id", F.col("movie_id").alias("query_id")
        )
        return self.for_each(query_movies, group_results).drop("group_id")

    def recommend_all(self, k: int = LIST_LENGTH, exclude: str = "first") -> DataFrame:
        """Return every movie's recommendations as ``(query_id, rank, movie_id, score)``."""
        _validate_list_options(k, exclude)
        if exclude == "self":
            return neighbours.exclude_self_matches(
                self.orderings(k + 1), self.movies, k, "movie_id"
            )
        return self.for_each_movie(
            self.group_lists(k).select("query_id", "rank", "movie_id", "score")
        )

    def approximate_neighbours(
        self, k: int = LIST_LENGTH, recall: float = 0.9
    ) -> DataFrame:
        """Return each movie's approximate ``k`` nearest neighbours, with at least the given ``recall``.

        Only other movies with a score above 0 count as neighbours. The schema matches :meth:`recommend_all`.
        """
        matches = neighbours.find_approximate_matches(self.groups, k + 1, recall)
        rankings = neighbours.rank(
            neighbours.expand_to_members(matches, self.members(k + 1), k + 1), k + 1
        )
        return neighbours.exclude_self_matches(rankings, self.movies, k, "movie_id")

    def titled_lists(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return every movie's recommendations as ``(query_title, rank, title, genres)``."""
        recommendations = self.group_lists(k, ["title", "genres"]).select(
            "query_id", "rank", "title", "genres"
        )
        query_movies = self.movies.select(
            "group_id", F.col("title").alias("query_title")
        )
        return self.for_each(query_movies, recommendations).drop("group_id")
