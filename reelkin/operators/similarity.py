"""Views of a catalog's similarity matrix, computed per group of movies with identical terms.

Scores are compared exactly, so the recommender must use ``counts`` or ``binary`` term weighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.functions.vectors import (
    cosine,
    cosine_band,
    cosine_meets_threshold,
    count_vector,
    dot_product,
    score,
    squared_norm,
)
from reelkin.operators.graphs import connected_components, propagate_mass
from reelkin.operators.ordering import sample_rows
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.skew import LookupTable, prefilter_by_keys
from reelkin.search.pairs import (
    expand_pairs,
    count_pairs_by_score,
    find_similar_groups,
    find_spanning_edges,
)
from reelkin.sources.scratch import materialize


def _get_count_weighted_groups(recommender: Recommender) -> DataFrame:
    if recommender.weighting == "tfidf":
        raise ValueError(
            "Exact score comparisons need whole-number weights: use counts or binary."
        )
    return recommender.groups


def signature_matrix(recommender: Recommender) -> DataFrame:
    """Return the losslessly compressed similarity matrix: one row per signature pair with a positive score."""
    groups = _get_count_weighted_groups(recommender)
    group_info = groups.select("group_id", F.struct("signature", "size"))
    pairs = LookupTable(group_info.toDF("query_id", "one"), "query_id").join(
        find_similar_groups(groups, 0)
    )
    pairs = LookupTable(group_info.toDF("group_id", "other"), "group_id").join(pairs)
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return pairs.select(
        first["signature"].alias("signature_a"),
        second["signature"].alias("signature_b"),
        first["size"].alias("movies_a"),
        second["size"].alias("movies_b"),
        score().alias("score"),
    )


def score_histogram(recommender: Recommender, bands: int = 10) -> DataFrame:
    """Count the ordered movie pairs in each score band. The last band contains only scores of exactly 1."""
    score_counts = count_pairs_by_score(_get_count_weighted_groups(recommender))
    by_band = score_counts.groupBy(
        cosine_band(F.col("dot"), F.col("query_norm2"), F.col("norm2"), bands).alias(
            "band"
        )
    )
    band_counts = by_band.agg(F.sum("pairs").alias("pairs"))

    def count_pairs_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("pairs"))), F.lit(0))

    lowest_band_count = recommender.catalog.count() ** 2 - count_pairs_where(
        F.col("band") > 0
    )
    histogram = F.array(
        lowest_band_count,
        *[count_pairs_where(F.col("band") == band) for band in range(1, bands + 1)],
    )
    return band_counts.agg(histogram.alias("counts")).select(
        F.posexplode("counts").alias("band", "pair_count")
    )


def find_similar_movie_pairs(recommender: Recommender, threshold: float) -> DataFrame:
    """Return all pairs of distinct movies with a positive score of at least ``threshold``, earlier movie first.

    Every group matches itself, but only groups with multiple movies yield within-group pairs. Other
    self-matches, and movies that appear in no pair, are filtered out before the shuffle.
    """
    groups = _get_count_weighted_groups(recommender)
    norm2 = F.col("norm2")
    inter_group = find_similar_groups(groups, threshold).filter(
        F.col("query_id") != F.col("group_id")
    )
    inter_group = inter_group.select("query_id", "group_id", score().alias("score"))
    intra_group = groups.filter(
        (F.col("size") > 1) & cosine_meets_threshold(norm2, norm2, norm2, threshold)
    )
    pairs = materialize(
        inter_group.union(intra_group.select("group_id", "group_id", F.lit(1.0)))
    )
    paired_ids = pairs.select(
        F.explode(F.array("query_id", "group_id")).alias("group_id")
    )
    movies = prefilter_by_keys(
        recommender.movies.select("group_id", "row_no", "movie_id", "title"),
        paired_ids,
        ["group_id"],
    )
    return (
        expand_pairs(pairs, movies)
        .filter(F.col("a.row_no") != F.col("b.row_no"))
        .select(
            F.col("a.movie_id").alias("movie_id_a"),
            F.col("b.movie_id").alias("movie_id_b"),
            F.col("a.title").alias("title_a"),
            F.col("b.title").alias("title_b"),
            "score",
        )
    )


def find_movie_families(recommender: Recommender, threshold: float) -> DataFrame:
    """Assign each movie to a family: its connected component over edges scoring at least ``threshold``.

    ``family_id`` is the ID of the family's first movie. Each movie without terms forms a singleton family.
    """
    groups = _get_count_weighted_groups(recommender)
    components = connected_components(find_spanning_edges(groups, threshold)).toDF(
        "group_id", "root"
    )
    groups_with_root = groups.join(components, "group_id", "left").withColumn(
        "root", F.coalesce("root", "group_id")
    )
    family_ids = recommender.catalog.select(
        F.col("row_no").alias("root"), F.col("movie_id").alias("family_id")
    )
    family_sizes = (
        groups_with_root.groupBy("root")
        .agg(F.sum("size").alias("family_size"))
        .join(family_ids, "root")
    )
    families_by_signature = LookupTable(family_sizes, "root").join(
        groups_with_root.select("signature", "root")
    )
    has_no_terms = F.col("signature") == ""
    return (
        LookupTable(families_by_signature, "signature")
        .join(recommender.catalog.select("movie_id", "signature"))
        .select(
            "movie_id",
            F.when(has_no_terms, F.col("movie_id"))
            .otherwise(F.col("family_id"))
            .alias("family_id"),
            F.when(has_no_terms, 1)
            .otherwise(F.col("family_size"))
            .alias("family_size"),
        )
    )


def compute_pagerank(
    recommender: Recommender, iterations: int, damping: float, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute each movie's PageRank in the recommendation graph with a fixed number of iterations.

    All movies in a group link to the same recommendations, so the iterations run on groups and
    only the last one distributes the mass to individual movies.
    """
    movie_count = recommender.catalog.count()
    if movie_count < 2 or iterations < 1:
        return recommender.catalog.select(
            "movie_id", F.lit(1 / max(movie_count, 1)).alias("share")
        )
    edge_weight = damping / min(k, movie_count - 1)
    reset_prob = (1 - damping) / movie_count

    def compute_group_mass(movie_mass: float) -> DataFrame:
        return recommender.groups.select(
            F.col("group_id").alias("node"), (F.col("size") * movie_mass).alias("mass")
        )

    entries = recommender.group_lists(k).select("query_id", "group_id", "movie_id")
    entries = materialize(entries.toDF("node", "target", "movie_id"))
    edges = entries.groupBy("node", "target").agg(
        (F.count("*") * edge_weight).alias("fraction")
    )
    mass = propagate_mass(
        compute_group_mass(1 / movie_count),
        edges,
        compute_group_mass(reset_prob),
        iterations - 1,
    )
    incoming_mass = (
        entries.join(mass, "node")
        .groupBy("movie_id")
        .agg((F.sum("mass") * edge_weight).alias("received"))
    )
    pagerank = F.coalesce("received", F.lit(0.0)) + reset_prob
    return recommender.catalog.join(incoming_mass, "movie_id", "left").select(
        "movie_id", pagerank.alias("share")
    )


def compute_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Return the individual and joint movie counts and set cosine similarity of each co-occurring term pair."""
    term_sets = catalog.groupBy(
        F.sort_array(F.array_distinct(terms("genres"))).alias("terms")
    )
    term_sets = materialize(term_sets.agg(F.count("*").alias("movies")))
    exploded_terms = term_sets.select(
        "terms", "movies", F.posexplode("terms").alias("index", "term_a")
    )
    counts = materialize(
        exploded_terms.groupBy("term_a").agg(F.sum("movies").alias("movies_a"))
    )
    pairs = (
        exploded_terms.withColumn(
            "term_b", F.explode(F.slice("terms", F.col("index") + 2, F.size("terms")))
        )
        .groupBy("term_a", "term_b")
        .agg(F.sum("movies").alias("movies_both"))
    )
    pairs = LookupTable(counts.toDF("term_b", "movies_b"), "term_b").join(
        LookupTable(counts, "term_a").join(pairs)
    )
    similarity = cosine(
        F.col("movies_both").cast("double"), F.col("movies_a"), F.col("movies_b")
    )
    return pairs.select(
        "term_a",
        "term_b",
        "movies_a",
        "movies_b",
        "movies_both",
        similarity.alias("score"),
    )


def sample_scores(catalog: DataFrame, rows: int, columns: int, seed: int) -> DataFrame:
    """Return a random submatrix of the similarity matrix, sampling rows and columns independently."""
    vector = count_vector(terms("genres"))
    column = F.struct(
        "column_slot",
        F.col("movie_id").alias("column_movie_id"),
        "genres",
        vector.alias("other"),
    )
    sampled_columns = sample_rows(
        catalog, "movie_id", columns, f"{seed}/columns", "column_slot"
    ).agg(F.collect_list(column))
    cells = (
        sample_rows(catalog, "movie_id", rows, f"{seed}/rows", "row_slot")
        .select(
            "row_slot",
            "title",
            vector.alias("vector"),
            sampled_columns.scalar().alias("columns"),
        )
        .select("row_slot", "title", "vector", F.inline("columns"))
    )
    similarity = cosine(
        dot_product("vector", "other"), squared_norm("vector"), squared_norm("other")
    )
    return cells.select(
        "row_slot",
        "column_slot",
        "title",
        "column_movie_id",
        "genres",
        similarity.alias("score"),
    )
