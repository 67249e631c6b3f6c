"""Decision list classifier that predicts a genre term from the highest-confidence word in a title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.text import terms
from reelkin.operators.ordering import last_per_key
from reelkin.operators.skew import LookupTable
from reelkin.sources.scratch import materialize

# Sentinel for unknown genres. It still tokenizes into terms, so it must be excluded explicitly.
NO_GENRES = "(no genres listed)"

# Appended to every title to provide a fallback rule that predicts the most frequent term.
_ALL_TITLES_TOKEN = ""


def is_labelled() -> Column:
    """Return whether a movie has at least one known genre."""
    return (F.size(terms("genres")) > 0) & ~F.col("genres").eqNullSafe(NO_GENRES)


def _explode_title_words() -> Column:
    return F.explode(
        F.array_append(F.array_distinct(terms("title")), _ALL_TITLES_TOKEN)
    ).alias("word")


def fit(train_df: DataFrame, smoothing: float = 3.0) -> DataFrame:
    """Fit ``(word, term, confidence)`` rules that map each title word to its most likely genre term.

    The confidence is smoothed towards the term's prior, with ``smoothing`` as the pseudo-count.
    """
    words = train_df.select(
        F.array_distinct(terms("genres")).alias("terms"), _explode_title_words()
    )
    cooccurrences = materialize(
        words.select("word", F.posexplode("terms").alias("place", "term"))
        .groupBy("word", "term")
        .agg(
            F.count("*").alias("both"),
            F.count_if(F.col("place") == 0).alias("as_first_term"),
        )
    )
    title_counts = cooccurrences.groupBy("word").agg(
        F.sum("as_first_term").alias("titles")
    )
    totals = cooccurrences.filter(F.col("word") == _ALL_TITLES_TOKEN)
    priors = totals.select(
        "term",
        (F.col("both") / totals.select(F.sum("as_first_term")).scalar()).alias("share"),
    )
    confidence = (F.col("both") + smoothing * F.col("share")) / (
        F.col("titles") + smoothing
    )
    rules = LookupTable(priors, "term").join(cooccurrences).join(title_counts, "word")
    return last_per_key(
        rules.select("word", "term", confidence.alias("confidence")),
        ["word"],
        ["confidence", "term"],
    )


def predict(model: DataFrame, movies: DataFrame) -> DataFrame:
    """Replace ``title`` with ``predicted_term``. Rows must be unique on the remaining columns."""
    other_cols = [column for column in movies.columns if column != "title"]
    rules = LookupTable(model, "word").join(
        movies.select(*other_cols, _explode_title_words()), "left"
    )
    return rules.groupBy(*other_cols).agg(
        F.max(F.struct("confidence", "term"))["term"].alias("predicted_term")
    )
