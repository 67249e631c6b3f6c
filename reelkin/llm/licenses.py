"""Licence notice detection with a positional index of each notice's rarest words, using only built-in Spark functions.

A single pass reduces every text to the positions of its licence words. Their document frequencies across the
corpus determine the rare word under which each template is indexed. Only an occurrence of such an anchor word
yields a candidate alignment. The template's other words are then checked at their relative positions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.llm.columns import WORD_PATTERN, array_indices, total
from reelkin.llm.notices import NOTICES, PHRASES, LicenseTemplate
from reelkin.sources.scratch import materialize_as_table

_POSTING_SCHEMA = (
    "struct<word:string,offset:int,template:int,label:string,"
    "wording:array<string>,weights:array<double>,mandatory:array<int>>"
)
_MATCHES_SCHEMA = "array<struct<start:int,template:int,label:string,score:double>>"


def _tokenize(text: str) -> list[str]:
    if not text.isascii():
        raise ValueError(f"Templates must be written in ASCII: {text}")
    return re.findall(WORD_PATTERN, text.lower())


def _key_phrase_positions(template: LicenseTemplate) -> list[int]:
    """Return the word positions in a template that its key phrases cover."""
    words = _tokenize(template.wording)
    positions = set()
    for phrase in map(_tokenize, template.key_phrases or [template.wording]):
        starts = [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"A key phrase of {template.label} is not part of its wording."
            )
        positions.update(range(starts[0], starts[0] + len(phrase)))
    return sorted(positions)


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> Iterator[dict]:
    """Index each template under its highest-IDF mandatory word. Every match contains that word, so none is missed."""
    for template_id, template in enumerate(templates):
        words, mandatory = _tokenize(template.wording), _key_phrase_positions(template)
        weights = [idf[word] for word in words]
        offset = max(mandatory, key=weights.__getitem__)
        posting = {
            "word": words[offset],
            "offset": offset,
            "template": template_id,
            "label": template.label,
        }
        yield posting | {"wording": words, "weights": weights, "mandatory": mandatory}


def _extract_license_words(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each row's ``n_words``, its in-vocabulary ``words`` and their positions (``places``)."""
    # The Kelvin sign is the only non-ASCII character that lower-cases to ASCII.
    lowered = F.lower(
        F.replace(F.coalesce("text", F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("�"))
    )
    tokenized = documents.select(
        "doc_id",
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("every_word"),
    )
    all_words = F.col("every_word")
    positions = F.filter(
        array_indices(all_words), lambda i: all_words[i].isin(vocabulary)
    )
    return tokenized.withColumn("places", positions).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(all_words).cast("bigint").alias("n_words"),
        "places",
        F.transform("places", lambda i: all_words[i]).alias("words"),
    )


def _compute_idf(license_words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Return the smoothed IDF of each vocabulary word. An empty-string sentinel counts the documents."""
    doc_terms = license_words.select(
        F.explode(F.array_append(F.array_distinct("words"), "")).alias("word")
    )
    counts = dict(doc_terms.groupBy("word").count().collect())
    return {
        word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1)) + 1
        for word in vocabulary
    }


def _find_anchors(
    license_words: DataFrame, anchor_words: list[str], radius: int
) -> DataFrame:
    """Return one row per occurrence of an anchor word, with the licence words within ``radius`` of it."""
    words, positions = F.col("words"), F.col("places")

    def extract_context(i: Column) -> Column:
        start = F.greatest(i - radius, F.lit(0)) + 1
        context = [
            F.slice(name, start, 2 * radius + 1).alias(name)
            for name in ("words", "places")
        ]
        return F.struct(words[i].alias("word"), positions[i].alias("place"), *context)

    occurrences = F.filter(array_indices(words), lambda i: words[i].isin(anchor_words))
    return license_words.select(
        "row", F.inline(F.transform(occurrences, extract_context))
    )


def _verify_alignments(candidates: DataFrame, min_score: float) -> DataFrame:
    """Return ``(row, match)`` for the candidate alignments that contain all key phrases and reach ``min_score``."""
    start = F.col("place") - F.col("offset")

    def offset_if_aligned(word: Column, position: Column) -> Column:
        return F.when(F.get("wording", position - start) == word, position - start)

    aligned = candidates.withColumn(
        "agreeing", F.array_compact(F.zip_with("words", "places", offset_if_aligned))
    )
    score = total(
        F.transform("agreeing", lambda offset: F.col("weights")[offset])
    ) / total(F.col("weights"))
    matches = aligned.filter(
        (F.size(F.array_except("mandatory", "agreeing")) == 0) & (score >= min_score)
    )
    match = F.struct(start.alias("start"), "template", "label", score.alias("score"))
    return matches.select("row", match.alias("match"))


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASES + NOTICES,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for every row, using its full ``text``.

    A match is ``(start, template, label, score)``: the zero-based word position where the template would start,
    the template's index and label, and the IDF-weighted fraction of its words found at the expected positions.
    Matches are sorted by start, then template. Case and punctuation are ignored. Null and empty texts have no
    words. Rows with a null or duplicate id each get their own output row, and other columns are ignored.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    license_words = materialize_as_table(_extract_license_words(documents, vocabulary))
    postings = list(_build_postings(templates, _compute_idf(license_words, vocabulary)))
    index = documents.sparkSession.range(0, 1, 1, 1).select(
        F.inline(array_literal(postings, _POSTING_SCHEMA))
    )
    radius = max((len(posting["wording"]) for posting in postings), default=0)

    candidates = _find_anchors(
        license_words, [posting["word"] for posting in postings], radius
    ).join(F.broadcast(index), "word")
    matches = (
        _verify_alignments(candidates, min_score)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    all_rows = license_words.select("row", "doc_id", "n_words").join(
        matches, "row", "left"
    )
    return all_rows.select(
        "doc_id",
        "n_words",
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )
