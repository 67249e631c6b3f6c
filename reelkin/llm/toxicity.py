"""A toxicity classifier: one Kneser-Ney bigram model of toxic texts and one of ordinary texts.

A text is scored by the difference of its per-word log-likelihoods. Independently estimated models would
differ by chance on every rare n-gram, and that noise would outweigh the few informative ones. So both use
pooled counts: each unigram or bigram is discounted once, and the remaining mass is split between the classes.
The split follows the n-gram's own class counts only to the extent that they are significant. Otherwise
it backs off, from a bigram to its unigrams and from a unigram to the class sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    broadcast_value,
    sigmoid,
    slice_bounds,
    sliced_udf,
)
from reelkin.llm.examples import LabelledExamples
from reelkin.llm.words import ALPHANUMERIC, TokenizedBatch

# A bigram key packs the first word's id above the second word's. Hashed ids are odd.
_ID_BITS = 31
_ANY_WORD, _TEXT_EDGE = 0, 2
# Prior log-odds that an n-gram is associated with one class.
_PRIOR_LOG_ODDS = -5.0
# Toxic texts may be milder than the examples, so their model is interpolated with the ordinary one.
_ORDINARY_SHARE = 0.3
# Cap on the word count that scales the score, however long the text is.
_WORDS_OF_EVIDENCE = 100
_COUNTED_BYTES = 1 << 21
_COUNT_COLUMNS = ("ordinary", "toxic", "repeats")
_RESULT_COLUMNS = ("ordinary_likelihood", "toxic_likelihood", "score")


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word ids, with a boundary marker after each text, and the text index of each id."""
    words = TokenizedBatch(texts, ALPHANUMERIC)
    ids = np.insert(
        (words.hashes >> (64 - _ID_BITS)).view(np.int64) | 1,
        words.offsets[1:],
        _TEXT_EDGE,
    )
    return ids, offsets_to_segment_ids(words.offsets + np.arange(len(texts) + 1))


def _bigram_keys(ids: np.ndarray) -> np.ndarray:
    return np.roll(ids, 1) << _ID_BITS | ids


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial unigram, bigram and total word counts per class, with the number of within-text repeats."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for text_slice in slice_bounds(texts, _COUNTED_BYTES):
                ids, text_indices = _encode_words(texts[text_slice])
                all_keys = np.concatenate(
                    [np.full_like(ids, _ANY_WORD), ids, _bigram_keys(ids)]
                )
                keys, counts = np.unique(all_keys, return_counts=True)
                is_repeat = pd.Index(
                    mix64(all_keys.view(np.uint64)).view(np.int64)
                    ^ np.tile(text_indices, 3)
                ).duplicated()
                repeats = np.bincount(
                    np.searchsorted(keys, np.sort(all_keys[is_repeat])),
                    minlength=len(keys),
                )
                yield pa.record_batch(
                    [keys, counts * (1 - label), counts * label, repeats],
                    ["key", *_COUNT_COLUMNS],
                )


def _class_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert toxic log-odds to two rows of probabilities: ordinary, then toxic."""
    return sigmoid(np.stack([-log_odds, log_odds]))


def _estimate_log_odds(
    counts: np.ndarray, repeats: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Estimate each n-gram's toxic log-odds, shrinking towards ``backoff`` unless the counts are significant.

    Repeats within a text are not independent observations, so the counts are scaled to document frequency.
    """
    doc_freq = counts.sum(axis=0) - repeats
    counts = counts * (doc_freq / counts.sum(axis=0))
    expected = _class_probabilities(backoff)
    observed = (counts + expected) / (doc_freq + 1)
    evidence = (counts * np.log(observed / expected)).sum(axis=0) - 0.5 * np.log1p(
        doc_freq
    )
    observed_weight = sigmoid(evidence + _PRIOR_LOG_ODDS)
    ordinary, toxic = observed_weight * observed + (1 - observed_weight) * expected
    return np.log(toxic / ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """``P(word | previous) = direct[bigram] + backoff[previous] * continuation[word]``.

    Each table has one row for the ordinary class and one for the toxic class. Columns are indexed by
    ``words`` or ``pairs``, with a final column for out-of-vocabulary entries.
    """

    words: pd.Index
    pairs: pd.Index
    direct: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    prior: float

    @classmethod
    def train(
        cls,
        examples: LabelledExamples,
        discount: float = 0.75,
        min_bigram_count: int = 5,
    ) -> ToxicityModel:
        """Count the examples' unigrams and bigrams in Spark, and smooth the counts.

        A bigram seen fewer than ``min_bigram_count`` times is pruned and its whole count moves to the
        continuation counts (Siivola et al., 2007). Words seen once are pooled as the unknown word. This
        keeps the model far smaller than the training set, which is itself bounded.
        """
        schema = ", ".join(f"{name} bigint" for name in ("key", *_COUNT_COLUMNS))
        counts = examples.rows.select("text", "label").mapInArrow(_count, schema)
        counts = counts.groupBy("key").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        key = F.col("key")
        min_count = (
            F.when(key.isin(_ANY_WORD, _TEXT_EDGE), 0)
            .when(key < 1 << _ID_BITS, 2)
            .otherwise(min_bigram_count)
        )
        frequent = (
            counts.where(F.col("ordinary") + F.col("toxic") >= min_count)
            .toArrow()
            .sort_by("key")
        )
        keys, ordinary, toxic, repeats = (
            column.to_numpy() for column in frequent.columns
        )
        return cls._smooth(keys, np.stack([ordinary, toxic]), repeats, discount)

    @classmethod
    def _smooth(
        cls, keys: np.ndarray, counts: np.ndarray, repeats: np.ndarray, discount: float
    ) -> ToxicityModel:
        totals, text_counts = (
            counts[:, keys == key].sum(axis=1) for key in (_ANY_WORD, _TEXT_EDGE)
        )
        word_start, bigram_start = np.searchsorted(keys, [_ANY_WORD + 1, 1 << _ID_BITS])
        words = keys[word_start:bigram_start]
        word_counts = counts[:, word_start:bigram_start]
        bigrams = keys[bigram_start:]
        bigram_counts = counts[:, bigram_start:]
        first_idx, second_idx = (
            np.searchsorted(words, ids) for ids in np.divmod(bigrams, 1 << _ID_BITS)
        )

        base_log_odds = np.diff(np.log1p(totals))
        log_odds = np.append(
            _estimate_log_odds(
                word_counts, repeats[word_start:bigram_start], base_log_odds
            ),
            base_log_odds,
        )
        word_freq = np.append(
            word_counts.sum(axis=0), totals.sum() - word_counts.sum() + 1
        )
        discounted = bigram_counts.sum(axis=0) - discount
        direct = discounted * _class_probabilities(
            _estimate_log_odds(
                bigram_counts,
                repeats[bigram_start:],
                log_odds[first_idx] + log_odds[second_idx] - base_log_odds,
            )
        )
        backoff = (
            word_freq - np.bincount(first_idx, discounted, len(word_freq))
        ) * _class_probabilities(log_odds)
        continuation = (
            word_freq - np.bincount(second_idx, discounted, len(word_freq))
        ) * _class_probabilities(log_odds)
        context_totals = backoff + [
            np.bincount(first_idx, mass, len(word_freq)) for mass in direct
        ]
        return cls(
            pd.Index(words),
            pd.Index(bigrams),
            np.pad(
                (direct / context_totals[:, first_idx]).astype(np.float32),
                ((0, 0), (0, 1)),
            ),
            (backoff / context_totals).astype(np.float32),
            (continuation / continuation.sum(axis=1, keepdims=True)).astype(np.float32),
            float(np.log((text_counts[1] + 1) / (text_counts[0] + 2))),
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        ids, text_indices = _encode_words(texts)
        word_idx = self.words.get_indexer(ids)
        bigram_idx = self.pairs.get_indexer(_bigram_keys(ids))
        previous_idx = np.roll(word_idx, 1)
        lengths = np.bincount(text_indices)
        ordinary, toxic = (
            direct[bigram_idx]
            + backoff[previous_idx].astype(float) * continuation[word_idx]
            for direct, backoff, continuation in zip(
                self.direct, self.backoff, self.continuation
            )
        )
        interpolated = toxic + _ORDINARY_SHARE * (ordinary - toxic)
        ordinary, toxic = (
            np.bincount(text_indices, np.log(probs)) / lengths
            for probs in (ordinary, interpolated)
        )
        score = sigmoid(
            (toxic - ordinary + self.prior / lengths)
            * np.minimum(lengths, _WORDS_OF_EVIDENCE)
        )
        return pa.StructArray.from_arrays([ordinary, toxic, score], _RESULT_COLUMNS)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each row's mean log-likelihood per word under each model, and a ``score`` from 0 to 1.

        The score exceeds 0.5 when the full ``text`` is more likely toxic than ordinary. Null and empty texts
        score roughly the fraction of toxic examples; without examples, no text reaches 0.5. Identical texts get
        identical scores. Other columns are preserved, except those overwritten by an output column of the same name.
        """
        get_model = broadcast_value(documents.sparkSession, self)
        score_udf = sliced_udf(
            lambda texts: get_model()._judge(texts),
            ", ".join(f"{name} double" for name in _RESULT_COLUMNS),
        )
        scores = score_udf("text")
        return documents.withColumns({name: scores[name] for name in _RESULT_COLUMNS})
