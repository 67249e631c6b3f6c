"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013). Each task trains on its own shard of the examples,
and Spark averages the per-shard weights (Mann et al., NIPS 2009). The model has a fixed size, so scoring
takes a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import mix64, broadcast_value, sigmoid, slice_bounds, sliced_udf
from reelkin.llm.examples import LabelledExamples
from reelkin.llm.words import WITH_PUNCTUATION, TokenizedBatch

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3

_FEATURE_BITS = 20
_BIAS_INDEX = 1 << _FEATURE_BITS
_REPEAT_MARKER = np.uint64(1)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as ``(row, feature, value)`` arrays, sorted by row.

    Features are word unigrams and bigrams, weighted by the square root of their relative frequency. Runs of
    punctuation count as words. A word equal to the previous one is replaced by a repeat marker, and an extra
    feature encodes the log-scaled text length, so both signals generalise to unseen vocabulary.
    """
    words = TokenizedBatch(texts, WITH_PUNCTUATION)
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    words.hashes[1:][is_repeat] = _REPEAT_MARKER
    text_indices = [np.arange(len(texts))]
    hashes = [mix64(np.log2(4 * words.counts + 4).astype(np.uint64))]
    for ngram_size in (1, 2):
        ngram_starts, ngram_hashes = words.grams(ngram_size)
        text_indices.append(words.owners[ngram_starts])
        hashes.append(ngram_hashes)
    feature_indices = (np.concatenate(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)
    packed_keys, counts = np.unique(
        np.concatenate(text_indices) << _FEATURE_BITS | feature_indices,
        return_counts=True,
    )
    rows = packed_keys >> _FEATURE_BITS
    return (
        rows,
        packed_keys & (_BIAS_INDEX - 1),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) optimizer with per-feature learning rates.

    Each shard holds about ``shard_examples`` examples. Training makes full passes over a shard until it
    reaches ``updates`` updates or ``max_passes`` passes.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    shard_examples: int = 3_000
    updates: int = 9_000
    max_passes: int = 20

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def fit(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Train on one shard and return its weights, with the bias as the last element."""
        vectors = []
        for batch_slice in slice_bounds(texts):
            rows, features, values = _extract_features(texts[batch_slice])
            for start, end in pairwise(np.searchsorted(rows, np.arange(rows[-1] + 2))):
                indices = np.append(features[start:end], _BIAS_INDEX).astype(np.int32)
                vectors.append(
                    (indices, np.append(values[start:end], 1.0).astype(np.float32))
                )

        z_sums = np.zeros(_BIAS_INDEX + 1)
        squared_grad_sums = np.zeros(_BIAS_INDEX + 1)
        rng = np.random.default_rng(0)
        for _ in range(min(math.ceil(self.updates / len(labels)), self.max_passes)):
            for example_index in rng.permutation(len(labels)):
                indices, values = vectors[example_index]
                z = z_sums[indices]
                n_old = squared_grad_sums[indices]
                weights = self._weights(z, n_old)
                gradient = (
                    sigmoid((weights * values).sum()) - labels[example_index]
                ) * values
                n_new = n_old + gradient**2
                z_sums[indices] = (
                    z
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                squared_grad_sums[indices] = n_new
        return self._weights(z_sums, squared_grad_sums)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, plus a bias."""

    weights: np.ndarray

    @classmethod
    def train(
        cls, examples: LabelledExamples, optimizer: FtrlOptimizer = FtrlOptimizer()
    ) -> QualityModel:
        """Train a model, independent of row order and partitioning. With no examples, every score is 0.5."""

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            weights = optimizer.fit(
                shard["text"].combine_chunks(), shard["label"].to_numpy()
            )
            # The extra trailing entry holds the shard size, which sums to the weighted average's denominator.
            scaled_weights = np.append(weights, 1.0) * shard.num_rows
            nonzero_indices = np.flatnonzero(scaled_weights)
            return pa.table(
                {"feature": nonzero_indices, "weight": scaled_weights[nonzero_indices]}
            )

        num_shards = max(math.ceil(examples.count / optimizer.shard_examples), 1)
        sharded = examples.rows.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        ).groupBy("shard")
        shard_weights = sharded.applyInArrow(fit_shard, "feature bigint, weight double")
        sums = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        dense_sums = np.zeros(_BIAS_INDEX + 2)
        dense_sums[sums["feature"].to_numpy()] = sums["weight"].to_numpy()
        return cls((dense_sums[:-1] / max(dense_sums[-1], 1.0)).astype(np.float32))

    def _chances(self, texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_features(texts)
        return pa.array(
            sigmoid(
                np.bincount(rows, self.weights[features] * values)
                + self.weights[_BIAS_INDEX]
            )
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the predicted probability of label 1 for each row's full ``text``.

        Null text is scored as empty, and identical texts get the same score. Other columns pass through,
        but an existing ``output_col`` column is replaced.
        """
        get_model = broadcast_value(documents.sparkSession, self)
        return documents.withColumn(
            output_col,
            sliced_udf(lambda texts: get_model()._chances(texts), "double")("text"),
        )
