"""Test classifier accuracy on held-out texts, without data leakage. All insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from reelkin.llm.examples import sample_labelled_texts
from reelkin.llm.quality import FtrlOptimizer, QualityModel
from reelkin.llm.toxicity import ToxicityModel
from tests.comparing import create_df
from tests.llm import corpus


def generate_texts_with_insults(num_texts: int, seed: int) -> list[str]:
    """Generate random texts, adding insults to every fourth one."""
    rng = random.Random(seed)
    insults = ["snorkwit", "you gribble", "blatherskunk"]
    return [
        " ".join(
            f"{corpus.generate_text(rng, 30)} {rng.choice(insults) * (doc_id % 4 == 0)}"
            for _ in range(3)
        )
        for doc_id in range(num_texts)
    ]


def create_training_examples(spark, texts: list[str], max_examples: int = 1_000):
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(len(texts))],
        "doc_id bigint, y bigint",
    )
    return sample_labelled_texts(
        corpus.create_documents_df(spark, texts), labels_df, "y", max_examples
    )


def test_sampling_respects_max_examples(spark):
    examples = create_training_examples(
        spark, generate_texts_with_insults(40, seed=1), max_examples=7
    )
    assert examples.count == examples.rows.count() == 7


def test_shard_averaged_model_separates_classes_without_truncating_text(spark):
    model = QualityModel.train(
        create_training_examples(spark, generate_texts_with_insults(800, seed=1)),
        FtrlOptimizer(shard_examples=200),
    )
    clean_text = corpus.generate_text(random.Random(3), 20_000)
    held_out_texts = [
        *generate_texts_with_insults(40, seed=2),
        clean_text,
        clean_text + " snorkwit you gribble blatherskunk" * 300,
    ]
    *scores, clean_score, insult_score = corpus.collect_by_doc_id(
        model.score(corpus.create_documents_df(spark, held_out_texts)), "score"
    )
    assert min(scores[::4]) > max(
        score for doc_id, score in enumerate(scores) if doc_id % 4
    )
    assert insult_score > clean_score


def test_strong_l1_penalty_zeroes_all_weights(spark):
    assert not QualityModel.train(
        create_training_examples(spark, generate_texts_with_insults(8, seed=1)),
        FtrlOptimizer(l1=1e6),
    ).weights.any()


@pytest.fixture(scope="module")
def toxicity(spark):
    return ToxicityModel.train(
        create_training_examples(spark, generate_texts_with_insults(200, seed=1))
    )


def test_toxicity_model_flags_only_texts_with_insults(spark, toxicity):
    texts = [*generate_texts_with_insults(40, seed=2), *corpus.EDGE_CASE_TEXTS]
    scores = corpus.collect_by_doc_id(
        toxicity.score(corpus.create_documents_df(spark, texts)), "score"
    )
    assert [doc_id for doc_id, score in enumerate(scores) if score >= 0.5] == list(
        range(0, 40, 4)
    )


def test_next_word_probabilities_sum_to_one(toxicity):
    context_indices = toxicity.words.get_indexer(toxicity.pairs.to_numpy() >> 31)
    for direct, backoff, continuation in zip(
        toxicity.direct, toxicity.backoff, toxicity.continuation
    ):
        totals = (
            np.bincount(context_indices, direct[:-1], len(backoff))
            + backoff * continuation.sum()
        )
        np.testing.assert_allclose(totals, 1, rtol=1e-5)


def test_toxicity_model_is_sensitive_to_word_order(spark):
    rng = random.Random(5)
    texts = [
        f"{corpus.generate_text(rng, 8)} {'away go' if n % 4 else 'go away'} {corpus.generate_text(rng, 8)}"
        for n in range(200)
    ]
    scored_df = ToxicityModel.train(create_training_examples(spark, texts)).score(
        corpus.create_documents_df(spark, ["go away", "away go"])
    )
    assert [score >= 0.5 for score in corpus.collect_by_doc_id(scored_df, "score")] == [
        True,
        False,
    ]
