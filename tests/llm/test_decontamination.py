from __future__ import annotations

import random

import pytest

from reelkin.llm import decontamination
from tests.comparing import create_df
from tests.llm import brute_force, corpus


def assert_equals_brute_force(
    spark, texts: list, benchmark_items: list, window: int
) -> None:
    benchmark_df = create_df(spark, benchmark_items, "item_id bigint, text string")
    result_df = decontamination.find_contamination(
        corpus.create_documents_df(spark, texts), benchmark_df, window
    )
    expected = [
        brute_force.find_contamination(text, benchmark_items, window) for text in texts
    ]
    assert corpus.collect_by_doc_id(result_df, "hit_words", "item_ids") == expected


@pytest.mark.parametrize("session", ["spark", "salted"])
def test_detects_injected_benchmark_passages(request, session):
    rng = random.Random(1)
    benchmark_items = list(
        enumerate(
            corpus.generate_text(rng, length)
            for length in (30, 1, 2, 3, 9, 10, 11, 200)
        )
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        benchmark_items[-1][1].replace(" ", ", ").replace("k", "K"),
    ]
    for i in range(90):
        injected_passage = corpus.apply_random_edits(
            rng, benchmark_items[i % 3 and rng.randrange(8)][1], rng.randint(0, 3)
        )
        texts.append(
            f"{corpus.generate_text(rng, rng.randint(0, 9))} {injected_passage} {corpus.generate_text(rng, rng.randint(0, 9))}"
        )
    benchmark_items += [
        (None, corpus.generate_text(rng, 1)),
        (0, benchmark_items[0][1]),
        (20, benchmark_items[0][1]),
        (21, None),
        (22, "?!"),
    ]
    assert_equals_brute_force(
        request.getfixturevalue(session), texts, benchmark_items, 10
    )


@pytest.mark.parametrize("window", [1, 2, 6])
def test_matches_brute_force_with_saturated_prefilter_and_small_vocabulary(
    spark, monkeypatch, window
):
    monkeypatch.setattr(decontamination, "_SIEVE_BITS", 3 if window == 6 else 16)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 150))) for _ in range(30)]
    benchmark_items = [
        (length, " ".join(rng.choices("abc", k=length))) for length in (4, 5, 8, 12)
    ]
    assert_equals_brute_force(spark, texts, benchmark_items, window)
