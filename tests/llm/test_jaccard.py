from __future__ import annotations

import random

import pytest

from reelkin.llm import jaccard
from reelkin.llm.shingles import Shingling
from tests.llm import brute_force, corpus


def components(spark, texts: list, *args) -> list[tuple[int, int]]:
    return corpus.collect_by_doc_id(
        jaccard.near_duplicates(corpus.create_documents_df(spark, texts), *args),
        "n_shingles",
        "component_id",
    )


def test_clusters_transitively_at_80_percent_similarity(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (25, 16, 20, 12)]
    texts += ["Two\tWords", "two words\n", "words two", "É", "é", None, "", " "]
    expected = [
        (25, 0),
        (16, 0),
        (20, 0),
        (12, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
        (0, 9),
        (0, 10),
        (0, 11),
    ]
    assert components(spark, texts) == expected


@pytest.mark.parametrize("session", ["spark", "salted"])
def test_clusters_near_threshold_match_brute_force(request, session):
    rng = random.Random(1)
    base_text = corpus.generate_text(rng, 120)
    passage = corpus.generate_text(rng, 60)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(
            corpus.apply_random_edits(rng, base_text, rng.randint(1, 4))
            for _ in range(120)
        ),
        *[passage] * 30,
    ]
    texts += [
        f"{corpus.generate_text(rng, rng.randint(1, 30))} {passage}" for _ in range(60)
    ]
    for _ in range(25):
        texts.append(corpus.generate_text(rng, rng.randint(5, 200)))
        texts += [
            corpus.apply_random_edits(rng, texts[-1], rng.randint(1, 3))
            for _ in range(3)
        ]
    rng.shuffle(texts)
    assert components(
        request.getfixturevalue(session), texts
    ) == brute_force.find_connected_components(texts, 5, 80)


def test_custom_shingle_size_threshold_and_ordering_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 14))) for _ in range(150)]
    assert components(
        spark, texts, Shingling(2, 45), 5
    ) == brute_force.find_connected_components(texts, 2, 45)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_links = jaccard._CandidateVerifier.links
    candidate_counts = []

    def links_spy(verifier, pairs):
        candidate_counts.append(pairs.count())
        return original_links(verifier, pairs)

    monkeypatch.setattr(jaccard._CandidateVerifier, "links", links_spy)
    base_text = corpus.generate_text(rng, 150)
    texts = [corpus.apply_random_edits(rng, base_text, 1) for _ in range(3_000)]
    assert {component_id for _, component_id in components(spark, texts)} == {0}
    assert sum(candidate_counts) < 20 * len(texts)
