from __future__ import annotations

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from reelkin.llm import repeats
from reelkin.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm import brute_force, corpus


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))], ids=len
)
@pytest.mark.parametrize("depth", [2, 9, 300])
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(alphabet, depth):
    rng = random.Random(depth)
    for length in [1, 2, 3, *rng.choices(range(4, 100), k=20)]:
        data = bytes(rng.choices(alphabet, k=length)) * rng.randint(1, 3)
        suffix_array = build_suffix_array(data, depth)
        prefixes = [data[start : start + depth] for start in suffix_array]
        assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
            prefixes
        )
        assert list(compute_lcp_array(data, suffix_array, depth)) == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
        ]


def assert_equals_brute_force(spark, texts: list, min_length: int) -> None:
    actual = corpus.collect_by_doc_id(
        repeats.remove_duplicate_substrings(
            corpus.create_documents_df(spark, texts), min_length
        ),
        "removed",
        "kept",
    )
    assert actual == brute_force.remove_repeated_spans(texts, min_length)


def test_keeps_first_occurrence_and_removes_overlapping_duplicates(spark):
    texts = ["abcdef", "xbcdey", "zzzzz", "ab", "cdab", "éabc", "ĩabc"]
    remaining_bytes = corpus.collect_by_doc_id(
        repeats.remove_duplicate_substrings(
            corpus.create_documents_df(spark, texts), 4
        ),
        "kept",
    )
    assert remaining_bytes == [
        b"abcdef",
        b"xy",
        b"z",
        b"ab",
        b"cdab",
        "éabc".encode(),
        b"\xc4",
    ]


@pytest.mark.parametrize("session", ["spark", "salted"])
def test_deduplicates_repeated_documents_and_frequent_passage(request, session):
    rng = random.Random(1)
    passage = corpus.generate_text(rng, 60)
    base_text = corpus.generate_text(rng, 300)
    texts = [
        f"{corpus.generate_text(rng, 20)} {passage} {corpus.generate_text(rng, 20)}"
        for _ in range(50)
    ]
    texts += [
        corpus.apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(30)
    ] + [base_text] * 30
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(rng, 25) * 3 for _ in range(20)),
        *("q" * n for n in (99, 99, 100, 101)),
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(request.getfixturevalue(session), texts, 100)


def test_results_are_independent_of_part_and_shard_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_PART", 17)
    monkeypatch.setattr(repeats, "_PIECES_PER_SHARD", 20)
    rng = random.Random(2)
    assert_equals_brute_force(
        spark,
        ["".join(rng.choices("a\0", k=rng.randint(0, 200))) for _ in range(40)],
        15,
    )
