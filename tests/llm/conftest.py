from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tests.samples import NAN


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus in which every table contains two identical rows of nulls."""
    null_rows = [(None, None)] * 2
    return corpus.write_corpus(
        tmp_path_factory.mktemp("null_corpus"),
        null_rows,
        [(None, None, None)] * 2,
        null_rows,
        null_rows,
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case corpus with nulls in every column, extreme and duplicate IDs, duplicate rows and a very long text."""
    rng = random.Random(1)
    passage = corpus.generate_text(rng, 60)
    documents = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (20, "another text"),
        (None, passage),
    ]
    documents += [
        (-(2**63), corpus.generate_text(rng, 200_000)),
        (2**63 - 1, f"{passage} CC BY token=abcdef"),
        (None, None),
    ]
    labels = [
        (0, 0, 0),
        (1, 0, None),
        (4, None, 1),
        (8, 0, 1),
        (20, 1, 0),
        (20, 0, 0),
        (None, 1, 1),
        (5, 7, -1),
        (99, 1, 1),
    ]
    benchmark_items = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (10, "X"),
    ]
    vectors = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2]),
        (2, [1, 1, 1]),
        (3, None),
        (4, [0, 0]),
        (20, [NAN, 1]),
        (None, [1, 1]),
    ]
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents,
        labels,
        benchmark_items,
        vectors,
    )
