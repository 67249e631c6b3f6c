"""Per-stage and end-to-end tests for the corpus pipeline. The password and low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from reelkin.llm import inputs
from reelkin.session import run_concurrently
from tests.llm import corpus


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [corpus.generate_text(rng, 150) for _ in range(60)]
    low_quality_texts = [
        corpus.generate_text(rng, 150).replace(" ", " ### ") for _ in range(30)
    ]
    benchmark_text = corpus.generate_text(rng, 20)
    secret_context = corpus.generate_text(rng, 150)
    injected_texts = [
        clean_texts[3],
        corpus.apply_random_edits(rng, clean_texts[4], 1),
        f"{corpus.generate_text(rng, 130)} {benchmark_text}",
        f"{secret_context} password=hunter22",
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(90)]
    data_dir = corpus.write_corpus(
        tmp_path,
        list(enumerate(clean_texts + low_quality_texts + injected_texts)),
        labels,
        [(1, benchmark_text)],
    )

    rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [(row.doc_id, row.text) for row in rows] == [
        *enumerate(clean_texts),
        (93, f"{secret_context} password=[SECRET]"),
    ]
    assert all(
        row.round_trip
        and row.n_tokens == len(row.ids) > 0
        and row.n_chars == len(row.text)
        for row in rows
    )
    assert all(
        row[name] == name
        for row in rows
        for name in corpus.CONFLICTING_COLUMNS
        if name != "ids"
    )


@pytest.mark.parametrize(
    ("data", "session"),
    [("empty_corpus", "spark"), ("null_corpus", "spark"), ("odd_corpus", "salted")],
)
def test_each_stage_handles_edge_cases_and_preserves_schema(request, data, session):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    documents_df = inputs.read(spark, data_dir, "documents")

    def count_output_ids(name: str, stage) -> tuple[str, Counter]:
        result_df = stage(spark, documents_df, data_dir)
        assert result_df.dtypes == documents_df.dtypes or name == "tokens"
        return name, Counter(row.doc_id for row in result_df.collect())

    output_ids = dict(
        run_concurrently(
            spark,
            *[partial(count_output_ids, *stage) for stage in corpus_pipeline.STAGES],
        )
    )
    input_ids = Counter(row.doc_id for row in documents_df.select("doc_id").collect())
    duplicate_ids = {
        "odd_corpus": [20, None, 2**63 - 1],
        "null_corpus": [None],
        "empty_corpus": [],
    }[data]
    contaminated_ids = [4, 20, 20, None, 2**63 - 1] if data == "odd_corpus" else []
    assert (
        output_ids["quality"] <= input_ids
        and output_ids["secrets"] == output_ids["tokens"] == input_ids
    )
    assert output_ids["near_duplicates"] == input_ids - Counter(duplicate_ids)
    assert output_ids["decontamination"] == input_ids - Counter(contaminated_ids)
