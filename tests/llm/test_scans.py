"""Tests for secret scanning and licence detection. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import string

import pytest

from reelkin.llm import inputs, secret_scan
from reelkin.llm.licenses import find_licenses
from reelkin.llm.notices import NOTICES, PHRASES, LicenseTemplate
from tests.comparing import get_physical_plan
from tests.llm import brute_force, corpus

HEX = "0123456789abcdef01234567"
IDENTIFIERS = [
    "getUserAccountBalanceById",
    "MAX_CONNECTION_POOL_SIZE",
    "internationalization",
    "src/main/resources/application",
    "Donaudampfschifffahrtsgesellschaft",
    "test_parses_quoted_fields",
    "4000123412341234",
]


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return secret_scan.RandomnessModel.train(
        secret_scan.generate_training_samples(
            inputs.read(spark, medium_data, "documents")
        )
    )


def test_secret_rules_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apiKey",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "x.y-z_1",
        "😀é",
        "\n",
    ]
    fragments += ["secret=", "AKIA", "AB12CD34", "AKIA" + "Q" * 16, HEX, HEX[:23]]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(1_500)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        f"é token={HEX} " * 5_000,
        "f" * 300_000,
        "token" + " " * 100_000,
    ]
    secrets_df = secret_scan.find_secrets(
        corpus.create_documents_df(spark, texts), model
    )
    rule_based_spans = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in corpus.collect_by_doc_id(secrets_df, "secrets")
    ]
    assert rule_based_spans == list(map(brute_force.secret_spans, texts))
    assert "Python" not in get_physical_plan(secrets_df)


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(40)
    ]
    texts = [f"é see {token}, please" for token in IDENTIFIERS + keys]
    spans_by_doc = corpus.collect_by_doc_id(
        secret_scan.find_secrets(corpus.create_documents_df(spark, texts), model),
        "secrets",
    )
    assert spans_by_doc[: len(IDENTIFIERS)] == [[]] * len(IDENTIFIERS)
    assert sum(spans == [("random", 6, 38)] for spans in spans_by_doc) >= 0.9 * len(
        keys
    )


def test_randomness_model_learns_from_custom_samples(spark):
    samples_df = spark.sql(
        "VALUES ('xyxyxyxy', true), ('aaaaaaaa', false), (NULL, true), ('é', true), ('xy', NULL)"
    )
    custom_model = secret_scan.RandomnessModel.train(
        samples_df.toDF("token", "is_random")
    )
    secrets_df = secret_scan.find_secrets(
        corpus.create_documents_df(spark, ["xy" * 10, "a" * 20]), custom_model
    )
    assert corpus.collect_by_doc_id(secrets_df, "secrets") == [[("random", 0, 20)], []]


def test_overlapping_secrets_are_redacted_once(spark, model):
    texts = [
        f'😀 token = "{HEX}.x" and {HEX}',
        "password: hunter22\n",
        "nothing here",
        "",
        None,
    ]
    redacted = corpus.collect_by_doc_id(
        secret_scan.redact_secrets(corpus.create_documents_df(spark, texts), model),
        "text",
    )
    assert redacted == [
        '😀 token = "[SECRET]" and [SECRET]',
        "password: [SECRET]\n",
        *texts[2:],
    ]


def test_license_phrases_match_consecutive_words(spark):
    rng = random.Random(3)
    fragments = [
        "CC",
        "cc-BY",
        "by",
        "General Public",
        "license",
        "LİCENSE",
        "all rights",
        "Reserved.",
        "éby",
        "the",
        "x",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "cc by " * 3_000,
        "word " * 100_000 + "All rights\nreserved",
    ]
    results = corpus.collect_by_doc_id(
        find_licenses(corpus.create_documents_df(spark, texts), PHRASES),
        "n_words",
        "matches",
    )
    assert [num_words for num_words, _ in results] == [
        len(brute_force.words(text)) for text in texts
    ]
    match_positions = [
        [(match.start, match.label) for match in matches] for _, matches in results
    ]
    assert match_positions == list(map(brute_force.phrase_places, texts))


def test_detects_every_license_notice(spark):
    texts = [f"Some words. {notice.wording.upper()} More." for notice in NOTICES]
    matches_by_doc = corpus.collect_by_doc_id(
        find_licenses(corpus.create_documents_df(spark, texts), NOTICES), "matches"
    )
    assert all(
        (2, index, NOTICES[index].label, 1.0) in matches
        for index, matches in enumerate(matches_by_doc)
    )


def test_license_match_tolerates_missing_common_words_but_requires_key_phrases(spark):
    template = LicenseTemplate(
        "own", "you may share the quaint work freely", ("share",)
    )
    texts = [
        "we can share a quaint work freely",
        "you may share the dull thing now",
        "you may take the quaint work freely",
    ]
    matches_by_doc = corpus.collect_by_doc_id(
        find_licenses(
            corpus.create_documents_df(spark, texts + ["you may the"] * 50), [template]
        ),
        "matches",
    )
    assert [len(matches) for matches in matches_by_doc[:3]] == [1, 0, 0]
    assert 4 / 7 < matches_by_doc[0][0].score < 1
