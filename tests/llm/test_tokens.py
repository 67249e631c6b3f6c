"""Test that token IDs and counts match the reference implementation, Hugging Face ``tokenizers``."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkin.llm import bpe, token_counts
from reelkin.llm.pieces import compile_splitter
from reelkin.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm import corpus

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "l",
    "r",
    "e",
    "S",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "é",
    "1",
    "!",
    "😀",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    long_pretokens = [
        "a" * 50_001,
        "-" * 999,
        " " * 300,
        "ab" * 999,
        "時代" * 200,
        corpus.generate_text(rng, 3_000).replace(" ", ""),
    ]
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3_000)
    ]
    return [
        *corpus.EDGE_CASE_TEXTS,
        "<|endof",
        "text|>",
        *long_pretokens,
        *random_texts,
        corpus.generate_text(rng, 50_000),
    ]


@pytest.fixture(scope="module")
def expected_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_ids_match_reference_and_round_trip(
    spark, vocabulary, texts, expected_ids
):
    documents_df = corpus.create_documents_df(spark, texts)
    expected = [(ids, text or "") for ids, text in zip(expected_ids, texts)]
    for result_df in (
        bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary),
        bpe.round_trip(documents_df, vocabulary),
    ):
        assert corpus.collect_by_doc_id(result_df, "ids", "decoded") == expected


def test_token_counts_match_reference(spark, vocabulary, texts, expected_ids):
    counts_df = token_counts.count_tokens(
        corpus.create_documents_df(spark, texts), vocabulary
    )
    assert corpus.collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, expected_ids)
    )


def test_token_counts_are_independent_of_chunk_and_cache_size(
    monkeypatch, vocabulary, texts, expected_ids
):
    monkeypatch.setattr(token_counts, "_CHUNK_BYTES", 3)
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 100)
    transducer = token_counts.CountingTransducer(
        vocabulary, compile_splitter(vocabulary.specials)
    )
    assert transducer.count(pa.array(texts)).to_pylist() == list(map(len, expected_ids))


def test_character_classes_match_reference_pre_tokenizer(library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}1{char}1!{char}" for char in characters[start : start + 8])
        for start in range(0, len(characters), 8)
    ]
    _, counts = compile_splitter([]).split(pa.array(texts))
    assert counts.tolist() == [
        len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(256), 50256, 50257, 70000], k=rng.randint(0, 6))
        for _ in range(5_000)
    ]
    table = pa.table(
        {
            "doc_id": range(len(id_sequences) + 2),
            "ids": pa.array([*id_sequences, None, [-1, None, 64]]),
        }
    )
    decoded = corpus.collect_by_doc_id(
        bpe.decode(spark.createDataFrame(table), vocabulary), "decoded"
    )
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, library, vocabulary):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert (
        bpe.encode(invalid_utf8_df, vocabulary).select("ids").first().ids
        == library.encode("a�b").ids
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
