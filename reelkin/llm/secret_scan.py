"""Detect and redact credentials using only built-in Spark functions.

Regex rules match well-known formats. Other secrets are distinguished from ordinary identifiers by the
log-likelihood ratio of two character-level Markov models, one per class. The scan requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import array_literal
from reelkin.llm.columns import bind_once, prefix_scan, total
from reelkin.llm.examples import sample_by_hash


class SecretRule(NamedTuple):
    """A regex whose only capture group is the secret and must end the match. ``shortest`` is the minimum secret length."""

    kind: str
    pattern: str
    shortest: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", r"([0-9a-f]{24,})"),
)
RANDOM = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM)

# Token characters grouped by class. The start-of-token marker precedes all of them in ASCII.
_START = "*"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "-",
    "/",
    "_",
)
_CLASS_BY_CHARACTER = {
    char: char_class
    for char_class in (_START, *_CHARACTER_CLASSES)
    for char in char_class
}
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_BIGRAM_ALPHABET = [chr(code) for code in range(ord(_START), ord("z") + 1)]
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int>>"


def _bigram_indices(token: Column) -> Column:
    """Return the index of each (previous, current) character pair of a token in the flattened bigram matrix."""
    char_codes = F.transform(
        F.split(token, ""), lambda char: F.ascii(char) - ord(_START)
    )

    def to_indices(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0))
            * len(_BIGRAM_ALPHABET)
            + code,
        )

    return bind_once(char_codes, to_indices)


def _chances(counts: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """Estimate character transition probabilities from bigram counts.

    Each is interpolated 50/50 with a character-class prior, so words in an unseen language do not look random.
    """
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CLASS_BY_CHARACTER[first]] += count
        class_pair_counts[
            _CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]
        ] += count
    probs = {}
    for first, first_class in _CLASS_BY_CHARACTER.items():
        for second_class in _CHARACTER_CLASSES:
            prior = (
                (class_pair_counts[first_class, second_class] + 1)
                / (class_totals[first_class] + len(_CHARACTER_CLASSES))
                / len(second_class)
            )
            for second in second_class:
                probs[first, second] = (
                    prior
                    + (counts.get((first, second), 0) + prior)
                    / (char_totals[first] + 1)
                ) / 2
    return probs


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Train on any number of ``(token, is_random)`` rows, collecting only one count per label and bigram.

        Rows with nulls and non-token characters are ignored. With no rows, nothing is classified as random.
        """
        token = F.regexp_replace("token", f"[^{_TOKEN_CHARACTERS}]", "")
        transitions = samples.filter(token != "").select(
            "is_random", F.explode(_bigram_indices(token)).alias("cell")
        )
        counts = {True: {}, False: {}}
        for is_random, index, count in (
            transitions.dropna().groupBy("is_random", "cell").count().collect()
        ):
            counts[is_random][
                _BIGRAM_ALPHABET[index // len(_BIGRAM_ALPHABET)],
                _BIGRAM_ALPHABET[index % len(_BIGRAM_ALPHABET)],
            ] = count
        random_probs = _chances(counts[True])
        ordinary_probs = _chances(counts[False])
        pairs = [
            (first, second) for first in _BIGRAM_ALPHABET for second in _BIGRAM_ALPHABET
        ]
        return cls(
            tuple(
                round(
                    math.log(random_probs.get(pair, 1) / ordinary_probs.get(pair, 1)), 3
                )
                for pair in pairs
            )
        )

    def randomness(self, token: Column) -> Column:
        """Return a token's mean log-likelihood ratio per character. Above 0, it is more likely random than ordinary."""
        log_ratios = array_literal(self.log_ratios, "double")
        return total(
            F.transform(_bigram_indices(token), lambda index: log_ratios[index])
        ) / F.length(token)


def generate_training_samples(
    documents: DataFrame, max_documents: int = 4_000
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` rows from an unlabelled corpus.

    Takes four words from each of up to ``max_documents`` documents. Negative samples join the words in common
    identifier styles, and positive samples encode their digest in common key formats.
    """
    sampled_ids = sample_by_hash(
        documents.select("doc_id").dropna(), "doc_id", max_documents
    )
    word_pattern = F.lit("(?<![A-Za-z0-9])[A-Za-z][a-z]+(?![A-Za-z0-9])")
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    texts = texts.select(
        F.crc32("text").alias("number"),
        F.regexp_extract_all("text", word_pattern, 0).alias("words"),
    )
    sampled_words = F.slice(
        "words",
        (F.col("number") % F.greatest(F.size("words") - 3, F.lit(1)) + 1).cast("int"),
        4,
    )
    phrases = texts.select(
        F.col("number").cast("string"),
        F.lower(F.array_join(sampled_words, " ")).alias("phrase"),
    )

    phrase, number = F.col("phrase"), F.col("number")
    identifiers = [
        F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")
    ]
    camel_case = F.translate(F.initcap(phrase), " ", "")
    identifiers += [
        camel_case,
        F.concat(camel_case, F.right(number, F.lit(2))),
        F.upper(identifiers[1]),
        F.repeat(number, 2),
    ]
    identifiers += [
        F.concat_ws(
            "-",
            F.substring(number, 1, 4),
            F.substring(number, 5, 3),
            F.substring(number, 8, 3),
        )
    ]
    digest = F.sha2(F.concat(number, phrase), 256)
    base64 = F.base64(F.unhex(digest))
    hexadecimal = F.left(digest, F.lit(32))
    alphanumeric = F.translate(F.left(base64, F.lit(24)), "+/", "")
    keys = [
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        hexadecimal,
        F.upper(hexadecimal),
    ]
    keys += [F.lower(alphanumeric), F.upper(alphanumeric)]

    labelled = [(token, False) for token in identifiers] + [
        (token, True) for token in keys
    ]
    rows = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for token, is_random in labelled
    ]
    return phrases.select(F.inline(F.when(phrase != "", F.array(*rows))))


def _find_rule_spans(
    text: Column,
    rule: SecretRule,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return ``(start, rank, end)`` for each leftmost, non-overlapping match whose capture group passes ``is_secret``.

    Regex extraction does not return offsets, so they are computed as a cumulative sum of match and gap
    lengths. Only texts that contain a secret incur this cost.
    """
    pattern = F.lit(rule.pattern)
    rank = F.lit(KINDS.index(rule.kind))

    def build_spans(lengths: Column) -> Column:
        gaps = F.split(text, pattern)
        matches = F.regexp_extract_all(text, pattern, 0)
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        widths = lengths
        if whole_matches:
            widths = F.zip_with(
                lengths,
                matches,
                lambda length, match: F.when(length.isNotNull(), F.length(match)),
            )
        spans = F.zip_with(
            ends, widths, lambda end, width: F.struct(end - width, rank, end)
        ).cast(_SPANS_SCHEMA)
        secret_spans = F.filter(spans, lambda span: span.start.isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), secret_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    values = F.regexp_extract_all(text, pattern, 1)
    return bind_once(
        F.transform(values, lambda value: F.when(is_secret(value), F.length(value))),
        build_spans,
    )


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 16,
    min_randomness: float = 0.5,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in the full text as an array of ``(kind, start, end)``, sorted by start, then ``KINDS`` order.

    Offsets are zero-based code point positions, and ends are exclusive. In addition to ``RULES`` matches, any token
    with at least ``min_length`` characters and a score of at least ``min_randomness`` is reported as ``random``.
    Spans of different kinds may overlap. Null and empty texts have no secrets.

    For an assignment, the span covers only the value. With ``whole_matches``, it starts at the key name.
    """
    span_arrays = [
        _find_rule_spans(
            text,
            rule,
            lambda value, rule=rule: F.length(value) >= rule.shortest,
            whole_matches,
        )
        for rule in RULES
    ]
    token_rule = SecretRule(
        RANDOM, f"(?<![{_TOKEN_CHARACTERS}])([{_TOKEN_CHARACTERS}]{{{min_length},}})"
    )
    span_arrays.append(
        _find_rule_spans(
            text, token_rule, lambda token: model.randomness(token) >= min_randomness
        )
    )
    kinds = array_literal(KINDS, "string")

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return F.transform(F.sort_array(F.concat(*span_arrays)), label_span)


def redact_spans(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans with one placeholder. Spans must be sorted by start. Null stays null."""

    def build_redacted_text(
        bound_spans: Column, chars: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(placeholder)),
            )

        return F.concat(
            F.array_join(F.transform(bound_spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    def redact(bound_spans: Column) -> Column:
        max_ends = prefix_scan(bound_spans.end, F.greatest)
        redacted = bind_once(
            F.split(text, ""),
            lambda chars: bind_once(
                max_ends, lambda ends: build_redacted_text(bound_spans, chars, ends)
            ),
        )
        return F.when(F.size(bound_spans) > 0, redacted).otherwise(text)

    return bind_once(spans, redact)


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``output_col`` with :func:`find_secret_spans` applied to ``text``. Other columns pass through."""
    return documents.withColumn(
        output_col, find_secret_spans(F.col("text"), model, whole_matches=whole_matches)
    )


def redact_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Redact secrets in the ``text`` column. Null texts, texts without secrets and other columns are unchanged."""
    return documents.withColumn(
        "text", redact_spans(F.col("text"), find_secret_spans(F.col("text"), model))
    )
