from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from reelkin.functions import metrics, records, text, times, vectors
from tests.comparing import create_df


def evaluate(spark, expression, schema: str, inputs: list) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        create_df(spark, rows, schema)
        .select(expression.alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_evaluates_to(spark, expression, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, list(cases)))) == cases


def test_terms_tokenizes_unicode_words(spark):
    cases = {
        "Action|Sci-Fi": ["action", "sci", "fi"],
        "(no genres listed)": ["no", "genres", "listed"],
        "Children's|3D|X": ["children", "3d"],
        "Comédie|Ação": ["comédie", "ação"],
        "Come\N{COMBINING ACUTE ACCENT}die": ["come", "die"],
        "a_b c": ["a_b"],
        "Drama|drama": ["drama", "drama"],
        "İSTANBUL ΟΔΟΣ": ["stanbul", "οδος"],
        "𠮷 𠮷劇": ["𠮷劇"],
        "-": [],
        None: [],
    }
    assert_evaluates_to(spark, text.terms("x"), "x string", cases)


def test_signature_ignores_case_and_order_but_keeps_duplicates(spark):
    cases = {
        "War|Drama": "drama war",
        "DRAMA, war": "drama war",
        "war|Drama|War": "drama war war",
        None: "",
    }
    assert_evaluates_to(spark, text.signature(text.terms("x")), "x string", cases)


def test_release_year_is_extracted_only_from_title_suffix(spark):
    cases = {
        "A (1999)": 1999,
        "A (1999)  ": 1999,
        "A (1999)\n": None,
        "(2001) B": None,
        "A (１９９９)": None,
        None: None,
    }
    assert_evaluates_to(spark, text.extract_release_year("x"), "x string", cases)


def test_count_vector_squared_norm_and_dot_product(spark):
    vector = vectors.count_vector(text.terms("x"))
    assert_evaluates_to(
        spark,
        F.map_from_entries(vector),
        "x string",
        {"bb aa bb cc bb": [("aa", 1), ("bb", 3), ("cc", 1)], "": []},
    )
    assert_evaluates_to(
        spark, vectors.squared_norm(vector), "x string", {"bb aa bb": 5, "": 0}
    )
    assert_evaluates_to(
        spark,
        vectors.dot_with_terms(text.terms("x"), ["aa", "bb", "aa"]),
        "x string",
        {"aa bb bb cc": 4, None: 0},
    )


def test_mathematically_equal_cosines_are_identical_doubles(spark):
    score = vectors.cosine(F.col("dot"), F.col("a"), F.col("b"))
    scores = evaluate(
        spark,
        score,
        "dot double, a double, b double",
        [(1, 1, 2), (3, 1, 18), (7, 1, 98), (0, 0, 0)],
    )
    assert scores[0] == scores[1] == scores[2] == pytest.approx(0.5**0.5)
    assert scores[3] == 0


def test_cosine_thresholds_and_bands_are_exact_at_boundaries(spark):
    columns = (F.col("dot"), F.col("a"), F.col("b"))
    schema = "dot double, a double, b double"
    scale = 10**12
    threshold_cases = {
        (4, 5, 5): True,
        (4, 5, 6): False,
        (0, 0, 0): False,
        (4 * scale - 1, 5 * scale, 5 * scale): False,
    }
    assert_evaluates_to(
        spark, vectors.cosine_meets_threshold(*columns, 0.8), schema, threshold_cases
    )
    band_cases = {
        (1, 2, 2): 5,
        (3, 10, 10): 3,
        (7, 10, 10): 7,
        (3, 3, 3): 10,
        (scale - 1, scale, scale): 9,
        (0, 0, 4): 0,
    }
    assert_evaluates_to(spark, vectors.cosine_band(*columns, 10), schema, band_cases)


def test_format_precision_rounds_half_to_even(spark):
    cases = {
        (1, 7): "12%",
        (3, 5): "38%",
        (19, 0): "100%",
        (1, 199): "0%",
        (0, 0): None,
        (-1, 3): None,
        (None, 3): None,
    }
    assert_evaluates_to(
        spark,
        metrics.format_precision(F.col("tp"), F.col("fp")),
        "tp bigint, fp bigint",
        cases,
    )


def test_dates_and_hours_use_utc_regardless_of_session_timezone(spark):
    late = datetime(2024, 5, 1, 23, 59, 59, tzinfo=UTC)
    early = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    assert_evaluates_to(
        spark,
        times.to_utc_date("t"),
        "t timestamp",
        {late: date(2024, 5, 1), early: date(1969, 12, 31)},
    )
    assert_evaluates_to(
        spark,
        times.truncate_to_utc_hour("t"),
        "t timestamp",
        {t: t.replace(minute=0, second=0) for t in (late, early)},
    )


def test_csv_writer_records_round_trip(spark):
    rng = random.Random(0)
    cases = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\\ #é', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 4))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        cases[line.getvalue()] = fields
    cases['1,"' + 'x""' * 20_000 + '"'] = ["1", 'x"' * 20_000]
    assert_evaluates_to(spark, records.parse_csv_record(F.col("x")), "x string", cases)


def test_malformed_records_parse_to_null(spark):
    # Synthetic, intentionally malformed CSV lines.
    lines = ['1,"open', '1,in"side', '1,"closed"early', '1, "spaced"', "1,bare\rreturn"]
    assert_evaluates_to(
        spark, records.parse_csv_record(F.col("x")), "x string", dict.fromkeys(lines)
    )


def test_infers_narrowest_type(spark):
    cases = {
        "-7": 0,
        "9" * 18: 0,
        "9" * 19: 1,
        "4.0": 1,
        "+1e-3": 1,
        " 1": 2,
        "1,5": 2,
        "١٢": 2,
        "Inf": 2,
        None: None,
    }
    assert_evaluates_to(spark, records.infer_type_index(F.col("x")), "x string", cases)
