"""Tests for CSV ingestion and export. All input files, including the malformed lines, are synthetic."""

from __future__ import annotations

import csv
import io

import pytest

from reelkin import Table, read_table
from reelkin.plans import ingestion, ingestion_sql
from reelkin.session import configured
from reelkin.sources import csv_files
from tests import samples
from tests.comparing import assert_same_rows, run_sql

CATALOG_FILES = {
    "a.csv": '\N{BYTE ORDER MARK}movieId,title,genres\r\n7,"One, ""The""",War\r\n'
    '\r\n8,"Open,War\r\n9, Two ,Drama|War\r\n',
    "b.csv": 'movieId,title,genres\n"1","NA",Drama\n2,Three\nx,Bad,War\n3,a,b,c\n'
    ",No id,War\n7,Four,Drama\n4, Two ,Crime",
}
RATING_HEADER = "userId,movieId,rating,timestamp\n"


def write_input_files(input_dir, files: dict[str, str]) -> str:
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())
    return str(input_dir)


@pytest.fixture
def catalog_files(tmp_path):
    return write_input_files(tmp_path / "delivery", CATALOG_FILES)


@pytest.fixture
def small_splits(spark):
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 10,
        },
    ):
        yield spark


def test_line_order_is_preserved_across_input_splits(small_splits, tmp_path):
    files = {"a.csv": range(900), "b.csv": range(900, 905), "c.csv": range(905, 1400)}
    input_dir = write_input_files(
        tmp_path / "in",
        {
            name: "n\n" + "".join(f"{n}\n" for n in numbers)
            for name, numbers in files.items()
        },
    )
    expected_lines = [
        (file_no, line_no, str(text))
        for file_no, numbers in enumerate(files.values(), 1)
        for line_no, text in enumerate(["n", *numbers], 1)
    ]
    assert_same_rows(csv_files.read_lines(small_splits, input_dir), expected_lines)
    assert_same_rows(
        csv_files.read_csv(small_splits, input_dir), [(n, n) for n in range(1400)]
    )


def test_every_catalog_line_is_skipped_accepted_or_rejected_once(
    spark, catalog_files, tmp_path
):
    for _ in range(2):
        ingestion.ingest_catalog_csv(spark, catalog_files, str(tmp_path))
    accepted = [
        (1, 2, 7, 'One, "The"', "War"),
        (1, 5, 9, " Two ", "Drama|War"),
        (2, 2, 1, None, "Drama"),
        (2, 3, 2, "Three", None),
        (2, 7, 7, "Four", "Drama"),
        (2, 8, 4, " Two ", "Crime"),
    ]
    rejected = [
        (1, 4, "malformed_record"),
        (2, 4, "invalid_movie_id"),
        (2, 5, "too_many_fields"),
        (2, 6, "missing_movie_id"),
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/delivered_catalog").read(), accepted)
    assert_same_rows(
        Table(spark, f"{tmp_path}/rejected_lines").read().drop("raw_line"), rejected
    )


def test_only_half_star_ratings_with_plain_numbers_are_accepted(spark, tmp_path):
    valid = [
        "1,2,4,9",
        '"1","2","4.00","9"',
        "1,2,00.50,9",
        "1,2,5.0,999999999999999999",
    ]
    invalid = [
        "1,2,5.5,9",
        "1,2,0,9",
        "1,2,.5,9",
        "1,2,4.,9",
        "1,2,4e0,9",
        "1,2,4,-9",
        "1, 2,4,9",
        "1,2,4",
        "1,2,4,9,",
    ]
    input_dir = write_input_files(
        tmp_path / "in", {"r.csv": RATING_HEADER + "\n".join(valid + invalid)}
    )
    ratings = ingestion.ingest_ratings_csv(spark, input_dir, str(tmp_path))
    assert_same_rows(
        ratings.select("line_no", "rating"), [(2, 4.0), (3, 4.0), (4, 0.5), (5, 5.0)]
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/rejected_lines").read().select("raw_line"),
        [(line,) for line in invalid],
    )


def test_csv_to_recommendations_end_to_end(spark, catalog_files, tmp_path):
    recommendations = ingestion.csv_to_recommendations(
        spark, catalog_files, str(tmp_path), k=1
    )
    movie_a = ('One, "The"', "War")
    movie_b = (" Two ", "Drama|War")
    assert_same_rows(
        recommendations,
        [(movie_a[0], 1, *movie_b), (movie_b[0], 1, *movie_a), ("Four", 1, *movie_b)],
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/row_counts").read(), [("accepted", 6), ("cleaned", 3)]
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/vocabulary").read(), [("drama", 0, 2), ("war", 1, 2)]
    )


def test_rating_upsert_keeps_latest_valid_record(spark, tmp_path):
    samples.write_table(
        tmp_path,
        "ratings",
        [(1, 1, 3.0, 50), (1, 2, 3.0, 50), (1, 3, 3.0, 50), (1, 4, 9.0, 99)],
    )
    first_batch = write_input_files(
        tmp_path / "first",
        {
            "r.csv": RATING_HEADER
            + "1,1,5,49\n1,2,3.5,50\n1,3,1,51\n1,4,2,1\n1,1,oops,99"
        },
    )
    second_batch = write_input_files(
        tmp_path / "second", {"r.csv": RATING_HEADER + "1,3,2,52\n1,2,0.5,50"}
    )
    for batch_dir in (first_batch, second_batch, first_batch):
        merged = ingestion.merge_rating_files(
            spark, str(tmp_path), batch_dir, f"{tmp_path}/out"
        )
    assert_same_rows(
        merged, [(1, 1, 3.0, 50), (1, 2, 3.5, 50), (1, 3, 2.0, 52), (1, 4, 2.0, 1)]
    )


def test_import_csv_creates_input_tables(spark, catalog_files, tmp_path):
    ratings_dir = write_input_files(
        tmp_path / "ratings", {"r.csv": RATING_HEADER + "1,7,4,9\n1,7,six,9"}
    )
    rejected_counts = ingestion.import_csv(
        spark, f"{tmp_path}/data", f"{catalog_files}/a.csv", ratings_dir
    )
    assert_same_rows(
        rejected_counts,
        [("movies", "malformed_record", 1), ("ratings", "invalid_rating", 1)],
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/data", "movies").select("movie_id", "row_no"),
        [(7, 0), (9, 1)],
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/data", "ratings"), [(1, 7, 4.0, 9)])


def test_types_are_inferred_per_file(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "in", {"a.csv": "stars\n4\nNA\n", "b.csv": "stars\n4.5\n"}
    )
    expected = [(1, 1, "stars", "bigint", 1, 1), (2, 1, "stars", "double", 1, 0)]
    assert_same_rows(ingestion.infer_file_types(spark, input_dir), expected)


def test_profile_csv_handles_arbitrary_schema(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "in",
        {"p.csv": 'age,net.pay,note,unused\n20,1.5,"two\nlines",\nNA,2,x,\n40,,x,\n'},
    )
    report = ingestion.profile_csv(spark, input_dir, multiline=True)
    expected = [
        ("age", "bigint", 1, 30.0),
        ("net.pay", "double", 1, 1.75),
        ("note", "string", 0, None),
        ("unused", "string", 3, None),
    ]
    assert_same_rows(
        report.select("column_name", "data_type", "missing_count", "median"), expected
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_export_overwrites_previous_output_and_round_trips_through_csv_reader(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    exported = []
    for k in (1, 19):
        ingestion.export_recommendations_csv(spark, data_dir, str(tmp_path), k)
    paths = list((tmp_path / "recommendations_csv").rglob("*.csv"))
    for text in (path.read_bytes().decode() for path in paths):
        header, *records = csv.reader(io.StringIO(text, newline=""), strict=True)
        rewritten = io.StringIO(newline="")
        csv.writer(rewritten, quoting=csv.QUOTE_ALL, lineterminator="\r\n").writerows(
            [header, *records]
        )
        assert (
            header == ["query_title", "rank", "title", "genres"]
            and text == rewritten.getvalue()
        )
        exported += [
            (query, int(rank), title, genres) for query, rank, title, genres in records
        ]
    assert paths
    assert_same_rows(
        exported, run_sql(ingestion_sql.EXPORT_RECOMMENDATIONS_CSV, data_dir)
    )


def test_schema_inference_uses_numeric_share_threshold(spark, tmp_path):
    body = '1,.5,x\n2,5.,1e999\n\n"+3",NA\nfour,1e1,7\n1,2,3,4\n"open'
    input_dir = write_input_files(
        tmp_path / "in",
        {"a.csv": '"broken\n6', "b.csv": f"\N{BYTE ORDER MARK}n,net.pay,N\n{body}"},
    )
    strict_report = ingestion.load_csv(
        spark, input_dir, str(tmp_path), numeric_share=1.0
    )
    assert_same_rows(
        strict_report.select("data_type", "misfit_count"),
        [("string", 0), ("double", 0), ("string", 0)],
    )

    report = ingestion.load_csv(
        spark, input_dir, str(tmp_path), numeric_share=0.8
    ).drop("mean", "std", "q3")
    expected = [
        (1, "n", "bigint", 4, 1, 1, 1.0, 1.75, 2.5, 6.0),
        (2, "net.pay", "double", 3, 2, 0, 0.5, 2.75, 5.0, 10.0),
    ]
    assert_same_rows(
        report, [*expected, (3, "N", "string", 3, 2, 0, None, None, None, None)]
    )
    tables = {
        name: Table(spark, f"{tmp_path}/{name}").read()
        for name in ("typed_rows", "misfit_values", "rejected_lines")
    }
    assert (
        tables["typed_rows"].columns[2:] == ["n", "net.pay", "N_3"]
        and tables["typed_rows"].count() == 5
    )
    assert_same_rows(tables["misfit_values"], [(2, 6, 1, "four", "not_a_number")])
    assert_same_rows(
        tables["rejected_lines"].select("line_no", "reason"),
        [(7, "too_many_fields"), (8, "malformed_record")],
    )
