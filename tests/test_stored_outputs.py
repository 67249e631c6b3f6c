"""Tests for the tables that jobs write to their output directory, including after reruns and failures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reelkin import Table
from reelkin.plans import (
    features,
    maintenance,
    maintenance_sql,
    one_title,
    preparation,
    profiling,
)
from reelkin.plans.all_titles_sql import RECOMMEND_ALL
from reelkin.session import configured
from reelkin.settings import MAX_COLUMNS
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("small"), {"movies": samples.SMALL_CATALOG}
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def test_recommend_writes_evaluation_tables(spark, data_dir, tmp_path, stored):
    one_title.recommend(spark, data_dir, str(tmp_path), title="Echo", k=4)
    assert_same_rows(stored("catalog_size"), [(8, 7)])
    assert_same_rows(stored("list_precision"), [(1, 3, 0.25, "25%")])
    assert_same_rows(
        stored("list_genres"),
        [
            ("Action|Sci-Fi", 1),
            ("Adventure|Comedy|Thriller", 2),
            ("Comedy|Thriller", 1),
        ],
    )


def test_batch_analysis_writes_output_of_every_step(spark, data_dir, tmp_path, stored):
    one_title.batch_analysis(spark, data_dir, str(tmp_path), title="Alpha")
    assert_same_rows(stored("row_counts"), [("raw", 12), ("prepared", 10)])
    assert_same_rows(stored("matrix_shape"), [(10, 11, 24, 100)])
    assert [
        stored(name).count()
        for name in ("column_profile", "vocabulary", "recommendations")
    ] == [3, 11, 9]


def test_duplicate_raw_title_resolves_to_first_row(spark, data_dir):
    titles_df = one_title.recommend_titles_raw(spark, data_dir, title="Kilo", k=3)
    assert_same_rows(titles_df, [(1, 'Bravo, "The"'), (2, "Charlie"), (3, "Delta")])


def test_catalog_profile_writes_preview_and_statistics(
    spark, data_dir, tmp_path, stored
):
    profiling.catalog_profile(spark, data_dir, str(tmp_path))
    assert_same_rows(stored("first_rows"), samples.SMALL_CATALOG[:5])
    assert_same_rows(
        stored("id_statistics").select("minimum", "median", "maximum"),
        [(5.0, 55.0, 110.0)],
    )


def test_catalog_partition_can_be_read_independently(spark, data_dir, tmp_path):
    preparation.split_catalog_ranges(spark, data_dir, str(tmp_path))
    partition_df = spark.read.parquet(str(next(tmp_path.glob("pieces/*/piece_no=1"))))
    assert_same_rows(
        partition_df,
        [
            (row_no, title, genres)
            for _, title, genres, row_no in samples.SMALL_CATALOG[3:6]
        ],
    )


def test_dense_vectors_have_no_dimension_limit(spark, tmp_path):
    genres = "|".join(f"t{n:05d}" for n in range(12_000))
    samples.write_table(
        tmp_path,
        "movies",
        [(1, "All", genres, 1), (2, "One", "t00007 T00007", 2), (3, "No", "?", 3)],
    )
    expected = [
        (1, "All", [1] * 12_000),
        (2, "One", [0] * 7 + [2] + [0] * 11_992),
        (3, "No", [0] * 12_000),
    ]
    assert_same_rows(features.dense_vectors(spark, str(tmp_path)), expected)


def test_wide_term_matrix_rejects_vocabulary_over_column_limit(spark, data_dir):
    with configured(spark, {MAX_COLUMNS.key: 10}), pytest.raises(
        ValueError, match="over 10 terms"
    ):
        features.term_matrix_wide(spark, data_dir)


@pytest.fixture
def late_feed(tmp_path):
    """Return a data directory with the newer half of the changes, and a function that writes the older half."""
    tables = samples.generate_edge_case_tables()
    changes = sorted(tables["movie_changes"], key=lambda change: change[-1])
    input_dir = samples.write_tables(
        tmp_path / "data", {"movies": tables["movies"], "movie_changes": changes[80:]}
    )
    return input_dir, lambda: samples.write_table(
        input_dir, "movie_changes", changes[:80]
    )


def test_upsert_applies_late_and_duplicate_changes_in_event_order(
    spark, late_feed, tmp_path
):
    input_dir, write_late_changes = late_feed
    maintenance.catalog_upsert(spark, input_dir, str(tmp_path))
    write_late_changes()
    for _ in range(2):
        assert_matches_sql(
            maintenance.catalog_upsert(spark, input_dir, str(tmp_path)),
            maintenance_sql.CATALOG_UPSERT,
            input_dir,
        )
    rejected_kinds_df = (
        Table(spark, f"{tmp_path}/rejected_changes")
        .read()
        .select("change_kind")
        .distinct()
    )
    assert_same_rows(rejected_kinds_df, [("DELETE",), (None,)])


def test_repeated_refresh_returns_same_report_and_writes_nothing(
    spark, odd_data, tmp_path
):
    versions = []
    for _ in range(2):
        report_df = maintenance.refresh_recommendations(spark, odd_data, str(tmp_path))
        assert_matches_sql(report_df, maintenance_sql.REFRESH_RECOMMENDATIONS, odd_data)
        versions.append(sorted(tmp_path.glob("*/*")))
    assert versions[0] == versions[1]


def test_refresh_matches_full_rebuild_after_failure(
    spark, late_feed, tmp_path, stored, monkeypatch
):
    input_dir, write_late_changes = late_feed
    maintenance.refresh_recommendations(spark, input_dir, str(tmp_path))
    write_late_changes()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "merge")
        maintenance.refresh_recommendations(spark, input_dir, str(tmp_path))
    assert not maintenance.refresh_recommendations(
        spark, input_dir, str(tmp_path)
    ).isEmpty()
    updated_catalog = rows(
        run_sql(
            f"SELECT movie_id, title, genres, position FROM ({maintenance_sql.CATALOG_UPSERT})",
            input_dir,
        )
    )
    assert_matches_sql(
        stored("recommendations"),
        RECOMMEND_ALL,
        samples.write_tables(tmp_path / "new", {"movies": updated_catalog}),
    )
