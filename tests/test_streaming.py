"""Streams give the results of the batch definitions, however input is batched and runs are stopped."""

from __future__ import annotations

import shutil
from datetime import timedelta
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from reelkin import Table
from reelkin.session import configured
from reelkin.sources import store
from reelkin.streaming import (
    catalog,
    catalog_sql,
    live,
    live_sql,
    profiles,
    profiles_sql,
    requests,
    requests_sql,
)
from reelkin.streaming.runner import run_stream
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows

STREAMS = [
    (requests.recommend_stream, requests_sql.RECOMMEND_STREAM, "title_requests"),
    (
        requests.stream_daily_title_demand,
        requests_sql.STREAM_DAILY_TITLE_DEMAND,
        "title_requests",
    ),
    (
        requests.stream_served_precision,
        requests_sql.STREAM_SERVED_PRECISION,
        "title_requests",
    ),
    (catalog.stream_clean_catalog, catalog_sql.STREAM_CLEAN_CATALOG, "movies"),
    (catalog.stream_genre_counts, catalog_sql.STREAM_GENRE_COUNTS, "movie_changes"),
    (profiles.stream_user_profiles, profiles_sql.STREAM_USER_PROFILES, "ratings"),
]


def fail_during_second_batch(monkeypatch, run) -> None:
    """Fail a run just after the first write of its second micro-batch, before the batch is committed."""
    write = Table._write

    def write_and_stop(table, writer, kind, label):
        path = write(table, writer, kind, label)
        if label and label.endswith("-1"):
            raise RuntimeError("stopped on purpose")
        return path

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", write_and_stop)
        run()


@pytest.mark.parametrize(
    ("job", "statement", "streamed"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_stopped_stream_resumes_without_lost_or_doubled_rows(
    spark, tmp_path, monkeypatch, job, statement, streamed
):
    tables = samples.generate_edge_case_tables()
    arrivals = [tables[streamed][part::3] for part in range(3)]
    data_dir = samples.write_tables(
        tmp_path / "data", {**tables, streamed: arrivals[0]}
    )
    samples.write_table(data_dir, streamed, arrivals[1])

    def run():
        return job(spark, data_dir, str(tmp_path / "out"), files_per_batch=1)

    fail_during_second_batch(monkeypatch, run)
    samples.write_table(data_dir, streamed, arrivals[2])
    assert_matches_sql(run(), statement, data_dir)


@pytest.mark.parametrize(
    ("job", "streamed", "largest"),
    [
        (profiles.stream_user_profiles, "ratings", "profiled_ratings"),
        (catalog.stream_genre_counts, "movie_changes", "counted_catalog"),
        (requests.stream_daily_title_demand, "title_requests", "daily_demand"),
        (live.stream_recommend_live_catalog, "movie_changes", "live_state"),
    ],
)
def test_a_batch_of_one_row_reads_only_a_small_part_of_the_stored_table(
    spark, tmp_path, monkeypatch, job, streamed, largest
):
    titles = [sha256(bytes(str(n), "ascii")).hexdigest() for n in range(200_000)]
    days = timedelta(days=1)
    arriving = {
        "ratings": lambda n: (
            int(titles[n][:15], 16),
            1,
            4.0,
            int(titles[n][-15:], 16),
        ),
        "title_requests": lambda n: (n, None, titles[n], samples.START + n % 30 * days),
        "movie_changes": lambda n: (n, 7, "upsert", "Renamed", "Drama", samples.START),
    }[streamed]
    edits_catalog = streamed == "movie_changes"
    movies = [
        (n, title, f"g{n % 100}", n)
        for n, title in enumerate(titles if edits_catalog else titles[:2])
    ]
    history = list(map(arriving, range(1 if edits_catalog else len(titles) - 1)))
    data_dir = samples.write_tables(
        tmp_path / "data", {"movies": movies, streamed: history}
    )
    bytes_read = []

    def read_so_far() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    def metered_stream(stream, apply_batch, *arguments):
        def metered_batch(batch, label):
            before = read_so_far()
            apply_batch(batch, label)
            bytes_read.append(read_so_far() - before)

        run_stream(stream, metered_batch, *arguments)

    monkeypatch.setattr(f"{job.__module__}.run_stream", metered_stream)
    # Vectored reads would bypass the file system's counter.
    with configured(
        spark,
        {
            "parquet.hadoop.vectored.io.enabled": "false",
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        job(spark, data_dir, f"{tmp_path}/out")
        samples.write_table(data_dir, streamed, [arriving(len(titles) - 1)])
        job(spark, data_dir, f"{tmp_path}/out")
    stored = sum(
        path.stat().st_size for path in (tmp_path / "out" / largest).rglob("*.parquet")
    )
    assert len(bytes_read) == 2 and 0 < bytes_read[1] < stored / 4


def test_a_stream_resumes_from_a_copy_without_the_superseded_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_MERGES_BEFORE_COMPACTION", 1)
    tables = samples.generate_edge_case_tables()
    feed = tables["movie_changes"]
    data_dir = samples.write_tables(
        tmp_path / "data", {**tables, "movie_changes": feed[:100]}, files=2
    )
    catalog.stream_genre_counts(spark, data_dir, f"{tmp_path}/out", files_per_batch=1)
    names = ("counted_catalog", "live_genre_counts")
    superseded = {
        path
        for name in names
        for path in Table(spark, f"{tmp_path}/out/{name}").superseded()
    }
    assert {path.split("/")[-2] for path in superseded} == {
        f"{name}.history" for name in names
    }

    def left_out(folder: str, entries: list[str]) -> list[str]:
        return [entry for entry in entries if f"{folder}/{entry}" in superseded]

    shutil.copytree(f"{tmp_path}/out", f"{tmp_path}/retained", ignore=left_out)
    samples.write_table(data_dir, "movie_changes", feed[100:])
    counts = catalog.stream_genre_counts(spark, data_dir, f"{tmp_path}/retained")
    assert_matches_sql(counts, catalog_sql.STREAM_GENRE_COUNTS, data_dir)


def test_live_answers_follow_the_changes_that_have_arrived(
    spark, tmp_path, monkeypatch
):
    now = samples.START
    movies = [
        (1, "Asked", "War", 1),
        (2, "Near", "War|Drama", 2),
        (3, "Far", "Drama", 3),
    ]
    data_dir = samples.write_tables(
        tmp_path / "data",
        {"movies": movies, "title_requests": [(1, None, "Asked", now)]},
    )

    def run():
        return live.stream_recommend_live_catalog(
            spark, data_dir, str(tmp_path / "out"), k=1
        )

    assert_same_rows(run(), [(1, 1, 2, "Near")])
    edits = [
        (1, 9, "upsert", "New", "War|Crime", now),
        (2, 2, "delete", None, None, now),
    ]
    samples.write_table(data_dir, "movie_changes", edits)
    asked = [(1, "Asked"), (2, "Asked"), (3, "New"), (4, "Near")]
    samples.write_table(
        data_dir,
        "title_requests",
        [(number, None, title, now) for number, title in asked],
    )
    fail_during_second_batch(monkeypatch, run)
    assert_same_rows(run(), [(1, 1, 2, "Near"), (2, 1, 9, "New"), (3, 1, 1, "Asked")])


def test_live_lists_equal_a_rebuild_after_several_batches_of_changes(spark, tmp_path):
    tables = samples.generate_edge_case_tables(seed=2)
    asked = tables.pop("title_requests")
    data_dir = samples.write_tables(tmp_path / "data", tables, files=3)
    live.stream_recommend_live_catalog(
        spark, data_dir, str(tmp_path / "out"), k=2, files_per_batch=1
    )
    samples.write_table(data_dir, "title_requests", asked)
    answers = live.stream_recommend_live_catalog(
        spark, data_dir, str(tmp_path / "out"), k=2
    )
    assert_matches_sql(
        answers,
        f"FROM ({live_sql.STREAM_RECOMMEND_LIVE_CATALOG}) WHERE rank <= 2",
        data_dir,
    )
