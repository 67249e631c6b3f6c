from __future__ import annotations

import shutil

import pytest

from reelkin import Table
from reelkin.plans import serving
from tests import samples
from tests.comparing import assert_same_rows


@pytest.fixture
def store_dir(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path / "catalog", {"movies": samples.SMALL_CATALOG}
    )
    serving.store_lists(spark, data_dir, f"{tmp_path}/store", k=1)
    return f"{tmp_path}/store"


def test_store_serves_only_latest_recommendations_without_catalog(
    spark, tmp_path, store_dir
):
    expected_echo = (50, "Sci-Fi", ["Foxtrot"], ["Action|Sci-Fi"])
    assert_same_rows(serving.serve_title(spark, store_dir, "Echo"), [expected_echo])
    assert_same_rows(serving.serve_title(spark, store_dir, "echo"), [(None,) * 4])

    title_requests = [(1, None, "Echo", samples.START), (2, None, "New", samples.START)]
    samples.write_table(tmp_path / "asked", "title_requests", title_requests * 2)
    responses_df = serving.serve_requests(
        spark, store_dir, f"{tmp_path}/asked", f"{tmp_path}/out"
    )
    assert_same_rows(responses_df, [(1, *expected_echo), (2, None, None, None, None)])

    serving.store_lists(
        spark,
        samples.write_tables(tmp_path / "later", {"movies": [(1, "New", "War", 1)]}),
        store_dir,
    )
    serving.serve_requests(spark, store_dir, f"{tmp_path}/asked", f"{tmp_path}/out")
    stored_df = Table(spark, f"{tmp_path}/out/served_answers").read()
    assert_same_rows(stored_df, [(1, None, None, None, None), (2, 1, "War", [], [])])


def test_missing_or_partially_written_store_raises(spark, tmp_path, store_dir):
    shutil.copytree(
        store_dir, tmp_path / "unfinished", ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    for name in ("missing", "unfinished"):
        with pytest.raises(FileNotFoundError):
            serving.serve_title(spark, f"{tmp_path}/{name}", "Echo")
