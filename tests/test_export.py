"""Tests that each exported file is small enough for a single task."""

from __future__ import annotations

import csv
import io

from reelkin import Table
from reelkin.session import configured
from reelkin.sources.csv_files import export_csv
from tests.comparing import assert_same_rows, create_df


def test_large_partition_is_split_into_files_with_headers(spark, tmp_path):
    rows = [(n, f'line\r\nbreak, "{n}"') for n in range(25)]
    df = create_df(spark, rows, "n bigint, text string").coalesce(1)
    with configured(spark, {"spark.reelkin.exportFileRows": 10}):
        exported = export_csv(df, Table(spark, str(tmp_path)))
    assert_same_rows(exported, rows)
    files = [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in tmp_path.rglob("*.csv")
    ]
    assert sorted((header, len(records)) for header, *records in files) == [
        (["n", "text"], n) for n in (5, 10, 10)
    ]
