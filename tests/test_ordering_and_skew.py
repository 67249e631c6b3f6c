from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from reelkin.operators import ordering
from reelkin.operators.skew import LookupTable, fits_broadcast, salted_join
from reelkin.session import configured
from reelkin.settings import BROADCAST_BYTES
from reelkin.sources.scratch import is_stored, materialize
from tests.comparing import assert_same_rows, create_df, get_physical_plan

_RNG = random.Random(3)
SKEWED_ROWS = [
    (0 if value % 3 == 0 else _RNG.randrange(1, 30), value)
    for value in _RNG.sample(range(-500, 2000), 400)
]
GROUPS = [
    list(rows) for _, rows in groupby(sorted(SKEWED_ROWS), key=lambda row: row[0])
]


def create_skewed_df(spark):
    return create_df(spark, SKEWED_ROWS, "key bigint, value bigint").repartition(5)


@pytest.fixture(params=["spark", "salted"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_ranges(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark


def test_row_numbers_are_consecutive_across_range_partitions(many_ranges):
    expected = [
        (*row, row_no)
        for row_no, row in enumerate(sorted(SKEWED_ROWS, key=lambda row: -row[1]), 1)
    ]
    assert_same_rows(
        ordering.number_rows(create_skewed_df(many_ranges), [F.desc("value")], start=1),
        expected,
    )


def test_running_total_accumulates_across_range_partitions(many_ranges):
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: row[1])
    expected = [
        (*row, total)
        for row, total in zip(sorted_rows, accumulate(key for key, _ in sorted_rows))
    ]
    assert_same_rows(
        ordering.running_total(
            create_skewed_df(many_ranges), ["value"], "key", "total"
        ),
        expected,
    )


def test_row_numbers_within_groups(either_session):
    expected = [
        (*row, row_no, len(rows))
        for rows in GROUPS
        for row_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        ordering.number_rows_per_group(
            create_skewed_df(either_session), ["key"], ["value"], "number"
        ),
        expected,
    )


def test_lag_within_groups(either_session):
    expected = [
        (*row, previous)
        for rows in GROUPS
        for row, (_, previous) in zip(rows, [(None, None), *rows])
    ]
    assert_same_rows(
        ordering.with_lag(
            create_skewed_df(either_session), ["key"], ["value"], "value", "previous"
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 60])
def test_top_k_per_group(salted, k):
    expected = [(*row, rank) for rows in GROUPS for rank, row in enumerate(rows[:k], 1)]
    assert_same_rows(
        ordering.top_per_group(create_skewed_df(salted), ["key"], ["value"], k),
        expected,
    )


def test_group_limit_is_applied_before_shuffle(spark):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ordering.top_per_group(create_skewed_df(spark), ["key"], ["value"], 3)
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [(10, [3, 3, 2, 2]), (8, [2, 2, 2, 2]), (3, [1, 1, 1])]
)
def test_split_evenly_balances_bucket_sizes(spark, rows, sizes):
    buckets = [bucket for bucket, size in enumerate(sizes) for _ in range(size)]
    assert_same_rows(
        ordering.split_evenly(spark.range(rows), ["id"], 4), list(enumerate(buckets))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(salted, how):
    facts = create_skewed_df(salted).withColumn(
        "key", F.when(F.col("value") % 5 != 0, F.col("key"))
    )
    lookup = create_df(
        salted,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    assert_same_rows(
        LookupTable(lookup, "key").join(facts, how), facts.join(lookup, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(salted):
    lookup = LookupTable(salted.range(30).toDF("key"), "key")
    with configured(salted, {"spark.sql.shuffle.partitions": 8}):
        key_partitions = (
            lookup.join(create_skewed_df(salted))
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 4


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with configured(spark, {BROADCAST_BYTES.key: 10_000}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).select(
                F.array(F.struct(F.repeat(F.lit("x"), 20_000))).alias("wide")
            )
        )


def test_salted_join_skips_checkpoint_for_materialized_facts(salted, monkeypatch):
    facts = materialize(
        create_df(salted, SKEWED_ROWS, "key bigint, value bigint")
    ).filter("value > 0")
    assert is_stored(facts) and not is_stored(facts.distinct())
    monkeypatch.setattr(
        type(facts), "checkpoint", lambda _: pytest.fail("checkpointed again")
    )
    assert (
        salted_join(facts, salted.range(30).toDF("key"), ["key"]).count()
        == facts.count()
    )
