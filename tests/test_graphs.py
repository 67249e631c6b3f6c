from __future__ import annotations

import random
from itertools import pairwise

from reelkin.operators.graphs import connected_components, propagate_mass
from reelkin.session import configured
from reelkin.settings import HOT_KEY_ROWS
from tests.comparing import assert_same_rows, create_df


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    nodes = random.Random(0).sample(range(-100, 5_000), 500)
    chain = nodes[:300]
    star = nodes[300:497]
    pair = nodes[497:499]
    loop = nodes[499]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        tuple(pair),
        tuple(pair[::-1]),
        (loop, loop),
    ]
    with configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            HOT_KEY_ROWS.key: 24,
        },
    ):
        roots = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        roots,
        [
            (n, min(component))
            for component in (chain, star, pair)
            for n in component
            if n != min(component)
        ],
    )


def test_mass_propagates_one_hop_per_iteration(spark):
    edges = create_df(
        spark, [(1, 2, 0.5), (2, 3, 1.0)], "node bigint, target bigint, fraction double"
    )
    initial_mass, inflow = (
        create_df(spark, [(1, mass)], "node bigint, mass double") for mass in (8.0, 2.0)
    )
    assert_same_rows(
        propagate_mass(initial_mass, edges, inflow, 2), [(1, 2.0), (2, 1.0), (3, 4.0)]
    )
