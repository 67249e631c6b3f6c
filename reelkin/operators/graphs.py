"""Iterative graph algorithms over edges between movies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import LookupTable, fits_broadcast
from reelkin.settings import HOT_KEY_ROWS
from reelkin.sources.scratch import materialize, materialize_as_table, materialize_with

_LINK_SCHEMA = "node bigint, root bigint"
_BATCHES_PER_RUN = 200
_STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum id in its component.

    ``edges`` has two bigint columns. Large-star and small-star steps (Kiveris et al., SoCC 2014)
    shorten paths geometrically, and each task also runs a local union-find on its partition.
    """
    links = edges.toDF("node", "root").filter(F.col("node") != F.col("root"))
    while True:
        links, num_links = materialize_with(links.distinct(), F.count("*"))
        # Coalesce small partitions: the more edges per partition, the fewer iterations are needed.
        num_partitions = num_links // HOT_KEY_ROWS.of(links.sparkSession) + 1
        links = materialize_as_table(
            links.coalesce(num_partitions).mapInArrow(
                _link_to_local_roots, _LINK_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _link_to_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges, linking each node to the minimum id in its local component."""
    for chunk in batched(batches, _BATCHES_PER_RUN):
        links = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in links.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_child = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.select("node", F.lit(True).alias("has_root")).union(
        links.select("root", F.lit(False))
    )
    not_converged = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _lowest_roots(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    joined = LookupTable(_lowest_roots(links).toDF("root", "lowest"), "root").join(
        links, "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its minimum root."""
    min_roots = _lowest_roots(links)
    other_roots = (
        LookupTable(min_roots, "node")
        .join(links)
        .filter(F.col("root") != F.col("lowest"))
    )
    return min_roots.union(other_roots.select("root", "lowest")).toDF("node", "root")


def propagate_mass(
    initial_mass: DataFrame, edges: DataFrame, inflow: DataFrame, num_steps: int
) -> DataFrame:
    """Iterate ``mass = inflow + mass propagated along the edges`` for ``num_steps`` steps.

    ``initial_mass``, ``inflow`` and the result are ``(node, mass)``. ``edges`` is ``(node, target, fraction)``
    with bounded out-degree; targets with high in-degree are partially aggregated before each shuffle.
    """
    edges = materialize(edges)
    edges = F.broadcast(edges) if fits_broadcast(edges) else edges
    mass = initial_mass
    for step in range(1, num_steps + 1):
        contributions = mass.join(edges, "node").select(
            "target", F.col("mass") * F.col("fraction")
        )
        mass = (
            inflow.union(contributions).groupBy("node").agg(F.sum("mass").alias("mass"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            mass = materialize(mass)
    return mass
