"""Near-duplicate clustering with an exact Jaccard join on word shingles, prefix-filtered under several global orderings.

Similar sets share a prefix token under any global token ordering. Candidate pairs are generated from the
prefix tokens of the first ordering. A pair stays a candidate only if its prefixes also overlap in every other
ordering, and only those pairs are verified against their texts. Length, positional and bitmap filters prune
further; none of the filters produces false negatives.

Duplicate clusters are never expanded into all pairs. Identical sets collapse to one node. Texts that share a token
are first compared with one leader, and afterwards only with texts that are not yet in the same component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.arrays import (
    limit_arrow_batch_size,
    broadcast_value,
    slice_bounds,
    sliced_udf,
)
from reelkin.llm.rows import find_duplicate_rows, row_key
from reelkin.llm.shingles import NUM_COUNTERS, Shingling, counter_indices
from reelkin.operators.graphs import connected_components
from reelkin.operators.ordering import first_per_key
from reelkin.operators.skew import LookupTable, split_hot_keys
from reelkin.session import task_count
from reelkin.sources.scratch import materialize, materialize_as_table, materialize_with

_COUNTER_BLOCKS = 64
_PROFILE_SCHEMA = "size bigint, digest binary, bitmap array<bigint>, early bigint, prefix_0 array<bigint>"
_COUNTS_SCHEMA = "block bigint, counts binary"
# Another round of leader comparisons pays off while the unresolved groups have more pairs per member than this.
_PAIRS_PER_MEMBER = 8
_MEMBERS_PER_PART = 200


def _pack_counters(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize counter blocks, one per row. Byte shuffling lets small counts compress to about two bits."""
    planes = [
        np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 8).T)
        for counts in blocks.values()
    ]
    packed = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    return pa.record_batch(
        {"block": pa.array(blocks, pa.int64()), "counts": pa.array(packed, pa.binary())}
    )


def _unpack_counters(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, 8 * NUM_COUNTERS // _COUNTER_BLOCKS, "zstd"), np.uint8
    )
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _count_shingles(texts: DataFrame, shingling: Shingling) -> np.ndarray:
    """Return shingle document frequencies per hash counter. Each task counts locally, then the blocks are summed."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for row_slice in slice_bounds(batch["text"]):
                np.add.at(
                    counts,
                    counter_indices(shingling.hashed_sets(batch["text"][row_slice])[0]),
                    1,
                )
        yield _pack_counters(
            {
                block: values
                for block, values in enumerate(np.split(counts, _COUNTER_BLOCKS))
                if values.any()
            }
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, packed in zip(*batch.to_pydict().values()):
                sums[block] = sums.get(block, 0) + _unpack_counters(packed)
        yield _pack_counters(sums)

    blocks = (
        texts.select("text")
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("block")
        .mapInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    counts = np.zeros((_COUNTER_BLOCKS, NUM_COUNTERS // _COUNTER_BLOCKS), np.int64)
    for block, packed in blocks.collect():
        counts[block] = _unpack_counters(packed)
    return counts.ravel()


def _frequency_tiers(counts: np.ndarray) -> np.ndarray:
    """Bucket counts into tiers: 0 within sampling noise of the median, plus one for each doubling of the excess."""
    median = np.median(counts)
    thresholds = median + (4 * math.sqrt(median) + 4) * 2.0 ** np.arange(63)
    return np.searchsorted(thresholds, counts).astype(np.uint8)


def _build_profiles(
    texts: DataFrame, shingling: Shingling, extra_prefix_cols: list[str]
) -> DataFrame:
    """Assign each row a ``node`` id and materialize its :meth:`.Shingling.profiles` using the corpus frequency tiers."""
    tiers = broadcast_value(
        texts.sparkSession, _frequency_tiers(_count_shingles(texts, shingling))
    )
    schema = ", ".join(
        [_PROFILE_SCHEMA, *(f"{name} array<int>" for name in extra_prefix_cols)]
    )
    profile_udf = sliced_udf(
        lambda batch: shingling.profiles(batch, tiers(), len(extra_prefix_cols) + 1),
        schema,
    )
    profiles = texts.select("row_key", profile_udf("text").alias("profile"))
    return materialize_as_table(
        profiles.select(
            F.monotonically_increasing_id().alias("node"), "row_key", "profile.*"
        )
    )


def _build_prefix_groups(profiles: DataFrame, shingling: Shingling) -> DataFrame:
    """Return ``(group, node, size, rest)`` for the sets that share a prefix token.

    ``rest`` is an upper bound on the number of tokens from the shared token onwards. The join reveals which
    early tokens are unique in the corpus. These move to the front of the ordering, which pushes shared
    boilerplate out of most prefixes; only later tokens keep their position (``place``). Tokens with identical
    posting lists form one group. Hot tokens are known to be shared, so they bypass the per-token window.
    """
    postings = profiles.select("node", F.posexplode("prefix_0").alias("place", "token"))
    postings = postings.withColumn(
        "place", F.when(F.col("token") >= shingling.early_ranks, F.col("place"))
    )
    regular_postings, hot_postings = split_hot_keys(postings, ["token"])
    grouped = regular_postings.withColumn(
        "group", F.bit_xor(F.xxhash64("node")).over(Window.partitionBy("token"))
    )
    grouped = grouped.filter(F.col("group") != F.xxhash64("node"))
    if hot_postings is not None:
        grouped = grouped.unionByName(hot_postings.withColumn("group", F.col("token")))

    node_window = Window.partitionBy("node")
    num_unique = F.col("early") - F.count_if(F.isnull("place")).over(node_window)
    remaining = F.col("size") - F.coalesce(
        "place", num_unique + F.row_number().over(node_window.orderBy("token")) - 1
    )
    with_remaining = grouped.join(
        profiles.select("node", "size", "early"), "node"
    ).withColumn("rest", remaining)
    in_prefix = with_remaining.filter(
        100 * F.col("rest") >= shingling.percent * F.col("size")
    )
    return in_prefix.groupBy("group", "node", "size").agg(F.max("rest").alias("rest"))


def _can_be_smaller_set(percent: int) -> Column:
    """Check whether a member has enough tokens left to match a set at least as large. Every similar pair has one."""
    return (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")


def _find_unresolved_groups(members: DataFrame, percent: int) -> DataFrame:
    """Return the groups that may still yield a new edge, with their ``members`` count and largest component, ``main``.

    It is enough to probe a group with either the members outside that component or those that can be the smaller
    set of a pair. ``probers`` is the lower of the two counts, and in the second case ``main`` is null.
    """
    num_smaller = F.count_if(_can_be_smaller_set(percent)).alias("smaller")
    component_counts = members.groupBy("group", "root").agg(
        F.count("*").alias("count"), num_smaller
    )
    num_outside_main = F.sum("count") - F.max("count")
    groups = component_counts.groupBy("group").agg(
        F.sum("count").alias("members"),
        F.when(num_outside_main < F.sum("smaller"), F.max_by("root", "count")).alias(
            "main"
        ),
        F.least(num_outside_main, F.sum("smaller")).alias("probers"),
    )
    return groups.filter(F.col("probers") > 0)


def _generate_candidate_pairs(
    members: DataFrame, probe_members: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs within groups that are unconnected and pass the positional filter."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    replicated = probe_members.select(
        "group", all_salts, F.struct("node", "size", "rest", "root").alias("other")
    )
    salted = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    # Pin the partition count: AQE would coalesce partitions by input size alone, ahead of a join that fans out.
    sides = [
        side.repartition(task_count(members.sparkSession), "group", "part")
        for side in (salted, replicated)
    ]
    pairs = DataFrame.join(*sides, ["group", "part"])
    max_overlap = F.least("rest", "other.rest")
    can_match = (100 + percent) * max_overlap >= percent * (
        F.col("size") + F.col("other.size")
    )
    pairs = pairs.filter((F.col("root") != F.col("other.root")) & can_match)
    endpoints = ["node", "other.node"]
    return pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    ).distinct()


def _bitmap_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two bitmaps, XOR-folding the wider one to the narrower width.

    This is a lower bound on the size of the symmetric difference of the sets.
    """
    width = F.least(F.size(left), F.size(right))

    def xor_fold(bitmap: Column, word_index: Column) -> Column:
        indices = F.sequence(word_index, F.size(bitmap) - 1, width)
        return F.aggregate(
            indices, F.lit(0).cast("bigint"), lambda acc, i: acc.bitwiseXOR(bitmap[i])
        )

    def add_word_distance(distance: Column, word_index: Column) -> Column:
        return distance + F.bit_count(
            xor_fold(left, word_index).bitwiseXOR(xor_fold(right, word_index))
        )

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_word_distance)


def _filter_pairs(
    pairs: DataFrame,
    node_attrs: DataFrame,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Filter pairs by a predicate on both nodes' attributes. AQE splits the skewed partitions of high-degree nodes."""
    node_attrs = node_attrs.select("node", F.struct(*node_attrs.drop("node").columns))
    for endpoint in ("other", "node"):
        pairs = pairs.join(node_attrs.toDF(endpoint, f"of_{endpoint}"), endpoint)
    return pairs.filter(predicate(F.col("of_node"), F.col("of_other"))).select(
        "node", "other"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs in stages. Each stage joins more data to fewer pairs, and only the last reads texts."""

    profiles: DataFrame
    texts: DataFrame
    shingling: Shingling
    further_prefixes: list[str]

    def _are_close(self, left: Column, right: Column) -> Column:
        distance = _bitmap_hamming_distance(left.bitmap, right.bitmap).cast("bigint")
        percent = self.shingling.percent
        return (100 + percent) * distance <= (100 - percent) * (
            left["size"] + right["size"]
        )

    def _overlap_in_all_orders(self, left: Column, right: Column) -> Column:
        return reduce(
            and_,
            [
                F.arrays_overlap(left[name], right[name])
                for name in self.further_prefixes
            ],
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        pairs = _filter_pairs(
            pairs, self.profiles.select("node", "size", "bitmap"), self._are_close
        )
        pairs, num_pairs = materialize_with(pairs, F.count("*"))
        if not num_pairs:
            return pairs
        endpoints = LookupTable(
            pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct(),
            "node",
        )
        profiles = materialize(
            endpoints.join(self.profiles.drop("bitmap"), "left_semi")
        )
        pairs = _filter_pairs(
            pairs,
            profiles.select("node", *self.further_prefixes),
            self._overlap_in_all_orders,
        )
        texts = LookupTable(profiles.select("node", "row_key"), "row_key").join(
            self.texts
        )
        texts = texts.select("node", "text").dropDuplicates(["node"])
        predicate = self.shingling.are_similar

        def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                [predicate(a.as_py(), b.as_py()) for a, b in zip(left, right)],
                pa.bool_(),
            )

        verify_udf = F.arrow_udf(are_similar, "boolean")
        return _filter_pairs(
            pairs,
            materialize_as_table(texts),
            lambda left, right: verify_udf(left.text, right.text),
        )


def _link_similar_pairs(members: DataFrame, verifier: _CandidateVerifier) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all similar pairs within groups."""
    roots = members.select("node", F.col("node").alias("root")).limit(0)
    percent = verifier.shingling.percent
    members = members.withColumn("root", F.col("node"))
    prev_num_pairs = math.inf
    for iteration in count():
        pair_count_expr = F.sum(F.col("members").cast("double") * F.col("probers"))
        groups, num_members, num_pairs = materialize_with(
            _find_unresolved_groups(members, percent), F.sum("members"), pair_count_expr
        )
        if num_members is None:
            return roots
        num_salts = F.ceil(F.col("members") / _MEMBERS_PER_PART).alias("parts")
        members = materialize(
            LookupTable(groups.select("group", "main", num_salts), "group").join(
                members
            )
        )
        if (
            num_pairs <= num_members * (_PAIRS_PER_MEMBER if iteration else 1)
            or num_pairs > prev_num_pairs / 2
        ):
            probe_members = members.filter(
                F.coalesce(F.col("root") != F.col("main"), _can_be_smaller_set(percent))
            )
            return roots.union(
                verifier.links(
                    _generate_candidate_pairs(members, probe_members, percent)
                )
            )

        # A text with few rarer tokens of its own is likely the original. Later iterations pick leaders pseudo-randomly.
        sort_key = (
            F.xxhash64("node", F.lit(iteration))
            if iteration
            else F.col("size") - F.col("rest")
        )
        leaders = first_per_key(
            members.withColumn("merit", sort_key), ["group"], ["merit", "node"]
        )
        edges = verifier.links(_generate_candidate_pairs(members, leaders, percent))
        roots = connected_components(roots.union(edges))
        prev_num_pairs = num_pairs
        members = members.drop("root", "main", "parts").join(roots, "node", "left")
        members = materialize(members.withColumn("root", F.coalesce("root", "node")))


def near_duplicates(
    documents: DataFrame, shingling: Shingling = Shingling(), num_orderings: int = 3
) -> DataFrame:
    """Return ``(doc_id, row_key, n_shingles, component, component_id)`` for every row, using its full ``text``.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased; a text with too few words is a single
    shingle. Rows connected by similar pairs share a ``component``, whose value is not stable across runs.
    ``component_id`` is the smallest ``doc_id`` in the component, or null if all its ids are null.

    A text that is null or has no words matches nothing. Rows with a null or duplicate id are matched by
    text like any others, and each gets its own output row. Other columns are ignored.
    """
    if num_orderings < 2:
        raise ValueError("At least two global orders are needed.")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(row_key(), F.col("text").cast("binary"))
    extra_prefix_cols = [f"prefix_{ordering}" for ordering in range(1, num_orderings)]
    profiles = _build_profiles(texts, shingling, extra_prefix_cols)

    non_empty = profiles.filter(F.col("size") > 0)
    duplicates = find_duplicate_rows(
        non_empty.select("node", "digest"), "digest", ["node"]
    )
    duplicates = materialize(
        duplicates.select("node", F.col("first.node").alias("root"))
    )
    deduplicated = LookupTable(duplicates, "node").join(
        non_empty.select("node", "size", "early", "prefix_0"), "left_anti"
    )
    members = materialize_as_table(_build_prefix_groups(deduplicated, shingling))
    candidates = LookupTable(members.select("node").distinct(), "node")
    candidates = materialize_as_table(
        candidates.join(profiles.drop("digest", "early", "prefix_0"), "left_semi")
    )

    roots = connected_components(
        duplicates.union(
            _link_similar_pairs(
                members,
                _CandidateVerifier(candidates, texts, shingling, extra_prefix_cols),
            )
        )
    )
    rows = profiles.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    rows = materialize(
        rows.select(
            "row_key.doc_id", "row_key", F.col("size").alias("n_shingles"), "component"
        )
    )
    components = rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    with_component_id = LookupTable(
        components.filter(F.col("rows") > 1).drop("rows"), "component"
    ).join(rows, "left")
    return with_component_id.select(
        *rows.columns, F.coalesce("component_id", "doc_id").alias("component_id")
    )
