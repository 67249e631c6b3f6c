"""Serve recommendation requests from a continuously updated catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import signature, terms
from reelkin.operators import changes
from reelkin.operators.cleaning import clean
from reelkin.operators.ordering import number_rows, top_per_group
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.operators.requests import TitleServer
from reelkin.operators.skew import LookupTable, prefilter_by_keys
from reelkin.sources.scratch import materialize
from reelkin.sources.store import REMOVED, Output, Table
from reelkin.sources.tables import read_table, stream_table
from reelkin.streaming.catalog import apply_changes
from reelkin.streaming.requests import RESPONSE_SCHEMA, get_group_recommendations
from reelkin.streaming.runner import deduplicate_stream, run_stream


def _upsert_and_delete(
    table: Table, old_df: DataFrame, new_df: DataFrame, key: list[str], label: str
) -> None:
    """Upsert ``new_df`` into a table and delete the keys that are in ``old_df`` but not in ``new_df``."""
    deletes = (
        old_df.select(*key)
        .dropna()
        .join(new_df, key, "left_anti")
        .withColumn(REMOVED, F.lit(True))
    )
    table.merge(
        new_df.withColumn(REMOVED, F.lit(False)).unionByName(
            deletes, allowMissingColumns=True
        ),
        key,
        label,
    )


class LiveCatalog:
    """Catalog tables laid out so that a batch of changes or requests reads only the keys it needs.

    ``state`` holds the latest change per movie, and ``contenders`` the valid movies by title, before deduplication.
    The cleaned catalog is sorted by title in ``titles`` and by signature in ``members``. ``heads`` holds the first
    ``k + 1`` movies per signature. Only those can be recommended, so recommendations are built from them.
    """

    def __init__(self, output: Output, movies: DataFrame, k: int):
        self.k = k
        self.state, self.contenders, self.titles, self.members, self.heads = (
            output.table(f"live_{name}")
            for name in ("state", "contenders", "titles", "members", "heads")
        )
        state = self.state.read_or_create(
            lambda: changes.initial_state(movies), ["movie_id"]
        )
        candidates = self.contenders.read_or_create(
            lambda: self._usable(state), ["title"]
        )
        titles = self.titles.read_or_create(
            lambda: self._cleaned(candidates), ["title"]
        )
        self.members.read_or_create(lambda: titles, ["signature"])
        self.heads.read_or_create(lambda: self._first_of_each_signature(titles))
        self._served: tuple[LookupTable, DataFrame] | None = None

    @staticmethod
    def _usable(state: DataFrame) -> DataFrame:
        """Return the valid movies, with ``row_no`` as a struct that sorts inserted movies last, by movie ID."""
        sort_key = F.struct(
            F.isnull("row_no").alias("inserted"),
            F.coalesce("row_no", "movie_id").alias("number"),
        )
        return clean(
            state.select("title", "movie_id", "genres", sort_key.alias("row_no")),
            drop_repeated_titles=False,
        )

    @staticmethod
    def _cleaned(candidates: DataFrame) -> DataFrame:
        return clean(candidates).withColumn("signature", signature(terms("genres")))

    def _first_of_each_signature(self, movies: DataFrame) -> DataFrame:
        return top_per_group(movies, ["signature"], ["row_no"], self.k + 1).drop("rank")

    def apply(self, change_feed: DataFrame, label: str) -> None:
        """Apply a batch of changes, cleaning only the affected titles.

        A signature is reloaded from ``members`` only if one of its rows in ``heads`` is affected.
        """
        updates = apply_changes(self.state, change_feed, label)
        old_keys = updates.select("old.title", "movie_id")
        _upsert_and_delete(
            self.contenders,
            old_keys,
            self._usable(updates),
            ["title", "movie_id"],
            label,
        )
        titles = updates.select(F.explode(F.array("old.title", "title")).alias("title"))
        affected = LookupTable(titles.dropna().distinct(), "title")

        def filter_by_keys(keys: LookupTable, df: DataFrame) -> DataFrame:
            return keys.join(prefilter_by_keys(df, keys.rows, keys.key), "left_semi")

        new_rows = materialize(
            self._cleaned(filter_by_keys(affected, self.contenders.read()))
        )
        old_rows = filter_by_keys(affected, self.titles.read_before(label))
        _upsert_and_delete(
            self.members, old_rows, new_rows, ["signature", "title"], label
        )
        _upsert_and_delete(self.titles, affected.rows, new_rows, ["title"], label)

        heads = self.heads.read_before(label)
        stale_signatures = LookupTable(
            affected.join(heads, "left_semi").select("signature").distinct(),
            "signature",
        )
        remaining = stale_signatures.join(heads.unionByName(new_rows), "left_anti")
        reloaded = filter_by_keys(stale_signatures, self.members.read())
        self.heads.replace(
            self._first_of_each_signature(reloaded.unionByName(remaining)), label
        )
        self._served = None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the current recommendations for each request in a materialized batch."""
        if self._served is None:
            recommender = Recommender(
                number_rows(self.heads.read(), ["row_no"], "row_no")
            )
            groups = recommender.group_lookup("signature", "group_id")
            self._served = groups, materialize(
                get_group_recommendations(recommender, self.k)
            )
        groups, recommendations = self._served
        requested_movies = groups.join(
            prefilter_by_keys(self.titles.read(), requests, ["title"])
        )
        return TitleServer(requested_movies, recommendations).answer(requests)


def stream_recommend_live_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Serve each incoming request once, from a catalog updated by a second stream.

    Both streams run in one query, and each micro-batch applies its changes before serving its requests. A
    response therefore reflects every change received so far, and is identical if the batch is replayed.
    """
    output = Output(spark, output_dir)
    catalog = LiveCatalog(output, read_table(spark, data_dir, "movies"), k)
    responses = output.table("live_answers", RESPONSE_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        changes_df, requests_df = (
            batch.dropna(subset=name).select(f"{name}.*")
            for name in ("change", "request")
        )
        if not changes_df.isEmpty():
            catalog.apply(changes_df, label)
        if not requests_df.isEmpty():
            responses.append(catalog.answer(requests_df), label)

    requests = stream_table(spark, data_dir, "title_requests", files_per_batch).select(
        "request_id", "title"
    )
    requests = deduplicate_stream(requests.dropna()).select(
        F.struct("*").alias("request")
    )
    change_feed = stream_table(
        spark, data_dir, "movie_changes", files_per_batch
    ).select(F.struct("*").alias("change"))
    run_stream(
        requests.unionByName(change_feed, allowMissingColumns=True),
        process_batch,
        output,
        "live",
        interval,
    )
    return responses.read()
