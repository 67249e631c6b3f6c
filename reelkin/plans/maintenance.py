"""Jobs that apply the catalog change feed to stored tables.

Given the ``output_dir`` of a previous run, they update its tables incrementally and write only the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import changes
from reelkin.operators.cleaning import clean
from reelkin.operators.recommender import LIST_LENGTH, Recommender
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize_with
from reelkin.sources.store import REMOVED, Output
from reelkin.sources.tables import read_table


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalog, and return the updated catalog."""
    output = Output(spark, output_dir)
    change_feed = read_table(spark, data_dir, "movie_changes")
    catalog_table = output.table("catalog")
    movies = read_table(spark, data_dir, "movies")
    state, _ = run_concurrently(
        spark,
        lambda: catalog_table.read_or_create(
            lambda: changes.initial_state(movies), ["movie_id"]
        ),
        lambda: output.write(
            "rejected_changes", changes.find_invalid_changes(change_feed)
        ),
    )
    catalog_table.merge(
        changes.compute_state_updates(state, change_feed).drop("old"), ["movie_id"]
    )
    return changes.catalog_listing(catalog_table.read())


def _apply_latest_lists(output: Output) -> None:
    """Sync ``recommendations`` with the latest ``list_sources`` snapshot, staging the diff in ``changed_entries``.

    Both writes use the snapshot's label as an idempotency key, so completed writes are skipped.
    """
    snapshot_table = output.table("list_sources")
    target_table = output.table("recommendations")
    entry_columns = ("query_id", "rank", "new.movie_id", "new.score")
    label = snapshot_table.last_label()
    current_df = snapshot_table.read()
    previous_df = snapshot_table.read_before(label)
    diff_df = changes.diff_recommendations(
        current_df.limit(0) if previous_df is None else previous_df, current_df
    )
    if previous_df is None:
        target_table.replace(diff_df.select(*entry_columns), label)
    else:
        diff_df = output.table("changed_entries").replace(diff_df, label)
        target_table.merge(
            diff_df.select(*entry_columns, F.isnull("new").alias(REMOVED)),
            ["query_id", "rank"],
            label,
        )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Refresh the stored recommendations from the updated catalog, and return the entries whose movie changed.

    The job is idempotent and safe to restart after an interruption at any point. Unless new changes
    have arrived, a rerun leaves the recommendations unchanged and returns the same report.
    """
    output = Output(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    snapshot_table = output.table("list_sources")

    def initialize_or_recover() -> str:
        if not snapshot_table.exists():
            snapshot_table.replace(
                changes.snapshot_recommendations(Recommender(clean(movies)), k),
                "0-unchanged",
            )
        if not output.table("recommendations").has_label(snapshot_table.last_label()):
            _apply_latest_lists(output)
        return snapshot_table.last_label()

    def compute_updated_state() -> tuple[DataFrame, int | None]:
        state = changes.initial_state(movies)
        updates = changes.compute_state_updates(
            state, read_table(spark, data_dir, "movie_changes")
        ).drop("old")
        state = state.join(updates, "movie_id", "left_anti").unionByName(updates)
        return materialize_with(state, F.bit_xor(F.xxhash64(F.lit(k), *state.columns)))

    label, (state, fingerprint) = run_concurrently(
        spark, initialize_or_recover, compute_updated_state
    )
    refresh_count, _, applied_fingerprint = label.partition("-")
    if applied_fingerprint != str(fingerprint):
        new_snapshot = changes.snapshot_recommendations(
            Recommender(clean(changes.state_to_catalog(state))), k
        )
        snapshot_table.replace(new_snapshot, f"{int(refresh_count) + 1}-{fingerprint}")
        _apply_latest_lists(output)
    diff_df = output.table("changed_entries").read()
    report = diff_df.selectExpr(
        "query_id",
        "rank",
        "old.movie_id AS old_movie_id",
        "new.movie_id AS new_movie_id",
    )
    return report.filter(~F.col("new_movie_id").eqNullSafe(F.col("old_movie_id")))
