"""Versioned output tables with atomic replace, append and merge operations.

A table is a directory of numbered versions, each produced by one ordinary Spark write. A version is committed
once its ``_SUCCESS`` marker exists, so an interrupted job leaves the table unchanged. Superseded versions
are archived next to the table in ``<table>.history``, so any tool that reads the directory of a replaced
table sees a single copy. Nothing is overwritten or deleted; :meth:`Table.superseded` lists the versions that
a retention policy may delete.

A write may carry a label, such as a micro-batch ID. Each label is applied at most once,
which makes replays idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.session import run_concurrently
from reelkin.sources import files
from reelkin.sources.scratch import new_folder

# Optional boolean tombstone column in merge input that marks the keys to delete.
REMOVED = "_removed"

_MERGES_BEFORE_COMPACTION = 16
# A lookup in a sorted version reads one Parquet page per key and file.
_ROWS_PER_SORTED_PAGE = 2_000
# A "folded" version is a compaction of all merges since the last full version.
_CHANGE_KINDS = ("merge", "folded")
_VERSION_NAME = re.compile(
    r"(?:version=)?([0-9]+)-(full|append|merge|folded)(?:-([\w.-]+))?", re.ASCII
)


class Version(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


def _parquet_writer(
    rows: DataFrame, sorted_by: Sequence[str] = ()
) -> Callable[[str], None]:
    if not sorted_by:
        return rows.write.parquet
    writer = rows.sortWithinPartitions(*sorted_by).write
    return writer.option("parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE).parquet


class Table:
    """A versioned table. If ``schema`` is given, reads before the first write return an empty DataFrame."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def folders(self) -> list[str]:
        """Return the version directories of the current snapshot, oldest first."""
        return [version.path for version in self._live(self._versions())]

    def exists(self) -> bool:
        return any(map(self._is_finished, self._versions()))

    def has_label(self, label: str) -> bool:
        return self._written(self._versions(), label) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest committed write."""
        return next(
            (version.label for version in reversed(self._live(self._versions()))), None
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back from storage."""
        return self.spark.read.schema(rows.schema).parquet(
            self.publish(_parquet_writer(rows, sorted_by), label)
        )

    def publish(self, write_fn: Callable[[str], None], label: str | None = None) -> str:
        """Commit the files that ``write_fn`` writes, in any format, as a new full version and return its path."""
        return self._write(write_fn, "full", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows. Do not mix with :meth:`merge` on the same table."""
        self._write(_parquet_writer(rows), "append", label)

    def merge(
        self, rows: DataFrame, key: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert or delete one row per non-null key, writing only those rows, sorted for lookups."""
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, F.lit(False))
        if not self.exists():
            self.replace(rows.filter(~F.col(REMOVED)).drop(REMOVED), label, key)
            return
        self._write(_parquet_writer(self._stamped(rows, key), key), "merge", label)
        base, *deltas = self._live(self._versions())
        if len(deltas) < _MERGES_BEFORE_COMPACTION:
            return
        # Rewrite the whole table only once the deltas reach half the size of the base version.
        delta_bytes = sum(
            files.size_in_bytes(self.spark, version.path) for version in deltas
        )
        if 2 * delta_bytes < files.size_in_bytes(self.spark, base.path):
            self._write(
                _parquet_writer(self._stamped(self._latest(deltas)[0], key), key),
                "folded",
                None,
            )
        else:
            self.replace(self.read().repartitionByRange(*key), sorted_by=key)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        if live_versions := self._live(self._versions()):
            return self._rows(live_versions)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return self.spark.createDataFrame([], self.schema)

    def read_or_create(
        self, initializer: Callable[[], DataFrame], sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current snapshot, first creating the table from ``initializer`` if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.replace(initializer(), sorted_by=sorted_by)
        )

    def read_before(self, label: str) -> DataFrame | None:
        """Read the snapshot preceding the labeled write, committed or not. Return None if it is the first write."""
        versions = self._versions()
        committed = self._written(versions, label)
        live_versions = self._live(
            versions[: versions.index(committed)] if committed else versions
        )
        return self._rows(live_versions) if live_versions else None

    def superseded(self) -> list[str]:
        """List the version directories not needed by readers or by a replay of the last write, compacted or not."""
        versions = self._versions()
        committed = list(filter(self._is_finished, versions))
        needed = self._live(committed[:-2]) + committed[-2:]
        return [
            version.path
            for version in versions
            if needed and version < needed[-1] and version not in needed
        ]

    def _stamped(self, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a ``_version`` column with the merge key in its metadata, so readers need not supply the key."""
        return changes.select(
            "*",
            F.lit(self._next_number()).alias("_version", metadata={"key": list(key)}),
        )

    def _latest(self, versions: list[Version]) -> tuple[DataFrame, list[str]]:
        """Return the latest change for each key, along with the key columns."""
        changes = self.spark.read.parquet(*[version.path for version in versions])
        key = changes.schema["_version"].metadata["key"]
        if len(versions) > 1:
            latest = F.max_by(F.struct(*changes.drop(*key).columns), "_version").alias(
                "latest"
            )
            changes = changes.groupBy(*key).agg(latest).select(*key, "latest.*")
        return changes.drop("_version"), key

    def _rows(self, versions: list[Version]) -> DataFrame:
        base = self.spark.read.parquet(
            *[version.path for version in versions if version.kind not in _CHANGE_KINDS]
        )
        if versions[-1].kind not in _CHANGE_KINDS:
            return base
        changes, key = self._latest(versions[1:])
        upserts = changes.filter(~F.col(REMOVED)).drop(REMOVED)
        return (
            base.join(changes, key, "left_anti")
            .select(*base.columns)
            .unionByName(upserts)
        )

    def _write(
        self, write_fn: Callable[[str], None], kind: str, label: str | None
    ) -> str:
        name = f"version={self._next_number():06d}-{kind}" + (
            "" if label is None else f"-{label}"
        )
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        committed = label and self._written(self._versions(), label)
        path = committed.path if committed else f"{self.path}/{name}"
        if not committed:
            write_fn(path)
            files.write_text(self.spark, f"{path}/_SUCCESS", "")
        if kind in ("full", "folded"):
            self._set_aside()
        return path

    def _set_aside(self) -> None:
        live_paths = self.folders()
        for name in filter(
            _VERSION_NAME.fullmatch, files.list_names(self.spark, self.path)
        ):
            if f"{self.path}/{name}" not in live_paths:
                files.move(
                    self.spark, f"{self.path}/{name}", f"{self.path}.history/{name}"
                )

    def _live(self, versions: list[Version]) -> list[Version]:
        """Return the committed versions from the latest full one onward, skipping deltas already compacted."""
        live_versions = []
        for version in filter(self._is_finished, reversed(versions)):
            if not (
                live_versions
                and live_versions[-1].kind == "folded"
                and version.kind in _CHANGE_KINDS
            ):
                live_versions.append(version)
            if version.kind == "full":
                break
        return live_versions[::-1]

    def _written(self, versions: list[Version], label: str) -> Version | None:
        return next(
            (
                version
                for version in versions
                if version.label == label and self._is_finished(version)
            ),
            None,
        )

    def _next_number(self) -> int:
        return max((version.number for version in self._versions()), default=0) + 1

    def _is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")

    def _versions(self) -> list[Version]:
        """List all versions in order, including uncommitted ones."""
        return sorted(
            Version(int(match[1]), match[2], match[3], f"{folder}/{match[0]}")
            for folder in (self.path, f"{self.path}.history")
            for match in filter(
                None, map(_VERSION_NAME.fullmatch, files.list_names(self.spark, folder))
            )
        )


class Output:
    """The output directory for a job's tables. Defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "output")

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def write(
        self, name: str, rows: DataFrame, /, **side_outputs: DataFrame
    ) -> DataFrame:
        """Replace the main table and any side outputs concurrently, and read the main table back."""
        tables = {name: rows, **side_outputs}
        writes = [
            partial(self.table(table_name).replace, df)
            for table_name, df in tables.items()
        ]
        return run_concurrently(self.spark, *writes)[0]
