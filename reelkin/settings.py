"""Size thresholds that select between execution strategies.

Each is read from the Spark session, so it can be set with ``--conf`` or ``spark.conf.set``.
Except for ``MAX_COLUMNS``, which rejects oversized input, they affect only the plan and never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, of a lookup table that is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.reelkin.broadcastBytes", 32 * 1024 * 1024)

# A key with more rows than this is a hot key, and its rows are distributed across several tasks.
HOT_KEY_ROWS = Setting("spark.reelkin.hotKeyRows", 50_000)

# Approximate maximum rows sorted per task when partitioning ratings and personalized recommendation candidates.
TASK_ROWS = Setting("spark.reelkin.taskRows", 500_000)

# Maximum size, in cells, of the vectors-by-terms matrix that one task holds in memory.
BLOCK_CELLS = Setting("spark.reelkin.blockCells", 4_000_000)

# Maximum bytes of materialized candidates that one search task scans for its queries.
SWEEP_BYTES = Setting("spark.reelkin.sweepBytes", 512 * 1024 * 1024)

# Maximum records per exported CSV file. Values may contain line breaks, so the files are not splittable.
EXPORT_FILE_ROWS = Setting("spark.reelkin.exportFileRows", 200_000)

# Maximum vocabulary size that can be pivoted into columns, since the driver must hold all column names.
MAX_COLUMNS = Setting("spark.reelkin.maxColumns", 10_000)
