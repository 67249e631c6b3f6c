"""Load raw CSV lines with schema inference; see :mod:`.csv_files` for the line format."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.records import FIELD_TYPES, infer_type_index, null_if_missing
from reelkin.sources.csv_files import data_lines, header_lines, malformed_reason
from reelkin.sources.scratch import materialize


class LoadResult(NamedTuple):
    """Header ``names``, typed ``rows`` with their source file and line, and rejected lines and values with reasons."""

    names: list[str]
    rows: DataFrame
    rejected_lines: DataFrame
    misfit_values: DataFrame


def _number_type(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type for a finite number, or null for any other value."""
    type_idx = infer_type_index(value)
    return F.when(
        F.abs(value.try_cast("double")) < float("inf"),
        F.nullif(type_idx, F.lit(FIELD_TYPES.index("string"))),
    )


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Make column names valid by appending the column position to empty, reserved or duplicate names."""
    used_names = {"", "file_id", "line_no"}
    sanitized = []
    for position, name in enumerate(names, 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        sanitized.append(name)
    return sanitized


def _infer_numeric_types(cells: DataFrame, share: Fraction) -> dict[int, str]:
    """Map column index to type for each column where at least ``share`` of the non-null values are numeric."""
    counts = (
        cells.groupBy("index")
        .agg(F.count("value"), F.count("type"), F.max("type"))
        .collect()
    )
    return {
        idx: FIELD_TYPES[type_idx]
        for idx, total, numeric, type_idx in counts
        if numeric >= max(share * total, 1)
    }


def load_untyped(lines: DataFrame, numeric_share: float = 0.95) -> LoadResult:
    """Load CSV lines, taking column names from the first valid header and inferring types across all files.

    A column is numeric if at least ``numeric_share`` of its non-null values are finite numbers. Its other values
    are set to null and reported in ``misfit_values``. Malformed lines and lines with extra fields are rejected.
    """
    if not 0 < numeric_share <= 1:
        raise ValueError(
            f"The share of numbers must be above 0 and at most 1, not {numeric_share}"
        )
    header = header_lines(lines).dropna(subset="fields").orderBy("file_id").first()
    names = header.fields if header else []

    reason = malformed_reason(len(names)) if names else F.lit("no_header")
    values = F.when(
        reason.isNull(), F.transform("fields", lambda field: null_if_missing(field))
    )
    parsed_cols = {
        "reason": reason,
        "values": values,
        "raw_line": F.when(reason.isNotNull(), F.col("raw_line")),
    }
    validated = data_lines(lines).withColumns(parsed_cols).drop("fields")
    validated = materialize(
        validated.withColumn("types", F.transform("values", _number_type))
    )
    accepted = validated.filter(F.isnull("reason"))
    line_key = ["file_id", "line_no"]
    cells = accepted.select(
        *line_key, "types", F.posexplode("values").alias("index", "value")
    )
    cells = cells.withColumn("type", F.col("types")[F.col("index")])
    dtypes = _infer_numeric_types(cells, Fraction(str(numeric_share)))

    def cast_column(index: int) -> Column:
        value = F.get("values", index)
        return (
            F.when(F.get("types", index).isNotNull(), value).cast(dtypes[index])
            if index in dtypes
            else value
        )

    invalid = cells.filter(
        F.col("index").isin(*dtypes) & F.isnotnull("value") & F.isnull("type")
    )
    return LoadResult(
        names,
        accepted.select(
            *line_key,
            *[
                cast_column(i).alias(name)
                for i, name in enumerate(_sanitize_column_names(names))
            ],
        ),
        validated.dropna(subset="reason").select(*line_key, "raw_line", "reason"),
        invalid.select(
            *line_key,
            (F.col("index") + 1).alias("column_no"),
            "value",
            F.lit("not_a_number").alias("reason"),
        ),
    )
