"""Ingest CSV files line by line, and export tables as CSV.

Input is represented as *lines*: rows of ``file_id``, ``line_no`` (1-based) and ``raw_line``.
Line 1 of each file is its header, and records cannot span lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelkin.functions.records import (
    FIELD_TYPES,
    MISSING_MARKERS,
    infer_type_index,
    null_if_missing,
    parse_csv_record,
)
from reelkin.operators.ordering import number_rows, row_index_in_partition
from reelkin.operators.skew import LookupTable
from reelkin.settings import EXPORT_FILE_ROWS
from reelkin.sources import files
from reelkin.sources.scratch import materialize
from reelkin.sources.store import Table

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WHOLE_NUMBER = r"\A[0-9]{1,18}\z"
_HALF_STARS = r"\A0*(?:[1-5](?:\.0++)?|[0-4]\.50*+)\z"

_RECORD_END = "\r\n"
# Quotes are escaped by doubling; there is no other escape character.
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": _RECORD_END,
}


@dataclass(frozen=True)
class Field:
    """A column in the input schema. If ``pattern`` is set, the value is required and must match it."""

    name: str
    data_type: str
    pattern: str | None = None


CATALOG_FIELDS = (
    Field("movie_id", "bigint", _WHOLE_NUMBER),
    Field("title", "string"),
    Field("genres", "string"),
)
RATING_FIELDS = (
    Field("user_id", "bigint", _WHOLE_NUMBER),
    Field("movie_id", "bigint", _WHOLE_NUMBER),
    Field("rating", "double", _HALF_STARS),
    Field("rated_at", "bigint", _WHOLE_NUMBER),
)


def read_lines(
    spark: SparkSession, path: str, file_id_pattern: str | None = None
) -> DataFrame:
    """Read the lines of a file, directory or glob. Large files are read in parallel splits.

    Files are numbered from 1 in path order. If ``file_id_pattern`` is set, its first capture group extracts the
    id from the path instead, and paths with the same id are treated as consecutive parts of one file.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # The ids are consecutive within a split. Materialize them because splits depend on the cluster size.
    lines = materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("id"),
            F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
        )
    )
    splits = lines.groupBy("path", "start").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    if file_id_pattern is None:
        splits = materialize(splits)
        splits = splits.join(
            number_rows(splits.select("path").distinct(), ["path"], "file_id", start=1),
            "path",
        )
    else:
        splits = splits.withColumn(
            "file_id", F.regexp_extract("path", file_id_pattern, 1).cast("bigint")
        )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("path", "start")
    ) - F.col("lines")
    offsets = splits.select(
        "path",
        "start",
        "file_id",
        (lines_before + 1 - F.col("first_id")).alias("shift"),
    )
    numbered = LookupTable(offsets, "path", "start").join(lines)
    return numbered.select(
        "file_id", (F.col("id") + F.col("shift")).alias("line_no"), "raw_line"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    # Wrapping the parser in explode() parses each line once; a plain column would be inlined into every filter.
    return lines.withColumn(
        "fields", F.explode(F.array(parse_csv_record(F.col("raw_line"))))
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file, if non-empty, with its parsed ``fields`` (null if malformed)."""
    without_bom = F.regexp_replace("raw_line", rf"\A{_BYTE_ORDER_MARK}", "")
    return _with_fields(
        lines.filter(F.col("line_no") == 1)
        .withColumn("raw_line", without_bom)
        .filter("raw_line != ''")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header with their parsed ``fields`` (null if malformed)."""
    return _with_fields(
        lines.filter((F.col("line_no") != 1) & (F.col("raw_line") != ""))
    )


def malformed_reason(max_fields: int) -> Column:
    """Return the rejection reason if a line is malformed or has more than ``max_fields`` fields, otherwise null."""
    return F.when(F.col("fields").isNull(), "malformed_record").when(
        F.size("fields") > max_fields, "too_many_fields"
    )


def parse_lines(
    lines: DataFrame, fields: Sequence[Field], markers: Sequence[str] = MISSING_MARKERS
) -> tuple[DataFrame, DataFrame]:
    """Parse and validate lines, returning the typed rows and the rejected lines with a ``reason``.

    Headers and empty lines are skipped. Missing fields and values in ``markers`` become null.
    """
    values = [
        null_if_missing(F.get("fields", index), markers) for index in range(len(fields))
    ]
    reason = malformed_reason(len(fields))
    for field, value in zip(fields, values):
        if field.pattern is not None:
            reason = reason.when(value.isNull(), f"missing_{field.name}")
            reason = reason.when(~value.rlike(field.pattern), f"invalid_{field.name}")
    validated = data_lines(lines).withColumn("reason", reason)
    typed_columns = [
        value.try_cast(field.data_type).alias(field.name)
        for field, value in zip(fields, values)
    ]
    return (
        validated.filter(F.col("reason").isNull()).select(
            "file_id", "line_no", *typed_columns
        ),
        validated.filter(F.col("reason").isNotNull()).select(
            "file_id", "line_no", "raw_line", "reason"
        ),
    )


def infer_types(
    lines: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Infer the narrowest type of each column in each file, and count its non-null and missing values.

    Malformed lines, and lines with more fields than their header, are ignored. Lines are pre-aggregated by
    file and field count, so that only the aggregates are joined to the headers.
    """
    columns = header_lines(lines).select(
        "file_id",
        F.size("fields").alias("header_width"),
        F.posexplode("fields").alias("index", "column_name"),
    )
    type_counts = (
        data_lines(lines)
        .select(
            "file_id",
            F.size("fields").alias("width"),
            F.posexplode("fields").alias("place", "field"),
        )
        .select(
            "file_id",
            "width",
            "place",
            infer_type_index(null_if_missing(F.col("field"), markers)).alias("type"),
        )
        .groupBy("file_id", "width", "place", "type")
        .agg(F.count("*").alias("cells"))
    )
    valid_counts = type_counts.join(
        columns.filter(F.col("index") == 0).select("file_id", "header_width"), "file_id"
    )
    valid_counts = materialize(
        valid_counts.filter(F.col("width") <= F.col("header_width"))
    )
    record_counts = (
        valid_counts.filter(F.col("place") == 0)
        .groupBy("file_id")
        .agg(F.sum("cells").alias("records"))
    )
    column_stats = (
        valid_counts.dropna(subset="type")
        .groupBy("file_id", F.col("place").alias("index"))
        .agg(F.max("type").alias("type"), F.sum("cells").alias("value_count"))
    )
    return (
        columns.join(record_counts, "file_id", "left")
        .join(column_stats, ["file_id", "index"], "left")
        .fillna({"records": 0, "value_count": 0, "type": FIELD_TYPES.index("string")})
        .select(
            "file_id",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            F.lit(list(FIELD_TYPES))[F.col("type")].alias("data_type"),
            "value_count",
            (F.col("records") - F.col("value_count")).alias("missing_count"),
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    markers: Sequence[str] = MISSING_MARKERS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, inferring column types and recording the row order as ``row_no``.

    Unlike :func:`parse_lines`, this does not reject any rows. ``multiline`` allows line breaks inside quotes,
    but each file must then be read by a single task.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multiline)
    values = [
        null_if_missing(raw_df["`" + name.replace("`", "``") + "`"], markers)
        for name in raw_df.columns
    ]
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered = number_rows(
        raw_df.select(F.array(*values).alias("values"), sort_key.alias("place")),
        ["place"],
        "row_no",
    )
    columns = [F.col("values")[index] for index in range(len(values))]
    type_ids = numbered.agg(
        *[F.coalesce(F.max(infer_type_index(column)), F.lit(-1)) for column in columns]
    ).first()
    typed_columns = [
        column.cast(FIELD_TYPES[type_id]).alias(name)
        for column, type_id, name in zip(columns, type_ids, raw_df.columns)
    ]
    return numbered.select(*typed_columns, "row_no")


def _format_record(values: Sequence[Column]) -> Column:
    quote = F.lit('"')
    escaped = [F.replace(value.cast("string"), quote, F.lit('""')) for value in values]
    return F.concat_ws(",", *[F.concat(quote, value, quote) for value in escaped])


def export_csv(df: DataFrame, table: Table) -> DataFrame:
    """Publish a DataFrame that has no nulls as RFC 4180 files in UTF-8, each with a header, and read them back.

    Records are written as text because, with a CRLF line separator, Spark's CSV writer would also rewrite line
    feeds inside values. The files are not splittable, so a new one starts every ``EXPORT_FILE_ROWS`` records.
    """
    spark = df.sparkSession
    record = _format_record([df[name] for name in df.columns])
    header = (
        ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
        + _RECORD_END
    )
    rows_per_file = EXPORT_FILE_ROWS.of(spark)
    text_df = df.select(
        F.concat(
            F.when(row_index_in_partition() % rows_per_file == 0, header).otherwise(""),
            record,
        )
    )
    options = {
        "maxRecordsPerFile": rows_per_file,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }

    def write_files(directory: str) -> None:
        text_df.write.options(**options).text(
            directory, compression="none", lineSep=_RECORD_END
        )
        for part_file in (
            f"{directory}/{name}"
            for name in files.list_names(spark, directory)
            if name.endswith(".txt")
        ):
            if not files.size_in_bytes(spark, part_file):
                files.write_text(spark, part_file, header)
            files.move(spark, part_file, part_file.removesuffix(".txt") + ".csv")

    return read_export(spark, table.publish(write_files), df.schema)


def read_export(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_csv`, restoring the empty strings that Spark reads as null."""
    df = spark.read.options(**_EXPORT_DIALECT).csv(
        directory, schema, multiLine=True, mode="FAILFAST"
    )
    return df.fillna(
        "", [field.name for field in schema if isinstance(field.dataType, StringType)]
    )
