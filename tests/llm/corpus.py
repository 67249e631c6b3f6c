"""Helpers for building small test corpora. All text is synthetic, including credentials and insults."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import create_df
from tests.samples import create_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Été ÉTÉ 時代劇 😀\0\x1c\x85",
    "\N{KELVIN SIGN}ey İ",
    "a" * 3_000,
    "ab " * 700,
]

# Column names that the operators and stages also use, included to test name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "words",
    "node",
    "size",
    "id",
    "data",
    "label",
    "ids",
    "secrets",
    "_salt",
    "a.b",
)
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sha", "to", "ve", "zé", "the", "an", "er"]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: one value per row for a single column, or a tuple for several."""
    rows = [
        tuple(row[name] for name in columns)
        for row in sorted(df.collect(), key=lambda row: row.doc_id)
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def write_corpus(
    data_dir: Path,
    documents: list = (),
    labels: list = (),
    benchmark_items: list = (),
    vectors: list = (),
) -> str:
    """Write the four corpus tables as Parquet, adding ``CONFLICTING_COLUMNS`` and a map column to each."""
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in documents
    ]
    embeddings = pa.array([vector for _, vector in vectors], pa.list_(pa.float32()))
    tables = {
        "documents": create_arrow_table(
            document_rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": create_arrow_table(
            labels, "doc_id bigint, quality bigint, toxic bigint"
        ),
        "benchmark": create_arrow_table(benchmark_items, "item_id bigint, text string"),
        "embeddings": pa.table(
            {
                "vec_id": pa.array([row[0] for row in vectors], pa.int64()),
                "embedding": embeddings,
            }
        ),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * table.num_rows, pa.string())
            )
        table = table.append_column(
            "notes",
            pa.array([{"a": 1}] * table.num_rows, pa.map_(pa.string(), pa.int64())),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
