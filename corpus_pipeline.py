"""Pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import bpe, secret_scan
from reelkin.llm.decontamination import find_contamination
from reelkin.llm.inputs import read, load_training_examples
from reelkin.llm.jaccard import near_duplicates
from reelkin.llm.quality import MIN_QUALITY, QualityModel
from reelkin.llm.rows import deduplicate_by_group, exclude_rows
from reelkin.llm.vocabulary import Vocabulary
from reelkin.sources.scratch import materialize_as_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below ``MIN_QUALITY``.

    Null text is scored as empty, and duplicate rows get the same result. If there are no labels, all rows are kept.
    """
    model = QualityModel.train(load_training_examples(docs, sf_dir, "quality"))
    scored = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last. Texts without words never match other documents, but identical rows are still deduplicated.
    """
    return deduplicate_by_group(docs, near_duplicates(docs), "component")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Rows are checked independently; null text is kept."""
    contamination = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return exclude_rows(docs, contamination.filter(F.size("hit_words") > 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for modified texts. No rows are dropped."""
    model = secret_scan.RandomnessModel.train(
        secret_scan.generate_training_samples(docs)
    )
    redacted = secret_scan.redact_secrets(
        docs.select("text", F.struct("*").alias("row")), model
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(has_changed, length).otherwise(F.col("row.n_chars"))
        )
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, the token count ``n_tokens``, and ``round_trip`` (whether the ids decode back to the text).

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    tokenized = bpe.round_trip(docs, Vocabulary.load(), decoded="round_trip")
    is_lossless = F.col("round_trip") == F.coalesce("text", F.lit(""))
    return tokenized.withColumns(
        {"round_trip": is_lossless, "n_tokens": F.size("ids").cast("bigint")}
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
