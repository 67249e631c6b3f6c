"""Loaders for corpus tables and model training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.examples import LabelledExamples, is_held_out, sample_labelled_texts

MAX_EXAMPLES = 100_000


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following Parquet tables. Extra columns are allowed.

    - ``documents``: ``doc_id bigint, text string``
    - ``labels``: ``doc_id bigint, quality int, toxic int``, for a subset of the documents
    - ``benchmark``: ``item_id bigint, text string``
    - ``embeddings``: ``vec_id bigint, embedding array<float>``
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_training_examples(
    documents: DataFrame,
    data_dir: str,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> LabelledExamples:
    """Load up to ``max_examples`` labelled documents, excluding the holdout set."""
    labels = read(documents.sparkSession, data_dir, "labels").filter(~is_held_out())
    return sample_labelled_texts(documents, labels, label_col, max_examples)
