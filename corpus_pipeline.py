"""Training data pipeline: quality filtering, near-deduplication, secret masking and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from stopwise.llm.batches import unique_column_name
from stopwise.llm.jaccard import drop_near_duplicates
from stopwise.llm.quality import drop_low_quality
from stopwise.llm.queries import (
    LEAST_QUALITY,
    quality_model,
    read_corpus_table,
    sequence_layout,
)
from stopwise.llm.secrets import redact_secrets
from stopwise.operators.lineage import materialize_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Rows are scored on their text only. Null text is treated as an empty string.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), LEAST_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Documents with no words or a null id are not clustered and are retained. At most one row is kept per id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and recompute ``n_chars`` for rows whose text changed.

    No rows are dropped, and null text remains null.
    """
    hash_col = unique_column_name(docs, "hash_before")
    masked = redact_secrets(docs.withColumn(hash_col, xxhash64("text")))
    if "n_chars" in docs.columns:
        is_unchanged = xxhash64("text") == col(hash_col)
        masked = masked.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return masked.drop(hash_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 2,048 tokens.

    Every row is packed. Null or empty text contributes only its end token.
    """
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
