"""Score document quality with an additive model over text features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stopwise.llm.additive_model import AdditiveModel
from stopwise.llm.batches import (
    column,
    flatten_lists,
    list_array,
    map_column,
    text_or_empty,
    unique_column_name,
)
from stopwise.llm.text_features import FEATURES, extract_text_features
from stopwise.operators.lineage import materialize_with_count


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a model on the labelled documents, using only features of their full text.

    Samples at most ``max_examples`` documents, taking those with the smallest id hashes. This bounds the broadcast
    ids and the features collected to the driver, regardless of corpus size. Labels other than 0 and 1 and labels with
    a null id are ignored. Conflicting labels for an id resolve to 0, and documents are deduplicated by id.
    With no labels every text scores 0.5, and with a single class every text gets the same score.
    """
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    valid_labels, label_count = materialize_with_count(
        labels.select(
            column(id_column).alias("id"),
            column(label_column).cast("double").alias("label"),
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    # Prefilter so that each task need not return its own top ``max_examples`` rows. The smallest hashes fall well
    # below this threshold.
    max_hash = (
        min((2 * max_examples + 100) * 2**64 // max(label_count, 1), 2**64 - 1) - 2**63
    )
    sample = (
        valid_labels.where(xxhash64("id") <= max_hash)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )

    def extract_batch_features(batch: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                extract_text_features(batch).ravel(),
                len(FEATURES) * np.arange(len(batch) + 1),
            )
        ]

    sampled_texts = texts.join(broadcast(sample), "id")
    examples = (
        map_column(
            sampled_texts,
            col("text"),
            extract_batch_features,
            "measures array<double>",
            ["id", "label"],
        )
        .groupBy("id", "label")
        .agg(F.min("measures").alias("measures"))
        .toArrow()
        .sort_by("id")
    )
    feature_matrix = flatten_lists(examples["measures"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    return AdditiveModel.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    score_column: str = "score",
) -> DataFrame:
    """Return each row's ``keep`` columns and the quality score of its full text, from 0 (low) to 1 (high).

    Null text is scored as empty text. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows. ``score_column`` replaces any ``keep`` column with the same name.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.probabilities(extract_text_features(texts)))]

    return map_column(
        docs, text_or_empty(text_column), score_batch, f"`{score_column}` double", keep
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, preserving all columns."""
    score = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, text_column, docs.columns, score)
        .where(col(score) >= min_score)
        .drop(score)
    )
