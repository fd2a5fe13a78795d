"""FracMinHash document fingerprints.

A fingerprint contains every shingle hash of a text that falls in the lowest ``1 / scale`` of the hash range. It grows
with the text, and all fingerprints sample the same shingles. Fingerprints can therefore be merged by union and, unlike
fixed-size sketches, can estimate the containment of a short passage in a long document. See Hera et al.,
"Deriving confidence intervals for mutation rates across a wide range of evolutionary distances using FracMinHash"
(2023). Fingerprints are only comparable if they were built with the same parameters.

A short text may have no hash below the threshold. To keep such texts distinguishable, the minimum hash is used as a
fallback, marked by a negative sign. Two such texts share a fallback with probability equal to their Jaccard similarity.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from stopwise.llm.batches import column, list_array, map_column, text_or_empty
from stopwise.llm.shingles import (
    deduplicate_hashes,
    filter_hashes,
    shingle_hashes,
    split_words,
)
from stopwise.operators.joins import lookup_join

_SIGN_BIT = np.uint64(1 << 63)


def fingerprint_texts(
    docs: DataFrame,
    scale: int = 8,
    shingle_words: int = 5,
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the fingerprint of its full text, a sorted array of distinct hashes.

    ``columns`` maps each text column to its output column, by default ``text`` to ``fingerprint``.
    Identical texts get identical fingerprints, ignoring case (A-Z) and spacing. A fingerprint is empty only if the text
    is null or has no words. Rows are processed independently, so duplicates are preserved and empty input returns no
    rows. An output column replaces any ``keep`` column with the same name.
    """
    if scale < 2 or shingle_words < 1:
        raise ValueError("scale must be at least 2, and a shingle needs a word")
    max_hash = np.uint64(2**64 // scale - 1)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(split_words(texts), shingle_words)
        counts = np.diff(offsets)
        min_hashes = np.minimum.reduceat(hashes, offsets[:-1][counts > 0])
        keep_mask = hashes <= np.repeat(
            np.maximum(min_hashes, max_hash), counts[counts > 0]
        )
        hashes, offsets = deduplicate_hashes(*filter_hashes(keep_mask, hashes, offsets))
        encoded_hashes = np.where(
            hashes <= max_hash, hashes, hashes >> np.uint64(1) | _SIGN_BIT
        )
        return list_array(encoded_hashes.view(np.int64), offsets)

    columns = columns or {"text": "fingerprint"}
    texts = struct(
        *(text_or_empty(name).alias(output) for name, output in columns.items())
    )
    schema = ", ".join(f"`{output}` array<long>" for output in columns.values())
    return map_column(
        docs,
        texts,
        lambda rows: [compute_fingerprints(field) for field in rows.flatten()],
        schema,
        keep,
    )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Identical fingerprints score 1, even if empty."""
    overlap = size(array_intersect(left, right))
    return coalesce(
        try_divide(overlap, size(left) + size(right) - overlap),
        (left == right).cast("double"),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``, or null if ``query`` is too short to sample."""
    return try_divide(
        size(array_intersect(_sampled_hashes(query), reference)),
        size(_sampled_hashes(query)),
    )


def merged(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of two texts' shingle sets."""
    union = sort_array(array_union(left, right))
    return when(
        greatest(get(left, 0), get(right, 0)) < 0, F.slice(union, 1, 1)
    ).otherwise(_sampled_hashes(union))


def fingerprint_to_string(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated decimal hashes."""
    return array_join(fingerprint.cast("array<string>"), ",")


def containment_in_corpus(
    docs: DataFrame,
    corpus: DataFrame,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
) -> DataFrame:
    """For each id in ``docs``, estimate the fraction of its shingles (``contained``) found anywhere in ``corpus``.

    Both inputs must contain fingerprints. The merged corpus fingerprint is stored as one row per hash, so it has no
    size limit. The result is null for texts too short to sample, and rows with the same id are aggregated together.
    """
    sampled_hashes = _sampled_hashes(column(fingerprint_column))
    corpus_hashes = (
        corpus.select(explode(sampled_hashes).alias("hash"))
        .distinct()
        .withColumn("known", lit(1))
    )
    doc_hashes = docs.select(
        column(id_column).alias("id"), explode_outer(sampled_hashes).alias("hash")
    )
    return (
        lookup_join(doc_hashes, corpus_hashes, ["hash"], "left")
        .groupBy(col("id").alias(id_column))
        .agg(try_divide(count("known"), count("hash")).alias("contained"))
    )


def _sampled_hashes(fingerprint: Column) -> Column:
    """Return a fingerprint's hashes below the sampling threshold, excluding any fallback hash."""
    return F.filter(fingerprint, lambda value: value >= 0)
