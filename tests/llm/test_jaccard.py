"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import jaccard
from stopwise.llm.jaccard import (
    ParitySketches,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from stopwise.llm.queries import near_duplicate_classes
from stopwise.llm.shingles import shingle_sets
from stopwise.operators.joins import MAX_BROADCAST_BYTES
from tests.llm.bruteforce import expected_jaccard_rows, word_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    replace_random_words,
)


def generate_near_duplicate_texts():
    """Generate texts of varying length, with edited and truncated copies above and below common thresholds."""
    texts = list(EDGE_CASE_TEXTS[:-1])
    for seed, size in enumerate(
        [6, 9, 14, 25, 60, 68, 72, 80, 131, 140, 150, 270, 300, 530, 1100]
    ):
        text = generate_text(100 + seed, size)
        texts += [text, text.upper().replace("É", "é")]
        texts += [
            replace_random_words(text, 1 + size * edits // 200, edits)
            for edits in range(6)
        ]
        texts += [
            " ".join(text.split()[: size * percent // 100])
            for percent in (45, 72, 79, 80, 81, 85, 86, 93)
        ]
    random.Random(0).shuffle(texts)
    return texts


def test_near_duplicate_classes_match_brute_force(spark, corpus):
    data_dir, texts = corpus
    assert collect_by_id(
        near_duplicate_classes(spark, data_dir)
    ) == expected_jaccard_rows(texts, 4, Fraction(85, 100))


@pytest.mark.parametrize(
    "words, threshold", [(4, "0.85"), (5, "0.8"), (1, "0.4"), (3, "1")]
)
def test_finds_all_similar_pairs_across_size_bands(spark, words, threshold):
    texts = generate_near_duplicate_texts()
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts), words, float(threshold)
    )
    assert collect_by_id(clusters_df) == expected_jaccard_rows(
        dict(enumerate(texts)), words, Fraction(threshold)
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_large_groups_preserves_result(
    spark, no_broadcasts, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BUCKET", 2_000)
    base = generate_text(1, 130)
    passage = generate_text(2, 100)
    texts = [base] * 100 + [
        replace_random_words(base, 1 + seed % 4, seed) for seed in range(120)
    ]
    texts += [f"{passage} {generate_text(10 + seed, seed % 30)}" for seed in range(80)]
    texts += [
        f"{replace_random_words(base, 4, 500 + seed)} {suffix}"
        for seed in range(15)
        for suffix in ("one", "two")
    ]
    random.Random(1).shuffle(texts)
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts), count_links=count_links, block_docs=16
    )
    expected = expected_jaccard_rows(dict(enumerate(texts)), 5, Fraction(4, 5))
    assert collect_by_id(clusters_df) == {
        doc_id: row[: 3 + count_links] for doc_id, row in expected.items()
    }


def test_deduplication_is_unchanged_when_only_id_filter_can_be_broadcast(
    spark, configure
):
    configure(MAX_BROADCAST_BYTES, 600)
    texts = generate_near_duplicate_texts() * 2
    expected = {
        row[2]
        for row in expected_jaccard_rows(
            dict(enumerate(texts)), 5, Fraction(4, 5)
        ).values()
    }
    docs_df = create_documents_df(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)


def test_pairs_sketches_that_match_only_on_empty_segments(spark):
    words = [f"w{i}" for i in range(1000)]
    hashes, offsets = shingle_sets(pa.array(words), 1)
    _, segment_ids, _ = ParitySketches(Fraction(4, 5)).segments(
        hashes, np.diff(offsets), np.zeros(1000, np.int64)
    )
    colliding_words = [
        word
        for word, segment_id in zip(words, segment_ids)
        if segment_id == segment_ids[0]
    ]
    clusters_df = cluster_by_jaccard(
        create_documents_df(
            spark, [" ".join(colliding_words[:4]), " ".join(colliding_words[:5])]
        ),
        shingle_words=1,
    )
    assert sorted(clusters_df.collect()) == [(0, 4, 0, 1), (1, 5, 0, 1)]


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    texts = [
        replace_random_words(generate_text(3, 400), edits, edits) for edits in range(12)
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    bits = ParitySketches(Fraction(4, 5)).parity_bits(hashes, np.diff(offsets), band=3)
    for text, distance in zip(texts, np.bitwise_count(bits ^ bits[0]).sum(axis=1)):
        difference = len(word_shingles(text, 5) ^ word_shingles(texts[0], 5))
        assert 0.8 * difference <= distance <= difference


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(4, 50)
    docs_df = create_documents_df(
        spark,
        [text, text, text, text, "b", "a", None, None],
        ids=[None, 5, 5, 9, -3, -3, 1, 2],
    )
    expected = [
        (-3, 1, -3, 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (5, 46, 5, 1),
        (9, 46, 5, 1),
    ]
    assert sorted(cluster_by_jaccard(docs_df).collect()) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {None: text, 5: text, -3: "a", 1: None, 2: None}
