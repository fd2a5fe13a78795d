"""Tests for scaled MinHash (FracMinHash) sketches, using exact shingle sets as the reference."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stopwise.llm.fingerprints import (
    containment,
    containment_in_corpus,
    fingerprint_texts,
    merged,
    resemblance,
)
from stopwise.llm.shingles import shingle_sets
from tests.llm.bruteforce import word_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    replace_random_words,
)


def compare_fingerprints(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = col("one"), col("other")
    return (
        fingerprint_texts(pairs_df, columns={"one": "one", "other": "other"}, keep=[])
        .withColumns(
            {
                "resemblance": resemblance(left, right),
                "contained": containment(left, right),
            }
        )
        .withColumn("merged", merged(left, right))
        .collect()
    )


def test_fingerprint_contains_all_shingle_hashes_below_threshold(spark):
    actual = collect_by_id(
        fingerprint_texts(create_documents_df(spark, EDGE_CASE_TEXTS), scale=4)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        hashes = shingle_sets(pa.array([text or ""]), 5)[0].tolist()
        assert len(hashes) == len(word_shingles(text, 5))
        fallback = [value // 2 - 2**63 for value in hashes[:1]]
        assert actual[doc_id].fingerprint == (
            [value for value in hashes if value < 2**62] or fallback
        )


def test_resemblance_estimates_jaccard_similarity(spark):
    text = generate_text(1, 4000)
    variants = [
        replace_random_words(text, edit_count, 1)
        for edit_count in (0, 40, 200, 600, 4000)
    ]
    for variant, row in zip(
        variants, compare_fingerprints(spark, [(text, variant) for variant in variants])
    ):
        left = word_shingles(text, 5)
        right = word_shingles(variant, 5)
        assert row.resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=0.06
        )


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(1, 600)
    unrelated = generate_text(2, 600)
    doc = f"{generate_text(3, 30_000)} {passage} {generate_text(4, 30_000)}"
    full, half, disjoint = compare_fingerprints(
        spark, [(passage, doc), (f"{passage} {unrelated}", doc), (unrelated, doc)]
    )
    assert (full.contained, disjoint.contained) == (1, 0) and full.resemblance < 0.02
    assert half.contained == pytest.approx(0.5, abs=0.12)


def test_merging_overlapping_halves_matches_full_text_fingerprint(spark):
    words = generate_text(5, 1000).split()
    halves, full = compare_fingerprints(
        spark, [(" ".join(words[:504]), " ".join(words[500:])), (" ".join(words), None)]
    )
    assert halves.merged == full.one


def test_short_text_resemblance_reflects_shingle_overlap(spark):
    texts = [[f"w{doc_id}x{i}" for i in range(9)] for doc_id in range(600)]
    unrelated = compare_fingerprints(
        spark,
        [(" ".join(left), " ".join(right)) for left, right in zip(texts, texts[1:])],
    )
    assert {row.resemblance for row in unrelated} == {0}
    overlapping = compare_fingerprints(
        spark, [(" ".join(words[:8]), " ".join(words[1:])) for words in texts]
    )
    assert sum(row.resemblance for row in overlapping) / len(texts) == pytest.approx(
        0.6, abs=0.06
    )
    assert [row.merged for row in overlapping[:-1]] == [row.one for row in unrelated]
    assert all((row.contained is None) == (row.one[0] < 0) for row in overlapping)


def test_empty_fingerprints_have_defined_scores(spark):
    both_empty, one_empty = compare_fingerprints(
        spark, [(None, ""), (generate_text(6, 200), None)]
    )
    assert (
        both_empty.resemblance,
        both_empty.contained,
        one_empty.resemblance,
        one_empty.contained,
    ) == (1, None, 0, 0)


def test_corpus_containment_uses_union_of_all_documents(spark):
    first = generate_text(7, 800)
    second = generate_text(8, 800)
    corpus_df = fingerprint_texts(
        create_documents_df(spark, [first, first, second, None], ids=[1, 1, None, 2])
    )
    docs = fingerprint_texts(
        create_documents_df(spark, [f"{first} {second}", generate_text(9, 800), ""])
    )
    actual = collect_by_id(containment_in_corpus(docs, corpus_df))
    assert (
        actual[0].contained > 0.98
        and actual[1].contained == 0
        and actual[2].contained is None
    )
    assert (
        corpus_df.count() == 4
        and fingerprint_texts(create_documents_df(spark, [])).count() == 0
    )
