"""Tests for the corpus pipeline, validating each stage's output against its own input."""

import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stopwise.llm.queries import read_corpus_table
from tests.llm.bruteforce import expected_jaccard_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df


def redact_long_hex(text):
    return re.sub("[0-9a-f]{24,}", "[SECRET]", text)


def run_pipeline_stages(spark, docs, data_dir, output_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    docs = read_corpus_table(spark, sample_dir, "documents")
    return run_pipeline_stages(
        spark, docs, sample_dir, tmp_path_factory.mktemp("stages")
    )


def test_quality_filter_agrees_with_labels(results, sample_dir):
    retained_rows = collect_by_id(results[1])
    assert retained_rows.items() <= collect_by_id(results[0]).items()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in retained_rows) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)


def test_deduplication_keeps_one_document_per_cluster(results):
    input_rows = collect_by_id(results[1])
    clusters = expected_jaccard_rows(
        {doc_id: row.text for doc_id, row in input_rows.items()}, 5, Fraction(4, 5)
    )
    expected = {
        doc_id: row
        for doc_id, row in input_rows.items()
        if clusters[doc_id][2] == doc_id
    }
    assert collect_by_id(results[2]) == expected and len(expected) < len(input_rows)


def test_masking_redacts_only_secrets(results):
    input_rows = collect_by_id(results[2])
    masked_rows = collect_by_id(results[3])
    assert masked_rows.keys() == input_rows.keys() and masked_rows != input_rows
    for doc_id, row in masked_rows.items():
        assert row.text == redact_long_hex(input_rows[doc_id].text)
        assert row.n_chars == len(row.text)


def test_pipeline_packs_all_tokens_of_retained_documents(
    spark, results, sample_dir, word_ids
):
    token_counts = dict(results[4].groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(word_ids(row.text)) + 1
        for doc_id, row in collect_by_id(results[3]).items()
    }
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        results[4].collect()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows(spark, sample_dir, stage):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs = create_documents_df(spark, texts, ids)
    result = stage(spark, docs, sample_dir).collect()
    if stage is corpus_pipeline.pack_into_sequences:
        assert Counter(row.doc_id for row in result if row.piece == 0) == Counter(ids)
    elif stage is corpus_pipeline.mask_secrets:
        assert (
            result
            == create_documents_df(
                spark, [text and redact_long_hex(text) for text in texts], ids
            ).collect()
        )
    else:
        assert result and set(result) <= set(docs.collect())


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
