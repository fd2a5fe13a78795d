"""Tests for document chunking and sum-of-squares bin packing."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import tokenization
from stopwise.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from stopwise.llm.queries import WORD_TOKENIZER, packed_sequences, get_tokenizer_path
from stopwise.llm.tokenization import WordTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ids_crc32,
    pack_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER), end_id=0)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def test_packs_all_tokens_into_near_minimal_sequence_count(spark, corpus, word_ids):
    data_dir, texts = corpus
    rows = packed_sequences(spark, data_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*word_ids(text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), ids_crc32(chunk)))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 2
    )


def test_chunk_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(30)
    gaps = []

    def score_placement(sequence_id, length):
        counts = Counter(
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length in [rng.randint(3, 30) for _ in range(500)]:
        scores = [
            score_placement(sequence_id, length)
            for sequence_id, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        if scores:
            assert score_placement(sequence_id, length) == min(scores)
        else:
            gaps.append(30)
        assert offset == 30 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id doc_id", "0 piece", "1 + pmod(hash(id), 70) length", "1 shard"
    )
    first, second = (
        sorted(pack_chunks(chunks_df.repartition(n), 128, shard_pieces=500).collect())
        for n in (2, 5)
    )
    assert first == second
    assert count_sequences(first, 128) <= 1.02 * sum(row.length for row in first) / 128


def test_sequences_preserve_chunk_tokens_with_null_and_duplicate_doc_ids(
    spark, tokenizer, word_ids
):
    texts = [
        generate_text(1, 40),
        generate_text(1, 40),
        None,
        "one",
        generate_text(2, 9),
        " ".join("a" * 31),
    ]
    packed_df = pack_chunks(
        chunk_documents(
            create_documents_df(spark, texts, [1, 1, 2, None, 3, 4]), tokenizer, 32
        ),
        32,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sum(row.length for row in chunks) == sum(
        len(word_ids(text)) + 1 for text in texts
    )
    assert [row.ids for row in chunks if row.doc_id == 4] == [
        pack_ids([*word_ids(texts[-1]), 0])
    ]
    for row in chunks:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


@pytest.mark.parametrize("memo_bytes", [0, 2**26])
def test_word_cache_does_not_change_token_ids(word_ids, monkeypatch, memo_bytes):
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", memo_bytes)
    tokenizer = WordTokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER), end_id=2)
    for text in EDGE_CASE_TEXTS[1:-1] * 2:
        assert tokenizer.encode(pa.array([text]))[0].tolist() == [*word_ids(text), 2]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("aSsÉéßÿµª×İ\u0301'.,!<|> \n\xa01"), min_size=1))
def test_token_ids_match_reference_tokenizer(tokenizer, word_ids, texts):
    assert tokenizer.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in [*word_ids(text), 0]
    ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="must drop white space"):
        WordTokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        SumOfSquaresPacker(8).place(length)
