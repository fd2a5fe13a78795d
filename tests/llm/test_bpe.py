"""Tests for byte-level BPE, using tiktoken as the reference."""

import base64
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankQueue,
    decode_ids,
    encode_texts,
)
from stopwise.llm.queries import BYTE_RANKS, bpe_round_trip, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, sha256


def read_ranks(name):
    with open(get_tokenizer_path(name), "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(get_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoder(read_ranks(BYTE_RANKS))


def test_round_trip_query_matches_tiktoken(spark, corpus, expected_ids):
    data_dir, texts = corpus
    expected = {}
    for doc_id, text in texts.items():
        ids = expected_ids(text or "")
        expected[doc_id] = (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text or ""),
        )
    assert collect_by_id(bpe_round_trip(spark, data_dir)) == expected


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("a =-\n'sé0"),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_all_unicode_letters_and_numbers(
    codec, expected_ids
):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # An apostrophe starts a contraction after a letter or number; otherwise it is grouped with the preceding character.
    texts = [
        "'s ".join(characters[i : i + 500]) + "'s"
        for i in range(0, len(characters), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_merges_lowest_rank_first_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randint(1, 90))) for _ in range(200)]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_encodes_two_megabyte_pre_token_without_truncation(codec):
    text = "".join(random.Random(0).choices("etaoinshr", k=2_000_000))
    ids = codec.encode(pa.array([text]))
    assert len(ids[0]) < 0.6 * len(text)
    assert codec.decode(ids)[0].as_py() == text.encode()


def test_rank_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64, 0]), np.arange(6))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [5]), (64, [1, 4]), (4096, [3]), (299_999, [0])]


def test_preserves_null_doc_ids_and_duplicate_rows(spark, codec):
    docs = create_documents_df(spark, ["hi there", "hi there", None], ids=[7, 7, None])
    encoded = encode_texts(docs, codec, keep=["doc_id", "ids"])
    assert decode_ids(encoded, codec).collect() == [
        (7, b"hi there"),
        (7, b"hi there"),
        (None, b""),
    ]


@pytest.mark.parametrize("bad_id", [-1, 50_256, None])
def test_decode_rejects_unknown_token_id(codec, bad_id):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[5, bad_id]], pa.list_(pa.int32())))
