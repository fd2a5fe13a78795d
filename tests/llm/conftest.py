"""Table and tokenizer fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stopwise.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def word_ids():
    """A reference encoder that maps a full text to token ids using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A data directory of edge-case documents, with zero-based ids and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("odd")
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, sample_dir):
    """A data directory of empty tables with the same schemas as the sample."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, sample_texts):
    """A (data directory, texts by id) pair, parametrized over the sample, edge-case and empty corpora."""
    texts = {
        "sample": sample_texts,
        "odd": dict(enumerate(EDGE_CASE_TEXTS)),
        "empty": {},
    }[request.param]
    return request.getfixturevalue(f"{request.param}_dir"), texts
