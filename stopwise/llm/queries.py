"""Queries that run the corpus operators with production settings, given a SparkSession and a Parquet directory.

For operators with large outputs, the query returns digests that can be used to compare runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from stopwise.llm import personal_data, secrets
from stopwise.llm.additive_model import AdditiveModel
from stopwise.llm.bpe import BytePairCodec, decode_ids, encode_texts
from stopwise.llm.embeddings import cluster_embeddings
from stopwise.llm.jaccard import cluster_by_jaccard
from stopwise.llm.packing import chunk_documents, pack_chunks
from stopwise.llm.quality import score_quality, train_quality_model
from stopwise.llm.spans import span_report
from stopwise.llm.style_tree import extract_main_text
from stopwise.llm.token_store import read_token_store, write_token_store
from stopwise.llm.tokenization import WordTokenizer
from stopwise.session import new_work_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
LEAST_QUALITY = 0.3
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_rank_file(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), codec)
    return decode_ids(encoded, codec, keep=["doc_id", "ids"]).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard threshold 0.85 on four-word shingles)."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all personal data spans in each document, with counts and a digest for the base kinds."""
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return span_report(detections, personal_data.BASE_KINDS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and links (cosine similarity threshold 0.93 within each label)."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), least_cosine=0.93
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans in each document, with counts and a digest for the base kinds."""
    return span_report(
        secrets.find_secrets(read_corpus_table(spark, data_dir, "documents")),
        secrets.BASE_KINDS,
    )


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train a quality model on the labels in ``data_dir``, holding out 20% of the documents for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"coalesce({HOLDOUT_PREDICATE}, true) AS held_out",
        "score",
        f"int(score >= {LEAST_QUALITY}D) AS predicted",
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    tokenizer = WordTokenizer.from_file(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )
    chunks = chunk_documents(docs, tokenizer, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a compressed store and read back each document's offset, token count and checksum."""
    tokenizer = WordTokenizer.from_file(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    path = output_dir or new_work_path(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
