"""Compressed storage for token ids in document order, with support for parallel reads.

A store is a directory of three Parquet tables. They are written by Spark, so task retries leave no orphaned files.

``frequencies``
    The ``frequency`` of each token id, derived from its count across all documents. Shared by all blocks.
``blocks``
    Consecutive whole documents, with their ids, their lengths and a ``payload`` encoded by ``stopwise.llm.rans``.
    Files and blocks are sorted by ascending document id.
``shards``
    The starting token offset of each block file. Written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from stopwise.llm.batches import (
    MEGABYTE,
    binary_array,
    column,
    list_array,
    map_column,
    lengths_to_offsets,
    raw_bytes,
    slice_batches,
    text_or_empty,
)
from stopwise.llm.rans import CorruptBlockError, RansCoder, normalise_frequencies
from stopwise.llm.tokenization import WordTokenizer
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize_table

_FREQUENCIES_SCHEMA = "id int, frequency long"
_BLOCKS_SCHEMA = "shard int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
_SHARDS_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 2**21,
    shard_tokens: int = 2**23,
) -> None:
    """Tokenise each document's full text and write the token ids to a new store. Fails if one exists at ``path``.

    Null or empty text is stored as just the end token. All rows are stored: null document ids sort first, and
    duplicate document ids are ordered by a hash of their token ids. Other columns are ignored, and empty input
    produces an empty store. ``block_tokens`` and ``shard_tokens`` are the approximate token counts per block and per
    file; documents are never split.

    Texts are tokenised once and materialised to an intermediate table in the shared directory, because encoding
    cannot start until all token ids have been counted.
    """
    spark = docs.sparkSession
    id_dtype = np.dtype("<u2" if tokenizer.id_count <= 2**16 else "<u4")

    def tokenize_batch(batch: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.encode(batch)
        return [binary_array(ids.astype(id_dtype), offsets)]

    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    tokens = map_column(
        texts, col("text"), tokenize_batch, "ids binary", ["doc_id"], 8 * MEGABYTE
    )
    tokens = materialize_table(tokens, "token-ids")

    counts = _count_ids(tokens, id_dtype, tokenizer.id_count)
    frequencies = normalise_frequencies(counts)
    used_ids = np.flatnonzero(frequencies)
    freq_table = pa.table(
        {"id": used_ids.astype(np.int32), "frequency": frequencies[used_ids]}
    )
    spark.createDataFrame(freq_table, _FREQUENCIES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(batches, RansCoder(frequencies), id_dtype, block_tokens)

    sort_keys = [col("doc_id"), xxhash64("ids")]
    (
        tokens.repartitionByRange(int(counts.sum()) // shard_tokens + 1, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_partition, _BLOCKS_SCHEMA)
        .write.parquet(f"{path}/blocks", compression="none")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "shard",
            coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)).alias(
                "shard_start"
            ),
        )
        .write.parquet(f"{path}/shards")
    )


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose starting token offset is in the range ``[start, end)``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Decoding starts at the checkpoint before the first requested document. A corrupt block
    fails the job with a ``CorruptBlockError``.
    """
    freq_table = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = np.bincount(
        freq_table["id"].to_numpy(), freq_table["frequency"].to_numpy()
    ).astype(np.int64)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in batches:
            for block_start, doc_ids, lengths, payload in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                start_idx, end_idx = np.searchsorted(
                    block_start.as_py() + offsets[:-1], [start, end]
                )
                offsets = offsets[start_idx : end_idx + 1]
                ids = coder.decode(payload.as_py(), int(offsets[0]), int(offsets[-1]))
                if len(ids) != offsets[-1] - offsets[0]:
                    raise CorruptBlockError(
                        "a block holds fewer ids than its documents should have"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[start_idx:end_idx],
                        "start": block_start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, offsets - offsets[0]),
                    }
                )

    return (
        lookup_join(
            _read_blocks(spark, path),
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"),
            ["shard"],
        )
        .withColumn("start", col("shard_start") + col("tokens_before"))
        .where((col("start") < end) & (col("start") + col("n_tokens") > start))
        .select("start", "doc_ids", "lengths", "payload")
        .mapInArrow(decode_partition, _DOCUMENTS_SCHEMA)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _count_ids(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token id across all documents. Collects at most one row per vocabulary entry to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, 4 * MEGABYTE):
            counts += np.bincount(
                raw_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    coder: RansCoder,
    id_dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a shard's sorted documents as rows of the ``blocks`` table."""
    tokens_before = 0
    for block in _rebatch_by_size(batches, block_tokens * id_dtype.itemsize):
        data, offsets = raw_bytes(block["ids"])
        ids = data.view(id_dtype)
        list_offsets = np.array([0, block.num_rows])
        yield pa.record_batch(
            {
                "shard": block["shard"][:1],
                "tokens_before": [tokens_before],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(block["doc_id"], list_offsets),
                "lengths": list_array(
                    np.diff(offsets) // id_dtype.itemsize, list_offsets
                ),
                "payload": [coder.encode(ids)],
            }
        )
        tokens_before += len(ids)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup whole documents into batches, emitting each batch once its token ids reach ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            offsets = raw_bytes(batch["ids"])[1]
            n_rows = min(batch.num_rows, np.searchsorted(offsets, remaining_bytes))
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
