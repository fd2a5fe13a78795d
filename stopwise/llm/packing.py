"""Pack documents into training sequences with sum-of-squares bin packing.

The packer keeps a histogram of open sequences by gap (remaining capacity) and assigns each chunk so as to minimise
the sum of squared counts. This keeps many gap sizes available, so later chunks tend to fit exactly. See Csirik et
al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). This is an offline variant: chunks are placed longest
first, and a new sequence is opened only when a chunk fits in no existing one.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopwise.llm.batches import (
    MEGABYTE,
    binary_array,
    column,
    list_array,
    map_column,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
)
from stopwise.llm.tokenization import WordTokenizer
from stopwise.operators.lineage import materialize_with_count

_ID_BYTES = 4
_NO_SEQUENCE = 2**62


class SumOfSquaresPacker:
    """Assigns chunks one at a time to sequences of ``capacity`` tokens, numbered from 0."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity, np.int64)
        self._with_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its sequence index and offset. Ties are broken by the smallest gap."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_index = self.opened
            self.opened += 1
        else:
            sequence_index = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        candidate_counts = self._counts[length:]
        if not candidate_counts.any():
            return self.capacity
        # Moving a sequence from a bucket with count a to one with count b changes the sum of squares by 2 (b - a) + 2.
        # A full sequence leaves the histogram instead.
        cost_deltas = np.where(
            candidate_counts > 0,
            2 * (self._counts[:-length] - candidate_counts) + 2,
            _NO_SEQUENCE,
        )
        cost_deltas[0] -= 1
        return length + int(cost_deltas.argmin())


def chunk_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document in full and split it into chunks of ``capacity`` tokens (the last may be shorter).

    Returns one row per chunk with the document id, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only the
    end-of-text token. Rows with null or duplicate ids are also chunked. Other columns are dropped, and empty input
    returns no rows.
    """

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.encode(texts)
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * concat_ranges(
            np.zeros_like(counts), counts
        )
        return [
            list_array(
                binary_array(ids.astype("<u4"), np.append(starts, len(ids))),
                lengths_to_offsets(counts),
            )
        ]

    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    return (
        map_column(
            texts,
            col("text"),
            chunk_batch,
            "pieces array<binary>",
            ["id"],
            8 * MEGABYTE,
        )
        .select("id", posexplode("pieces").alias("piece", "ids"))
        .select(
            col("id").alias(id_column),
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            expr(f"octet_length(ids) DIV {_ID_BYTES} AS length"),
            "ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing columns with those names.

    Each chunk must have a ``length`` from 1 to ``capacity``. Chunks in a sequence are contiguous from offset 0. They
    are hash-partitioned by ``key_columns`` into shards of about ``shard_pieces`` chunks, which are packed
    independently. Each task streams its shards and keeps only the indices of open sequences in memory. Chunks of equal
    length are ordered by key, so the result does not depend on input partitioning. Chunks are not deduplicated.
    """
    chunks, chunk_count = materialize_with_count(chunks.drop("sequence_id", "offset"))
    output_schema = StructType(
        [
            *chunks.schema.fields,
            *StructType.fromDDL("sequence_id long, offset long").fields,
        ]
    )
    output_columns = output_schema.names
    length_index = chunks.columns.index("length")
    shard_count = chunk_count // shard_pieces + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch[length_index].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                sequence_index, offset = packer.place(length)
                assignments[:, row] = sequence_index * shard_count + shard, offset
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, assignments)], output_columns
            )

    column_aliases = {name: f"c{index}" for index, name in enumerate(chunks.columns)}
    key_aliases = [column_aliases[name] for name in key_columns]
    return (
        chunks.toDF(*column_aliases.values())
        .withColumn("shard", pmod(xxhash64(*key_aliases), shard_count))
        .repartition("shard")
        .sortWithinPartitions("shard", desc(column_aliases["length"]), *key_aliases)
        .mapInArrow(pack_partition, output_schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its token ``ids`` and chunk start ``offsets``."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )
