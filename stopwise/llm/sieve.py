"""Bloom filter join for wide rows with a low match rate against a table that is too large to broadcast.

A regular join would shuffle every text in the corpus to select only a few. Instead, a Bloom filter of the lookup
table's join keys is broadcast, and only the rows that pass it are shuffled and joined. The filter is itself a
DataFrame of blocks of 64-bit words. Each key sets three bits in one word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from stopwise.llm.batches import column, unique_column_name
from stopwise.operators.joins import LookupTable, lookup_join, max_broadcast_bytes

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Size of a block's words, plus overhead for the row and its hash table entry.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64
# Target and minimum bits per key, giving false positive rates of about 1% and 50% respectively.
_WANTED_BITS, _FEWEST_BITS = 16, 2


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left_anti`` join on a single key, returning the same rows as ``lookup_join``.

    The Bloom filter's size is capped at the session's broadcast limit. If it would be too saturated to help, all rows
    are shuffled.
    """
    if how not in ("inner", "left_anti"):
        raise ValueError("how must be inner or left_anti")
    lookup_table, key_count = LookupTable.observing(lookup_df, "count(*)")
    n_blocks = min(
        _WANTED_BITS * key_count // _BLOCK_BITS + 1,
        max_broadcast_bytes(df) // _BLOCK_BYTES,
    )
    if lookup_table.is_small or n_blocks * _BLOCK_BITS <= _FEWEST_BITS * key_count:
        return lookup_join(df, lookup_table, [key], how)

    block_column = unique_column_name(df, "block")
    words_column = unique_column_name(df, "words")
    bloom_filter = _build_bloom_filter(lookup_table.rows, key, n_blocks).toDF(
        block_column, words_column
    )
    block_idx, word_idx, mask = _bloom_bit_positions(
        column(key).cast(lookup_df.schema[key].dataType), n_blocks
    )
    probe_df = df.join(broadcast(bloom_filter), block_idx == col(block_column), "left")
    might_match = get(words_column, word_idx).bitwiseAND(mask).eqNullSafe(mask)
    joined = lookup_join(
        probe_df.where(might_match).drop(block_column, words_column),
        lookup_table,
        [key],
        how,
    )
    return (
        joined
        if how == "inner"
        else joined.union(
            probe_df.where(~might_match).select(*map(column, joined.columns))
        )
    )


def _bloom_bit_positions(key: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, its word index within the block, and its bitmask within the word."""
    word_idx, *bit_indices = (
        pmod(shiftright(F.hash(key), 6 * i), 64) for i in range(4)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_indices
    )
    return (
        pmod(xxhash64(key), n_blocks),
        word_idx,
        mask1.bitwiseOR(mask2).bitwiseOR(mask3),
    )


def _build_bloom_filter(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter with one row per non-empty ``block``, holding its array of ``words``."""
    return (
        df.select(*_bloom_bit_positions(column(key), n_blocks))
        .toDF("block", "word", "mask")
        .groupBy("block", "word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("used"))
        .selectExpr(
            "block",
            f"transform(sequence(0, {_BLOCK_WORDS - 1}), word -> coalesce(used[word], 0)) AS words",
        )
    )
