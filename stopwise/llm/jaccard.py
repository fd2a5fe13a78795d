"""Exact Jaccard self-join on word shingles using parity sketches.

Each shingle is XORed into one segment of its document's sketch. Shingles shared by two documents cancel out, so the
size of the symmetric difference bounds both the Hamming distance between the sketches and the number of differing
segments. Documents that differ in at most ``k`` shingles must therefore match on at least one of any ``k + 1``
segments. The join has four steps, none of which introduces false negatives.

1. Deduplicate documents with identical shingle sets.
2. Sketch each remaining document once per size band in which it could have a match, and count segment frequencies
   across the corpus. Only a document's ``k + 1`` rarest segments generate candidates, and for most documents those
   are all unique.
3. Identify each shared segment by its pivot, the minimum id of the documents containing it. Candidates are grouped
   by pivot, so a document is shuffled to a few groups rather than one per segment.
4. Split groups into tiles of bounded size. Each task filters pairs by Hamming distance, verifies the rest against
   their shingles, and emits a link count and a local root per document instead of the pairs.

Texts are scanned several times, and only the candidates' shingles are shuffled. For a group of similar but distinct
texts, counting links needs a quadratic number of tiles, just as the number of links is quadratic. Clustering alone is
cheaper: one block is compared with the whole group, followed by only the documents left outside the largest component.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from stopwise.llm.batches import (
    MEGABYTE,
    column,
    flatten_lists,
    list_array,
    map_column,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    text_or_empty,
)
from stopwise.llm.linkage import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    mark_exact_duplicates,
    deduplicate_by_id,
    summarise_tile_links,
)
from stopwise.llm.shingles import splitmix64_mix, shingle_sets
from stopwise.llm.sieve import bloom_filter_join
from stopwise.operators.graphs import connected_components
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize

# Maximum shingle set size in band 0. The limit doubles with each subsequent band.
_FIRST_BAND_SIZE = 64
_PARITY_BITS = 16
_SEGMENTS_PER_DIFFERENCE = 1.5
_MIN_SEGMENTS = 64
_SHINGLES_PER_BUCKET = 1_500_000
_SHINGLES_PER_BLOCK = 2**19

_GROUP_KEY = ["band", "pivot"]
_BUNDLE_SCHEMA = "bucket int, batch long, key array<long>, id array<long>, band array<tinyint>, spare array<int>, holders array<int>"
_SHARED_SEGMENT_SCHEMA = (
    "batch long, key long, id long, band tinyint, spare int, total long, pivot long"
)


@dataclass(frozen=True)
class ParitySketches:
    """Parity sketch layout for a Jaccard threshold. Each pair is compared in the size band of its smaller set."""

    threshold: Fraction

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band that each set size falls into."""
        return np.searchsorted(_FIRST_BAND_SIZE << np.arange(40), sizes)

    def lowest_band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band of the smallest set that could match a set of each size."""
        return self.band(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )

    def pair_allowance(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which two sets with the given combined size still match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def allowance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set and any match in the given band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        limits = _FIRST_BAND_SIZE << bands
        return self.pair_allowance(
            sizes + np.where(sizes > limits, limits, sizes * denominator // numerator)
        )

    def segment_count(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segments per sketch: more than can differ in a match, rounded up to whole 64-bit words."""
        target_counts = _SEGMENTS_PER_DIFFERENCE * (
            self.allowance(_FIRST_BAND_SIZE << bands, bands) + 1
        )
        return np.maximum(
            _MIN_SEGMENTS, 4 * np.ceil(target_counts / 4).astype(np.int64)
        )

    def segments(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the set index, position and value of each non-empty segment, given concatenated sorted hash sets.

        Each shingle flips one of its segment's 16 parity bits. Its hash is also XORed into the upper 48 bits to
        avoid accidental collisions between segments of unrelated documents.
        """
        counts = self.segment_count(bands)
        offsets = lengths_to_offsets(counts)
        positions = (hashes >> np.uint64(32)) * np.repeat(
            counts.view(np.uint64), sizes
        ) >> np.uint64(32)
        starts = run_starts(positions.view(np.int64) + np.repeat(offsets[:-1], sizes))
        xor_masks = hashes << np.uint64(_PARITY_BITS) | np.uint64(1) << (
            hashes & np.uint64(_PARITY_BITS - 1)
        )
        set_indices = np.repeat(
            np.arange(len(sizes)),
            np.diff(np.searchsorted(starts, lengths_to_offsets(sizes))),
        )
        return (
            set_indices,
            positions[starts].view(np.int64),
            np.bitwise_xor.reduceat(xor_masks, starts),
        )

    def parity_bits(
        self, hashes: np.ndarray, sizes: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the sketch parity bits of concatenated sets in one band, as one row of 64-bit words per set."""
        bands = np.full(len(sizes), band)
        set_indices, positions, values = self.segments(hashes, sizes, bands)
        bits = np.zeros((len(sizes), self.segment_count(bands)[0]), np.uint16)
        bits[set_indices, positions] = values.astype(np.uint16)
        return bits.view(np.uint64)


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    block_docs: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id: the id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and,
    if ``count_links`` is set, ``n_links`` (the number of other documents directly linked to it). The threshold is
    inclusive.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or has no words has no
    shingles and no links. Rows with a null id are dropped, and duplicate ids are resolved by keeping the text that
    sorts first. Other columns are ignored, and empty input returns no rows.

    ``block_docs`` limits the tile size: a tile holds two blocks of roughly that many documents, or fewer if the
    documents are long. It does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    sketches = ParitySketches(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = deduplicate_by_id(texts, "id", col("text"))

    members = mark_exact_duplicates(_compute_set_digests(texts, shingle_words))
    unique_texts = bloom_filter_join(
        texts, members.where("id != original").select("id"), "id", "left_anti"
    )
    shingle_count = (
        members.where("id = original").agg(F.sum("n_shingles")).first()[0] or 0
    )
    shared_segments = (
        _build_segment_bundles(
            unique_texts,
            shingle_words,
            sketches,
            buckets=shingle_count // _SHINGLES_PER_BUCKET + 1,
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_segments, _SHARED_SEGMENT_SCHEMA)
    )
    block_size_expr = f"greatest(2, least({block_docs}, shiftright({_SHINGLES_PER_BLOCK // _FIRST_BAND_SIZE}, band)))"
    candidates = materialize(_generate_candidates(shared_segments)).withColumn(
        "block_docs", expr(block_size_expr)
    )

    def verify(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        band, _, low, high = (part.as_py() for part in key)
        return _verify_tile(tile.sort_by("block"), sketches, band, low == high)

    def compare(selected_candidates: DataFrame) -> DataFrame:
        tiles = _build_tiles(
            texts, _assign_blocks(selected_candidates, members), shingle_words
        )
        return tiles.groupBy(*_GROUP_KEY, "low", "high").applyInArrow(
            verify, LINK_SUMMARY_SCHEMA
        )

    link_summaries = (
        compare(candidates.withColumn("probes", lit(True)))
        if count_links
        else _link_candidates(candidates, compare)
    )
    output_columns = ["n_shingles", "component_id"] + ["n_links"] * count_links
    return assign_components(members, link_summaries).select(
        col("id").alias(id_column), *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Documents with no words or a null id are not clustered and are retained. At most one row is kept per non-null id.
    """
    unique_docs = deduplicate_by_id(docs, id_column, text_or_empty(text_column))
    clusters = cluster_by_jaccard(
        unique_docs, shingle_words, threshold, id_column, text_column, count_links=False
    )
    duplicate_ids = clusters.where(column(id_column) != col("component_id")).select(
        column(id_column)
    )
    retained_docs = bloom_filter_join(
        unique_docs, duplicate_ids, id_column, "left_anti"
    ).select(*map(column, docs.columns))
    return retained_docs.union(docs.where(column(id_column).isNull()))


def _compute_set_digests(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``n_shingles`` and shingle set ``digest``. The digest is null for an empty set."""

    def compute_digests(batch: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes) if len(doc_hashes) else None
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return [pa.array(np.diff(offsets)), pa.array(digests, pa.binary())]

    return map_column(
        texts, col("text"), compute_digests, "n_shingles long, digest binary", ["id"]
    )


def _build_segment_bundles(
    texts: DataFrame, shingle_words: int, sketches: ParitySketches, buckets: int
) -> DataFrame:
    """Pack all sketch segments into one row of parallel arrays per text batch and hash bucket.

    Segment counts are pre-aggregated within each batch. Only the first occurrence of a segment goes to its hash bucket,
    with the count in ``holders``. Other occurrences have ``holders`` set to zero and are salted by batch, so even a
    segment found in a third of all documents does not skew a bucket. ``spare`` is the number of a sketch's segments
    that can be skipped under the pigeonhole principle.
    """

    def build_bundles(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["id"].to_numpy()
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        min_bands = sketches.lowest_band(sizes)
        band_counts = (sketches.band(sizes) - min_bands + 1) * (sizes > 0)
        doc_indices = np.repeat(np.arange(len(ids)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        sketch_indices, positions, values = sketches.segments(
            hashes[concat_ranges(offsets[doc_indices], sizes[doc_indices])],
            sizes[doc_indices],
            bands,
        )

        # Two sparse sketches may match only on empty segments, so give them a shared sentinel segment at position -1.
        spare_counts = (
            np.bincount(sketch_indices, minlength=len(doc_indices))
            - sketches.allowance(sizes[doc_indices], bands)
            - 1
        )
        sparse_indices = np.flatnonzero(spare_counts < 0)
        sketch_indices = np.append(sketch_indices, sparse_indices)
        positions = np.append(positions, np.full(len(sparse_indices), -1))
        values = np.append(values, np.zeros(len(sparse_indices), np.uint64))
        keys = splitmix64_mix(
            values
            + splitmix64_mix((positions << 8 | bands[sketch_indices]).view(np.uint64))
        )

        order = np.argsort(keys)
        keys = keys[order]
        sketch_indices = sketch_indices[order]
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys)).astype(np.int32)
        # Equal keys may sort differently across machines. Pick the minimum sketch index to keep retries deterministic.
        batch_counts = np.repeat(counts, counts) * (
            sketch_indices
            == np.repeat(np.minimum.reduceat(sketch_indices, starts), counts)
        )
        bucket_ids = np.where(
            batch_counts > 0, keys, keys + splitmix64_mix(ids[:1].view(np.uint64))
        ) % np.uint64(buckets)
        # Keep each sketch's entries contiguous within a bucket to improve shuffle compression.
        order = np.argsort(
            bucket_ids.view(np.int64) * len(doc_indices) + sketch_indices
        )
        bucket_ids = bucket_ids[order]
        sketch_indices = sketch_indices[order]
        bounds = np.append(run_starts(bucket_ids), len(bucket_ids))
        entries = {
            "key": keys[order].view(np.int64),
            "id": ids[doc_indices][sketch_indices],
            "band": bands.astype(np.int8)[sketch_indices],
            "spare": np.maximum(spare_counts, 0).astype(np.int32)[sketch_indices],
            "holders": batch_counts[order],
        }
        bundle_keys = {
            "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
            "batch": np.full(len(bounds) - 1, ids[0]),
        }
        return pa.record_batch(
            bundle_keys
            | {name: list_array(array, bounds) for name, array in entries.items()}
        )

    return texts.mapInArrow(
        lambda batches: map(build_bundles, slice_batches(batches, 4 * MEGABYTE)),
        _BUNDLE_SCHEMA,
    )


def _find_shared_segments(bundles: pa.Table) -> pa.Table:
    """Return a bucket's entries, excluding segments that occur only once in the corpus.

    A segment's first occurrence in each batch gets its ``total`` count and ``pivot``. Others may get a total of 0.
    """
    entries = {
        name: flatten_lists(bundles[name].combine_chunks())[0]
        for name in ("key", "id", "band", "spare")
    }
    batch_counts, offsets = flatten_lists(bundles["holders"].combine_chunks())
    order = np.argsort(entries["key"])
    starts = run_starts(entries["key"][order])
    totals = np.add.reduceat(batch_counts[order], starts, dtype=np.int64)
    lengths = np.diff(starts, append=len(order))[totals != 1]
    shared_indices = order[concat_ranges(starts[totals != 1], lengths)]
    pivots = np.minimum.reduceat(
        entries["id"][shared_indices], lengths_to_offsets(lengths)[:-1]
    )
    return pa.table(
        {
            "batch": bundles["batch"].to_numpy()[
                np.searchsorted(offsets, shared_indices, "right") - 1
            ]
        }
        | {name: array[shared_indices] for name, array in entries.items()}
        | {
            "total": np.repeat(totals[totals != 1], lengths),
            "pivot": np.repeat(pivots, lengths),
        }
    )


def _generate_candidates(shared_segments: DataFrame) -> DataFrame:
    """Return one row per document and group (``band``, ``pivot``), with its ``earlier`` pivots in that band."""
    segment_stats = F.max(struct("total", "pivot")).over(
        Window.partitionBy("key", "batch")
    )
    return (
        shared_segments.withColumn("rarity", segment_stats)
        .groupBy("id", "band", "spare")
        .agg(collect_list("rarity").alias("segments"))
        .where("size(segments) > spare")
        .withColumn(
            "rarest", expr("slice(sort_array(segments), 1, size(segments) - spare)")
        )
        .selectExpr("id", "band", "sort_array(array_distinct(rarest.pivot)) AS pivots")
        .selectExpr("*", "posexplode(pivots) AS (place, pivot)")
        .selectExpr("id", "band", "pivot", "slice(pivots, 1, place) AS earlier")
    )


def _link_candidates(
    candidates: DataFrame, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find enough links to recover every connected component, skipping only pairs already known to be connected."""
    large_groups = LookupTable.of(
        candidates.groupBy(*_GROUP_KEY, "block_docs")
        .count()
        .where("count > block_docs")
        .selectExpr(*_GROUP_KEY, "ceil(count / block_docs) AS blocks")
    )
    first_pass = lookup_join(candidates, large_groups, _GROUP_KEY, "left").selectExpr(
        *candidates.columns, "blocks IS NULL OR pmod(hash(id), blocks) = 0 AS probes"
    )
    if not large_groups.size_bytes:
        return compare(first_pass)
    link_summaries = materialize(compare(first_pass))
    roots = connected_components(
        link_summaries.selectExpr("id AS a", "root AS b")
    ).withColumnRenamed("node", "id")
    remaining = materialize(
        first_pass.where("NOT probes")
        .join(roots, "id", "left")
        .withColumn("root", coalesce("root", "id"))
    )
    component_sizes = remaining.groupBy(*_GROUP_KEY, "root").count()
    largest_components = component_sizes.groupBy(*_GROUP_KEY).agg(
        expr("max(struct(count, root)).root AS main")
    )
    return link_summaries.union(
        compare(
            lookup_join(remaining, largest_components, _GROUP_KEY).withColumn(
                "probes", expr("root != main")
            )
        )
    )


def _assign_blocks(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``copies`` count and per-group block assignments (``seats``) of each candidate that can be paired.

    Probe candidates (``probes``) are compared with their whole group, and other candidates only with the probes. Probe
    blocks are therefore numbered first, and each block is paired with blocks 0 to ``partners - 1``.
    """
    groups = (
        candidates.groupBy(*_GROUP_KEY, "block_docs")
        .agg(F.count("*").alias("docs"), count_if("probes").alias("probing"))
        .where("docs > 1 AND probing > 0")
        .selectExpr(
            *_GROUP_KEY,
            "int(ceil(probing / block_docs)) AS probing_blocks",
            "int(ceil((docs - probing) / block_docs)) AS other_blocks",
        )
    )
    block_expr = "IF(probes, pmod(xxhash64(id), probing_blocks), probing_blocks + pmod(xxhash64(id), other_blocks))"
    assignments = (
        lookup_join(candidates, groups, _GROUP_KEY)
        .selectExpr(
            "*",
            f"int({block_expr}) AS block",
            "probing_blocks + IF(probes, other_blocks, 0) AS partners",
        )
        .groupBy("id")
        .agg(
            collect_list(struct(*_GROUP_KEY, "earlier", "block", "partners")).alias(
                "seats"
            )
        )
    )
    return assignments.join(
        members.where("id = original AND copies > 1").select("id", "copies"),
        "id",
        "left",
    )


def _build_tiles(
    texts: DataFrame, assignments: DataFrame, shingle_words: int
) -> DataFrame:
    """Replicate each candidate's ``shingles`` to every tile (``low``, ``high`` block pair) that includes its block."""

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(batch, shingle_words)
        return [list_array(hashes.view(np.int64), offsets)]

    return (
        map_column(
            bloom_filter_join(texts, assignments, "id"),
            col("text"),
            compute_shingles,
            "shingles array<long>",
            assignments.columns,
        )
        .selectExpr("id", "coalesce(copies, 1) AS copies", "shingles", "inline(seats)")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("partners", "other")
    )


class _OverlapCounter:
    """Computes intersection sizes between one set and other sets in the same collection."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        unique_elements, codes = np.unique(elements, return_inverse=True)
        self._sets = np.split(codes, offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._marked = np.zeros(len(unique_elements), bool)

    def count(self, one: int, others: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(others), np.int64)
        non_empty = self._sizes[others] > 0
        if self._sizes[one] and non_empty.any():
            self._marked[self._sets[one]] = True
            hits = self._marked[
                np.concatenate(
                    [self._sets[other] for other in others[non_empty].tolist()]
                )
            ]
            self._marked[self._sets[one]] = False
            counts[non_empty] = np.add.reduceat(
                hits,
                lengths_to_offsets(self._sizes[others[non_empty]])[:-1],
                dtype=np.int64,
            )
        return counts


def _verify_tile(
    tile: pa.Table, sketches: ParitySketches, band: int, is_diagonal: bool
) -> pa.Table:
    """Find links between a tile's two blocks, or within a diagonal tile's single block. Rows must be sorted by block.

    A pair that appears in several groups is counted only in its smaller set's band, under its minimum shared pivot.
    """
    hashes, offsets = flatten_lists(tile["shingles"].combine_chunks())
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    sizes = np.diff(offsets)
    bits = sketches.parity_bits(hashes.view(np.uint64), sizes, band)
    in_band = sketches.band(sizes) == band
    shingle_overlap = _OverlapCounter(hashes, offsets)
    earlier_pivot_overlap = _OverlapCounter(
        *flatten_lists(tile["earlier"].combine_chunks())
    )

    second_block_start = np.searchsorted(blocks, blocks[0], "right")
    link_counts = np.zeros(len(sizes), np.int64)
    matches = []
    for i in range(second_block_start):
        start = i + 1 if is_diagonal else second_block_start
        distances = np.bitwise_count(bits[start:] ^ bits[i]).sum(axis=1, dtype=np.int64)
        is_close = distances <= sketches.pair_allowance(sizes[start:] + sizes[i])
        candidates = start + np.flatnonzero(is_close & (in_band[start:] | in_band[i]))
        candidates = candidates[earlier_pivot_overlap.count(i, candidates) == 0]
        size_sums = sizes[candidates] + sizes[i]
        candidates = candidates[
            size_sums - 2 * shingle_overlap.count(i, candidates)
            <= sketches.pair_allowance(size_sums)
        ]
        link_counts[i] += copies[candidates].sum()
        link_counts[candidates] += copies[i]
        matches.append(candidates)
    src = np.repeat(
        np.arange(second_block_start), [len(doc_matches) for doc_matches in matches]
    )
    return summarise_tile_links(
        tile["id"].to_numpy(), link_counts, src, np.concatenate(matches)
    )
