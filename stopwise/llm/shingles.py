"""64-bit hashing of words and word shingles for batches of texts.

Words are delimited by spaces and the control characters 0x09 to 0x0D, and A-Z is converted to lower case.
Shingles are compared by hash. For two documents of a million words each, the probability of a hash collision
is about one in ten million.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stopwise.llm.batches import lengths_to_offsets, concat_ranges, raw_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Hashed words for a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of the unsigned 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array) -> Words:
    """Split each text into words and hash them."""
    data, text_offsets = raw_bytes(texts)
    # uint8 subtraction wraps around, so a range check needs only one comparison.
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    u64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    hashes = splitmix64_mix(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, counts)
    chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    chunks = (
        u64_view[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        splitmix64_mix(chunks ^ splitmix64_mix(chunk_offsets.view(np.uint64))),
    )
    return Words(
        hashes + lengths.view(np.uint64), lengths, np.searchsorted(starts, text_offsets)
    )


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``size``-word shingle in text order, along with per-text offsets.

    A text with fewer than ``size`` words produces a single shingle of all its words. A text with no words produces none.
    """
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], size), 0)
    n_windows = len(padded) - size + 1
    hashes = padded[:n_windows].copy()
    for i in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[i : i + n_windows]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    text_starts = words.offsets[:-1] + size * np.arange(len(shingle_counts))
    return splitmix64_mix(
        hashes[concat_ranges(text_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def filter_hashes(
    mask: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes selected by a boolean mask, with updated offsets."""
    indices = np.flatnonzero(mask)
    return hashes[indices], np.searchsorted(indices, offsets)


def deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, with updated offsets."""
    hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first_occurrence[1:-1])
    is_first_occurrence[offsets] = True
    return filter_hashes(is_first_occurrence[:-1], hashes, offsets)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with per-text offsets."""
    return deduplicate_hashes(*shingle_hashes(split_words(texts), size))
