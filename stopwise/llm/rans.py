"""A static rANS (range asymmetric numeral system) entropy coder for blocks of token ids.

Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so each vectorised NumPy step codes one token per lane. See Duda, "Asymmetric numeral systems" (2013),
and Giesen, "Interleaved entropy coders" (2014).

Block layout (all fields are little-endian)::

    header       magic "RANS", table checksum, token count, lanes, steps per span  5 x uint32
    checkpoints  per span: word offset, crc32 of its ids, state of each lane       2 x uint32, lanes x uint64
    stream       encoded words                                                     uint32 each

Each span can be decoded and verified independently from its checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"RANS"
_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(2**31)
_SPAN_STEPS = 512
_MAX_LANES = 2048


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Nonzero counts get a frequency of at least 1."""
    nonzero = counts > 0
    total = 1 << max(20, int(nonzero.sum()).bit_length() + 2)
    scaled_counts = counts / max(counts.sum(), 1) * (total - nonzero.sum())
    frequencies = scaled_counts.astype(np.int64) + nonzero
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks with a fixed table, where ``frequencies[i]`` is the frequency of token id ``i``."""

    def __init__(self, frequencies: np.ndarray):
        total = int(frequencies.sum())
        if total.bit_count() != 1 or total > _MIN_STATE:
            raise ValueError(
                "the frequencies must sum to a power of two, 2**31 at most"
            )
        self._bits = np.uint64(total.bit_length() - 1)
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        ).repeat(frequencies)
        self._checksum = zlib.crc32(np.trim_zeros(frequencies, "b").astype("<u4"))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as a self-contained block. Every id must have a nonzero frequency."""
        if not self._frequencies[np.flatnonzero(np.bincount(ids))].all():
            raise ValueError("an id is not in the frequency table")
        lane_count = min(_MAX_LANES, len(ids) // (2 * _SPAN_STEPS) + 1)
        span_size = lane_count * _SPAN_STEPS
        checkpoints = np.zeros(-(-len(ids) // span_size), _checkpoint_dtype(lane_count))
        states = np.full(lane_count, _MIN_STATE)
        words, word_count = [], 0
        # rANS is last-in, first-out, so encode the ids in reverse and build the stream back to front.
        for pos in reversed(range(0, len(ids), lane_count)):
            step_ids = ids[pos : pos + lane_count].astype(np.intp)
            state = states[: len(step_ids)]
            frequency = self._frequencies[step_ids]
            renorm_lanes = np.flatnonzero(
                state >> (np.uint64(63) - self._bits) >= frequency
            )
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            word_count += len(renorm_lanes)
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts[step_ids]
            if pos % span_size == 0:
                checkpoints[pos // span_size] = (
                    word_count,
                    zlib.crc32(ids[pos : pos + span_size].astype("<u4")),
                    states,
                )
        checkpoints["word"] = word_count - checkpoints["word"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._checksum, len(ids), lane_count, _SPAN_STEPS
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding and verifying only the spans that overlap that range."""
        try:
            magic, table_checksum, id_count, lane_count, span_steps = (
                struct.unpack_from(_HEADER_FORMAT, block)
            )
            if (magic, table_checksum) != (_MAGIC, self._checksum):
                raise ValueError("it was not written with this frequency table")
            span_size = lane_count * span_steps
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(lane_count),
                -(-id_count // span_size),
                _HEADER_BYTES,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
            aligned_start, end = start - start % span_size, (
                id_count if end is None else min(end, id_count)
            )
            spans = [
                self._decode_span(
                    checkpoints[pos // span_size], words, min(span_size, id_count - pos)
                )
                for pos in range(aligned_start, end, span_size)
            ]
        except (ValueError, ZeroDivisionError, struct.error) as error:
            raise CorruptBlockError(
                f"a block of token ids cannot be decoded: {error}"
            ) from error
        return np.concatenate([np.empty(0, "<u4"), *spans])[
            start - aligned_start : end - aligned_start
        ]

    def _decode_span(
        self, checkpoint: np.void, words: np.ndarray, id_count: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        word_pos = int(checkpoint["word"])
        ids = np.empty(id_count, "<u4")
        for pos in range(0, id_count, len(states)):
            state = states[: id_count - pos]
            slots = state & np.uint64(len(self._id_of_slot) - 1)
            ids[pos : pos + len(state)] = step_ids = self._id_of_slot[
                slots.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._frequencies[step_ids] * (state >> self._bits)
                + slots
                - self._starts[step_ids]
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[word_pos : word_pos + len(renorm_lanes)]
            )
            word_pos += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise ValueError("a checksum does not match")
        return ids


def _checkpoint_dtype(lane_count: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lane_count,))]
    )
