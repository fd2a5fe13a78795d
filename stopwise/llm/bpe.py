"""Byte-level BPE encoding and decoding using a bucket queue keyed by merge rank.

The distinct pre-tokens in a batch are stored as one doubly linked list of bytes. Each mergeable pair is queued in the
bucket for its rank, and a hierarchical bitmap finds the lowest non-empty bucket. Each bucket is merged in one
vectorised step, skipping entries invalidated by earlier merges. Every byte is enqueued at most a few times, so a
one-megabyte pre-token costs no more than a megabyte of short ones.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from stopwise.llm.batches import (
    MEGABYTE,
    binary_array,
    column,
    flatten_lists,
    list_array,
    map_column,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
    text_or_empty,
)

# Pre-tokenisation pattern of the public GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that are unassigned in Unicode 16 but are letters or numbers in later versions. Splitting follows
# Unicode 16 to match tiktoken, even though the regex module ships newer tables.
_NEWER_CHARACTERS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

_NONE = -1


class RankQueue:
    """A bucket queue of list positions by merge rank, with a 64-ary hierarchical bitmap of the non-empty buckets."""

    def __init__(self, rank_count: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-rank_count // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Negative ranks are ignored."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks)
        for rank, start, end in zip(
            ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            elif rank >= 0:
                self._buckets[rank] = [positions[start:end]]
                for level in self._levels:
                    rank, bit = divmod(rank, 64)
                    level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        word_index = rank
        for level in self._levels:
            word_index, bit = divmod(word_index, 64)
            level[word_index] ^= 1 << bit
            if level[word_index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairCodec:
    """A byte-level BPE tokeniser in which each token's ID is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._size = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] * self._size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel larger than every pair key so that binary search results are always in bounds.
        pair_keys, pair_ranks = zip(*merges, (self._size**2, _NONE))
        self._pairs = np.array(pair_keys, np.int64)
        self._pair_ranks = np.array(pair_ranks, np.int32)
        self._byte_pair_ranks = self._rank_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a codec from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Each pre-token (a match of the split pattern) is encoded independently."""
        pretoken_index: dict[str, int] = defaultdict(count().__next__)
        indices_by_text = [
            np.fromiter(map(pretoken_index.__getitem__, pretokens), np.int32)
            for pretokens in self._split(texts)
        ]
        pretokens = pa.array(list(pretoken_index), pa.binary())
        pretoken_index.clear()
        ids, offsets = flatten_lists(
            self._encode_pieces(pretokens).take(np.concatenate(indices_by_text))
        )
        return list_array(
            ids,
            offsets[lengths_to_offsets([len(indices) for indices in indices_by_text])],
        )

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. Raise ``ValueError`` for null or out-of-vocabulary IDs."""
        ids, offsets = flatten_lists(id_lists)
        if (
            not np.all((ids >= 0) & (ids < self._size))
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is null or not in the vocabulary")
        data, token_offsets = raw_bytes(tokens)
        return binary_array(data, token_offsets[offsets])

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pre-tokens for each text."""
        for text, has_newer_chars in zip(
            texts,
            pc.match_substring_regex(texts, _NEWER_CHARACTERS.pattern).to_pylist(),
        ):
            text = text.as_py()
            if has_newer_chars:
                matches = self._pattern.finditer(
                    _NEWER_CHARACTERS.sub(_NONCHARACTER, text)
                )
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NONE
        )

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Apply BPE merges within each pre-token, lowest rank first, breaking ties by leftmost position."""
        data, offsets = raw_bytes(pretokens)
        # A trailing sentinel slot absorbs reads and writes at index -1, which means "no neighbour".
        positions = np.arange(len(data) + 1, dtype=np.int32)
        token_ids = np.append(self._byte_ids[data], np.int32(0))
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[offsets], next_pos[offsets - 1] = _NONE, _NONE
        pair_ranks = np.full(len(token_ids), _NONE, np.int32)
        pair_ranks[:-2] = self._byte_pair_ranks[data[:-1], data[1:]]
        pair_ranks[offsets - 1] = _NONE

        # A pre-token found in the vocabulary is emitted as one token, even if merges would not produce it.
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(_NONE).to_numpy()
        in_vocab = np.repeat(vocab_ids != _NONE, np.diff(offsets))
        token_ids[:-1][in_vocab] = pair_ranks[:-1][in_vocab] = _NONE
        token_ids[offsets[:-1][vocab_ids != _NONE]] = vocab_ids[vocab_ids != _NONE]

        queue = RankQueue(self._size)
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            merge_pos = _select_non_overlapping_pairs(candidates, next_pos)
            removed_pos = next_pos[merge_pos]
            left = prev_pos[merge_pos]
            right = next_pos[removed_pos]
            left_ids = token_ids[left]
            adjacent = 1 + np.flatnonzero(right[:-1] == merge_pos[1:])
            left[adjacent], left_ids[adjacent] = merge_pos[adjacent - 1], rank
            left_rank = np.where(left == _NONE, _NONE, self._rank_of(left_ids, rank))
            right_rank = np.where(
                right == _NONE, _NONE, self._rank_of(np.int64(rank), token_ids[right])
            )

            # In some vocabularies a merge creates a lower-rank pair, so later merges in that pre-token are deferred.
            creates_lower_rank = (left_rank != _NONE) & (left_rank < rank) | (
                right_rank != _NONE
            ) & (right_rank < rank)
            if creates_lower_rank[:-1].any():
                pretoken_ids = offsets.searchsorted(merge_pos, "right")
                ready = np.append(
                    True,
                    np.maximum.accumulate(pretoken_ids * creates_lower_rank)[:-1]
                    != pretoken_ids[1:],
                )
                merge_pos = merge_pos[ready]
                removed_pos = removed_pos[ready]
                left = left[ready]
                right = right[ready]
                left_rank = left_rank[ready]
                right_rank = right_rank[ready]
                queue.push(np.full(len(candidates), rank), candidates)

            token_ids[merge_pos], token_ids[removed_pos], pair_ranks[removed_pos] = (
                rank,
                _NONE,
                _NONE,
            )
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            pair_ranks[merge_pos] = right_rank
            pair_ranks[left] = left_rank
            queue.push(
                np.concatenate([left_rank, right_rank]),
                np.concatenate([left, merge_pos]),
            )
        remaining = np.flatnonzero(token_ids[:-1] != _NONE)
        return list_array(token_ids[remaining], remaining.searchsorted(offsets))


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep the first, third, etc. pair in each overlapping chain, as in "aaaa". ``positions`` must be ascending."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    chain_starts = np.maximum.accumulate(indices * np.append(True, ~overlaps))
    return positions[(indices - chain_starts) % 2 == 0]


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each row's full text without special tokens, returning the ``keep`` columns and ``ids``.

    Null text is treated as empty and produces no IDs. Rows are encoded independently, so duplicates are preserved
    and empty input returns no rows. ``ids`` replaces any ``keep`` column of the same name.
    """
    return map_column(
        docs,
        text_or_empty(text_column),
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        keep,
        8 * MEGABYTE,
    )


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode token IDs, returning the ``keep`` columns and the ``decoded`` bytes, which may not be valid UTF-8.

    A null array decodes to empty bytes. A null or out-of-vocabulary ID fails the job.
    """
    return map_column(
        df, column(ids_column), lambda ids: [codec.decode(ids)], "decoded binary", keep
    )
