"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once per task."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stopwise.llm.batches import (
    MEGABYTE,
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    raw_bytes,
)

_MEMO_BYTES = 24 * MEGABYTE
_ID_LIST_TYPE = pa.list_(pa.int32())

# A plain word is Latin letters plus optional trailing punctuation that can't start a contraction or a special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")*#$%&'
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"


class _TokenCache:
    """Cache of token ids by string, cleared completely when it exceeds its size limit."""

    def __init__(self) -> None:
        self._keys = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def look_up(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        if self._keys.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._keys, self._ids = self._keys[:0], self._ids[:0]
        # Dictionary indices are assigned in order of first appearance, so cached keys keep their indices.
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        self._keys, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, compute(encoded.dictionary[num_cached:])]
        )
        return self._ids.take(encoded.indices[num_cached:])


class WordTokenizer:
    """Wrapper for a tokenizer that drops whitespace, so a text's token ids are the concatenated ids of its words.

    Texts are encoded as with ``add_special_tokens=False``, and ``end_id`` is appended to each. The library spends most
    of its time on normalisation and pre-tokenization, so a fast path maps the letters of a plain word through a
    per-character lookup table and calls the model directly. The fast path is enabled only if it matches the library's
    output on a probe containing every character it supports.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer = tokenizer
        self.end_id = end_id
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        self._stems = _TokenCache()
        self._rests = _TokenCache()
        self._spellings = pa.array([self._spelt(chr(code)) for code in range(256)])

        probe = [
            f"{letter}the{letter}{punct * 2}"
            for letter in _LETTERS
            for punct in ("", *_PUNCTUATION)
        ] + ["it's", "2,"]
        expected = self._library_ids(pa.array(probe))
        full_text_ids = tokenizer.encode(
            " \n".join(probe), add_special_tokens=False
        ).ids
        if (
            tokenizer.truncation
            or tokenizer.padding
            or full_text_ids != expected.flatten().to_pylist()
        ):
            raise ValueError(
                "the tokenizer must drop white space, and neither pad nor truncate"
            )
        self._has_shortcut = self._shortcut_ids(pa.array(probe)) == expected

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        # Disable the model's word cache: the library never frees it, so each task's copy would leak worker memory.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    @classmethod
    def from_file(cls, path: str, end_id: int) -> WordTokenizer:
        """Load a local ``tokenizers`` JSON file. The tokenizer is serialised to executors with each task."""
        return cls(Tokenizer.from_file(path), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        word_ids = (self._shortcut_ids if self._has_shortcut else self._remembered_ids)(
            encoded.dictionary
        )
        ids, word_offsets = flatten_lists(word_ids.take(encoded.indices))
        offsets = word_offsets[words.offsets.to_numpy()]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _spelt(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
            if pre_tokenizer
            else char
        )

    def _library_ids(self, words: pa.Array) -> pa.ListArray:
        return _to_id_list_array(
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        )

    def _remembered_ids(self, words: pa.Array) -> pa.ListArray:
        return self._rests.look_up(words, self._library_ids)

    def _model_ids(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        return _to_id_list_array(
            [token.id for token in tokenize(stem)] if stem else []
            for stem in stems.to_numpy(False)
        )

    def _shortcut_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode each plain word's letters, then its punctuation. Other words fall back to the full tokenizer."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letters = letters.fill_null("")
        code_points = np.frombuffer(
            str(raw_bytes(letters)[0], "utf-8").encode("latin-1"), np.uint8
        )
        stem_bytes, letter_offsets = raw_bytes(self._spellings.take(code_points))
        stems = binary_array(
            stem_bytes,
            letter_offsets[lengths_to_offsets(pc.utf8_length(letters).to_numpy())],
        ).view(pa.string())
        parts = [
            self._stems.look_up(stems, self._model_ids),
            self._remembered_ids(pc.coalesce(punctuation, words)),
        ]
        interleave_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids, offsets = flatten_lists(pa.concat_arrays(parts).take(interleave_indices))
        return list_array(ids, offsets[::2])


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, lengths = array("i"), array("i")
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))
