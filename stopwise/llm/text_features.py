"""Document-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from stopwise.llm.batches import raw_bytes, run_starts
from stopwise.llm.shingles import deduplicate_hashes, shingle_hashes, split_words

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "full_stop_share": b".",
    "exclamation_share": b"!",
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION + "!"
    ),
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "single_character_share",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_phrase_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0, so empty text is all zeros."""
    data, offsets = raw_bytes(texts)
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
        np.float64,
    )
    byte_features = np.zeros((len(texts), len(class_masks) + 1))
    for row, text_bytes in zip(byte_features, np.split(data, offsets[1:-1])):
        byte_freqs = np.bincount(text_bytes, minlength=256) / max(len(text_bytes), 1)
        row[:-1], nonzero_freqs = class_masks @ byte_freqs, byte_freqs[byte_freqs > 0]
        row[-1] = -(nonzero_freqs @ np.log2(nonzero_freqs))

    words = split_words(texts)
    word_counts = np.diff(words.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[words.offsets]) / np.maximum(
            word_counts, 1
        )

    def distinct_shingle_ratio(size: int) -> np.ndarray:
        hashes, shingle_offsets = shingle_hashes(words, size)
        return np.diff(deduplicate_hashes(hashes, shingle_offsets)[1]) / np.maximum(
            np.diff(shingle_offsets), 1
        )

    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.offsets] = False
    sorted_hashes = (
        np.sort(text_hashes)
        for text_hashes in np.split(words.hashes, words.offsets[1:-1])
    )
    term_counts = [
        np.diff(run_starts(text_hashes), append=len(text_hashes))
        for text_hashes in sorted_hashes
    ]
    return np.column_stack(
        [
            byte_features,
            word_counts,
            average_over_words(words.byte_lengths),
            average_over_words(words.byte_lengths == 1),
            average_over_words((words.byte_lengths > 1) & (words.byte_lengths <= 3)),
            average_over_words(words.byte_lengths > 15),
            average_over_words(repeats_previous[:-1]),
            [len(counts) for counts in term_counts] / np.maximum(word_counts, 1),
            [counts.max(initial=0) for counts in term_counts]
            / np.maximum(word_counts, 1),
            distinct_shingle_ratio(2),
            distinct_shingle_ratio(5),
        ]
    )
