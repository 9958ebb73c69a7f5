"""Language-agnostic features that measure how closely a text resembles prose. All values are in [0, 1]."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casesift.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_of,
    split_words,
)

# Each pattern defines one feature: the fraction of words that match it.
_WORD_CLASS_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,;:]?$",
    "short": r"^\pL{1,3}$",
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\p{Lu}{2}",
    "letterless": r"^\PL+$",
    "with_digit": r"\pN",
    "with_symbol": r"[\pS#*%&@/\\_]",
    "with_punctuation_run": r"[^\pL\pM\pN]{2}",
    "ending_clause": r"[,;:]$",
    "ending_sentence": r"[.!?]$",
}

FEATURE_NAMES = (
    *_WORD_CLASS_PATTERNS,
    "same_as_last_word",
    "same_as_word_before_last",
    "line_ends",
    "distinct_words",
    "top_word",
    "word_length",
    "length",
    "wordless",
)


def _count_repeats_at_distance(words: Words, distance: int) -> np.ndarray:
    is_repeat = (words.codes == np.roll(words.codes, distance)) & (
        places_of(words.offsets) >= distance
    )
    return np.diff(lengths_to_offsets(is_repeat)[words.offsets])


def _word_frequency_stats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the number of repeats of its most frequent word."""
    n_texts = len(words.offsets) - 1
    stride = len(words.vocabulary) + 1
    keys, counts = np.unique(
        offsets_to_parent_indices(words.offsets).astype(np.int64) * stride
        + words.codes,
        return_counts=True,
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys // stride, counts - 1)
    return np.bincount(keys // stride, minlength=n_texts), max_repeats


def measure(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    class_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_CLASS_PATTERNS.values()
    ]
    scaled_lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), 20) / 20
    counts = [
        words.sums(
            np.array([mask.to_numpy(zero_copy_only=False) for mask in class_masks]).T
        ),
        _count_repeats_at_distance(words, 1),
        _count_repeats_at_distance(words, 2),
        np.minimum(pc.count_substring(texts, "\n").to_numpy(), n_words),
        *_word_frequency_stats(words),
        words.sums(scaled_lengths[:, None]),
    ]
    ratios = np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    return np.column_stack(
        [ratios, np.minimum(np.log1p(n_words) / 12, 1), n_words == 0]
    )
