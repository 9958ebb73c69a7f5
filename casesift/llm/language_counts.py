"""Count all words and character n-grams in labelled texts by language, with no limit on the feature table's size.

A word is a lowercased run of letters and combining marks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import map_batches, slice_batches, sanitize_utf8
from casesift.llm.words import (
    Words,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_of,
    split_words,
    rolling_hashes,
)
from casesift.operators.frames import collect_bounded, create_local_df
from casesift.sources.scratch import Workspace, materialize

MAX_LANGUAGES = 10_000

# Feature level for whole words. Level n > 0 holds character n-grams of length n.
WORD_LEVEL = 0

# Smoothing pseudo-count: a feature unseen in a language gets the frequency this count would have in the largest one.
UNSEEN_COUNT = 0.1


class LanguageModel(NamedTuple):
    """A language identification model: ``languages`` by descending training word count, and their ``features``.

    ``features`` has one row per ``level`` and hashed ``key``, with its ``count`` and ``gains``. For each language that
    has the feature, ``gains`` holds the ``language`` index and the ``gain`` in log frequency over an unseen feature.
    """

    languages: list[str]
    max_ngram: int
    features: DataFrame


def split_letter_words(strings: pa.Array) -> Words:
    return Words.of_lists(pc.split_pattern_regex(pc.utf8_lower(strings), r"[^\pL\pM]+"))


def hash_word_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes at ``level`` and the index of the word that each came from.

    Words are padded with a space on both sides. The padding is included in all n-grams except unigrams.
    """
    if level == WORD_LEVEL:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    keys = rolling_hashes(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64),
        offsets,
        level,
    )
    is_valid = places_of(offsets) >= level - 1 if level > 1 else keys != ord(" ")
    return keys[is_valid].view(np.int64), offsets_to_parent_indices(offsets)[is_valid]


def _split_by_language(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in slice_batches(batches, text_col):
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches, "text"):
        tokens = split_words(batch["text"])
        words = split_letter_words(tokens.vocabulary)
        counts = np.bincount(
            words.codes,
            np.bincount(tokens.codes)[offsets_to_parent_indices(words.offsets)],
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(counts)),
                "word": words.vocabulary,
                "n": counts,
            }
        )


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches, "word"):
        for level in range(max_ngram + 1):
            keys, word_indices = hash_word_features(batch["word"], level)
            keys, key_indices = np.unique(keys, return_inverse=True)
            counts = np.bincount(
                key_indices, batch["n"].to_numpy()[word_indices]
            ).astype(np.int64)
            levels = np.full(len(keys), level, np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(keys)),
                    "level": levels,
                    "key": keys,
                    "n": counts,
                }
            )


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_ngram: int = 5
) -> LanguageModel:
    """Fit a model from the word and character n-gram counts of all labelled texts, without truncation or pruning.

    Rows with a null text or language are ignored, as are other columns. Duplicate rows are all counted, and empty
    input gives a model with no languages.
    """
    labelled_df = docs.select(
        sanitize_utf8(lang_col).alias("lang"), sanitize_utf8(text_col).alias("text")
    )
    labelled_df = labelled_df.where(F.col("lang").isNotNull()).fillna("")
    total_count = F.sum("n").alias("n")
    words_df = (
        map_batches(labelled_df, _count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(total_count)
    )
    features_df = map_batches(
        words_df,
        partial(_count_features, max_ngram),
        "lang string, level int, key long, n long",
    )
    with Workspace() as workspace:
        counts_df = workspace.materialize(
            features_df.groupBy("lang", "level", "key").agg(total_count)
        )
        max_rows = MAX_LANGUAGES * (max_ngram + 1)
        totals = collect_bounded(
            counts_df.groupBy("lang", "level").agg(total_count),
            max_rows,
            "languages times levels",
        )
        sorted_totals = sorted(totals, key=lambda row: (-row.n, row.lang))
        languages = [row.lang for row in sorted_totals if row.level == WORD_LEVEL]
        language_to_index = {
            language: index for index, language in enumerate(languages)
        }
        max_total_by_level = {row.level: row.n for row in reversed(sorted_totals)}
        scale_rows = [
            (
                lang,
                level,
                language_to_index[lang],
                max_total_by_level[level] / n / UNSEEN_COUNT,
            )
            for lang, level, n in totals
        ]
        scales_df = create_local_df(
            docs.sparkSession,
            scale_rows,
            "lang string, level int, language int, scale double",
        )
        gains = F.collect_list(
            F.struct("language", F.log(F.col("n") * F.col("scale")).alias("gain"))
        ).alias("gains")
        by_feature = counts_df.join(F.broadcast(scales_df), ["lang", "level"]).groupBy(
            "level", "key"
        )
        return LanguageModel(
            languages,
            max_ngram,
            materialize(by_feature.agg(F.sum("n").alias("count"), gains)),
        )
