"""Word-based language identification, with backoff to shorter and shorter character n-grams for unknown words.

Follows Jauhiainen et al. (2016). A word's score is its log frequency in each language. An out-of-vocabulary word gets
the mean log frequency of its known n-grams, using the longest n-gram length that has a match.

A model with up to ``BROADCAST_GAINS`` gains is broadcast and applied without a shuffle. For a larger model, only the
most frequent words are broadcast. Each remaining distinct word is scored once using joins, with the same result.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import (
    WorkerSingleton,
    column,
    map_batches,
    slice_batches,
    with_text_columns,
)
from casesift.llm.language_counts import (
    WORD_LEVEL,
    LanguageModel,
    split_letter_words,
    hash_word_features,
)
from casesift.llm.words import Words, list_array, offsets_to_parent_indices, split_words
from casesift.operators.frames import join_skewed
from casesift.sources.scratch import Workspace, materialize

UNDETERMINED = "und"

# Maximum number of (feature, language) pairs to broadcast.
BROADCAST_GAINS = 1_000_000


class _LevelFeatures:
    """The broadcast features of one level, stored sparsely per language to avoid a dense feature-by-language matrix."""

    def __init__(self, gains: pa.Table, n_languages: int):
        gains = gains.sort_by("language")
        self.keys, self._rows = np.unique(gains["key"].to_numpy(), return_inverse=True)
        self._gains = gains["gain"].to_numpy()
        self._starts = np.searchsorted(gains["language"], range(n_languages + 1))

    def gains(self, language: int, key_indices: np.ndarray) -> np.ndarray:
        dense_gains = np.zeros(len(self.keys))
        language_slice = slice(*self._starts[language : language + 2])
        dense_gains[self._rows[language_slice]] = self._gains[language_slice]
        return dense_gains[key_indices]


class _Scorer:
    def __init__(self, gains: pa.Table, n_languages: int, levels: Sequence[int]):
        self._n_languages = n_languages
        self._levels = {
            level: _LevelFeatures(
                gains.filter(pc.equal(gains["level"], level)), n_languages
            )
            for level in levels
        }

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's total gain per language (null if it has no letters) and its words that match no level."""
        tokens = split_words(texts)
        token_words = split_letter_words(tokens.vocabulary)
        codes = list_array(token_words.offsets, token_words.codes).take(tokens.codes)
        words = Words(
            token_words.vocabulary,
            codes.values.to_numpy(),
            codes.offsets.to_numpy()[tokens.offsets],
        )

        unmatched = np.arange(len(words.vocabulary))
        matches = []
        for level, features in self._levels.items():
            keys, word_indices = hash_word_features(
                words.vocabulary.take(unmatched), level
            )
            key_indices = pc.index_in(keys, pa.array(features.keys))
            word_indices = word_indices[
                key_indices.is_valid().to_numpy(zero_copy_only=False)
            ]
            n_known = np.bincount(word_indices, minlength=len(unmatched))
            matches.append(
                (
                    features,
                    key_indices.drop_null().to_numpy(),
                    unmatched[word_indices],
                    n_known[word_indices],
                )
            )
            unmatched = unmatched[n_known == 0]

        text_indices = offsets_to_parent_indices(words.offsets)
        totals = np.empty((len(texts), self._n_languages))
        for language in range(self._n_languages):
            word_scores = np.zeros(len(words.vocabulary))
            for features, key_indices, word_indices, n_known in matches:
                word_scores += np.bincount(
                    word_indices,
                    features.gains(language, key_indices) / n_known,
                    len(word_scores),
                )
            totals[:, language] = np.bincount(
                text_indices, word_scores[words.codes], len(texts)
            )
        text_scores = list_array(
            np.arange(len(texts) + 1) * self._n_languages, totals.ravel()
        )
        return [
            pc.if_else(pc.match_substring_regex(texts, r"\pL"), text_scores, None),
            _filter_words(words, unmatched),
        ]


def _filter_words(words: Words, selected_codes: np.ndarray) -> pa.ListArray:
    """Return each text's occurrences of the words in ``selected_codes``."""
    positions = np.flatnonzero(np.isin(words.codes, selected_codes, kind="table"))
    return list_array(
        np.searchsorted(positions, words.offsets),
        words.vocabulary.take(words.codes[positions]),
    )


def _backoff_levels(model: LanguageModel) -> list[int]:
    return [WORD_LEVEL, *range(model.max_ngram, 0, -1)]


def _select_frequent_words(model: LanguageModel) -> DataFrame:
    """Select words with a relative frequency of at least 1 / ``BROADCAST_GAINS`` per gain, so they fit that limit."""
    words_df = model.features.where(F.col("level") == WORD_LEVEL)
    return words_df.where(
        F.col("count")
        >= F.size("gains") * (words_df.agg(F.sum("count")).first()[0] / BROADCAST_GAINS)
    )


def _explode_features(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        keys, word_indices = hash_word_features(batch["word"], level)
        yield pa.record_batch(
            {"number": batch["number"].take(word_indices), "key": keys}
        )


def _join_word_gains(
    words_df: DataFrame, model: LanguageModel, workspace: Workspace
) -> DataFrame:
    """Join each distinct ``word`` to its ``gains`` at the first matching backoff level, dropping unmatched words."""
    words_df = unmatched_df = workspace.materialize(
        words_df.withColumn("number", F.monotonically_increasing_id())
    )
    scored_dfs = []
    for level in _backoff_levels(model):
        keys_df = map_batches(
            unmatched_df.select("number", "word"),
            partial(_explode_features, level),
            "number long, key long",
        )
        matched_df = join_skewed(
            keys_df, model.features.where(F.col("level") == level), ["key"]
        )
        grouped_gains = matched_df.select("number", F.posexplode("gains")).groupBy(
            "number", "col.language"
        )
        sums_df = grouped_gains.agg(
            F.sum("col.gain").alias("gain"),
            F.count_if(F.col("pos") == 0).alias("n_known"),
        )
        gains = F.collect_list(F.struct("language", "gain")).alias("gains")
        scored_dfs.append(
            workspace.materialize(
                sums_df.groupBy("number").agg(gains, F.sum("n_known").alias("n_known"))
            )
        )
        unmatched_df = workspace.materialize(
            unmatched_df.join(scored_dfs[-1], "number", "left_anti")
        )
        if unmatched_df.isEmpty():
            break
    return words_df.join(reduce(DataFrame.union, scored_dfs), "number")


def _add_remaining_word_gains(
    partial_scores_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Add the gains of the unscored words listed in ``lang_pred`` to the per-language totals in ``score``."""
    rows_df = partial_scores_df.select(
        F.struct(*map(column, partial_scores_df.drop("lang_pred").columns)).alias(
            "row"
        ),
        "lang_pred",
    )
    rows_df = materialize(rows_df.withColumn("serial", F.monotonically_increasing_id()))
    unscored_df = rows_df.select("serial", F.explode("lang_pred").alias("word"))
    with Workspace() as workspace:
        word_gains_df = workspace.materialize(
            _join_word_gains(unscored_df.groupBy("word").count(), model, workspace)
        )
        gains_df = join_skewed(unscored_df, word_gains_df, ["word"]).select(
            "serial", "n_known", F.inline("gains")
        )
        sums_df = gains_df.groupBy("serial", "language").agg(
            F.sum(F.col("gain") / F.col("n_known")).alias("gain")
        )
        gain_by_language = F.map_from_entries(
            F.collect_list(F.struct("language", "gain"))
        ).alias("added")
        added_gains_df = materialize(sums_df.groupBy("serial").agg(gain_by_language))
    totals = F.transform(
        "row.score",
        lambda total, language: total
        + F.zeroifnull(F.try_element_at("added", language)),
    )
    updated_df = rows_df.join(added_gains_df, "serial", "left").select(
        F.col("row").withField("score", totals).alias("row")
    )
    return updated_df.select("row.*")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest total word score over the full text, and its posterior ``score``.

    Ties go to the language with more training words. Null texts, texts with no letters, and all texts when the model
    has no languages get ``und`` and score 0. All rows (including duplicates) and columns are preserved, except that
    existing columns named like an output column are overwritten. With ``keep_text=False`` the text column is dropped,
    which avoids shuffling it when the model is large. Empty input gives an empty result.
    """
    fits_broadcast = (
        model.features.agg(F.sum(F.size("gains"))).first()[0] or 0
    ) <= BROADCAST_GAINS
    features_df, levels = (
        (model.features, _backoff_levels(model))
        if fits_broadcast
        else (_select_frequent_words(model), [WORD_LEVEL])
    )
    gains = features_df.select("level", "key", F.inline("gains")).toArrow()
    scorer = WorkerSingleton(
        docs.sparkSession, _Scorer, gains, len(model.languages), levels
    )

    # Reuse the output column names for intermediate values, to avoid collisions with other input columns.
    intermediate_schema = "score array<double>, lang_pred array<string>"
    scored_df = with_text_columns(
        docs, text_col, lambda texts: scorer.get()(texts), intermediate_schema
    )
    scored_df = scored_df if keep_text else scored_df.drop(text_col)
    scored_df = (
        scored_df if fits_broadcast else _add_remaining_word_gains(scored_df, model)
    )

    def build_prediction(max_score: Column) -> Column:
        best_index = (F.array_position("score", max_score) - 1).cast("int")
        best_language = F.coalesce(
            F.get(F.lit(model.languages).cast("array<string>"), best_index),
            F.lit(UNDETERMINED),
        )
        normalizer = F.aggregate(
            "score", F.lit(0.0), lambda acc, total: acc + F.exp(total - max_score)
        )
        return F.struct(
            best_language.alias("lang_pred"),
            F.zeroifnull(F.try_divide(F.lit(1), normalizer)).alias("score"),
        )

    # Round away floating-point differences caused by the order in which word scores were summed.
    scored_df = scored_df.withColumn(
        "score", F.transform("score", lambda total: F.rint(total * 1e8) / 1e8)
    )
    passthrough_cols = map(column, scored_df.drop("score", "lang_pred").columns)
    return scored_df.select(
        *passthrough_cols,
        F.inline(F.transform(F.array(F.array_max("score")), build_prediction)),
    )
