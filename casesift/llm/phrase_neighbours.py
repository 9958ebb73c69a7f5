"""Left and right neighbour counts for a set of phrases, computed from one FM-index per shard.

Neighbours distinguish a complete collocation from a fragment: "new york city" occurs next to many different words,
whereas "york city" nearly always follows the same one. Rare neighbours matter most here, and they cannot be derived
from frequent phrase counts alone.

Each shard locates all phrases in one backward search, extending only the suffixes accepted by a ``KeyFilter``. One more
extension in each direction yields the neighbours. An exact join then removes the filter's false positives.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import map_batches, sanitize_utf8
from casesift.llm.key_filter import KeyFilter
from casesift.llm.phrase_counts import (
    UNDETERMINED_LANGUAGE,
    hash_phrases,
    build_shard_indexes,
    longer_keys,
    load_shard_index,
)
from casesift.llm.words import hash_strings
from casesift.sources.scratch import Workspace, materialize

SIDES = ("left", "right")

_VALID_PHRASE_PATTERN = r"\A\S++( \S++)*+\z"
_NEIGHBOUR_SCHEMA = "lang string, phrase string, side string, word string, count long"


def _emit_neighbours(
    shard: pa.StructScalar,
    suffix_filter: KeyFilter,
    phrase_filter: KeyFilter,
    max_words: int,
) -> Iterator[pa.RecordBatch]:
    language, (vocabulary, index) = shard["lang"], load_shard_index(shard)
    word_hashes = hash_strings(vocabulary)
    keys = hash_strings(pa.array([language]))
    extensions = index.words()
    for length in range(1, max_words + 1):
        keys = longer_keys(keys[extensions.parent], word_hashes[extensions.symbol])
        candidate_indices = np.flatnonzero(suffix_filter.may_hold(keys))
        keys = keys[candidate_indices]
        suffixes = extensions.intervals.take(candidate_indices)
        phrases = suffixes.take(np.flatnonzero(phrase_filter.may_hold(keys)))
        texts = pc.binary_join_element_wise(
            *map(vocabulary.take, index.spell(phrases.start, length)), " "
        )
        for side, extend in zip(SIDES, (index.extend_left, index.extend_right)):
            extended, parent, symbol = extend(phrases)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(parent)),
                    "phrase": texts.take(parent),
                    "side": pa.repeat(side, len(parent)),
                    "word": vocabulary.take(symbol),
                    "count": extended.count,
                }
            )
        extensions = index.extend_left(suffixes)


def _build_suffix_filter(
    phrases: DataFrame, counts_by_length: dict[int, int], full_phrases_only: bool
) -> KeyFilter:
    """Build a filter over all phrase suffixes, or only the full phrases if ``full_phrases_only`` is set."""
    key_dfs, n_keys = [], 0
    for length in (
        counts_by_length if full_phrases_only else range(1, max(counts_by_length) + 1)
    ):
        lengths = (
            [length]
            if full_phrases_only
            else [n_words for n_words in counts_by_length if n_words >= length]
        )
        suffix = F.substring_index("phrase", " ", -length).alias("phrase")
        suffixes = phrases.where(F.col("length").isin(lengths)).select("lang", suffix)
        key_dfs.append(map_batches(suffixes, partial(hash_phrases, length), "key long"))
        n_keys += sum(map(counts_by_length.get, lengths))
    return KeyFilter(reduce(DataFrame.union, key_dfs), n_keys)


def count_neighbours(
    docs: DataFrame, phrases: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Return the corpus ``count`` of every ``word`` on each ``side`` of each ``(lang, phrase)`` in ``phrases``.

    Tokenization and phrase format match ``count_phrases``, so neighbours never cross a phrase break. Phrases are
    deduplicated, and those that are null, not normalized or absent from the corpus produce no rows. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    language = F.coalesce(sanitize_utf8("lang"), F.lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    phrases = phrases.select(
        language, sanitize_utf8("phrase").alias("phrase")
    ).distinct()
    phrases = phrases.where(F.col("phrase").rlike(_VALID_PHRASE_PATTERN))
    with Workspace() as workspace:
        phrases = workspace.materialize(
            phrases.withColumn("length", F.size(F.split("phrase", " ")))
        )
        counts_by_length = dict(phrases.groupBy("length").count().collect()) or {1: 0}
        suffix_filter, phrase_filter = (
            _build_suffix_filter(phrases, counts_by_length, full_only)
            for full_only in (False, True)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    yield from _emit_neighbours(
                        shard, suffix_filter, phrase_filter, max(counts_by_length)
                    )

        shards = build_shard_indexes(
            docs, max(counts_by_length) + 1, workspace, text_col, lang_col
        )
        shard_counts = map_batches(
            shards.drop("n_words"), scan_partition, _NEIGHBOUR_SCHEMA
        )
        # Materialize the counts so only the join shuffles them, letting it split skewed phrases with many neighbours.
        corpus_counts = shard_counts.groupBy("lang", "phrase", "side", "word").agg(
            F.sum("count").alias("count")
        )
        return materialize(
            workspace.materialize(corpus_counts).join(
                phrases, ["lang", "phrase"], "left_semi"
            )
        )


def summarise_neighbours(neighbours: DataFrame) -> DataFrame:
    """Aggregate ``count_neighbours`` output per phrase and side into ``n_words``, total ``count`` and ``entropy``.

    Entropy is in bits. ``top_word`` is the most frequent neighbour, with ties going to the word that sorts first, and
    ``top_count`` is its count.
    """
    count, total = F.col("count"), F.sum("count")
    top = F.min(F.struct((-count).alias("rarity"), "word"))
    return neighbours.groupBy("lang", "phrase", "side").agg(
        F.count("*").alias("n_words"),
        total.alias("count"),
        ((total * F.log2(total) - F.sum(count * F.log2(count))) / total).alias(
            "entropy"
        ),
        top.word.alias("top_word"),
        (-top.rarity).alias("top_count"),
    )
