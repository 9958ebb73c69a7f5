"""Exact corpus-wide counts of frequent phrases, computed from one FM-index per shard.

A shard is a few megabytes of adjacent texts in one language. Its index is materialized once and never shuffled. Over a
few scans, each shard enumerates longer phrases by extending index intervals, and Spark sums the counts across shards.

A phrase can only be frequent if both its prefix and its suffix are frequent. A ``KeyFilter`` tells each shard which
shorter phrases are globally frequent, so extensions of all others are pruned. This avoids most of the shuffle and keeps
counts exact, regardless of how a phrase is distributed across shards or of the filter's false positive rate.

Unigrams and bigrams are too short to prune this way, and nearly all are rare. An initial scan therefore aggregates
their counts by hash bucket (Park, Chen and Yu, 1995), shuffling two small integers instead of each string. A frequent
phrase always falls in a frequent bucket, so only phrases in those buckets need to be decoded and counted exactly.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import from_bytes
from casesift.llm.batches import map_batches, slice_batches, sanitize_utf8
from casesift.llm.fm_index import BOUNDARY_SYMBOL, BidirectionalIndex, burrows_wheeler
from casesift.llm.key_filter import MAX_CELLS, KeyFilter
from casesift.llm.words import hash_strings, list_array, lengths_to_offsets, split_words
from casesift.sources.scratch import Workspace, materialize

UNDETERMINED_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_BREAK_PATTERN = r"[.,;:!?\x0A-\x0D]+"

# Each word contributes about one unigram and one bigram, so the mean bucket count is half the frequency threshold.
BUCKETS_PER_FREQUENT_COUNT = 4

# Above eight buckets per filter bit, the false positive rate is too high to justify the extra scan.
MAX_BUCKETS = 8 * 64 * MAX_CELLS

# Per-row shuffle overhead exceeds the payload, so each shard packs a whole range of buckets into one row.
_BUCKET_RANGE_SCHEMA = "start long, places array<smallint>, counts array<smallint>"
_LARGEST_SMALLINT = 32_767

_SHARD_SCHEMA = (
    "lang string, n_words long, vocabulary string, forward binary, reverse binary"
)

# Keep row groups small: each row is a whole shard, and readers decode a full row group at a time.
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class PhraseCounts(NamedTuple):
    """``phrases`` has ``lang``, ``phrase``, ``length`` and ``count``; ``totals`` has ``lang`` and ``n_words``."""

    phrases: DataFrame
    totals: DataFrame


def _build_shards(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text"):
        for language in docs["lang"].unique():
            texts = pc.ascii_lower(
                docs["text"].filter(pc.equal(docs["lang"], language))
            )
            # Replace each break with the token ".". It is also prepended to every text, so it gets the boundary id.
            delimited = pc.binary_join_element_wise(
                ".", pc.replace_substring_regex(texts, PHRASE_BREAK_PATTERN, " . "), " "
            )
            vocabulary, ids, _ = split_words(delimited)
            yield pa.record_batch(
                {
                    "lang": [language],
                    "n_words": [np.count_nonzero(ids != BOUNDARY_SYMBOL)],
                    "vocabulary": pc.binary_join(
                        list_array(np.array([0, len(vocabulary)]), vocabulary), " "
                    ),
                    "forward": [burrows_wheeler(ids, max_words).tobytes()],
                    "reverse": [burrows_wheeler(ids[::-1], max_words).tobytes()],
                }
            )


def build_shard_indexes(
    docs: DataFrame, max_words: int, workspace: Workspace, text_col: str, lang_col: str
) -> DataFrame:
    """Materialize one row per shard, holding an index for phrases of up to ``max_words`` words."""
    language = F.coalesce(sanitize_utf8(lang_col), F.lit(UNDETERMINED_LANGUAGE))
    text = F.coalesce(sanitize_utf8(text_col), F.lit(""))
    texts = docs.select(language.alias("lang"), text.alias("text"))
    return workspace.materialize(
        map_batches(texts, partial(_build_shards, max_words), _SHARD_SCHEMA),
        _SHARD_WRITE_OPTIONS,
    )


def load_shard_index(shard: pa.StructScalar) -> tuple[pa.Array, BidirectionalIndex]:
    """Deserialize a shard into its vocabulary (ordered by symbol id) and its FM-index."""
    transforms = (from_bytes(shard[name], np.int32) for name in ("forward", "reverse"))
    return pc.split_pattern(shard["vocabulary"], " ").values, BidirectionalIndex(
        *transforms
    )


def longer_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIER + word_hashes).view(np.int64)


def hash_phrases(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each phrase's key by seeding with its language hash and folding in its words from right to left."""
    for batch in batches:
        words = split_words(batch["phrase"])
        hashes = hash_strings(words.vocabulary)[words.codes].reshape(-1, length)
        yield pa.record_batch(
            {"key": reduce(longer_keys, hashes.T[::-1], hash_strings(batch["lang"]))}
        )


class _BucketFilter(NamedTuple):
    """Membership filter that accepts a phrase key if its hash bucket is in ``frequent``."""

    n_buckets: int
    frequent: KeyFilter

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self.frequent.may_hold(keys % self.n_buckets)


def _scan(
    shards: DataFrame, emit_rows: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield from emit_rows(shard)

    return map_batches(shards.drop("n_words"), scan_partition, schema)


def _emit_bucket_counts(
    n_buckets: int, longest: int, enough: int, shard: pa.StructScalar
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket and count, capped at ``enough``, of each phrase of up to ``longest`` words in the shard."""
    vocabulary, index = load_shard_index(shard)
    word_hashes = hash_strings(vocabulary)
    keys = hash_strings(pa.array([shard["lang"]]))
    extensions, buckets, counts = index.words(), [], []
    for length in range(1, longest + 1):
        keys = longer_keys(keys[extensions.parent], word_hashes[extensions.symbol])
        buckets.append(keys % n_buckets)
        counts.append(np.minimum(extensions.intervals.count, enough))
        if length < longest:
            extensions = index.extend_left(extensions.intervals)

    buckets, counts = np.concatenate(buckets), np.concatenate(counts)
    order = np.argsort(buckets)
    bucket_offsets = buckets % _LARGEST_SMALLINT
    starts, sizes = np.unique(buckets - bucket_offsets, return_counts=True)
    list_columns = [
        list_array(lengths_to_offsets(sizes), values[order].astype(np.int16))
        for values in (bucket_offsets, counts)
    ]
    yield pa.record_batch([starts, *list_columns], ["start", "places", "counts"])


def _build_bucket_filters(
    shards: DataFrame,
    n_words: int,
    min_count: int,
    max_words: int,
    workspace: Workspace,
) -> list[_BucketFilter]:
    """Build unigram and bigram filters with no false negatives. Return an empty list if the corpus is too large."""
    n_buckets = BUCKETS_PER_FREQUENT_COUNT * n_words // min_count + 1
    longest = min(2, max_words)
    if n_buckets > MAX_BUCKETS:
        return []
    threshold = min(min_count, _LARGEST_SMALLINT)
    ranges = _scan(
        shards,
        partial(_emit_bucket_counts, n_buckets, longest, threshold),
        _BUCKET_RANGE_SCHEMA,
    ).repartition("start")
    exploded = ranges.select(
        "start", "counts", F.posexplode("places").alias("at", "place")
    )
    bucket_counts = exploded.groupBy("start", "place").agg(
        F.sum(F.get("counts", "at")).alias("count")
    )
    frequent_buckets = workspace.materialize(
        bucket_counts.where(F.col("count") >= threshold).selectExpr(
            "start + place AS key"
        )
    )
    # KeyFilter allocates 32 bits per key, so this sizes it at one bit per bucket.
    return [
        _BucketFilter(n_buckets, KeyFilter(frequent_buckets, n_buckets // 32))
    ] * longest


def _emit_candidate_phrases(
    filters: Sequence[KeyFilter | _BucketFilter],
    shortest: int,
    longest: int,
    shard: pa.StructScalar,
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's candidates of ``shortest`` to ``longest`` words. ``filters[i]`` prunes length ``i + 1``."""
    language, (vocabulary, index) = shard["lang"], load_shard_index(shard)
    word_hashes = hash_strings(vocabulary)
    keys = hash_strings(pa.array([language]))
    extensions = index.words()
    for length in range(1, longest + 1):
        phrases = extensions.intervals
        if length <= len(filters):
            keys = longer_keys(keys[extensions.parent], word_hashes[extensions.symbol])
            candidate_indices = np.flatnonzero(filters[length - 1].may_hold(keys))
            keys = keys[candidate_indices]
            phrases = phrases.take(candidate_indices)
        if length >= shortest:
            texts = pc.binary_join_element_wise(
                *map(vocabulary.take, index.spell(phrases.start, length)), " "
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(texts)),
                    "phrase": texts,
                    "count": phrases.count,
                }
            )
        if length < longest:
            # Checking right extensions too only pays off once phrases have been pruned and no filters remain.
            extensions = (
                index.overlaps(phrases)
                if 0 < len(filters) <= length
                else index.extend_left(phrases)
            )


def _aggregate_phrase_counts(
    shards: DataFrame,
    filters: Sequence[KeyFilter | _BucketFilter],
    shortest: int,
    longest: int,
    min_count: int,
) -> DataFrame:
    candidates = _scan(
        shards,
        partial(_emit_candidate_phrases, filters, shortest, longest),
        "lang string, phrase string, count long",
    )
    frequent_phrases = (
        candidates.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )
    return frequent_phrases.select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("length"), "count"
    )


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    text_col: str = "text",
    lang_col: str = "lang",
) -> PhraseCounts:
    """Count all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Full texts are ASCII-lowercased, split at ``PHRASE_BREAK_PATTERN`` and tokenized on spaces and tabs. Overlapping
    occurrences and duplicate rows are all counted. Null text is treated as empty, and a null language as
    ``UNDETERMINED_LANGUAGE``. Other columns are ignored, and empty input returns empty DataFrames.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase must have at least one word and one occurrence")
    with Workspace() as workspace:
        shards = build_shard_indexes(docs, max_words, workspace, text_col, lang_col)
        scan_results = []
        phrase_filters = []
        totals = materialize(
            shards.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
        )
        bucket_filters = _build_bucket_filters(
            shards,
            totals.agg(F.sum("n_words")).first()[0] or 0,
            min_count,
            max_words,
            workspace,
        )
        while True:
            filters = phrase_filters or bucket_filters
            # Frequent unigrams prune few bigrams, but filters on longer phrases let each scan cover more lengths.
            longest = min(max(2 * len(filters) - 1, 2), max_words)
            scan_results.append(
                materialize(
                    _aggregate_phrase_counts(
                        shards, filters, len(phrase_filters) + 1, longest, min_count
                    )
                )
            )
            if longest == max_words or longest not in (
                counts_by_length := dict(
                    scan_results[-1].groupBy("length").count().collect()
                )
            ):
                break
            for length, n_phrases in sorted(counts_by_length.items()):
                phrases = scan_results[-1].where(F.col("length") == length)
                phrase_filters.append(
                    KeyFilter(
                        map_batches(phrases, partial(hash_phrases, length), "key long"),
                        n_phrases,
                    )
                )
        return PhraseCounts(reduce(DataFrame.union, scan_results), totals)
