"""Align the tokens produced by two tokenizers, A and B, for the same texts.

A *group* is a minimal span of A tokens and B tokens that cover the same bytes; per-token values, such as a teacher
model's log probabilities, can be projected group by group. A *link* is an A token and a B token whose bytes overlap.
Aggregated over a corpus, link counts show how the entries of one vocabulary map to those of the other.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casesift.llm.batches import column, sanitize_utf8, with_computed_columns_chunked
from casesift.llm.byte_tokenizers import ByteTokenizer, load_tokenizer
from casesift.llm.shared_cuts import group_offsets, find_overlapping_tokens
from casesift.llm.words import list_array, lengths_to_offsets, offsets_to_parent_indices
from casesift.operators.frames import join_skewed
from casesift.sources.scratch import Workspace, materialize

# Align texts in chunks of about this many bytes so that the recursion's arrays fit in the CPU cache.
_PART_BYTES = 256 << 10

_ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, group_ends array<int>, a_ends array<int>, b_ends array<int>, "
    "groups string, links array<struct<a_id: int, b_id: int, n: int>>"
)

# Delimiters in the ``groups`` column: "," separates ids, "|" ends a group's A side, and ";" ends its B side.
_DELIMITERS = ",|;"


class _TokenBatch(NamedTuple):
    """One tokenizer's concatenated ids for a batch of texts, with the text and group offsets into those ids."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray


def _format_groups(a: _TokenBatch, b: _TokenBatch, delimited_ids: pa.Array) -> pa.Array:
    """Format each text's groups as a string. ``delimited_ids`` holds every decimal id followed by each delimiter."""
    group_starts = a.groups + b.groups
    b_starts = a.groups[1:] + b.groups[:-1]
    side_deltas = np.zeros(group_starts[-1] + 1, np.int8)
    side_deltas[b_starts], side_deltas[group_starts[1:]] = 1, -1
    is_b = np.cumsum(side_deltas[:-1], dtype=np.int8).view(bool)
    indices = np.empty(group_starts[-1], np.int32)
    indices[np.flatnonzero(~is_b)], indices[np.flatnonzero(is_b)] = (
        len(_DELIMITERS) * a.ids,
        len(_DELIMITERS) * b.ids,
    )
    indices[b_starts - 1] += 1
    indices[group_starts[1:] - 1] += 2
    return pc.ascii_rtrim(
        pc.binary_join(list_array(a.texts + b.texts, delimited_ids.take(indices)), ""),
        _DELIMITERS[-1],
    )


def _count_links(
    text_indices: np.ndarray,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    shape: tuple[int, int, int],
) -> pa.ListArray:
    """Return each text's distinct pairs of linked ids with their link counts."""
    keys, counts = np.unique(
        np.ravel_multi_index((text_indices, a_ids, b_ids), shape), return_counts=True
    )
    text_indices, *ids = np.unravel_index(keys, shape)
    pairs = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in (*ids, counts)], ["a_id", "b_id", "n"]
    )
    return list_array(np.searchsorted(text_indices, np.arange(shape[0] + 1)), pairs)


class _Aligner:
    def __init__(self, first: ByteTokenizer, second: ByteTokenizer):
        self._tokenizers = first, second
        self._sizes = len(first.surfaces), len(second.surfaces)
        ids, delimiter_indices = np.divmod(
            np.arange(max(self._sizes) * len(_DELIMITERS)), len(_DELIMITERS)
        )
        self._marked_ids = pc.binary_join_element_wise(
            pa.array(ids).cast("string"),
            pc.take(list(_DELIMITERS), delimiter_indices),
            "",
        )

    def __call__(self, texts: pa.Array) -> Iterator[list[pa.Array]]:
        prefixed_texts = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        encoded = [tokenizer.encode(prefixed_texts) for tokenizer in self._tokenizers]
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(prefixed_texts))[:-1] // _PART_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
        ):
            yield self._align(
                prefixed_texts[start:stop], [ids[start:stop] for ids in encoded]
            )

    def _align(
        self, prefixed_texts: pa.Array, encoded: list[pa.ListArray]
    ) -> list[pa.Array]:
        is_valid = pc.binary_length(prefixed_texts).to_numpy() > 1
        for tokenizer, ids in zip(self._tokenizers, encoded):
            is_valid &= tokenizer.reproduces(ids, prefixed_texts)
        ids = [id_lists.filter(is_valid).flatten().to_numpy() for id_lists in encoded]
        text_offsets = [
            lengths_to_offsets(id_lists.value_lengths().to_numpy() * is_valid)
            for id_lists in encoded
        ]
        a_offsets, b_offsets = (
            tokenizer.byte_offsets(token_ids)
            for tokenizer, token_ids in zip(self._tokenizers, ids)
        )

        a, b = map(
            _TokenBatch,
            ids,
            text_offsets,
            group_offsets(a_offsets, b_offsets, text_offsets[0]),
        )
        first_groups = np.searchsorted(a.groups, a.texts)
        ends = [
            list_array(
                first_groups,
                offsets[1:]
                - np.repeat(offsets[first_groups[:-1]], np.diff(first_groups)),
            )
            for offsets in map(np.int32, (a_offsets[a.groups], a.groups, b.groups))
        ]
        a_indices, b_indices = find_overlapping_tokens(a_offsets, b_offsets)
        links = _count_links(
            offsets_to_parent_indices(a.texts)[a_indices],
            a.ids[a_indices],
            b.ids[b_indices],
            (len(prefixed_texts), *self._sizes),
        )
        return [
            *map(list_array, text_offsets, ids),
            *ends,
            _format_groups(a, b, self._marked_ids),
            links,
        ]


def align_tokens(
    docs: DataFrame, a_file: str, b_file: str, text_col: str = "text"
) -> DataFrame:
    """Tokenise each full text with both tokenizers, with a leading space and no special tokens, and add the alignment.

    Adds ``a_ids``, ``b_ids`` and three arrays of group end offsets: ``group_ends`` in bytes, including the leading
    space, and ``a_ends`` and ``b_ends`` in tokens. ``groups`` holds the groups as a string, e.g. ``7,8|5;9|4,6``.
    ``links`` holds each distinct linked ``a_id`` and ``b_id`` pair in the text, with its link count ``n``.

    A text has no tokens if it is null, empty or does not round-trip through both tokenizers. No shuffle is required.
    All rows, including duplicates, and all columns are preserved, except that output columns overwrite existing
    columns of the same name. Empty input produces an empty DataFrame.
    """
    a_tokenizer, b_tokenizer = (
        load_tokenizer(docs.sparkSession, path) for path in (a_file, b_file)
    )
    docs = docs.withColumn(text_col, sanitize_utf8(text_col))
    return with_computed_columns_chunked(
        docs,
        text_col,
        lambda texts: _Aligner(a_tokenizer.get(), b_tokenizer.get())(texts),
        _ALIGNMENT_SCHEMA,
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its total ``count`` and its ``share`` of that B id's links.

    ``is_best`` flags the most frequent pair for each B id, including ties.
    """
    counts_df = (
        aligned.select(F.inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("n").alias("count"))
    )
    # Each window partition has at most one row per entry in A's vocabulary.
    total_count, max_count = (
        agg_fn("count").over(Window.partitionBy("b_id")) for agg_fn in (F.sum, F.max)
    )
    return counts_df.withColumns(
        {"share": F.col("count") / total_count, "is_best": F.col("count") == max_count}
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` with corpus-level frequency metrics. Few best links indicate an atypical alignment.

    Adds ``n_links``, ``n_best`` (links flagged ``is_best`` by ``link_counts``) and ``count_sum`` (the sum of every
    link's corpus count). All three are 0 for a row without links. Every row is preserved and counted separately,
    regardless of its id. Other columns are preserved, except that output columns overwrite existing columns of the
    same name. Empty input produces an empty DataFrame.
    """
    n = F.col("n")
    metrics = {
        "n_links": n,
        "n_best": F.when(F.col("is_best"), n),
        "count_sum": n * F.col("count"),
    }
    passthrough_cols = (
        name for name in aligned.columns if name.lower() not in ("links", *metrics)
    )
    alias_to_name = {f"_{index}": name for index, name in enumerate(passthrough_cols)}
    df = aligned.select(
        *[column(name).alias(alias) for alias, name in alias_to_name.items()], "links"
    )
    with Workspace() as workspace:
        df = workspace.materialize(
            df.withColumn("row", F.monotonically_increasing_id())
        )
        counts_df = workspace.materialize(link_counts(df).drop("share"))
        links_df = join_skewed(
            df.select("row", F.inline("links")), counts_df, ["a_id", "b_id"]
        )
        metrics_df = links_df.groupBy("row").agg(
            *[F.sum(expr).alias(name) for name, expr in metrics.items()]
        )
        scored_df = df.join(metrics_df, "row", "left").select(
            *alias_to_name, *[F.zeroifnull(name).alias(name) for name in metrics]
        )
        return materialize(scored_df).toDF(*alias_to_name.values(), *metrics)
