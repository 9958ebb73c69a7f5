"""Count the word n-grams of a corpus and join the counts back to every occurrence.

Documents are stored in blocks of a few megabytes. Each block is exploded into its distinct n-grams, so even the most
frequent n-gram is shuffled only once per block. N-grams are 64-bit hashes, and both the exploded n-grams and the count
table are partitioned into shards by hash. The shard count scales with the corpus, so per-task memory stays bounded.
Each row holds one block's n-grams for one shard as sorted arrays. This keeps the shuffle near eight bytes per n-gram
up to a few hundred gigabytes of text; beyond that, rows shrink towards one n-gram each.

A shard that contains a frequent n-gram receives a row from every block. With more than ``GROUP_ROWS`` blocks, these
skewed shards are salted: each salt is aggregated separately, then joined to a replica of the shard's total counts.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from casesift.llm.batches import map_batches, slice_batches
from casesift.llm.words import (
    count_words,
    hash_strings,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_of,
    split_words,
    rolling_hashes,
)
from casesift.operators.frames import broadcast_if_small
from casesift.sources.scratch import Workspace

SHARD_NGRAMS = 1 << 20

# Approximate maximum number of rows from one shard that a task loads at once.
GROUP_ROWS = 1 << 20

# Spark can't track shuffles with millions of partitions. Above this cap, a task runs several shards or blocks in turn.
MAX_PARTITIONS = 200_000

# Keep Parquet row groups small, because rows are large and readers decode a whole row group at once.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_COUNT_WRITE_OPTIONS = _BLOCK_WRITE_OPTIONS | {"parquet.block.size": 1 << 20}


class NgramSpec(NamedTuple):
    """The n-grams to extract: runs of ``n`` words. With ``whole_if_short``, a shorter text counts as one n-gram."""

    n: int
    whole_if_short: bool = False


class Blocks(NamedTuple):
    """Documents grouped into blocks, in a table with columns ``block``, ``doc_ids`` and ``texts``."""

    table: DataFrame
    n_words: int
    n_blocks: int


class NgramOccurrences(NamedTuple):
    """A block's n-grams in text order. ``ends`` holds the index of each n-gram's last word within the block."""

    ends: np.ndarray
    keys: np.ndarray
    in_corpus: np.ndarray
    in_document: np.ndarray


class Block:
    """The ASCII-lowercased words of one block and the corpus counts joined to it."""

    def __init__(self, texts: pa.Array, joined_counts: pa.Table | None = None):
        words = split_words(pc.ascii_lower(texts))
        self.offsets = words.offsets
        self.owners = offsets_to_parent_indices(words.offsets)
        self._symbols = hash_strings(words.vocabulary)[words.codes]
        self._joined = joined_counts

    def ngrams(self, spec: NgramSpec) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash key of each n-gram."""
        is_end = places_of(self.offsets) >= spec.n - 1
        if spec.whole_if_short:
            is_end[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = True
        return np.flatnonzero(is_end), rolling_hashes(
            self._symbols, self.offsets, spec.n
        )[is_end].view(np.int64)

    def occurrences(self, spec: NgramSpec) -> NgramOccurrences:
        """Return the occurrences of the n-grams that are present in the count table."""
        ends, keys = self.ngrams(spec)
        count_rows = self._joined.filter(
            self._joined["n"].to_numpy() == spec.n
        ).sort_by("shard")
        key_indices = np.unique(keys, return_inverse=True)[1]
        corpus_counts = _flatten_to_numpy(count_rows["counts"])[key_indices]
        matched = np.flatnonzero(corpus_counts)
        key_doc_pairs = (
            key_indices[matched] * len(self.offsets) + self.owners[ends[matched]]
        )
        _, pair_indices, doc_counts = np.unique(
            key_doc_pairs, return_inverse=True, return_counts=True
        )
        return NgramOccurrences(
            ends[matched],
            keys[matched],
            corpus_counts[matched],
            doc_counts[pair_indices],
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def materialize_blocks(
    docs: DataFrame, doc_id: Column, text: Column, workspace: Workspace
) -> Blocks:
    """Group consecutive documents into blocks, and materialize them so that they are stable across task retries."""
    texts_df = docs.select(
        doc_id.alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")
    )
    doc_ids_field = StructField(
        "doc_ids", ArrayType(texts_df.schema["doc_id"].dataType)
    )
    schema = StructType(
        [doc_ids_field, *StructType.fromDDL("texts array<string>, n_words long")]
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            list_columns = [
                list_array(np.array([0, len(batch)]), values)
                for values in batch.columns
            ]
            yield pa.record_batch(
                [*list_columns, [count_words(batch["text"])]], schema.names
            )

    blocks_df = map_batches(texts_df, build_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    materialized_df = workspace.materialize(blocks_df, _BLOCK_WRITE_OPTIONS)
    return Blocks(
        materialized_df.drop("n_words"),
        *materialized_df.agg(F.zeroifnull(F.sum("n_words")), F.count("*")).first(),
    )


def choose_shard_count(*corpora: Blocks) -> int:
    """Return a shard count large enough to bound shard size and use every core."""
    n_cores = corpora[0].table.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, sum(blocks.n_words for blocks in corpora) // SHARD_NGRAMS + 1)


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Distribute shards evenly across partitions. Hash partitioning would give some partitions several times more."""
    return df.repartitionById(min(n_shards, MAX_PARTITIONS), "shard")


def explode_ngrams(blocks: Blocks, spec: NgramSpec, n_shards: int) -> DataFrame:
    """Return one row per ``block`` and ``shard``, with the distinct n-gram ``keys`` and their ``counts`` in the block."""
    schema = StructType.fromDDL(
        "block long, shard int, keys array<long>, counts array<int>"
    )

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"], batch["texts"]):
                keys, counts = np.unique(
                    Block(texts.values).ngrams(spec)[1], return_counts=True
                )
                shards = ((keys >> 32) + (1 << 31)) * n_shards >> 32
                shards, shard_sizes = np.unique(
                    shards.astype(np.int32), return_counts=True
                )
                list_columns = [
                    list_array(lengths_to_offsets(shard_sizes), values)
                    for values in (keys, counts.astype(np.int32))
                ]
                yield pa.record_batch(
                    [pa.repeat(block_id, len(shards)), shards, *list_columns],
                    schema.names,
                )

    return map_batches(blocks.table.select("block", "texts"), explode_blocks, schema)


def build_count_table(
    ngrams_df: DataFrame, min_count: int = 1, by: Sequence[str] = ("shard",)
) -> DataFrame:
    """Return one row per group: ``shard``, the sorted ``keys`` seen at least ``min_count`` times, and their ``counts``."""

    def sum_counts(group: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            _flatten_to_numpy(group["keys"]), return_inverse=True
        )
        counts = np.bincount(key_indices, _flatten_to_numpy(group["counts"])).astype(
            np.int64
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        list_columns = [
            list_array(np.array([0, len(frequent_indices)]), values[frequent_indices])
            for values in (keys, counts)
        ]
        return pa.table(
            [group["shard"][:1], *list_columns], ["shard", "keys", "counts"]
        )

    return ngrams_df.groupBy(*by).applyInArrow(
        sum_counts, "shard int, keys array<long>, counts array<long>"
    )


def join_counts(
    ngrams_df: DataFrame, counts_df: DataFrame, by: Sequence[str] = ("shard",)
) -> DataFrame:
    """Left-join exploded n-grams to a count table by shard, replacing ``counts`` with the table's (0 if unmatched)."""

    def lookup_counts(ngram_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        lookup_keys = ngram_rows["keys"].combine_chunks()
        table_keys = _flatten_to_numpy(count_rows["keys"])
        positions = np.searchsorted(table_keys, lookup_keys.flatten())
        is_match = (
            np.append(table_keys, 0)[positions] == lookup_keys.flatten().to_numpy()
        )
        counts = (
            np.append(_flatten_to_numpy(count_rows["counts"]), 0)[positions] * is_match
        )
        offsets = lengths_to_offsets(lookup_keys.value_lengths().to_numpy())
        return ngram_rows.select(["block", "shard"]).append_column(
            "counts", list_array(offsets, counts)
        )

    cogrouped = ngrams_df.groupBy(*by).cogroup(counts_df.groupBy(*by))
    return cogrouped.applyInArrow(
        lookup_counts, "block long, shard int, counts array<long>"
    )


def salt_shards(ngrams_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``salt`` that splits shards into groups of about ``GROUP_ROWS``, and ``salts`` per shard."""
    salts_df = broadcast_if_small(
        ngrams_df.groupBy("shard").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("salts"))
    )
    return (
        ngrams_df.join(salts_df, "shard").withColumn(
            "salt", F.pmod(F.xxhash64("block"), "salts")
        ),
        salts_df,
    )


def _join_salted(
    ngrams_df: DataFrame, corpus_ngrams_df: DataFrame, min_count: int
) -> DataFrame:
    """Run ``join_counts`` on the count table of ``corpus_ngrams_df``, salted so no task gets a whole skewed shard."""
    salted_df, salts_df = salt_shards(ngrams_df)
    partial_counts_df = build_count_table(
        (
            salted_df
            if corpus_ngrams_df is ngrams_df
            else salt_shards(corpus_ngrams_df)[0]
        ),
        by=["shard", "salt"],
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_counts_df = (
        build_count_table(partial_counts_df, min_count)
        .join(salts_df, "shard")
        .withColumn("salt", exploded_salts)
    )
    return join_counts(
        salted_df.drop("salts"),
        replicated_counts_df.drop("salts"),
        by=["shard", "salt"],
    )


def summarise_documents(
    blocks: Blocks,
    specs: Sequence[NgramSpec],
    summarise: Callable[[Block], Sequence],
    summary_schema: str,
    workspace: Workspace,
    corpus: Blocks | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id`` and the ``summary_schema`` columns that ``summarise`` computes per block.

    N-grams are counted in ``corpus``. Without one they are counted in ``blocks``, and n-grams that occur only once
    are dropped from the count tables. The specs are joined sequentially, so only one shuffle is on disk at a time.
    """
    n_shards = (
        choose_shard_count(blocks, corpus) if corpus else choose_shard_count(blocks)
    )
    joined_dfs = []
    for spec in specs:
        ngrams_df = explode_ngrams(blocks, spec, n_shards)
        corpus_ngrams_df, min_count = (
            (explode_ngrams(corpus, spec, n_shards), 1) if corpus else (ngrams_df, 2)
        )
        if max(blocks.n_blocks, (corpus or blocks).n_blocks) > GROUP_ROWS:
            joined_df = _join_salted(ngrams_df, corpus_ngrams_df, min_count)
        else:
            counts_df = build_count_table(
                repartition_by_shard(corpus_ngrams_df, n_shards), min_count
            )
            joined_df = join_counts(
                repartition_by_shard(ngrams_df, n_shards),
                repartition_by_shard(counts_df, n_shards),
            )
        joined_dfs.append(
            workspace.materialize(
                joined_df.withColumn("n", F.lit(spec.n)), _COUNT_WRITE_OPTIONS
            )
        )

    doc_id_field = StructField(
        "doc_id", blocks.table.schema["doc_ids"].dataType.elementType
    )
    schema = StructType([doc_id_field, *StructType.fromDDL(summary_schema)])
    summary_types = to_arrow_schema(schema).types[1:]

    def summarise_block(block_row: pa.Table, counts: pa.Table) -> pa.Table:
        summaries = summarise(Block(block_row["texts"][0].values, counts))
        return pa.table(
            [block_row["doc_ids"][0].values, *map(pa.array, summaries, summary_types)],
            schema.names,
        )

    # There are about two blocks per shard.
    cogroup_inputs = blocks.table, reduce(DataFrame.union, joined_dfs)
    grouped_texts, grouped_counts = (
        df.repartition(min(2 * n_shards, MAX_PARTITIONS), "block").groupBy("block")
        for df in cogroup_inputs
    )
    return grouped_texts.cogroup(grouped_counts).applyInArrow(summarise_block, schema)
