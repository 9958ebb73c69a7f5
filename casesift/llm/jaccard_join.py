"""Exact Jaccard similarity self-join over word shingles, using prefix filtering (Xiao et al., 2008).

Shingles are ordered by corpus frequency, rarest first. Two sets that meet the threshold must share a shingle in
their short prefixes, so only prefixes are joined and common boilerplate stays out of the join. Length, positional
and suffix filters prune the candidates, and each remaining pair is verified once.

Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set holds the distinct word n-grams of
its full text, compared by 64-bit hash; a text with fewer than ``n`` words forms a single shingle. Null or wordless
texts have an empty set and match nothing, and rows with a null id match nothing either. Rows that share an id are
treated as one document, which can match through any of its texts. The threshold is inclusive. Other columns are
ignored, and empty input yields empty output.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casesift.llm.batches import column, map_batches, slice_batches
from casesift.llm.components import connected_components
from casesift.llm.ngram_counts import (
    Block,
    NgramSpec,
    summarise_documents,
    materialize_blocks,
)
from casesift.llm.words import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_of,
    sorted_distinct,
)
from casesift.operators.frames import broadcast_if_small
from casesift.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Documents that share a prefix shingle are compared in tiles of roughly TILE_SIDE x TILE_SIDE.
TILE_SIDE = 1024

# More anchors are tried while the full join would exceed this many comparisons per posting.
_COMPARISONS_PER_POSTING = 8

# The shingle hash space is split into fixed ranges, 64 per parity column.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(4)]
_POSTING_COLUMNS = ["position", "n_shingles", "doc_id", *_PARITY_COLUMNS]


class Similarities(NamedTuple):
    """``members`` maps ``doc_id`` to its set's ``representative``; ``links`` holds pairs of similar representatives."""

    members: DataFrame
    links: DataFrame


def _prefix_length(size, threshold: Fraction):
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _profile_documents(
    block: Block, ngram_spec: NgramSpec, threshold: Fraction
) -> list:
    """Return each document's set size, plus its digest and shared shingles if its prefix contains a shared shingle.

    Shingles unique to a document are ordered first, so only their count is needed.
    """
    ends, keys = block.ngrams(ngram_spec)
    occurrences = block.occurrences(ngram_spec)
    is_shared = occurrences.in_corpus > occurrences.in_document
    doc_bounds = block.offsets[1:-1]
    shared_bounds = np.searchsorted(occurrences.ends[is_shared], doc_bounds)

    sizes, digests, sorted_shared = [], [], []
    for shingles, shared, counts in zip(
        np.split(keys, np.searchsorted(ends, doc_bounds)),
        np.split(occurrences.keys[is_shared], shared_bounds),
        np.split(occurrences.in_corpus[is_shared], shared_bounds),
    ):
        shingles = sorted_distinct(shingles)
        is_candidate = len(shared) > 0 and len(shingles) - len(
            sorted_distinct(shared)
        ) < _prefix_length(len(shingles), threshold)
        shared, first_indices = np.unique(
            shared if is_candidate else shared[:0], return_index=True
        )
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles) if is_candidate else None)
        sorted_shared.append(shared[np.argsort(counts[first_indices], kind="stable")])
    return [
        sizes,
        digests,
        list_array(
            lengths_to_offsets(list(map(len, sorted_shared))),
            np.concatenate(sorted_shared),
        ),
    ]


def _build_prefix_postings(sets: pa.RecordBatch, threshold: Fraction) -> list:
    """Build one posting per shared prefix shingle, with the parity of its suffix's shingle count per hash range."""
    shingles = sets["shared"].flatten().to_numpy()
    n_shared = sets["shared"].value_lengths().to_numpy()
    offsets = lengths_to_offsets(n_shared)
    sizes = sets["n_shingles"].to_numpy()
    set_indices = offsets_to_parent_indices(offsets)
    positions = places_of(offsets) + (sizes - n_shared)[set_indices]
    prefix_indices = np.flatnonzero(
        positions < _prefix_length(sizes, threshold)[set_indices]
    )
    set_indices = set_indices[prefix_indices]

    hash_ranges = shingles.view(np.uint64) // np.uint64(
        2**64 // (64 * len(_PARITY_COLUMNS))
    )
    bits = np.uint64(1) << (hash_ranges % np.uint64(64))
    parities = []
    for i in range(len(_PARITY_COLUMNS)):
        cumulative_xor = np.bitwise_xor.accumulate(
            bits * (hash_ranges // np.uint64(64) == i)
        ).view(np.int64)
        parities.append(
            cumulative_xor[offsets[set_indices + 1] - 1]
            ^ cumulative_xor[prefix_indices]
        )
    return [
        shingles[prefix_indices],
        positions[prefix_indices],
        sizes[set_indices],
        sets["doc_id"].take(set_indices),
        *parities,
    ]


class PrefixIndex:
    """Materialized tables for one similarity join: row profiles, distinct shingle sets and prefix postings."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        threshold: float,
        id_col: str,
        text_col: str,
        workspace: Workspace,
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        ngram_spec = NgramSpec(n, whole_if_short=True)
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._threshold = exact_threshold
        self._workspace = workspace

        blocks = materialize_blocks(docs, column(id_col), column(text_col), workspace)
        profile_schema = "n_shingles long, digest binary, shared array<long>"
        profiles = summarise_documents(
            blocks,
            [ngram_spec],
            lambda block: _profile_documents(block, ngram_spec, exact_threshold),
            profile_schema,
            workspace,
        )
        self.profiles = workspace.materialize(profiles)

        candidates = self.profiles.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        min_id = F.min("doc_id").alias("doc_id")
        set_aggs = [F.first(name).alias(name) for name in ("n_shingles", "shared")]
        self.sets = workspace.materialize(
            candidates.groupBy("digest").agg(min_id, *set_aggs)
        )
        representatives = self.sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        self.members = candidates.join(representatives, "digest").select(
            "doc_id", "representative"
        )

        sets = self.sets.drop("digest")
        base_schema = StructType.fromDDL(
            ", ".join(f"{name} long" for name in ["shingle", *_POSTING_COLUMNS])
        )
        schema = StructType(
            [
                sets.schema[field.name] if field.name == "doc_id" else field
                for field in base_schema
            ]
        )

        def generate_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "shared"):
                yield pa.record_batch(
                    _build_prefix_postings(batch, exact_threshold), schema.names
                )

        postings = map_batches(sets, generate_postings, schema).select(
            "shingle", F.struct(*_POSTING_COLUMNS).alias("posting")
        )
        self.postings = workspace.materialize(postings)

    def _may_link(self, x: Column, y: Column) -> Column:
        """Apply the length, positional and suffix filters. A similar pair passes at its first common shingle."""
        p, q = self._threshold.as_integer_ratio()
        total_size = x.n_shingles + y.n_shingles
        length_filter = q * F.least(x.n_shingles, y.n_shingles) >= p * F.greatest(
            x.n_shingles, y.n_shingles
        )
        positional_filter = (p + q) * F.least(
            x.n_shingles - x.position, y.n_shingles - y.position
        ) >= p * total_size
        # Each hash range where the suffix parities differ implies at least one shingle that is in only one set.
        mismatches = (
            x.position
            + y.position
            + sum(F.bit_count(x[name].bitwiseXOR(y[name])) for name in _PARITY_COLUMNS)
        )
        suffix_filter = (p + q) * mismatches <= (q - p) * total_size
        return (
            (x.doc_id != y.doc_id) & length_filter & positional_filter & suffix_filter
        )

    def _pairs(self, matches: DataFrame) -> DataFrame:
        x, y = F.col("posting"), F.col("partner")
        pair_cols = F.least(x.doc_id, y.doc_id).alias("a"), F.greatest(
            x.doc_id, y.doc_id
        ).alias("b")
        return matches.where(self._may_link(x, y)).select(*pair_cols).distinct()

    def anchor_pairs(
        self, postings: DataFrame, eligible: DataFrame, priority: Column
    ) -> DataFrame:
        """Pair each posting with its shingle's anchor, the first ``eligible`` posting ordered by ``priority``."""
        anchor = F.min(F.struct(priority, "posting")).posting.alias("partner")
        anchors = self._workspace.materialize(eligible.groupBy("shingle").agg(anchor))
        return self._pairs(postings.join(anchors, "shingle"))

    def mixed_postings(self, grouped_postings: DataFrame) -> DataFrame:
        """Return the postings of shingles that span multiple groups. ``is_inside`` flags the largest ``group``."""
        group_sizes = grouped_postings.groupBy("shingle", "group").count()
        shingle_stats = group_sizes.groupBy("shingle").agg(
            F.max(F.struct("count", "group")).group.alias("largest"),
            F.sum("count").alias("n_all"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
        postings = grouped_postings.join(
            self._workspace.materialize(shingle_stats.where("n_outside > 0")), "shingle"
        )
        return self._workspace.materialize(
            postings.withColumn("is_inside", F.col("group") == F.col("largest"))
        )

    def stranded(self, postings: DataFrame) -> DataFrame:
        """Return postings outside the largest group that occur early enough in their set to match an equal-size set."""
        (p, q), posting = self._threshold.as_integer_ratio(), F.col("posting")
        return postings.where(
            ~F.col("is_inside")
            & ((p + q) * posting.position <= (q - p) * posting.n_shingles)
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return all cross-group candidate pairs from the output of ``mixed_postings``.

        For each shingle, only postings outside its largest group probe for matches, so a large group of
        near-duplicates needs no internal comparisons once it has been identified.
        """
        postings = postings.withColumns(
            {
                "n_rows": F.ceil(F.col("n_outside") / TILE_SIDE),
                "n_columns": F.ceil(F.col("n_all") / TILE_SIDE),
            }
        )

        def hash_to_tile(n_tiles_col: str) -> Column:
            return F.pmod(F.xxhash64("posting.doc_id"), F.col(n_tiles_col))

        def explode_tiles(n_tiles_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n_tiles_col) - 1))

        probes = postings.where(~F.col("is_inside")).select(
            "shingle",
            "posting",
            "group",
            hash_to_tile("n_rows").alias("row"),
            explode_tiles("n_columns").alias("column"),
        )
        partners = postings.select(
            "shingle",
            "posting",
            "group",
            "is_inside",
            explode_tiles("n_rows").alias("row"),
            hash_to_tile("n_columns").alias("column"),
        ).withColumnsRenamed({"posting": "partner", "group": "partner_group"})
        matches = probes.join(partners, ["shingle", "row", "column"])
        return self._pairs(
            matches.where(
                F.col("is_inside") | (F.col("group") < F.col("partner_group"))
            )
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` that meet the threshold, with their Jaccard ``similarity``."""
        p, q = self._threshold.as_integer_ratio()
        sets = self.sets.select("doc_id", "n_shingles", "shared")
        overlap = F.col("overlap")
        union = F.col("size_a") + F.col("size_b") - F.col("overlap")
        return (
            pairs.join(sets.toDF("a", "size_a", "shared_a"), "a")
            .join(sets.toDF("b", "size_b", "shared_b"), "b")
            .withColumn(
                "overlap",
                F.size(F.array_intersect("shared_a", "shared_b")).cast("long"),
            )
            .where(q * overlap >= p * union)
            .select("a", "b", (overlap / union).alias("similarity"))
        )


def find_similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Similarities:
    """Find all similar pairs ``(a, b, similarity)`` of distinct sets, each identified by its smallest document id.

    ``members`` includes at least every document whose set is similar or identical to another document's.
    """
    with Workspace() as workspace:
        index = PrefixIndex(docs, n, threshold, id_col, text_col, workspace)
        pairs = index.pairs_across(
            index.mixed_postings(
                index.postings.withColumn("group", F.col("posting.doc_id"))
            )
        )
        return Similarities(
            materialize(index.members), materialize(index.verify(pairs))
        )


def _find_components(index: PrefixIndex, workspace: Workspace) -> DataFrame:
    """Match documents to anchors while each round halves the remaining work, then run the full join on the rest.

    A shingle's initial anchor is its most typical document, the one with the fewest rarer shingles. If that leaves
    many postings unmatched, for example because the anchor only contains the passage that the others duplicate, the
    next anchors are sampled from the unmatched postings.
    """
    postings = index.postings
    components = index.members
    comparisons = math.inf
    comparison_budget = _COMPARISONS_PER_POSTING * postings.count()
    pairs = checked_pairs = workspace.materialize(
        index.anchor_pairs(postings, postings, F.col("posting.position"))
    )
    for iteration in count():
        edges = workspace.materialize(
            index.verify(pairs).select("a", "b").union(components)
        )
        components = connected_components(edges, workspace)
        labelled = postings.join(
            components, F.col("posting.doc_id") == F.col("node"), "left"
        )
        group = F.coalesce("component", "posting.doc_id").alias("group")
        postings = index.mixed_postings(labelled.select("shingle", "posting", group))

        unmatched = index.stranded(postings)
        prev_comparisons = comparisons
        comparisons = unmatched.agg(F.sum(F.col("n_all") * 1.0)).first()[0] or 0
        if comparisons <= comparison_budget or comparisons > prev_comparisons / 2:
            break
        sampled_pairs = index.anchor_pairs(
            postings, unmatched, F.xxhash64(F.lit(iteration), "posting.doc_id")
        )
        pairs = workspace.materialize(
            sampled_pairs.join(checked_pairs, ["a", "b"], "left_anti")
        )
        checked_pairs = checked_pairs.union(pairs)

    unchecked_pairs = index.pairs_across(postings).join(
        checked_pairs, ["a", "b"], "left_anti"
    )
    edges = workspace.materialize(index.verify(unchecked_pairs).select("a", "b"))
    return (
        connected_components(edges.union(components), workspace)
        if edges.count()
        else components
    )


def similarity_components(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The result is exact, without enumerating all pairs in a near-duplicate group. Matching against anchors connects
    most of each group first, and the full join then only compares documents that are not yet connected.
    """
    with Workspace() as workspace:
        index = PrefixIndex(docs, n, threshold, id_col, text_col, workspace)
        labelled = index.profiles.join(
            _find_components(index, workspace), F.col("doc_id") == F.col("node"), "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each component, and all rows with a null id. Columns are unchanged."""
    components = similarity_components(docs, n, threshold, id_col, text_col)
    duplicate_ids = broadcast_if_small(
        components.where("doc_id != component_id").select(F.col("doc_id").alias(id_col))
    )
    return docs.join(duplicate_ids, id_col, "left_anti").select(
        *map(column, docs.columns)
    )
