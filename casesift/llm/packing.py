"""Best-fit bin packing of token pieces into training sequences, refined by swap-based local search."""

from collections import defaultdict
from itertools import accumulate, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column
from casesift.llm.bin_search import pack_lengths
from casesift.sources.scratch import materialize

# Approximate number of pieces per random packing group. Each group's least-filled sequence is repacked with the others'.
GROUP_PIECES = 32_768


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one group. Each sequence uses its first piece's row id as its id, so ids are unique across groups."""
    pieces = pieces.sort_by("number").to_pydict()
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(pieces["number"], pieces["length"]):
        row_ids_by_length[length].append(row_id)

    placements = []
    for rank, lengths in enumerate(
        sorted(pack_lengths(pieces["length"], capacity), key=sum)
    ):
        row_ids = [row_ids_by_length[length].pop() for length in lengths]
        placements += zip(
            row_ids,
            lengths,
            repeat(row_ids[0]),
            accumulate(lengths, initial=0),
            repeat(rank == 0),
        )
    return pa.table(
        list(zip(*placements)),
        ["number", "length", "sequence_id", "offset", "is_left_over"],
    )


def _assign_placements(
    short_df: DataFrame, n_pieces: int, capacity: int, group_pieces: int
) -> DataFrame:
    """Assign each piece a sequence and offset. Leftovers are repacked while each round at least halves their count."""
    n_groups = n_pieces // group_pieces + 1
    groups = short_df.select(
        "number", "length", F.pmod(F.xxhash64("number"), n_groups).alias("group")
    ).groupBy("group")
    schema = (
        "number long, length long, sequence_id long, offset long, is_left_over boolean"
    )
    placements_df = groups.applyInArrow(
        lambda group: _pack_group(group, capacity), schema
    )
    if n_groups == 1:
        return placements_df
    placements_df = materialize(placements_df)
    leftover_df = placements_df.where("is_left_over")
    if (n_leftover := leftover_df.count()) > n_pieces / 2:
        return placements_df
    return placements_df.where("NOT is_left_over").union(
        _assign_placements(leftover_df, n_leftover, capacity, group_pieces)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Pack pieces contiguously into few sequences of size ``capacity``, adding ``sequence_id`` and ``offset``.

    A full-length piece forms its own sequence and isn't shuffled. Shorter pieces are hashed by row id into groups of
    bounded size, so equal lengths and duplicate rows cause no skew; each row is placed exactly once. Placement among
    pieces of equal length depends on input order. A piece with a null or non-positive length gets nulls, and one
    longer than ``capacity`` raises ``ValueError``. All columns are preserved, except that existing columns named like
    an output column are overwritten. Empty input gives an empty result.
    """
    payload = F.struct(
        *map(column, pieces.drop("sequence_id", "offset").columns)
    ).alias("row")
    row_id = F.monotonically_increasing_id().alias("number")
    length = F.col("length")
    indexed_df = materialize(
        pieces.select(payload, row_id, column(length_col).cast("long").alias("length"))
    )

    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    n_short, n_too_long = indexed_df.agg(
        F.count_if(is_short), F.count_if(length > capacity)
    ).first()
    if n_too_long:
        raise ValueError(
            f"{n_too_long:,} pieces are longer than a sequence of {capacity:,}"
        )

    unpacked_df = indexed_df.where(~is_short).select(
        "row",
        F.when(length == capacity, F.col("number")).alias("sequence_id"),
        F.when(length == capacity, 0).cast("long").alias("offset"),
    )
    short_df = indexed_df.where(is_short)
    placements_df = _assign_placements(
        short_df, n_short, capacity, group_pieces
    ).select("number", "sequence_id", "offset")
    packed_df = short_df.join(placements_df, "number").select(*unpacked_df.columns)
    return unpacked_df.union(packed_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces from ``tokenize_into_pieces`` into training sequences.

    Returns ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``. Pieces with a null ``sequence_id`` are dropped, and
    null or duplicate document ids are preserved. Other columns are ignored, and empty input gives no sequences.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
