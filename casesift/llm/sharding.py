"""Deterministically shuffle a corpus into shards whose row counts differ by at most one.

Rows are numbered in id order, and a Feistel permutation maps each row number to its position in the shuffled order.
Positions are assigned to shards round-robin. A row's shard and slot can therefore be computed from its row number,
and vice versa, regardless of how the input is partitioned or ordered.

Null ids sort first. Ties on id are broken by a hash of all columns, and duplicate rows each get their own position.
Texts of any length, including nulls, are passed through unchanged. Empty input produces empty shards.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casesift.llm.batches import column
from casesift.llm.feistel import Permutation
from casesift.operators.frames import BROADCAST_ROWS, collect_bounded, create_local_df
from casesift.operators.ordered import POSITION_COLUMN, materialize_sorted

ROWS_PER_FILE = 100_000

# POSITION_COLUMN stores a row's offset within its sorted partition in this many low bits, and the partition id in the
# high bits.
_ROW_OFFSET_BITS = 33


class ShardLayout(NamedTuple):
    """The metadata a data loader needs to map between row numbers and shard slots."""

    n_rows: int
    n_shards: int
    seed: int

    def places_of(self, row_numbers: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return each row's position in the shuffled order, equal to ``slot * n_shards + shard``."""
        return Permutation(self.n_rows, self.seed).forward(row_numbers)

    def rows_in(self, shard: int, slots: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the row numbers stored in the given slots of a shard."""
        return Permutation(self.n_rows, self.seed).backward(
            np.asarray(slots, np.int64) * self.n_shards + shard
        )


class ShardedDataset(NamedTuple):
    """A DataFrame with zero-based, contiguous ``row_number``, ``shard`` and ``slot`` columns, and its layout."""

    rows: DataFrame
    layout: ShardLayout


def _add_row_numbers(docs: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``row_number``, and the total row count. After the sort, only counts are shuffled."""
    columns = [column(name) for name in docs.columns]
    row_hash = F.xxhash64(
        *[col.cast("string") for col in columns], *[col.isNull() for col in columns]
    )
    keyed_df = docs.select(
        column(id_col).alias("id"),
        row_hash.alias("content"),
        F.struct(*columns).alias("row"),
    )
    sorted_df = materialize_sorted(keyed_df, [], ["id", "content"]).withColumn(
        "part", F.shiftright(POSITION_COLUMN, _ROW_OFFSET_BITS)
    )

    partition_counts = sorted(
        collect_bounded(
            sorted_df.groupBy("part").count(), BROADCAST_ROWS, "sorted partitions"
        )
    )
    *partition_starts, n_rows = accumulate(
        (count for _, count in partition_counts), initial=0
    )
    shifts = [
        (part, start - (part << _ROW_OFFSET_BITS))
        for (part, _), start in zip(partition_counts, partition_starts)
    ]
    joined_df = sorted_df.join(
        F.broadcast(
            create_local_df(docs.sparkSession, shifts, "part long, shift long")
        ),
        "part",
    )
    return (
        joined_df.select(
            "row", (F.col(POSITION_COLUMN) + F.col("shift")).alias("row_number")
        ),
        n_rows,
    )


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id"
) -> ShardedDataset:
    """Assign each row a shard and slot. All columns are preserved, except those overwritten by an output column.

    A different seed gives an independent order, e.g. for a new epoch. Changing the shard count preserves the order.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, n_rows = _add_row_numbers(docs, id_col)
    layout = ShardLayout(n_rows, n_shards, seed)

    @F.arrow_udf(LongType())
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(layout.places_of(row_numbers.to_numpy()))

    output_exprs = {
        "row_number": "row_number",
        "shard": f"int(place % {n_shards})",
        "slot": f"place div {n_shards}",
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    permuted_df = numbered_df.withColumn("place", permute_row_numbers("row_number"))
    return ShardedDataset(
        permuted_df.select(
            *passthrough_cols,
            *[F.expr(sql).alias(name) for name, sql in output_exprs.items()],
        ),
        layout,
    )


def write_shards(
    sharded: ShardedDataset, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file holding a sorted, contiguous slot range.

    Each task writes one file, so even a large corpus can use few shards. Every file stores the layout as metadata.
    """
    df, (n_rows, n_shards, _) = sharded
    df = df.withMetadata("slot", {"layout": json.dumps(sharded.layout._asdict())})
    files_per_shard = max(math.ceil(n_rows / n_shards / rows_per_file), 1)
    file_id = F.col("shard") * files_per_shard + F.expr(
        f"int(slot div {rows_per_file})"
    )
    partitioned_df = df.repartitionById(
        n_shards * files_per_shard, file_id
    ).sortWithinPartitions("shard", "slot")
    # A partitioned write of an empty DataFrame creates no data files, so the schema would be lost.
    partitioned_df.write.parquet(path, partitionBy="shard" if n_rows else None)


def read_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Read a dataset written by ``write_shards``, along with its stored layout."""
    df = spark.read.parquet(path)
    if "slot" not in df.columns or "layout" not in df.schema["slot"].metadata:
        raise ValueError(f"{path} doesn't hold shards with their layout")
    return ShardedDataset(
        df, ShardLayout(**json.loads(df.schema["slot"].metadata["layout"]))
    )


def read_shard(
    spark: SparkSession, path: str, shard: int, first_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order from ``first_slot``, e.g. to resume training. Earlier row groups are skipped."""
    return (
        spark.read.parquet(path)
        .where((F.col("shard") == shard) & (F.col("slot") >= first_slot))
        .orderBy("slot")
    )
