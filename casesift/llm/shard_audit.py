"""Validate shards against their layout, e.g. after a copy, since a missing file would silently shorten an epoch."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casesift.llm.sharding import ShardedDataset


def audit_shards(sharded: ShardedDataset) -> DataFrame:
    """Return ``n_slots``, ``n_rows`` and error counts for each ``shard``, including missing and unexpected shards.

    Each row's expected position is recomputed from its row number. ``n_misplaced`` counts rows in the wrong position
    or with a null row number, shard or slot, ``n_repeated`` counts duplicates within a slot, and ``n_missing`` counts
    slots without their expected row. Only those three columns are read, never the text. An empty shard passes the
    audit if it is expected to be empty.
    """
    df, layout = sharded
    n_rows, n_shards, _ = layout

    @F.arrow_udf(LongType())
    def compute_expected_position(row_numbers: pa.Array) -> pa.Array:
        positions = row_numbers.fill_null(-1).to_numpy().copy()
        in_range = (positions >= 0) & (positions < n_rows)
        positions[in_range] = layout.places_of(positions[in_range])
        return pa.array(positions, mask=~in_range)

    positions_df = df.select(
        "shard", "slot", compute_expected_position("row_number").alias("place")
    )
    valid_slot = F.expr(
        f"if(place % {n_shards} = shard AND place div {n_shards} = slot, slot, NULL)"
    )
    actual_df = positions_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.count(valid_slot).alias("n_placed"),
        F.count_distinct(valid_slot).alias("n_filled"),
    )
    n_slots_sql = f"({n_rows + n_shards - 1} - id) div {n_shards} AS n_slots"
    expected_df = df.sparkSession.range(n_shards).selectExpr(
        "int(id) AS shard", n_slots_sql
    )
    joined_df = expected_df.join(actual_df, "shard", "full")
    return joined_df.fillna(0, joined_df.columns[1:]).selectExpr(
        "shard",
        "n_slots",
        "n_rows",
        "n_slots - n_filled AS n_missing",
        "n_placed - n_filled AS n_repeated",
        "n_rows - n_placed AS n_misplaced",
        "n_slots = n_filled AND n_slots = n_rows AS is_whole",
    )
