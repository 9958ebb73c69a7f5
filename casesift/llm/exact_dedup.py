"""Skew-resistant exact deduplication.

Duplicates are merged in three stages: within each batch, within each (digest, salt) group, and across the salts of
a digest. The digest is only a partitioning key; every stage compares the full text. Only hot digests get more than
one salt, so nearly all text is shuffled once and the other digests skip the third stage.

Texts must match exactly, and null is treated as the empty string. The row with the largest id is kept, with null
ids ranked last. On ties, such as fully duplicated rows, exactly one row is kept. Empty input yields empty output.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from casesift.llm.batches import column, map_batches
from casesift.llm.words import list_array, lengths_to_offsets
from casesift.sources.scratch import materialize

# A digest is salted if it has more than MAX_UNSALTED_DUPLICATES rows and more than 1 / MAX_SALTED_DIGESTS of the
# total bytes of all such digests. The second condition bounds the size of the broadcast table of salted digests.
MAX_UNSALTED_DUPLICATES = 8
MAX_SALTED_DIGESTS = 200_000

# Estimated shuffle overhead per row, excluding the text.
_ROW_BYTES = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        codes = batch["text"].dictionary_encode().indices
        sort_keys = pa.table({"code": codes, "id": batch["keep_id"]})
        order = pc.sort_indices(
            sort_keys, [("code", "ascending"), ("id", "descending")]
        )
        offsets = lengths_to_offsets(np.bincount(codes))
        members = list_array(offsets, batch["keep_id"].take(order))
        yield batch.take(order.take(offsets[:-1])).append_column("members", members)


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Keep one row per text in each batch. ``members`` lists the group's ids, starting with the kept row's."""
    schema = StructType(
        [*df.schema, StructField("members", ArrayType(df.schema["keep_id"].dataType))]
    )
    return map_batches(df, _deduplicate_batches, schema).withColumn(
        "group_size", F.size("members").cast("long")
    )


def _merge_duplicates(candidates: DataFrame, *keys: str) -> DataFrame:
    """Update ``keep_id`` and ``group_size`` over rows with equal ``keys`` and text; ``won`` flags the row to keep.

    ``variant`` distinguishes different texts that share the same keys, as in a hash collision.
    """
    id_desc = F.desc_nulls_last("keep_id")
    key_window = Window.partitionBy(*keys).orderBy("text", id_desc)
    text_window = Window.partitionBy(*keys, "text").orderBy(id_desc)
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return candidates.withColumn("place", F.row_number().over(key_window)).withColumns(
        {
            "variant": F.col("place") - F.row_number().over(text_window),
            "won": F.row_number().over(text_window) == 1,
            "keep_id": F.max("keep_id").over(unbounded_window),
            "group_size": F.sum("group_size").over(unbounded_window),
        }
    )


def _merge_salted_groups(
    docs: DataFrame, id_col: str, text_col: str, digest: Digest, *payload: Column
) -> tuple[DataFrame, DataFrame]:
    """Run the first two stages and return the merged groups as ``(unsalted, salted)``."""
    text = F.coalesce(column(text_col), F.lit(""))
    rows = docs.select(
        column(id_col).alias("keep_id"),
        text.alias("text"),
        digest(text).alias("digest"),
        *payload,
    )

    # Use sqrt(n) salts for a digest with n rows, so both shuffle stages see at most about sqrt(n) rows per key.
    size_aggs = F.count("*").alias("count"), F.sum(
        F.octet_length("text") + _ROW_BYTES
    ).alias("bytes")
    duplicated = materialize(
        rows.groupBy("digest")
        .agg(*size_aggs)
        .where(F.col("count") > MAX_UNSALTED_DUPLICATES)
    )
    hot_digests = duplicated.where(
        F.col("bytes")
        > (duplicated.agg(F.sum("bytes")).first()[0] or 0) / MAX_SALTED_DIGESTS
    )
    salt_counts = F.broadcast(
        hot_digests.select("digest", F.ceil(F.sqrt("count")).alias("salt"))
    )
    unsalted = rows.join(salt_counts, "digest", "left_anti").withColumn(
        "salt", F.lit(0)
    )
    salted = rows.join(salt_counts, "digest").withColumn(
        "salt", F.spark_partition_id() % F.col("salt")
    )
    return _merge_duplicates(
        _deduplicate_locally(unsalted), "digest", "salt"
    ), _merge_duplicates(_deduplicate_locally(salted), "digest", "salt")


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``digest``.

    Other columns are ignored. Hash collisions in ``digest`` do not affect correctness.
    """
    unsalted, salted = _merge_salted_groups(docs, id_col, text_col, digest)
    salt_group = F.struct("digest", "salt", "variant").alias("salt_group")
    kept_text = F.when(F.col("won"), F.col("text")).alias("text")
    salted = materialize(
        salted.select(
            salt_group, "digest", kept_text, "keep_id", "group_size", "won", "members"
        )
    )

    merged = _merge_duplicates(salted.where("won").drop("members"), "digest")
    group_results = merged.select(
        "salt_group", "keep_id", "group_size", F.col("won").alias("won_final")
    )
    resolved = (
        salted.select("salt_group", "digest", "won", "members")
        .join(group_results, "salt_group")
        .withColumn("won", F.col("won") & F.col("won_final"))
    )

    result_cols = ["digest", "keep_id", "group_size", "won", "members"]
    members = (
        unsalted.select(result_cols)
        .union(resolved.select(result_cols))
        .select("*", F.posexplode("members"))
    )
    is_kept = F.col("won") & (F.col("pos") == 0)
    return members.select(
        F.col("col").alias("doc_id"),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256,
) -> DataFrame:
    """Return the rows that ``mark_copies`` keeps, preserving all input columns regardless of their names."""
    is_text = {name: name.lower() == text_col.lower() for name in docs.columns}
    # The text is shuffled as a separate column, so the row struct only stores a not-null flag for it.
    fields = [
        column(name).isNotNull().alias(name) if is_text[name] else column(name)
        for name in docs.columns
    ]
    unsalted, salted = _merge_salted_groups(
        docs, id_col, text_col, digest, F.struct(*fields).alias("row")
    )

    merged = _merge_duplicates(salted.where("won"), "digest")
    deduplicated = (
        unsalted.where("won")
        .select("row", "text")
        .union(merged.where("won").select("row", "text"))
    )
    row, text = F.col("row"), F.col("text")
    return deduplicated.select(
        [
            (F.when(row[name], text) if is_text[name] else row[name]).alias(name)
            for name in is_text
        ]
    )
