"""Sets of tables that are bucketed and sorted by the same key, so that joins on that key need no shuffle.

Spark keeps bucketing metadata in its catalog, which other sessions may not share, so each set has its own manifest,
the ``layout`` table. The manifest is written last, so a rerun replaces all tables atomically. Appended rows are
written as a new part of their table, with the same bucketing.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casesift.functions.columns import quoted
from casesift.operators.frames import create_local_df
from casesift.sources.paths import qualify_path
from casesift.sources.tables import read_table, write_table

MOST_PARTS_OF_A_TABLE = 32

_MANIFEST_SCHEMA = "name string, folder string, schema string, key string, buckets int"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table leaves its files in place."""
    name = f"casesift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _write_part(
    df: DataFrame, path: str, name: str, key: str, num_buckets: int
) -> tuple:
    """Write ``df`` to a new part directory of the table, and return its manifest entry."""
    spark = df.sparkSession
    part_dir = f"{name}/{uuid.uuid4().hex}"
    # Repartitioning and bucketing use the same hash, so each bucket is written as one file.
    writer = (
        df.repartition(num_buckets, quoted(key))
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temp_table_name(spark) as temp_table:
        writer.saveAsTable(
            temp_table, format="parquet", path=qualify_path(spark, f"{path}/{part_dir}")
        )
    return name, part_dir, df.schema.toNullable().toDDL(), key, num_buckets


def _read_manifest(spark: SparkSession, path: str) -> list[Row]:
    """At most ``MOST_PARTS_OF_A_TABLE`` rows for each table."""
    return read_table(spark, f"{path}/layout").collect()


def write_bucketed(
    tables: Mapping[str, DataFrame], path: str, key: str, num_buckets: int
) -> None:
    """Create or replace the table set at ``path``. Each bucket is one task in later joins, so size them accordingly."""
    if num_buckets < 1:
        raise ValueError("There must be at least one bucket")
    manifest = [
        _write_part(df, path, name, key, num_buckets) for name, df in tables.items()
    ]
    write_table(
        create_local_df(
            next(iter(tables.values())).sparkSession, manifest, _MANIFEST_SCHEMA
        ),
        f"{path}/layout",
    )


def append_bucketed(df: DataFrame, path: str, name: str) -> None:
    """Atomically append ``df`` to one table of the set at ``path``, casting it to the table's schema.

    Only the new rows are written, unless the table already has ``MOST_PARTS_OF_A_TABLE`` parts and is compacted to one.
    """
    spark = df.sparkSession
    manifest, existing_df = (
        _read_manifest(spark, path),
        read_bucketed(spark, path)[name],
    )
    table_parts = [part for part in manifest if part.name == name]
    # A key of a different type would hash to different buckets.
    df = df.select(
        [
            F.col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in existing_df.schema
        ]
    )
    if len(table_parts) >= MOST_PARTS_OF_A_TABLE:
        df, manifest = existing_df.union(df), [
            part for part in manifest if part.name != name
        ]
    manifest.append(
        _write_part(df, path, name, table_parts[0].key, table_parts[0].buckets)
    )
    write_table(create_local_df(spark, manifest, _MANIFEST_SCHEMA), f"{path}/layout")


def read_bucketed(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return the current tables of the set at ``path`` by name, with their bucketing visible to the optimiser."""
    parts_by_table, tables = defaultdict(list), {}
    for name, part_dir, *table_spec in _read_manifest(spark, path):
        parts_by_table[name, *table_spec].append(posixpath.basename(part_dir))
    for (name, schema, key, num_buckets), parts in parts_by_table.items():
        # Read all parts in one scan. Spark 4.1 can plan a union of them as bucketed but execute it as unbucketed.
        location = f"{path}/{name}/{{{','.join(parts)}}}"
        bucket_clause = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {num_buckets} BUCKETS"
        with _temp_table_name(spark) as temp_table:
            ddl = f"CREATE TABLE {temp_table} ({schema}) USING parquet {bucket_clause} LOCATION :folder"
            spark.sql(ddl, {"folder": qualify_path(spark, location)})
            tables[name] = spark.table(temp_table)
    return tables
