"""Merge-on-read tables with one row per key, where the cost of an upsert is proportional to the batch size.

A merge writes its batch as the next numbered part, and reads deduplicate the parts by key. Every 16th part compacts
the previous 15, every 256th the previous 255, and so on. Each row is therefore rewritten only a logarithmic number of
times, and readers open few parts. Parts are nested one directory per hex digit of their number to keep listings short.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casesift.sources.paths import matching
from casesift.sources.tables import get_latest_version_path, table_exists, write_table

_DIGITS = 7
_DIGIT = "[0-9a-f]"
_PART_COLUMN = "_part"


def _get_active_parts(last_part: int) -> list[int]:
    """Return the parts that together cover all batches up to ``last_part``, newest first."""
    parts, span = [], 1
    while last_part:
        while last_part % (16 * span) == 0:
            span *= 16
        parts.append(last_part)
        last_part -= span
    return parts


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key.

    ``resolve`` must reduce rows to one per key, regardless of their order. By default, the latest batch's row is kept.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, a DataFrame of some of the key columns."""
        parts = _get_active_parts(self._last_part())
        df = (
            self._rows(parts)
            if among is None
            else self._rows(parts).join(among, among.columns, "left_semi")
        )
        return (self._resolved(df) if len(parts) > 1 else df).select(
            *self._fields().names
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch atomically."""
        part = self._last_part() + 1
        df = batch_df.to(self._fields()).withColumn(_PART_COLUMN, F.lit(part))
        if parts_to_compact := set(_get_active_parts(part - 1)) - set(
            _get_active_parts(part)
        ):
            df = df.unionByName(self._rows(parts_to_compact))
        write_table(
            self._resolved(df).withColumn(_PART_COLUMN, F.lit(part)), self._folder(part)
        )

    def superseded(self) -> list[str]:
        """Return the directories of parts that have been compacted into later ones and can be deleted."""
        last_part = self._last_part()
        part_dirs = matching(self.spark, self.path + f"/{_DIGIT}" * _DIGITS)
        dirs_by_part = {
            int("".join(part_dir.split("/")[-_DIGITS:]), 16): part_dir
            for part_dir in part_dirs
        }
        return [
            dirs_by_part[part]
            for part in sorted(dirs_by_part.keys() - _get_active_parts(last_part))
            if part < last_part
        ]

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, part: int) -> str:
        return "/".join([self.path, *f"{part:0{_DIGITS}x}"])

    def _last_part(self) -> int:
        """Return the number of the latest committed part. Only the most recently started part can be uncommitted."""
        digits = []
        for _ in range(_DIGITS):
            subdirs = matching(self.spark, "/".join([self.path, *digits, _DIGIT]))
            digits.append(subdirs[-1][-1] if subdirs else "0")
        last_started = int("".join(digits), 16)
        return (
            last_started
            if table_exists(self.spark, self._folder(last_started))
            else max(last_started - 1, 0)
        )

    def _rows(self, parts: Sequence[int] | set[int]) -> DataFrame:
        paths = [
            get_latest_version_path(self.spark, self._folder(part)) for part in parts
        ]
        return self.spark.read.schema(f"{self.schema}, {_PART_COLUMN} int").parquet(
            *paths
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        if self.resolve:
            return self.resolve(df)
        value_cols = [name for name in self._fields().names if name not in self.keys]
        latest = F.max(F.struct(_PART_COLUMN, *value_cols)).alias("_latest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
