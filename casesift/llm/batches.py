"""Apply vectorised functions to a DataFrame's text columns in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casesift.functions.columns import quoted

SLICE_BYTES = 4 << 20


def column(name: str) -> Column:
    return F.col(quoted(name))


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], source_col: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices, each with about ``SLICE_BYTES`` of a text or array column."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(_row_bytes(batch.column(source_col)))
        n_slices = max(round(cumulative_bytes[-1] / SLICE_BYTES), 1)
        boundaries = np.searchsorted(
            cumulative_bytes, cumulative_bytes[-1] * np.arange(1, n_slices) / n_slices
        )
        for start, stop in pairwise(sorted({0, *boundaries.tolist(), len(batch)})):
            yield batch.slice(start, stop - start)


def map_batches(
    frame: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, releasing the worker's unused Arrow memory after each partition."""

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(apply_and_release, schema)


def with_computed_columns_chunked(
    frame: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    added_ddl: str,
) -> DataFrame:
    """Like ``with_computed_columns``, but for large outputs: ``compute`` yields results for consecutive row chunks."""
    added_schema = StructType.fromDDL(added_ddl)
    added_types = to_arrow_schema(added_schema).types
    names = [name.lower() for name in frame.columns]
    source_idx = names.index(source_col.lower())
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in map(str.lower, added_schema.names)
    ]
    schema = StructType(
        [*(frame.schema[i] for i in passthrough_indices), *added_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_idx):
            for results in compute(batch.column(source_idx)):
                computed = list(map(pa.array, results, added_types))
                chunk = batch.slice(0, len(computed[0]))
                batch = batch.slice(len(computed[0]))
                yield pa.record_batch(
                    [*map(chunk.column, passthrough_indices), *computed], schema.names
                )

    # Pass columns by position, since Spark would parse a dot in a name as nested field access.
    return map_batches(
        frame.toDF(*[f"_{i}" for i in range(len(names))]), append_columns, schema
    )


def with_computed_columns(
    frame: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
) -> DataFrame:
    """Add the columns in the schema ``added_ddl`` by applying ``compute`` to slices of ``source_col``.

    Existing columns with the same names are replaced. No shuffle is needed.
    """
    return with_computed_columns_chunked(
        frame, source_col, lambda values: [compute(values)], added_ddl
    )


def with_text_columns(
    docs_df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
) -> DataFrame:
    """Apply ``with_computed_columns`` to a sanitised text column. ``compute`` receives nulls as empty strings."""
    sanitized_df = docs_df.withColumn(text_col, sanitize_utf8(text_col))
    return with_computed_columns(
        sanitized_df, text_col, lambda values: compute(values.fill_null("")), added_ddl
    )


class WorkerSingleton[T]:
    """An object built lazily from broadcast data, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *data: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
