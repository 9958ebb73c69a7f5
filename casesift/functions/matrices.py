"""Moving between Arrow batches and NumPy matrices inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of double arrays as a matrix with a row for each; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"Every vector must have {width} elements")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_features_and_labels(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``features`` and ``label`` of rows to train on."""
    vectors = to_matrix(rows["features"], width)
    labels = rows["label"].to_numpy(zero_copy_only=False)
    if not (np.isfinite(vectors).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError("Training needs finite inputs and labels of 0 or 1")
    return vectors, labels


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with an array for each row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of exactly ``rows`` rows, but for the last."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        while count >= rows:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, rows)
            waiting = table.slice(rows).to_batches()
            count = count - rows
    if count:
        yield pa.Table.from_batches(waiting)


def from_bytes(cell: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    """The numbers packed in a binary cell, without copying them."""
    return np.frombuffer(cell.as_buffer(), dtype)


def find_runs(codes: np.ndarray) -> list[tuple[int, slice]]:
    """Each run of equal non-negative codes, as the code and the slice that holds it."""
    starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
    return [
        (int(codes[start]), slice(start, end))
        for start, end in zip(starts, [*starts[1:], len(codes)])
    ]
