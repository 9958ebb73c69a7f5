"""Storage for arrays that a task scans repeatedly, with spilling to disk."""

import os
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np


class SpillableArrayStore:
    """Stores tuples of arrays in memory up to ``max_bytes`` and spills the rest to a temporary file on the executor.

    Iteration is in key order, or in insertion order if no keys were given.
    """

    def __init__(self, max_bytes: int = 0):
        self._room = max_bytes
        self._places = {}
        self._file = None

    def add(self, arrays: tuple, key: object = None) -> None:
        key = len(self._places) if key is None else key
        n_bytes = sum(np.asarray(array).nbytes for array in arrays)
        if n_bytes <= self._room:
            # Copy the arrays, since a view would keep its entire source batch in memory.
            self._places[key], self._room = (
                tuple(map(np.array, arrays)),
                self._room - n_bytes,
            )
            return
        if not self._file:
            self._file = tempfile.TemporaryFile(
                dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            )
        self._places[key] = self._file.seek(0, os.SEEK_END)
        pickle.dump(tuple(arrays), self._file, pickle.HIGHEST_PROTOCOL)

    def __iter__(self) -> Iterator[tuple]:
        for key in sorted(self._places):
            if isinstance(arrays_or_offset := self._places[key], tuple):
                yield arrays_or_offset
            else:
                self._file.seek(arrays_or_offset)
                yield pickle.load(self._file)

    def __del__(self) -> None:
        if self._file:
            self._file.close()
