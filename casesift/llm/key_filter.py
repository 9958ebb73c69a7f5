"""A bounded-size, single-hash Bloom filter for key membership: false positives are possible, false negatives are not."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit cells. Once it is reached, more keys only raise the false positive rate.
MAX_CELLS = 1 << 22

# Gives a false positive rate of about 3% while the filter is below MAX_CELLS.
_KEYS_PER_CELL = 2


class KeyFilter:
    """A broadcast Bloom filter built from a DataFrame with about ``n_keys`` 64-bit hashes in its ``key`` column."""

    def __init__(self, keys: DataFrame, n_keys: int):
        cells = np.zeros(min(n_keys // _KEYS_PER_CELL + 1, MAX_CELLS), np.int64)
        cell_index = F.pmod(F.shiftright("key", 6), F.lit(len(cells)))
        bit_mask = F.expr("shiftleft(1L, int(key & 63))")
        nonzero_cells = (
            keys.groupBy(cell_index.alias("cell"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self._cells = keys.sparkSession.sparkContext.broadcast(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self._cells.value
        return (cells[(keys >> 6) % len(cells)] >> (keys & 63) & 1).astype(bool)
