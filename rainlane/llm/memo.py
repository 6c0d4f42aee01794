"""A bounded cache of per-word results that a worker reuses across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ArrowCache:
    """An LRU cache that evicts half its entries when its binary keys exceed ``max_bytes``.

    Arrow arrays store a word in a fraction of the memory that a dictionary would use.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 10 << 20):
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)
        self._ages = np.zeros(0, np.int32)

    def lookup(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for distinct ``keys``, calling ``compute`` on the cache misses."""
        key_idx = pc.index_in(self._keys, keys)
        slots = np.full(len(keys), -1)
        slots[key_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            key_idx.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses] = len(self._keys) + np.arange(len(misses))
            self._values = pa.concat_arrays([self._values, compute(keys.take(misses))])
            self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        self._ages = np.append(self._ages + 1, np.zeros(len(misses), np.int32))
        self._ages[slots] = 0
        values = self._values.take(slots)

        if self._keys.total_values_length > self._max_bytes:
            recent = np.sort(
                np.argsort(self._ages, kind="stable")[: len(self._ages) // 2]
            )
            self._keys, self._values = self._keys.take(recent), self._values.take(
                recent
            )
            self._ages = self._ages[recent]
        return values
