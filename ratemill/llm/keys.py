"""Cache-efficient sorting and lookup of the integer keys in a block."""

import numpy as np

_SLOTS_PER_KEY = 3


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by uint32 columns, most significant column first.

    Sorting values is much faster than an argsort, so the row index is packed into the low bits of
    each key, below as many columns as fit. Remaining columns are sorted in further passes.
    """
    n_rows = len(columns[0])
    remaining = list(columns)
    order = slice(None)
    indices = np.arange(n_rows)
    while remaining:
        keys = indices.astype(np.uint64)
        used_bits = n_rows.bit_length()
        while (
            remaining
            and used_bits + (bits := int(remaining[-1].max(initial=0)).bit_length())
            <= 64
        ):
            keys |= remaining.pop()[order].astype(np.uint64) << used_bits
            used_bits += bits
        keys.sort()
        keys &= (1 << n_rows.bit_length()) - 1
        permutation = keys.view(np.int64)
        order = permutation if isinstance(order, slice) else order.take(permutation)
    return order


class HashIndex:
    """Hash index over distinct, sorted keys that falls back to binary search on collisions."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.ascontiguousarray(keys)
        self._n_slots = _SLOTS_PER_KEY * len(keys)
        slots = self._slots(self._keys)
        indices = np.arange(len(keys), dtype=np.int32)
        self._table = np.zeros(self._n_slots, np.int32)
        self._table[slots] = indices
        self._lost = np.flatnonzero(self._table.take(slots) != indices)
        self._lost_keys = self._keys.take(self._lost)
        # The sign bit flags slots with a hash collision.
        self._table[slots.take(self._lost)] |= np.iinfo(np.int32).min

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys * np.uint64(0xD6E8FEB86659FD93)
        hashes >>= 32
        hashes *= self._n_slots
        hashes >>= 32
        return hashes.view(np.int64)

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an index and a found flag per query key. The index is valid only if found."""
        if not len(self._keys):
            return np.zeros(len(query_keys), np.int64), np.zeros(len(query_keys), bool)
        entries = self._table.take(self._slots(query_keys))
        indices = entries & np.int64(np.iinfo(np.int32).max)
        is_found = self._keys.take(indices) == query_keys
        collisions = np.flatnonzero((entries < 0) & ~is_found)
        collided_keys = query_keys[collisions]
        overflow_indices = np.searchsorted(self._lost_keys[:-1], collided_keys)
        indices[collisions], is_found[collisions] = (
            self._lost[overflow_indices],
            self._lost_keys[overflow_indices] == collided_keys,
        )
        return indices, is_found
