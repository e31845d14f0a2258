"""Hash-based factorization of 64-bit values within a task, without sorting."""

import numpy as np
import pandas as pd

# Fibonacci hashing: 2**64 divided by the golden ratio. The top bits of the product depend on all input bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def factorize(values: np.ndarray, size_hint: int) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning each value's integer code and the index of one occurrence per code.

    Most values get their code from a hash table slot, and collisions fall back to `pd.factorize`.
    `size_hint`, the estimated number of distinct values, therefore only affects performance.
    """
    bits = size_hint.bit_length() + 1
    slots = values.view(np.uint64) * _HASH_MULTIPLIER
    slots >>= 64 - bits
    slots = slots.view(np.int64)
    table = np.full(2**bits, -1, np.int32)
    table[slots] = np.arange(len(values), dtype=np.int32)
    occupied_slots = np.flatnonzero(table >= 0)
    unique_indices = table[occupied_slots]
    table[occupied_slots] = np.arange(len(occupied_slots), dtype=np.int32)
    codes = slots
    codes[:] = table.take(slots)

    collisions = np.flatnonzero(values.take(unique_indices).take(codes) != values)
    collision_codes, collision_uniques = pd.factorize(values[collisions])
    collision_codes += len(unique_indices)
    unique_indices = np.concatenate(
        [unique_indices, np.empty(len(collision_uniques), np.int64)]
    )
    codes[collisions], unique_indices[collision_codes] = collision_codes, collisions
    return codes, unique_indices
