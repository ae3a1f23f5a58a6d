"""A minimal perfect hash of 128-bit keys (Limasset et al., 2017), using about four bits per key.

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and
the rest are rehashed into a smaller array. A key's slot is the number of set bits before its own.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import splitmix64, lengths_to_offsets


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels as 64-bit ``words``, with their sizes in bits in ``levels``."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps distinct ``keys``, given as uint64 pairs, onto 0 to n - 1."""
        bit_arrays = []
        while len(keys):
            num_bits = 64 * -(-len(keys) // 32)
            positions = _hash_positions(keys, len(bit_arrays), num_bits)
            bit_arrays.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~bit_arrays[-1][positions]]
        words = np.packbits(np.concatenate(bit_arrays), bitorder="little").view("<u8")
        return cls(words, np.array([len(bit_array) for bit_array in bit_arrays]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (offset, num_bits) in enumerate(
            zip(lengths_to_offsets(self.levels), self.levels.tolist())
        ):
            word, bit = np.divmod(
                offset + _hash_positions(keys[unresolved], level, num_bits), 64
            )
            prefix_bits = self.words[word] << (63 - bit).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64))


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % num_bits).view(
        np.int64
    )
