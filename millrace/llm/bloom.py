"""Log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per key.

A count ``c`` is quantised to level ``1 + floor(log2 c)``, and the key is inserted once for each level
up to and including it. Lookups probe levels in ascending order until the first miss. A level is
therefore never underestimated, and the probability of overestimating by ``d`` decays exponentially in ``d``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import mix64

# BITS_PER_ENTRY and NUM_HASHES give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 10
NUM_HASHES = 5
MAX_LEVEL = 63


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to logarithmic levels. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels.astype(np.float64)) - 0.5, 0.0)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit hash. Keys are range-partitioned, so sorting by key also sorts by shard."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def _bit_index(
    entries: np.ndarray, hash_index: int, num_bits: np.ndarray | np.uint64
) -> np.ndarray:
    """Return each entry's bit index in ``[0, num_bits)`` for hash function ``hash_index``, using double hashing."""
    hashes = entries * np.uint64(1 + (hash_index << 32)) >> 32
    return (hashes * num_bits >> 32).view(np.int64)


def _entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys + np.uint64(level << 56))


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY
) -> bytes:
    """Build the packed bit array for a filter shard sized for the given distinct keys."""
    levels = quantise_counts(counts)
    bits = np.zeros((int(levels.sum()) * bits_per_entry // 64 + 1) * 64, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        entries = _entries(keys, level)
        for hash_index in range(NUM_HASHES):
            bits[_bit_index(entries, hash_index, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated filter shards. Shard ``i`` is ``data[offsets[i]:offsets[i + 1]]``, empty if it has no keys."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shard(cls, shard: bytes) -> LogFrequencyFilter:
        """Create a filter for querying the keys of a single shard."""
        return cls(np.frombuffer(shard, np.uint8), np.array([0, len(shard)]))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the quantised count of each key."""
        shard_ids = assign_shards(keys, len(self.offsets) - 1)
        bit_offsets = self.offsets[shard_ids] * 8
        shard_sizes = (np.diff(self.offsets)[shard_ids] * 8).view(np.uint64)
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.flatnonzero(shard_sizes)
        for level in range(1, MAX_LEVEL + 1):
            if not len(active_indices):
                break
            entries = _entries(keys[active_indices], level)
            active_offsets = bit_offsets[active_indices]
            active_sizes = shard_sizes[active_indices]
            found = np.ones(len(active_indices), np.uint8)
            for hash_index in range(NUM_HASHES):
                bit_indices = active_offsets + _bit_index(
                    entries, hash_index, active_sizes
                )
                found &= self.data.take(bit_indices >> 3) >> (
                    bit_indices.astype(np.uint8) & 7
                )
            active_indices = active_indices[np.flatnonzero(found)]
            levels[active_indices] = level
        return levels
