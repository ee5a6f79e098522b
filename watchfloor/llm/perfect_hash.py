"""A shard of a static map from 128-bit hashes to counts, using under 13 bytes per entry.

The minimal perfect hash is a cascade of bit arrays (Limasset et al., 2017): each key is assigned to
the first level where it has no collision, and the rank of its bit is its slot. Keys are not
stored; a 64-bit fingerprint in each slot is used to check membership.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from watchfloor.llm.batches import sizes_to_offsets

_ARRAY_DTYPES = {
    "levels": np.int64,
    "bits": np.uint64,
    "ranks": np.uint32,
    "fingerprints": np.uint64,
    "counts": np.uint32,
}
SHARD_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
SHARD_BYTES_SQL = " + ".join(f"length({name})" for name in _ARRAY_DTYPES)
_BITS_PER_KEY = 2
_ONE = np.uint64(1)


@dataclass(frozen=True)
class CountShard:
    """A static map from keys (rows of two uint64 values) to counts, which saturate at 2**32 - 1."""

    levels: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountShard":
        """Build a shard from ``keys`` and their ``counts``. Keys must be distinct."""
        levels, pending = [], keys
        while len(pending):
            size = -(-len(pending) * _BITS_PER_KEY // 64) * 64
            positions = _places(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        shard = cls(
            levels=np.array([len(level) for level in levels], np.int64),
            bits=bits,
            ranks=sizes_to_offsets(np.bitwise_count(bits)).astype(np.uint32),
            fingerprints=np.zeros(len(keys), np.uint64),
            counts=np.zeros(len(keys), np.uint32),
        )
        slots = shard.slots(keys)
        shard.fingerprints[slots] = keys[:, 1]
        shard.counts[slots] = np.minimum(counts, 2**32 - 1)
        return shard

    @classmethod
    def from_row(cls, row: dict) -> "CountShard":
        """Deserialize a shard from a row with the columns in ``SHARD_SCHEMA``."""
        return cls(
            **{
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            }
        )

    def to_columns(self) -> dict[str, pa.Array]:
        """Serialize the shard as a single row with the columns in ``SHARD_SCHEMA``."""
        return {name: pa.array([array.tobytes()]) for name, array in vars(self).items()}

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the unique slot of each member key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(sizes_to_offsets(self.levels), self.levels)
        ):
            word_idx, bit_idx = np.divmod(
                start + _places(keys[pending], level, size), 64
            )
            bit_mask = _ONE << bit_idx.astype(np.uint64)
            is_set = (self.bits[word_idx] & bit_mask) != 0
            rank = self.ranks[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit_mask - _ONE)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 for keys not in the shard."""
        slots = self.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(slots >= 0)
        members = candidates[
            self.fingerprints[slots[candidates]] == keys[candidates, 1]
        ]
        counts[members] = self.counts[slots[members]]
        return counts


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for key_half in (keys[:, 0], keys[:, 1], keys[:, 0]):
        hashes = (hashes ^ key_half) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return (hashes % np.uint64(size)).astype(np.int64)
