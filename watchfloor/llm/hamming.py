"""Multi-index search for all 64-bit fingerprints within a Hamming radius (Norouzi et al., 2012)."""

import numpy as np

from watchfloor.llm.batches import expand_ranges

_NUM_BLOCKS = 4


class HammingIndex:
    """An index that finds every fingerprint within Hamming distance ``radius`` of a query.

    Any match has at least one of its four 16-bit blocks within ``radius // 4`` of the query's. Each
    block is indexed under all values within that distance, so a search needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(2**16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            fingerprint_ids = (order // len(flip_masks)).astype(np.int32)
            self._tables.append((np.isin(values, keys), keys[order], fingerprint_ids))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the distinct (query index, fingerprint index) pairs within the radius."""
        pairs = []
        for block, (occupied, keys, fingerprint_ids) in zip(
            _blocks(queries), self._tables
        ):
            active_queries = np.flatnonzero(occupied.take(block))
            probe_keys = block[active_queries]
            probe_indices, entries = expand_ranges(
                keys.searchsorted(probe_keys), keys.searchsorted(probe_keys, "right")
            )
            query_ids = active_queries[probe_indices]
            hits = fingerprint_ids[entries]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[hits])
                <= self._radius
            )
            pairs.append(np.column_stack([query_ids[in_radius], hits[in_radius]]))
        hits = np.concatenate(pairs)
        return np.unique(hits, axis=0) if len(hits) else hits


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
