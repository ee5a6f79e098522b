"""Exact top-k by inner product of sparse, non-negative vectors (Ding and Suel, 2011)."""

import numpy as np

from watchfloor.llm.batches import expand_ranges

_DIGITS = 9


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's max weight.

    The maxima give an upper bound on the scores in a block. Blocks are scored in descending order
    of upper bound until none can reach the current k-th best score. Storage is sparse: a term only
    uses space in the blocks that contain it.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_rows: int = 128,
    ):
        """Index the sparse matrix entries (``rows[i]``, ``terms[i]``) = ``weights[i]``."""
        self._block_rows = block_rows
        self._blocks = int(rows.max(initial=0)) // block_rows + 1
        cells = terms.astype(np.int64) * self._blocks + rows // block_rows
        order = np.argsort(cells, kind="stable")
        self._places = (rows % block_rows)[order]
        self._weights = weights[order]
        self._cells = cells[order]
        unique_cells, cell_starts = np.unique(self._cells, return_index=True)
        self._maxima = np.maximum.reduceat(self._weights, cell_starts)
        self._block_of_maximum = unique_cells % self._blocks
        self._offsets = unique_cells.searchsorted(
            np.arange(term_count + 1) * self._blocks
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k positive-scoring rows and their scores, breaking ties by lowest row."""
        term_idx, max_idx = expand_ranges(
            self._offsets[terms], self._offsets[terms + 1]
        )
        bounds = np.bincount(
            self._block_of_maximum[max_idx], self._maxima[max_idx] * weights[term_idx]
        )
        queue = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_blocks = 2
        while len(queue):
            new_rows, new_scores = self._score(queue[:n_blocks], terms, weights)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            queue = queue[n_blocks:]
            n_blocks = n_blocks * 4
            if len(rows) == k:
                queue = queue[bounds[queue] >= scores[-1] - 10.0**-_DIGITS]
        return rows, scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None].astype(np.int64) * self._blocks + blocks).ravel()
        cell_idx, postings = expand_ranges(
            *self._cells.searchsorted([cells, cells + 1])
        )
        term_idx, block_idx = np.divmod(cell_idx, len(blocks))
        scores = np.bincount(
            block_idx * self._block_rows + self._places[postings],
            self._weights[postings] * weights[term_idx],
        )
        block_idx, offsets = np.divmod(np.flatnonzero(scores), self._block_rows)
        return blocks[block_idx] * self._block_rows + offsets, scores[
            scores != 0
        ].round(_DIGITS)
