"""Exact top-k inner product search on sparse vectors with a block-max index (Ding and Suel, 2011).

Rows are grouped into blocks, and each term's postings into one run per block, stored with its
maximum weight. These maxima give an upper bound on the score of any row in a block. A search scores
blocks in descending order of upper bound and prunes those that cannot improve the current top k.
"""

from typing import NamedTuple

import numpy as np

from panelcast.llm.batches import concat_ranges

_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and row, with offsets to each term's runs and each run's postings."""

    term_starts: np.ndarray
    run_starts: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` top-scoring rows that share a query term, and their inner products.

        Ties are broken by the lowest row index.
        """
        n_runs = self.term_starts[terms + 1] - self.term_starts[terms]
        runs = concat_ranges(self.term_starts[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_rows, batch_scores = self._score(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort([rows, -scores])[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            if len(top_k) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
            batch_size *= 4
        return rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.run_starts[runs + 1] - self.run_starts[runs]
        postings = concat_ranges(self.run_starts[runs], sizes)
        rows, inverse = np.unique(self.rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, self.weights[postings] * np.repeat(query_weights, sizes)
        )


def build_index(
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    n_terms: int,
    block_size: int = 64,
) -> BlockMaxIndex:
    """Build a block-max index from the positive entries of a sparse matrix.

    Upper bounds are tight when similar rows are adjacent.
    """
    order = np.lexsort([rows, terms])
    rows = rows[order]
    terms = terms[order]
    weights = weights[order]
    blocks = rows // block_size
    starts = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1))
    return BlockMaxIndex(
        term_starts=np.searchsorted(terms[starts], np.arange(n_terms + 1)),
        run_starts=np.append(starts, len(rows)),
        run_blocks=blocks[starts],
        run_maxima=np.maximum.reduceat(weights, starts),
        rows=rows.astype(np.int32),
        weights=weights,
    )
