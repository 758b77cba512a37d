"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np
import pandas as pd

from clicktide.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    stable_argsort,
)

# Fixed-point scale. Impacts are rounded up to multiples of 1 / _RESOLUTION so sums are exact in any order.
_RESOLUTION = 2**20


class BlockMaxIndex:
    """An inverted index with postings sorted by term and document, storing the maximum impact of each block.

    A document is any unit of retrieval, with ids from 0. Each posting list ends with a zero-impact sentinel past the last id.
    """

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        term_ids, vocabulary = pd.factorize(terms)
        self.vocabulary = pd.Index(vocabulary)
        self.end = int(doc_ids.max(initial=-1)) + 1
        term_ids = np.append(term_ids, np.arange(len(vocabulary)))
        doc_ids = np.append(doc_ids, np.full(len(vocabulary), self.end))
        impacts = np.append(
            np.ceil(impacts * _RESOLUTION), np.zeros(len(vocabulary))
        ).astype(np.int64)

        keys = term_ids * (self.end + 1) + doc_ids
        order = stable_argsort(keys)
        self.keys = keys[order]
        self.units = doc_ids[order]
        self.impacts = impacts[order]
        term_ids = term_ids[order]
        self.list_starts = run_starts(term_ids)
        self.list_max = np.maximum.reduceat(self.impacts, self.list_starts)[term_ids]

        block_starts = np.flatnonzero(
            concat_ranges(0, np.bincount(term_ids)) % block_size == 0
        )
        block_last_indices = np.append(block_starts, len(keys))[1:] - 1
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_last_keys, self.block_last_units = (
            self.keys[block_last_indices],
            self.units[block_last_indices],
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, document ids and scores of all matches that reach a positive ``threshold``.

        Queries are given as parallel arrays of query ids and vocabulary term ids. A score is the sum of
        the document's impacts for the query's distinct terms.
        """
        min_score = max(int(threshold * _RESOLUTION), 1)
        cursors = distinct(query_ids << 32 | self.list_starts[term_ids])
        cursor_queries = cursors >> 32
        postings = cursors & (2**32 - 1)
        matches = [np.empty((3, 0), dtype=np.int64)]
        while len(postings):
            sort_keys = cursor_queries * (self.end + 1) + self.units[postings]
            order = stable_argsort(sort_keys)
            cursor_queries = cursor_queries[order]
            postings = postings[order]
            sort_keys = sort_keys[order]

            # A query's pivot is the first document where its lists' cumulative upper bound reaches the threshold.
            starts = run_starts(cursor_queries)
            ends = np.append(starts[1:], len(cursor_queries))
            cumulative_bounds = lengths_to_offsets(self.list_max[postings])
            pivots = (
                np.searchsorted(
                    cumulative_bounds, cumulative_bounds[starts] + min_score
                )
                - 1
            )
            starts, ends, pivots = (
                values[pivots < ends] for values in (starts, ends, pivots)
            )
            pivot_ends = np.searchsorted(sort_keys, sort_keys[pivots], side="right")
            pivot_docs = self.units[postings[pivots]]
            next_docs = np.where(
                pivot_ends < ends,
                self.units[postings[np.minimum(pivot_ends, ends - 1)]],
                self.end,
            )

            prefix = concat_ranges(starts, pivot_ends - starts)
            suffix = concat_ranges(pivot_ends, ends - pivot_ends)
            scores, advanced = self._pass_pivots(
                postings[prefix], pivot_ends - starts, pivot_docs, next_docs, min_score
            )
            postings[prefix] = advanced
            matches.append(
                np.stack([cursor_queries[starts], pivot_docs, scores])[
                    :, scores >= min_score
                ]
            )
            active = np.append(prefix[self.units[postings[prefix]] < self.end], suffix)
            cursor_queries = cursor_queries[active]
            postings = postings[active]
        query_ids, doc_ids, scores = np.concatenate(matches, axis=1)
        return query_ids, doc_ids, scores / _RESOLUTION

    def _pass_pivots(
        self,
        postings: np.ndarray,
        counts: np.ndarray,
        pivot_docs: np.ndarray,
        next_docs: np.ndarray,
        min_score: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the pivots that pass the block-max check, then advance cursors past the pivots or pruned blocks."""
        group_ids = lengths_to_segment_ids(counts)
        starts = lengths_to_offsets(counts)[:-1]
        base_keys = self.keys[postings] - self.units[postings]
        pivot_keys = base_keys + pivot_docs[group_ids]
        blocks = np.searchsorted(self.block_last_keys, pivot_keys)
        can_match = np.add.reduceat(self.block_max[blocks], starts) >= min_score

        candidates = np.flatnonzero(can_match[group_ids])
        positions = np.searchsorted(self.keys, pivot_keys[candidates])
        impacts = self.impacts[positions] * (
            self.keys[positions] == pivot_keys[candidates]
        )
        scores = np.bincount(group_ids[candidates], impacts, len(counts)).astype(
            np.int64
        )

        skip_to = np.minimum(
            np.minimum.reduceat(self.block_last_units[blocks], starts) + 1, next_docs
        )
        return scores, np.searchsorted(
            self.keys,
            base_keys + np.where(can_match, pivot_docs + 1, skip_to)[group_ids],
        )
