"""Top-k search over one index shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, VLDB 2007).

Each term's posting list is sorted by descending impact. Scoring a document reveals its position in every other list,
and a list's best position is the end of its contiguous prefix of seen positions. The sum of the impacts just after the
best positions is an upper bound on the score of any unseen document. This threshold falls faster than one based on the
last positions read, and direct access to the entries after a best position never reads a position twice.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np

from tillbook.llm.parcels import concat_ranges


class ImpactLists:
    """Impact-ordered posting lists, built from parallel arrays of term ids, document ids and positive impacts."""

    def __init__(
        self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, term_count: int
    ) -> None:
        sort_order = np.lexsort((-impacts, terms))
        terms = terms[sort_order]
        self._docs = docs[sort_order]
        self._impacts = impacts[sort_order]
        self._list_borders = np.searchsorted(terms, np.arange(term_count + 1))
        # Forward index for random access: each document's posting positions and their terms.
        self._positions = np.argsort(self._docs, kind="stable")
        self._terms = terms[self._positions]
        self._doc_borders = np.concatenate([[0], np.bincount(self._docs).cumsum()])

    def search(
        self, terms: np.ndarray, k: int, rivals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents evaluated for the distinct query ``terms``, and their scores.

        ``rivals`` holds scores found elsewhere, which count towards the top k. The result includes every document that
        reaches the k-th best score: the search stops only when the threshold is strictly below it, so the caller can
        break ties. The read depth grows by half each round to limit the number of rounds.
        """
        is_query_term = np.zeros(len(self._list_borders) - 1, bool)
        is_query_term[terms] = True
        cursors = self._list_borders[terms]
        ends = self._list_borders[terms + 1]
        seen_buffer = bytearray(len(self._docs) + 1)
        seen, depth = np.frombuffer(seen_buffer, bool), 1
        candidates = [self._docs[:0]]
        scores = [self._impacts[:0]]
        top_scores = np.sort(rivals)[-k:]
        while (has_next := cursors < ends).any():
            cursors, ends = cursors[has_next], ends[has_next]
            if len(top_scores) == k and self._impacts[cursors].sum() < top_scores[0]:
                break
            next_positions = concat_ranges(cursors, np.minimum(cursors + depth, ends))
            candidates.append(
                np.unique(self._docs[next_positions[~seen[next_positions]]])
            )
            scores.append(self._score(candidates[-1], is_query_term, seen))
            top_scores = np.sort(np.concatenate([top_scores, scores[-1]]))[-k:]
            cursors = np.fromiter(
                map(seen_buffer.find, repeat(0), cursors.tolist()), np.int64
            )
            depth += (depth + 1) // 2
        return np.concatenate(candidates), np.concatenate(scores)

    def _score(
        self, docs: np.ndarray, is_query_term: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score documents by random access, and mark their positions in the query terms' posting lists as seen."""
        starts = self._doc_borders[docs]
        entries = concat_ranges(starts, self._doc_borders[1:][docs])
        entries = entries[is_query_term.take(self._terms.take(entries))]
        positions = self._positions[entries]
        seen[positions] = True
        return np.add.reduceat(
            self._impacts[positions], np.searchsorted(entries, starts)
        )
