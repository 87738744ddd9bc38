"""Executor-side operations on word shingles: MinHash signatures, candidate pruning and exact Jaccard verification.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures are compared one batch of values at a
time, and the pair is pruned as soon as the posterior probability that it meets the threshold is too low. Clearly
dissimilar pairs therefore cost one batch, and texts are needed only for the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from tillbook.llm.parcels import (
    mix_hash64,
    sort_and_deduplicate_segments,
    concat_ranges,
)
from tillbook.llm.words import hash_words

# Shingles are hashed in batches of this size so that they stay in the CPU cache across all hash functions.
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches documents whose ``shingle_words``-word shingle sets reach a Jaccard similarity of ``threshold_percent``.

    The false negative probability is at most ``miss_probability``. Half of that budget sets the number of LSH bands, of
    ``rows`` MinHash values each, and the other half sets the pruning bounds applied after each ``batch`` of values.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    miss_probability: float = 1e-6
    rows: int = 8
    batch: int = 32

    def __post_init__(self) -> None:
        if not (50 <= self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold_percent must be from 50 to 99, and miss_probability between 0 and 1"
            )

    @property
    def threshold(self) -> float:
        return self.threshold_percent / 100

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.rows))
        )

    @cached_property
    def bounds(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared after each batch.

        Under a uniform prior, the probability that a pair with m matches among n values has similarity at least t is
        P(Binomial(n + 1, t) <= m). A pair with true similarity t has that few matches at most 1 / (1 - t) times as
        often, so the posterior cutoff bounds the false negative rate across all batches.
        """
        num_hashes = self.bands * self.rows
        threshold = self.threshold
        batch_ends = [*range(self.batch, num_hashes, self.batch), num_hashes]
        cutoff = self.miss_probability / 2 * (1 - threshold) / len(batch_ends)
        return {
            n: sum(
                posterior < cutoff
                for posterior in accumulate(_binomial_pmf(n + 1, threshold))
            )
            for n in batch_ends
        }

    def sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the per-text offsets."""
        word_hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
        starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
        window_hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            window_hashes = (
                mix_hash64(window_hashes)
                + word_hashes[shift : shift + len(window_hashes)]
            )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return sort_and_deduplicate_segments(
            window_hashes[concat_ranges(starts, starts + counts)],
            np.concatenate([[0], counts.cumsum()]),
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 8-bit MinHash values per shingle set, with zeros for an empty set.

        Hash collisions only make a pair look more similar, so they do not reduce recall.
        """
        multipliers = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
        for indices in filter(
            len,
            np.split(
                non_empty,
                1 + np.flatnonzero(np.diff(offsets[non_empty] // _SHINGLES_PER_BATCH)),
            ),
        ):
            values, starts = (
                shingles[offsets[indices[0]] : offsets[indices[-1] + 1]].astype(
                    np.uint32
                ),
                offsets[indices],
            )
            hashed, starts = np.empty_like(values), starts - starts[0]
            batch_minima = [
                np.minimum.reduceat(np.multiply(values, multiplier, out=hashed), starts)
                for multiplier in multipliers
            ]
            min_hashes[indices] = np.transpose(batch_minima)
        return mix_hash64(min_hashes).astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that remain after pruning, as row indices into ``signatures``."""
        matches = np.zeros(len(left), np.int64)
        for start, end in pairwise([0, *self.bounds]):
            values = np.ascontiguousarray(signatures[:, start:end])
            matches += np.count_nonzero(
                values.take(left, axis=0) == values.take(right, axis=0), axis=1
            )
            meets_bound = matches >= self.bounds[end]
            left = left[meets_bound]
            right = right[meets_bound]
            matches = matches[meets_bound]
            if not len(left):
                break
        return left, right

    def spanning_links(
        self, texts: list[str], is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield text index pairs that form a spanning forest of the candidate pairs meeting the similarity threshold.

        Connected components are built one at a time by breadth-first search. Each member is compared only with
        unvisited texts, so near-duplicates cost one comparison each.
        """
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        unvisited = np.ones(len(texts), bool)
        while unvisited.any():
            component = [unvisited.argmax()]
            unvisited[component] = False
            for member in component:
                candidates = np.flatnonzero(unvisited & is_candidate[member])
                if not len(candidates):
                    continue
                member_shingles = shingles[offsets[member] : offsets[member + 1]]
                candidate_shingles = shingles[
                    concat_ranges(offsets[candidates], offsets[candidates + 1])
                ]
                is_shared = (
                    member_shingles[
                        np.searchsorted(member_shingles[:-1], candidate_shingles)
                    ]
                    == candidate_shingles
                )
                overlap = np.add.reduceat(
                    is_shared,
                    sizes[candidates].cumsum() - sizes[candidates],
                    dtype=np.int64,
                )
                neighbours = candidates[
                    100 * overlap
                    >= self.threshold_percent
                    * (len(member_shingles) + sizes[candidates] - overlap)
                ]
                unvisited[neighbours] = False
                component.extend(neighbours)
                yield from ((member, neighbour) for neighbour in neighbours)


def _binomial_pmf(trials: int, probability: float) -> Iterator[float]:
    for successes in range(trials + 1):
        sequence_log_prob = successes * math.log(probability) + (
            trials - successes
        ) * math.log1p(-probability)
        yield math.exp(math.log(math.comb(trials, successes)) + sequence_log_prob)
