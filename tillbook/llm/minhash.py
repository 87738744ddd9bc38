"""Task-local MinHash signatures and exact Jaccard comparison over the character shingles of lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np

from tillbook.llm.parcels import (
    argsort_hashes,
    mix_hash64,
    sort_and_deduplicate_segments,
)

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity over shingles of ``shingle_chars`` characters. Lines are similar at or above ``threshold``.

    A shorter line is a single shingle. Lines are candidates if all ``rows`` MinHash values match in any of ``bands``.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 20
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Estimate the LSH recall at the given similarity: by default 99.8% at 0.8 and 99.99% at 0.85."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes of all lines and the offsets that delimit each line."""
        width = self.shingle_chars
        padded = [line.ljust(width, "\n") for line in lines]
        ends = np.fromiter(map(len, padded), np.int64).cumsum()
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        hashes = reduce(_update_hashes, _iter_window_words(code_points, width))
        within_line = np.ones(len(code_points), bool)
        within_line[ends[:, None] - np.arange(1, width)] = False
        offsets = np.concatenate(
            [[0], ends - (width - 1) * np.arange(1, len(ends) + 1)]
        )
        return hashes[within_line[: len(hashes)]], offsets

    def sets(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`shingles`, sorted and deduplicated within each line."""
        return sort_and_deduplicate_segments(*self.shingles(lines))

    def signatures(self, lines: list[str]) -> np.ndarray:
        """Compute each line's MinHash signature by one-permutation hashing with densification (Shrivastava, ICML 2017).

        Shingles are hashed into one bin per signature value, and each bin keeps its minimum. An empty bin copies the
        first non-empty bin in its own random probe order. This takes a single pass instead of one per value.
        """
        shingles, offsets = self.shingles(lines)
        size = self.bands * self.rows
        shingles *= _HASH_MULTIPLIER
        bin_indices = (
            (shingles >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        ).view(np.int64)
        bin_indices += np.repeat(np.arange(len(lines)) * size, np.diff(offsets))
        min_hashes = np.full(len(lines) * size, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, shingles)

        is_filled = (min_hashes != _EMPTY_BIN).reshape(-1, size)
        empty = np.flatnonzero(~is_filled)
        probe_offsets, weights = _densification_order(size)
        # Weights shrink by a factor of 4 per probe, so the exponent of their sum identifies the first non-empty bin.
        probes = (
            size - np.frexp((is_filled.astype(weights.dtype) @ weights).take(empty))[1]
        ) >> 1
        min_hashes[empty] = min_hashes.take(
            empty + probe_offsets.take((empty - empty // size * size) * size + probes)
        )
        return min_hashes.reshape(-1, size)

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """Return one 64-bit key per band for each line. Keys of different bands are independent."""
        multipliers = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        values = self.signatures(lines).reshape(-1, self.rows, self.bands)
        return mix_hash64(
            np.einsum("lrb,rb->lb", values, multipliers.reshape(self.rows, self.bands))
        )

    def spanning_links(
        self, lines: list[str], tiles: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, as pairs of line indices.

        ``tiles`` holds each line's zero-based tile id, and only lines in the same tile are compared (all, if omitted).
        Each tile builds one component at a time, and all tiles advance in lockstep. Each step compares one member with
        the unvisited lines, so near duplicates cost one comparison each.
        """
        tiles = np.zeros(len(lines), np.int64) if tiles is None else tiles
        sizes, shingle_ids, line_indices = _find_shared_shingles(
            *self.shingles(lines), tiles
        )
        starts = np.searchsorted(line_indices, np.arange(len(lines) + 1))
        # Skip lines that share too few of their shingles to reach the threshold.
        unvisited = np.diff(starts) / sizes >= self.threshold
        frontier = np.zeros(len(lines), bool)
        is_member_shingle = np.zeros(shingle_ids.max(initial=0) + 1, bool)
        unvisited_shingle_ids = shingle_ids
        while unvisited.any():
            member_by_tile = _select_next_members(tiles, unvisited, frontier)
            members = member_by_tile[member_by_tile < len(lines)]
            unvisited[members] = frontier[members] = False
            still_unvisited = unvisited.take(line_indices)
            unvisited_shingle_ids = unvisited_shingle_ids[still_unvisited]
            line_indices = line_indices[still_unvisited]

            member_shingles = np.concatenate(
                [
                    shingle_ids[start:end]
                    for start, end in zip(starts[members], starts[members + 1])
                ]
            )
            is_member_shingle[member_shingles] = True
            overlap = np.bincount(
                line_indices[is_member_shingle.take(unvisited_shingle_ids)],
                minlength=len(lines),
            )
            is_member_shingle[member_shingles] = False
            candidates = np.flatnonzero(unvisited)
            union = (
                sizes[candidates]
                + sizes[member_by_tile[tiles[candidates]]]
                - overlap[candidates]
            )
            matches = candidates[overlap[candidates] / union >= self.threshold]
            unvisited[matches], frontier[matches] = False, True
            yield from zip(member_by_tile[tiles[matches]].tolist(), matches.tolist())


def _iter_window_words(code_points: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield every sliding window of ``width`` code points as 64-bit words, each a view of four 16-bit halves.

    The upper halves come first and are skipped if all are zero, since leading zero words do not change a hash.
    """
    for halves in (
        (code_points >> 16, code_points) if code_points.max() >> 16 else (code_points,)
    ):
        padded = np.concatenate(
            [halves, np.zeros(3, halves.dtype)], dtype="<u2", casting="unsafe"
        )
        for start in range(0, width, 4):
            words = np.ndarray(
                len(code_points) - width + 1, "<u8", padded, 2 * start, strides=(2,)
            )
            yield (
                words
                if start + 4 <= width
                else words & np.uint64((1 << 16 * (width - start)) - 1)
            )


def _update_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIER
    hashes += words
    return hashes


def _find_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct shingle counts per line, and ids and line indices of shingles shared in a tile, in line order."""
    lengths = np.diff(offsets)
    line_indices = np.repeat(np.arange(len(tiles)), lengths)
    shingles = shingles * _HASH_MULTIPLIER
    shingles += np.repeat(mix_hash64(tiles.astype(np.uint64)), lengths)
    hash_order = argsort_hashes(shingles)
    shingles = shingles.take(hash_order)
    shingle_lines = line_indices.take(hash_order)
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_duplicate = (
        np.concatenate([[False], shingle_lines[1:] == shingle_lines[:-1]]) & ~is_new
    )

    ranks = np.cumsum(is_new)
    shingle_ids = np.empty(len(line_indices), np.int64)
    is_shared = np.zeros(ranks[-1] + 1, bool)
    is_shared[ranks.take(np.flatnonzero(~(is_new | is_duplicate)))] = True
    ranks[is_duplicate] = 0
    shingle_ids[hash_order] = ranks
    shared = is_shared.take(shingle_ids)
    return (
        lengths - np.bincount(shingle_lines[is_duplicate], minlength=len(tiles)),
        shingle_ids[shared],
        line_indices[shared],
    )


def _select_next_members(
    tiles: np.ndarray, unvisited: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Pick a frontier line per tile, else a line to start a new component, or ``len(tiles)`` if none is unvisited."""
    first_unvisited, first_frontier = np.full((2, tiles.max() + 1), len(tiles))
    np.minimum.at(first_unvisited, tiles[unvisited], np.flatnonzero(unvisited))
    np.minimum.at(first_frontier, tiles[frontier], np.flatnonzero(frontier))
    return np.where(
        np.maximum(first_unvisited, first_frontier) < len(tiles),
        first_frontier,
        first_unvisited,
    )


@cache
def _densification_order(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's probe offsets, and weights by (source bin, target bin) that are divided by 4 at each probe."""
    if size > 500:
        raise ValueError("bands times rows must not exceed 500")
    probe_order = np.argsort(
        mix_hash64(np.arange(1, size * size + 1, dtype=np.uint64)).reshape(size, size)
    )
    weights = 2.0 ** (size - 1 - 2 * np.argsort(probe_order).T)
    dtype = np.float32 if size < -np.finfo(np.float32).minexp else np.float64
    return probe_order - np.arange(size)[:, None], np.ascontiguousarray(weights, dtype)
