"""A compressed set of text offsets supporting rank and select, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are chunked by all but their low 16 bits, and each chunk uses the smallest container type: an array when
boundaries are sparse, run-length encoding when nearly every character is a boundary, and a bitmap in between, as is
typical for prose. Select uses cumulative cardinalities to find the container with the n-th offset and delegates to it.
"""

from __future__ import annotations

import numpy as np

_CHUNK_SIZE = 1 << 16
_WORD_BITS = 64


class ArrayContainer:
    def __init__(self, mask: np.ndarray) -> None:
        self._values = np.flatnonzero(mask).astype(np.uint16)
        self.cardinality = len(self._values)

    def rank(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._values, values)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._values[ranks]


class BitmapContainer:
    def __init__(self, mask: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(mask, (0, _CHUNK_SIZE - len(mask))), bitorder="little"
        ).view("<u8")
        self._before = _prefix_sums(np.bitwise_count(self._words))
        self.cardinality = self._before[-1]

    def rank(self, values: np.ndarray) -> np.ndarray:
        word_indices, bit_indices = np.divmod(values, _WORD_BITS)
        lower_bits_mask = (np.uint64(1) << bit_indices.astype(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & lower_bits_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, _WORD_BITS)
        return _WORD_BITS * word_indices + np.argmax(
            bits.cumsum(axis=1) > (ranks - self._before[word_indices])[:, None], axis=1
        )


class RunContainer:
    def __init__(self, mask: np.ndarray) -> None:
        starts, ends = np.flatnonzero(_edges(mask)).reshape(-1, 2).T
        self._starts = starts.astype(np.uint16)
        self._before = _prefix_sums(ends - starts)
        self.cardinality = self._before[-1]

    def rank(self, values: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(self._starts[1:], values, "right")
        return (self._before[run_indices] + values - self._starts[run_indices]).clip(
            0, self._before[run_indices + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(self._before, ranks, "right") - 1
        return self._starts[run_indices] + (ranks - self._before[run_indices])


class BoundarySet:
    """The set of offsets at which ``mask`` is true."""

    def __init__(self, mask: np.ndarray) -> None:
        self.containers = [
            _build_smallest_container(mask[start : start + _CHUNK_SIZE])
            for start in range(0, len(mask), _CHUNK_SIZE)
        ]
        self._before = _prefix_sums(
            [container.cardinality for container in self.containers]
        )

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each offset."""
        chunk_ids, values = np.divmod(offsets, _CHUNK_SIZE)
        ranks = self._before[chunk_ids]
        for chunk_id in np.unique(chunk_ids):
            ranks[chunk_ids == chunk_id] += self.containers[chunk_id].rank(
                values[chunk_ids == chunk_id]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        chunk_ids = np.searchsorted(self._before, ranks, "right") - 1
        offsets = chunk_ids * _CHUNK_SIZE
        local_ranks = ranks - self._before[chunk_ids]
        for chunk_id in np.unique(chunk_ids):
            offsets[chunk_ids == chunk_id] += self.containers[chunk_id].select(
                local_ranks[chunk_ids == chunk_id]
            )
        return offsets


def _build_smallest_container(
    mask: np.ndarray,
) -> ArrayContainer | BitmapContainer | RunContainer:
    sizes = {
        ArrayContainer: 2 * np.count_nonzero(mask),
        BitmapContainer: _CHUNK_SIZE // 8,
        RunContainer: 2 * np.count_nonzero(_edges(mask)),
    }
    return min(sizes, key=sizes.get)(mask)


def _edges(mask: np.ndarray) -> np.ndarray:
    return np.diff(mask, prepend=False, append=False)


def _prefix_sums(counts) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
