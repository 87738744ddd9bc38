"""Vectorised word splitting and hashing for batches of texts, avoiding a Python loop over every word."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

from tillbook.llm.parcels import mix_hash64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Words are hashed eight bytes per pass. The few that exceed this length are cheaper to hash individually.
_LONG_WORD_BYTES = 32


def hash_words(
    texts: list[str], separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of the ASCII-lowercased words, and the offsets delimiting each text.

    ``separators`` must be ASCII characters and include the space.
    """
    encoded = [text.encode() for text in texts]
    data = b" ".join([b"", *encoded, b" " * 7]).translate(
        _build_translation_table(separators)
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (1 + np.flatnonzero(in_word[1:] != in_word[:-1])).reshape(-1, 2).T
    return hash_spans(data, starts, ends), np.searchsorted(
        starts, np.cumsum([0, *(len(t) + 1 for t in encoded)])
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each span of ``data``, which needs seven bytes of padding after the last span."""
    lengths = ends - starts
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, pending = mix_hash64(lengths.view(np.uint64)), slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        hashes[pending] = mix_hash64(
            hashes[pending] ^ (blocks[starts[pending] + offset] << excess_bits)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = [xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending]
    return hashes


@cache
def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()
