from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.parcels import (
    partition_by_shard,
    mix_hash64,
    pack_array,
    encode_varints,
    unpack_array,
    decode_varints,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_varints_round_trip_for_single_and_reordered_chunks(chunks):
    counts = np.array([count for chunk in chunks for count in chunk], np.int64)
    encoded = encode_varints(counts, np.cumsum([0, *map(len, chunks)]))
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(chunks))
    ] == chunks
    assert decode_varints(pa.chunked_array([encoded[1:], encoded[:1]])).tolist() == sum(
        chunks[1:] + chunks[:1], []
    )


def test_hashes_are_sharded_evenly_and_round_trip():
    hashes = np.sort(
        np.concatenate(
            [mix_hash64(np.arange(7000, dtype=np.uint64)), [np.uint64(2**64 - 1)]]
        )
    )
    shards, offsets = partition_by_shard(hashes, 7)
    assert shards.tolist() == list(range(7)) and np.ptp(np.diff(offsets)) < 200
    assert (unpack_array(pack_array(hashes, offsets), np.uint64) == hashes).all()
