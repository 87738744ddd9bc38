from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    brute_force_components,
    make_documents_df,
    write_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows_equal
from tillbook.llm.queries import simhash_groups
from tillbook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    build_ring_chains,
)


def reference_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    base_text = generate_text(rng, 600)
    near_duplicates = [
        (2000 + n, f"{base_text} {generate_text(rng, rng.randint(1, 12))}")
        for n in range(60)
    ]
    return [
        *(row[:2] for row in load_sample_rows()),
        *near_duplicates,
        (3000, generate_text(rng, 70_000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Return the expected (fingerprint, connected component) for each row."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 2
    )
    return [(fingerprint, components[fingerprint]) for fingerprint in fingerprints]


def min_doc_id(rows, groups, component):
    return min(
        (
            row[0]
            for row, (_, row_component) in zip(rows, groups)
            if row_component == component and row[0] is not None
        ),
        default=None,
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_chains_accept_exactly_the_masks_within_hamming_distance(distance):
    bits = [1 << bit for bit in range(64)]
    xor_masks = np.array(
        [
            sum(flipped_bits)
            for count in range(min(distance + 2, 4))
            for flipped_bits in combinations(bits, count)
        ],
        np.uint64,
    )
    accepted = np.zeros(len(xor_masks), bool)
    for chain in build_ring_chains(distance):
        same_key = np.flatnonzero(xor_masks & np.uint64(chain.equal_bits) == 0)
        accepted[same_key[chain.within_budgets(xor_masks[same_key])]] = True
    assert (accepted == (np.bitwise_count(xor_masks) <= distance)).all()


def test_edges_preserve_connectivity_with_skewed_key(spark):
    rng = random.Random(1)
    fingerprints = {-(1 << 62) + rng.getrandbits(18) for _ in range(1500)} | {
        1 << bit for bit in range(0, 63, 7)
    }
    edge_rows = find_fingerprint_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        2,
    ).collect()
    edges = {frozenset(edge) for edge in edge_rows}
    expected = brute_force_components(
        fingerprints, lambda left, right: ((left ^ right) % 2**64).bit_count() <= 2
    )
    assert 100 < len(set(expected.values())) < 1000
    assert (
        brute_force_components(fingerprints, lambda *pair: frozenset(pair) in edges)
        == expected
    )


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, rows, groups):
    expected = [
        (row[0], f"{fingerprint:016x}", min_doc_id(rows, groups, component))
        for row, (fingerprint, component) in zip(rows, groups)
    ]
    assert max(len(component) for _, component in groups) > 10
    assert_rows_equal(simhash_groups(spark, write_documents(tmp_path, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, groups):
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [
            (min_doc_id(rows, groups, component),)
            for component in {row_component for _, row_component in groups}
        ],
    )
