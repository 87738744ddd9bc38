from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    ascii_lower,
    assert_matches_duckdb,
    brute_force_components,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir
from tillbook.llm.bayes_minhash import ShingleSimilarity
from tillbook.llm.minhash_dedup import find_minhash_components
from tillbook.llm.queries import MINHASH_GROUPS_SQL, minhash_groups
from tillbook.llm.tasks import stored
from tillbook.llm.tiles import build_prefix_filter_tiles

SIMILARITY = ShingleSimilarity(shingle_words=3, threshold_percent=85)


def shingle_set(text, width):
    words = WORD.findall(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(rows, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in rows]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= similarity.threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    for index, component in brute_force_components(
        range(len(rows)), is_similar
    ).items():
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingle_sets[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "south")
    return " ".join(words)


def make_signature_pairs(num_shared, num_unique, num_pairs):
    """Return (hashes, offsets) for pairs of sets, in rows 2n and 2n + 1, with the given shared and unique counts."""
    values = np.random.default_rng(num_shared).integers(
        2**63, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    sets = np.stack(
        [values[:, : num_shared + num_unique], values[:, num_unique:]], axis=1
    )
    return sets.ravel(), np.arange(2 * num_pairs + 1) * (num_shared + num_unique)


def test_pruning_bounds_match_posterior_cutoff():
    similarities = (np.arange(400_000) + 0.5) / 400_000
    cutoff = SIMILARITY.miss_probability / 2 * 0.15 / len(SIMILARITY.bounds)

    def posterior(num_matches, num_compared):
        likelihood = similarities**num_matches * (1 - similarities) ** (
            num_compared - num_matches
        )
        return likelihood[similarities >= 0.85].sum() / likelihood.sum()

    assert all(
        posterior(bound - 1, n) < cutoff <= posterior(bound, n)
        for n, bound in SIMILARITY.bounds.items()
    )


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    similarity = ShingleSimilarity(3, 85, miss_probability=0.1)
    left_indices = np.arange(0, 8000, 2)
    signatures = similarity.signatures(*make_signature_pairs(170, 15, 4000))
    matches = signatures[left_indices] == signatures[left_indices + 1]
    candidates = left_indices[
        matches.reshape(4000, similarity.bands, -1).all(axis=2).any(axis=1)
    ]
    assert matches.mean() == pytest.approx(0.85, abs=0.003)
    assert matches.sum(axis=1).var() == pytest.approx(
        matches.shape[1] * 0.85 * 0.15, rel=0.1
    )
    assert (
        3600
        <= len(similarity.survivors(signatures, candidates, candidates + 1)[0])
        < 4000
    )


@pytest.mark.parametrize(
    ("common", "own", "survivors"), [(17, 1, 2000), (170, 15, 2000), (120, 40, 0)]
)
def test_keeps_similar_pairs_and_prunes_dissimilar_pairs(common, own, survivors):
    left_indices = np.arange(0, 4000, 2)
    signatures = SIMILARITY.signatures(*make_signature_pairs(common, own, 2000))
    assert (
        len(SIMILARITY.survivors(signatures, left_indices, left_indices + 1)[0])
        == survivors
    )


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SIMILARITY, 12_000), (ShingleSimilarity(), 500_000)],
)
def test_components_match_brute_force(spark, similarity, block_shingles):
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 200_000)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base_text, 4) for _ in range(12)]
    near_duplicates = [
        apply_random_edits(rng, rng.choice([base_text, *variants]), rng.randint(0, 3))
        for _ in range(150)
    ]
    # With three-word shingles, the first pair has a Jaccard similarity of exactly 0.85 and the second 0.84.
    boundary_texts = [
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in zip("aabb", (102, 87, 102, 86))
    ]
    texts = [
        *near_duplicates,
        *chain,
        *boundary_texts,
        long_text,
        apply_random_edits(rng, long_text, 50),
        "ONE",
        "two\twords",
        *[base_text.upper()] * 30,
    ]
    rows = [*zip(rng.sample(range(5000), len(texts)), texts), *EDGE_CASE_ROWS]
    expected = list(reference_components(rows, similarity))
    assert_rows_equal(
        find_minhash_components(
            make_documents_df(spark, rows), similarity, block_shingles
        ),
        expected,
    )


def test_prefix_filter_prunes_pairs_sharing_only_a_template(spark):
    rng = random.Random(0)
    template = generate_text(rng, 100)
    texts = [f"{template} {generate_text(rng, 14, 'south')}" for _ in range(3000)]
    rows = [(n, n, 1, text) for n, text in enumerate([*texts, f"{texts[0]} more"])]
    nodes_df = stored(
        spark.createDataFrame(rows, "node long, root long, weight long, text string")
    )
    tiles = build_prefix_filter_tiles(
        nodes_df, SIMILARITY.sets, SIMILARITY.threshold, block_weight=50
    ).collect()
    assert len(tiles) < len(texts)
    assert {row.tile for row in tiles if row.node == 0} & {
        row.tile for row in tiles if row.node == 3000
    }


def test_minhash_groups_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_duckdb(minhash_groups(spark, data_dir), MINHASH_GROUPS_SQL, data_dir)
