from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    brute_force_components,
    make_documents_df,
    write_documents,
    generate_text,
)
from tests.support import assert_rows_equal
from tillbook.llm import line_dedup
from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.minhash import LineSimilarity
from tillbook.llm.queries import deduplicated_lines


@cache
def shingles(line):
    return frozenset(line[start : start + 8] for start in range(max(len(line) - 7, 1)))


def jaccard(this, that):
    return len(shingles(this) & shingles(that)) / len(shingles(this) | shingles(that))


def alike(this, that):
    return jaccard(this, that) >= 0.8


def apply_random_edits(rng, line, num_edits):
    for position in rng.sample(range(len(line)), num_edits):
        line = f"{line[:position]}{rng.choice('XYZ')}{line[position + 1 :]}"
    return line


def reference_line_dedup(rows):
    components = brute_force_components(
        {line for _, text in rows for line in (text or "").split("\n")}, alike
    )
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        for line in (text or "").split("\n"):
            if components[line] not in seen or not WORD.search(line):
                retained_lines.append(line)
            seen.add(components[line])
        deduped_texts[doc_id, text] = text and "\n".join(retained_lines)
    return [(doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows]


def test_lsh_bands_have_high_recall_at_threshold_and_no_unrelated_collisions():
    rng = random.Random(0)
    similarity = LineSimilarity()
    lines = [generate_text(rng, 60)[:300] for _ in range(1500)]
    pairs = [
        (line, edited)
        for line in lines
        if 0.8 <= jaccard(line, edited := apply_random_edits(rng, line, 4)) < 0.83
    ]
    left_keys, right_keys = (similarity.band_keys(side) for side in zip(*pairs))
    assert (
        len(pairs) > 1000
        and (left_keys == right_keys).any(axis=1).mean() > 0.99
        and similarity.recall(0.8) > 0.997
    )
    assert len(np.unique(left_keys)) == left_keys.size


def test_spanning_links_meet_threshold_and_match_brute_force_components():
    rng = random.Random(1)
    originals = [generate_text(rng, num_words) for num_words in (3, 12, 30, 60)]
    lines = sorted(
        {
            apply_random_edits(rng, line, rng.randint(0, 5))
            for line in originals
            for _ in range(40)
        }
        | {"a", "ab", "😀"}
    )
    edges = {
        frozenset((lines[src], lines[dst]))
        for src, dst in LineSimilarity().spanning_links(lines)
    }
    expected = brute_force_components(lines, alike)
    assert all(alike(*edge) for edge in edges) and len(edges) == len(lines) - len(
        set(expected.values())
    )
    assert (
        brute_force_components(lines, lambda *pair: frozenset(pair) in edges)
        == expected
    )


def test_batched_tiles_are_clustered_independently():
    rng = random.Random(4)
    originals = [generate_text(rng, num_words) for num_words in (4, 15, 40)] + [
        "tick tock " * 9
    ]
    tiles = [
        sorted(
            {
                apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
                for _ in range(size)
            }
        )
        for size in (1, 2, 2, 40, 3, 1, 9, 25, 2)
    ]
    lines = sum(tiles, [])
    tile_ids = np.repeat(np.arange(len(tiles)), [len(tile) for tile in tiles])
    edges = list(LineSimilarity().spanning_links(lines, tile_ids))
    assert edges and all(tile_ids[src] == tile_ids[dst] for src, dst in edges)
    for tile_id, tile in enumerate(tiles):
        tile_edges = {
            frozenset((lines[src], lines[dst]))
            for src, dst in edges
            if tile_ids[src] == tile_id
        }
        assert brute_force_components(
            tile, lambda *pair: frozenset(pair) in tile_edges
        ) == brute_force_components(tile, alike)


@pytest.mark.parametrize("width", [1, 3, 4, 5, 8, 11])
def test_shingle_hashes_are_unique_and_stable_across_batches(width):
    rng, similarity, pairs = (
        random.Random(width),
        LineSimilarity(shingle_chars=width),
        set(),
    )
    # The last two code points share the same lower 16 bits.
    lines = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "aaaabbbbя\0", "aaaabbbb\uf600\U0001f600")
    ]
    for batch in (lines[:1], lines[:2], lines):
        windows = [
            line[start : start + width]
            for line in batch
            for start in range(len(line) - width + 1)
        ]
        pairs |= set(zip(windows, similarity.shingles(batch)[0].tolist(), strict=True))
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_similarity_threshold_is_inclusive():
    assert jaccard("abcdefghijk", "abcdefghijkl") == 0.8
    assert list(
        LineSimilarity().spanning_links(["abcdefghijk", "abcdefghijkl", "abcdefghij"])
    ) == [(0, 1)]


@pytest.mark.parametrize(
    ("bands", "block_chars"), [((24, 3), 500_000), ((24, 3), 3000), ((), 3000)]
)
def test_keeps_one_line_per_component_with_or_without_bucket_splitting(
    spark, bands, block_chars
):
    rng = random.Random(2)
    base_line = generate_text(rng, 50)
    footer = "all rights reserved"
    edit_chain = [generate_text(rng, 40)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    lines = [
        *edit_chain,
        *(apply_random_edits(rng, base_line, rng.randint(1, 7)) for _ in range(120)),
        *(generate_text(rng, 9) for _ in range(100)),
    ]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join([*lines[doc_id::60], "", footer, " ", footer]))
        for doc_id in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (70, footer),
        (71, "same\n" * 30_000),
        (72, generate_text(rng, 20_000)),
    ]

    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_duplicate_lines(
        docs_df, LineSimilarity(0.8, 8, *bands), block_chars
    )
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text), "places")
        for doc_id, text in reference_line_dedup(rows)
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_chars", "places"), expected
    )


def test_candidate_count_scales_linearly_with_templated_lines(spark, monkeypatch):
    def spy_verified_links(tiles_df, *args):
        candidate_counts[-1] += tiles_df.count()
        return original_verified_links(tiles_df, *args)

    candidate_counts = []
    original_verified_links = line_dedup._verified_links
    rng = random.Random(5)
    monkeypatch.setattr(line_dedup, "_verified_links", spy_verified_links)
    # Shipping notice template, filled with synthetic order numbers.
    template = "Your order {:012d} has left our warehouse and should reach you within three working days from now."
    for num_rows in (10_000, 20_000):
        candidate_counts.append(0)
        rows = [
            (doc_id, template.format(rng.randrange(10**12)))
            for doc_id in range(num_rows)
        ]
        deduped_df = drop_duplicate_lines(
            make_documents_df(spark, [*rows, (num_rows, rows[0][1] + "!")])
        )
        assert_rows_equal(
            deduped_df.filter(f"doc_id IN (0, {num_rows})").select("text"),
            [rows[0][1:], ("",)],
        )
    assert candidate_counts[1] < 2.3 * candidate_counts[0]


def test_query_reports_dropped_line_indices(spark, tmp_path):
    line = generate_text(random.Random(3), 40)
    rows = [
        (2, f"own\n{line}!\nshared\nown"),
        (1, f"shared\n{line}"),
        (3, None),
        (4, ""),
    ]
    expected = [(1, [], rows[1][1]), (2, [1, 2, 3], "own"), (3, [], None), (4, [], "")]
    assert_rows_equal(
        deduplicated_lines(spark, write_documents(tmp_path, rows)), expected
    )
