from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents,
    generate_text,
    load_sample_rows,
    tokenizer_path,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm.packing import pack_pieces, assemble_sequences, tokenize_and_chunk
from tillbook.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from tillbook.llm.queries import WORD_TOKENIZER, packed_pieces


def min_sequence_count(lengths, capacity):
    @cache
    def min_bins(num_placed, free_spaces):
        if num_placed == len(lengths):
            return len(free_spaces)
        next_states = [
            (*free_spaces[:i], free - lengths[num_placed], *free_spaces[i + 1 :])
            for i, free in enumerate((*free_spaces, capacity))
        ]
        return min(
            min_bins(num_placed + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return min_bins(0, ())


def count_pieces_by_length(plan):
    return sum(
        (
            Counter({length: per_sequence * count})
            for pattern, count in plan
            for length, per_sequence in pattern
        ),
        Counter(),
    )


def assert_contiguous(placements, capacity):
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        by_sequence[sequence_id].append((offset, length))
    for spans in by_sequence.values():
        *offsets, total = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == offsets and total <= capacity
    assert list(by_sequence) == list(range(len(by_sequence)))
    return len(by_sequence)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(1, 40) | st.integers(9, 21), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remainder = reduce_by_dominance(Counter(lengths), 40)
    assert count_pieces_by_length(fixed) + Counter(remainder) == Counter(lengths)
    remaining_lengths = list(Counter(remainder).elements())
    assert sum(count for _, count in fixed) + min_sequence_count(
        remaining_lengths, 40
    ) == min_sequence_count(lengths, 40)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remainder = reduce_by_dominance({95: 2, 70: 1, 30: 2, 50: 1, 19: 1}, 100)
    assert (fixed, remainder) == (
        [(((95, 1),), 2), (((70, 1), (30, 1)), 1), (((50, 1), (30, 1), (19, 1)), 1)],
        {},
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    plan = best_fit_decreasing(Counter(lengths), 20)
    assert count_pieces_by_length(plan) == Counter(lengths)
    assert sorted(
        sum(map(math.prod, pattern)) for pattern, count in plan for _ in range(count)
    ) == sorted(loads)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {
        length: int(1e8 * math.exp(-length / 500)) + length for length in range(1, 2049)
    }
    plan = plan_sequences(histogram, 2048)
    assert len(plan) < 10_000 and count_pieces_by_length(plan) == histogram
    assert sum(count for _, count in plan) * 2048 < 1.001 * sum(
        map(math.prod, histogram.items())
    )


def test_packed_pieces_match_reference_tokenizer_and_are_densely_packed(
    spark, tmp_path
):
    rows = [
        *load_sample_rows(),
        *EDGE_CASE_ROWS,
        (8000, generate_text(random.Random(0), 30_000)),
        (8001, "a " * 2047),
        (8002, "a " * 2048),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_TOKENIZER)))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := ids[start : start + 2048]),
                    zlib.crc32(chunk.tobytes()),
                )
            )
    actual = packed_pieces(spark, write_documents(tmp_path, rows)).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    num_sequences = assert_contiguous(
        collect_rows(actual.select(["sequence_id", "offset", "length"])), 2048
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in expected) / 2048) + 1


def test_packing_skewed_lengths_is_deterministic_preserves_columns_and_validates_length(
    spark,
):
    pieces_df = make_documents_df(
        spark, [(n, "x" * (7 if n % 2 else 1 + n % 20)) for n in range(3000)]
    ).withColumnRenamed("n_chars", "length")
    first, second = (
        pack_pieces(pieces_df.repartition(num_partitions), 20).toArrow()
        for num_partitions in (2, 5)
    )
    assert (
        first.schema.names == [*pieces_df.columns, "sequence_id", "offset"]
        and len(first) == 3000
    )
    assert_contiguous(
        collect_rows(first.select(["sequence_id", "offset", "length"])), 20
    )
    assert first.sort_by("doc_id") == second.sort_by("doc_id")
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(pieces_df, 10)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenize_and_chunk(
            make_documents_df(spark, EDGE_CASE_ROWS),
            tokenizer_path(WORD_TOKENIZER),
            capacity=16,
        ),
        16,
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert sum(map(len, ids_by_sequence.values())) == sum(
        4 * row.length for row in pieces
    )
