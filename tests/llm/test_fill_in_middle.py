from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_duckdb,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir
from tillbook.llm.boundary_set import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tillbook.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
    find_unit_boundaries,
)
from tillbook.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples


def reference_fim_example(doc_id, text, config):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    contains_sentinel = any(sentinel in text for sentinel in config.sentinels.values())
    if not text or contains_sentinel or hash_values[2] % 100 >= config.rate_percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    form = "psm"
    context = [config.prefix + prefix, config.suffix + suffix]
    if hash_values[3] % 100 < config.suffix_first_percent:
        form, context = "spm", context[::-1]
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(context) + config.middle + middle,
        text,
    )


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(0)
    mask = np.concatenate(
        [rng.random(2**16) < density for density in (0.01, 0, 0.4, 0.999, 1, 0, 0.5)]
    )[:-777]
    mask[3 * 2**16 : 3 * 2**16 + 5] = False
    boundaries = BoundarySet(mask)
    positions = np.flatnonzero(mask)
    expected_types = [
        *[ArrayContainer] * 2,
        BitmapContainer,
        *[RunContainer] * 2,
        ArrayContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types and len(
        boundaries
    ) == len(positions)
    assert (boundaries.select(np.arange(len(positions))) == positions).all()
    assert (
        boundaries.rank(np.arange(len(mask)))
        == np.searchsorted(positions, np.arange(len(mask)))
    ).all()


def test_letter_runs_do_not_cross_document_boundaries():
    boundaries, doc_offsets = find_unit_boundaries(["ab", "", "Cd é😀x"])
    assert boundaries.select(np.arange(len(boundaries))).tolist() == [
        0,
        2,
        4,
        5,
        6,
        7,
        8,
    ]
    assert boundaries.rank(doc_offsets).tolist() == [0, 1, 1, 6]


@pytest.mark.parametrize(
    "infilling",
    [InfillingConfig(), InfillingConfig(7, 100, 50, "⟨pre⟩", "[suf]", "<|middle|>")],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(0)
    fragments = ["<", "P", "S>", "<M", ">", "é", "😀", " ", "\n", "word", "[suf", "]"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(600)
    ]
    long_texts = [generate_text(rng, 300_000), "x" * 200_000 + " y", "日本語1" * 60_000]
    rows = [
        *enumerate([*long_texts, *adversarial_texts, "a<P>", "<S>", "b <M> c"]),
        *EDGE_CASE_ROWS,
    ]
    expected = [reference_fim_example(*row, infilling) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )

    examples_df = fill_in_middle(
        make_documents_df(spark, rows).withColumns(
            {"form": F.lit(1), "draws": F.lit(2)}
        ),
        infilling,
    )
    assert_rows_equal(
        examples_df.select(
            "*", restore_original_text(F.col("output"), F.col("form"), infilling)
        ),
        expected,
    )


@pytest.mark.parametrize("middle", ["", "<P>", "P", ">>M", "MM"])
def test_rejects_ambiguous_sentinels(middle):
    with pytest.raises(ValueError, match="sentinel"):
        InfillingConfig(middle=middle)


def test_infilling_query_matches_duckdb(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_duckdb(
        infilling_examples(spark, data_dir), INFILLING_EXAMPLES_SQL, data_dir
    )
