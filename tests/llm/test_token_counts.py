from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    write_documents,
    load_sample_rows,
    tokenizer_path,
)
from tests.support import assert_rows_equal
from tillbook.llm.queries import PIECE_MODEL, WORD_TOKENIZER, token_counts
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.vocabularies import TokenizerFile, WordCache

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ́▁'Σİ.0",
    "  ",
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECE_MODEL, WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_and_depend_only_on_normalised_text(name):
    tokenizer = TokenizerFile.read(tokenizer_path(name)).load()
    reference_encode = load_reference_encoder(name)
    ids_by_normalised_text = {}

    @settings(deadline=None, database=None, max_examples=600)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join)
    )
    def assert_matches_reference(text):
        assert np.frombuffer(
            tokenizer.encode(text), "<u4"
        ).tolist() == reference_encode(text)
        assert ids_by_normalised_text.setdefault(
            tokenizer.normalise(text), reference_encode(text)
        ) == reference_encode(text)

    assert_matches_reference()


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache = WordCache(str.upper, most_bytes=1000)
    assert all(cache["x" * length] == "X" * length for length in range(100))
    assert len(cache) <= 8 and "x" in cache


def test_token_counts_match_reference_tokenizer(spark, tmp_path):
    rows = [
        *load_sample_rows(),
        *EDGE_CASE_ROWS,
        (8000, "a " * 4095),
        (8001, "a " * 4096),
        (8002, "long text " * 50_000),
    ]
    encode = load_reference_encoder(PIECE_MODEL)
    expected = [
        (row[0], len(text.encode()), n := len(encode(text)), n > 4096)
        for row in rows
        for text in [row[1] or ""]
    ]
    assert_rows_equal(token_counts(spark, write_documents(tmp_path, rows)), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_count_tokens(rows, name=WORD_TOKENIZER):
        return dict(
            count_tokens(
                make_documents_df(spark, rows), tokenizer_path(name), str(tmp_path)
            )
            .drop("n_bytes")
            .collect()
        )

    def read_cached_counts():
        return sorted(pq.read_table(tmp_path)["n_tokens"].to_pylist())

    assert run_count_tokens(
        [(1, "a b"), (2, "A \n B"), (3, "a b"), (4, None), (5, "")]
    ) == {1: 2, 2: 2, 3: 2, 4: 0, 5: 0}
    assert read_cached_counts() == [0, 2]

    # Seed the cache with a fake count, which appears in the result only if the text is not re-encoded.
    (partition_dir,) = tmp_path.iterdir()
    cached_entry = pq.read_table(partition_dir).sort_by("n_tokens")[1:]
    pq.write_table(
        pa.table({"digest": cached_entry["digest"], "n_tokens": [1]}),
        partition_dir / "made-up.parquet",
    )
    assert run_count_tokens([(6, "a  b"), (7, "a b c")]) == {6: 1, 7: 3}
    assert read_cached_counts() == [0, 1, 2, 3]

    assert run_count_tokens([(6, "a b")], PIECE_MODEL) == {6: 2}
    assert len(list(tmp_path.iterdir())) == 2
