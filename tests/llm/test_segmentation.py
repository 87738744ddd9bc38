from __future__ import annotations

import base64
import random
import struct
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_rows,
    tokenizer_path,
)
from tests.support import assert_rows_equal
from tillbook.llm.lattice import PieceModel
from tillbook.llm.queries import PIECE_MODEL
from tillbook.llm.segmentation import decode, encode_n_best
from tillbook.llm.vocabularies import pack_ids

TEXTS = [
    "a",
    "",
    "hello",
    "the thing is",
    "aaaaaaaaaa",
    "  two  spaces ",
    "naïve 😀\n𝔘x",
    "in in in in",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def pieces():
    return PieceModel(tokenizer_path(PIECE_MODEL).read_bytes())


@pytest.fixture(scope="module")
def every_segmentation(library):
    """Return a recursive function listing all (score, ids) of a normalised text, with Zipf scores by merge rank."""
    regular_ids = [
        n
        for n in range(len(library))
        if not (library.is_byte(n) or library.is_control(n) or library.is_unknown(n))
    ]
    ranked_ids = sorted(regular_ids, key=lambda piece_id: -library.get_score(piece_id))
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
    vocab = {
        library.id_to_piece(n): (-np.log(rank * harmonic_sum), [n])
        for rank, n in enumerate(ranked_ids, 1)
    }
    unknown_score = min(vocab.values())[0] - 10

    def enumerate_segmentations(text):
        if not text:
            return [(0.0, [])]
        prefixes = [
            (end, *vocab[text[:end]])
            for end in range(1, len(text) + 1)
            if text[:end] in vocab
        ]
        if text[0] not in vocab:
            prefixes.append(
                (
                    1,
                    unknown_score,
                    [
                        library.piece_to_id(f"<0x{byte:02X}>")
                        for byte in text[0].encode()
                    ],
                )
            )
        return [
            (score + suffix_score, ids + suffix_ids)
            for end, score, ids in prefixes
            for suffix_score, suffix_ids in enumerate_segmentations(text[end:])
        ]

    return enumerate_segmentations


@pytest.mark.parametrize("text", TEXTS)
@pytest.mark.parametrize("n", [1, 2, 3, 25])
def test_n_best_matches_brute_force(library, pieces, every_segmentation, text, n):
    scores = {
        tuple(ids): score for score, ids in every_segmentation(library.normalize(text))
    }
    (single_result,), batch_results = pieces.n_best([text], n), list(
        pieces.n_best(TEXTS, n)
    )
    assert single_result == batch_results[TEXTS.index(text)]
    actual = [(score, tuple(np.frombuffer(ids, "<u4"))) for score, ids in single_result]
    assert [score for score, _ in actual] == pytest.approx(
        sorted(scores.values(), reverse=True)[:n], abs=1e-5
    )
    assert all(scores[ids] == pytest.approx(score, abs=1e-5) for score, ids in actual)
    assert len({ids for _, ids in actual}) == len(actual)


def test_documents_round_trip_through_decode_and_sentencepiece(spark, library):
    rows = [
        *(row[:2] for row in load_sample_rows()[:60]),
        *EDGE_CASE_ROWS[:7],
        (8000, "ab" * 20_000),
        (8001, "long text " * 100_000),
    ]
    text_by_id = {doc_id: text or "" for doc_id, text in rows}
    model_path = tokenizer_path(PIECE_MODEL)
    actual = (
        decode(
            encode_n_best(make_documents_df(spark, rows), model_path, n=3), model_path
        )
        .toArrow()
        .to_pylist()
    )
    expected_ranks = [
        (doc_id, rank)
        for doc_id, text in text_by_id.items()
        for rank in ((1, 2, 3) if text else (1,))
    ]
    assert sorted((row["doc_id"], row["rank"]) for row in actual) == sorted(
        set(expected_ranks) - {(9003, 3)}
    )
    for row in actual:
        text = text_by_id[row["doc_id"]]
        assert (
            row["text"]
            == library.decode(np.frombuffer(row["ids"], "<u4").tolist())
            == text.replace("▁", " ")
        )
        assert row["round_trip"] == ("▁" not in text)


def test_encodes_duplicate_rows_and_null_doc_ids(spark):
    encoded_df = encode_n_best(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(PIECE_MODEL), n=1
    )
    assert_rows_equal(encoded_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS])


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, lead_byte_id],
        [*hello_ids, 99_999],
    ]
    encoded_df = spark.createDataFrame(
        [(n, None if ids is None else pack_ids(ids)) for n, ids in enumerate(id_lists)],
        "n long, ids binary",
    )
    texts = [
        row.text
        for row in decode(encoded_df, tokenizer_path(PIECE_MODEL))
        .orderBy("n")
        .collect()
    ]
    assert texts == [None, "", "hello", "hello�", "hello ⁇ "]


def test_splitting_long_words_at_safe_boundaries_preserves_scores(pieces, monkeypatch):
    rng = random.Random(0)
    texts = [
        base64.b64encode(rng.randbytes(600)).decode(),
        "".join(rng.choices("日本語の文章です、é😀the", k=500)),
    ]
    split_results = list(pieces.n_best(texts, 5))
    assert max(map(len, pieces._words(texts)[0].dictionary.to_pylist())) < 60
    monkeypatch.setattr("tillbook.llm.lattice._LONG_WORD_BYTES", 10**9)
    for text, actual, expected in zip(texts, split_results, pieces.n_best(texts, 5)):
        assert [score for score, _ in actual] == [score for score, _ in expected]
        assert {pieces.decode(ids) for _, ids in actual} == {text} and len(
            set(actual)
        ) == 5


def test_unigram_n_best_matches_sentencepiece():
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Build a synthetic model, serialised in SentencePiece's protobuf format.
    rng = random.Random(0)
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    scores = {
        piece: -1 - 8 * rng.random()
        for piece in ["▁", *words, *(f"▁{word}" for word in words)]
    }
    entries = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    model_proto = b"".join(
        encode_field(1, entry)
        for entry in [encode_field(1, b"<unk>") + b"\x18\x02", *entries]
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = ["a" + "".join(rng.choices("abc ", k=40)) for _ in range(50)]
    for text, actual in zip(texts, PieceModel(model_proto).n_best(texts, 4)):
        expected = [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode(text, nbest_size=4)
        ]
        assert [score for score, _ in actual] == pytest.approx(expected, abs=1e-3)
