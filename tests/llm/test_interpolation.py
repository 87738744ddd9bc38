from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    make_documents_df,
    write_documents,
    load_sample_rows,
)
from tests.support import assert_rows_equal
from tillbook.llm.interpolation import fit_interpolated_model
from tillbook.llm.queries import language_model_scores

BEGIN, END = "the begin", "the end"


def tokenize(text):
    return [
        *WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


def extract_trigrams(text):
    tokens = [BEGIN, BEGIN, *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_model(texts, vocabulary):
    ngram_counts = Counter(
        trigram[start:]
        for text in texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def probability(trigram, weights):
        mixture = 1 / (vocabulary + 1)
        for order in (1, 2, 3):
            if context_count := context_counts[trigram[-order:][:-1]]:
                weight = weights[order - 1, context_count.bit_length()]
                mixture = (
                    weight * ngram_counts[trigram[-order:]] / context_count
                    + (1 - weight) * mixture
                )
        return mixture

    return probability


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic documents in which each word is usually determined by the previous two."""
    rng, texts = random.Random(0), []
    for length in [*rng.choices(range(5, 80), k=300), 5000]:
        words = rng.choices(range(25), k=2)
        while len(words) < length:
            words.append(
                (words[-1] + 2 * words[-2] + 1) % 25
                if rng.random() < 0.7
                else rng.randrange(60)
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_interpolated_model(
        make_documents_df(spark, rows),
        F.col("doc_id") % 4 == 2,
        tolerance=1e-5,
        block_tokens=1000,
    )


def is_held_out(doc_id):
    return doc_id is not None and math.fmod(doc_id, 4) == 2


def test_scores_match_reference_and_probabilities_sum_to_one(rows, model):
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    vocabulary = {token for text in train_texts for token in tokenize(text)}
    probability = fit_reference_model(train_texts, len(vocabulary))
    for context in [("w1", "w2"), (BEGIN, BEGIN), ("never", "seen")]:
        assert sum(
            probability((*context, token), model.weights)
            for token in [*vocabulary, "unknown"]
        ) == pytest.approx(1)
    scores = [
        sum(
            math.log10(probability(trigram, model.weights))
            for trigram in extract_trigrams(text)
        )
        for _, text in rows
    ]
    assert_rows_equal(
        model.scores().select("doc_id", "score"),
        [(row[0], score) for row, score in zip(rows, scores)],
    )


def test_weights_maximise_validation_likelihood(spark, rows, model):
    train_df = make_documents_df(
        spark, [row for row in rows if not is_held_out(row[0])]
    )
    split_rows = train_df.select(
        "text", (F.xxhash64(F.coalesce("text", F.lit(""))) % 10 == 0).alias("deleted")
    ).collect()
    vocab_size = len({token for row in split_rows for token in tokenize(row.text)})
    probability = fit_reference_model(
        [row.text for row in split_rows if not row.deleted], vocab_size
    )
    validation_trigrams = [
        trigram
        for row in split_rows
        if row.deleted
        for trigram in extract_trigrams(row.text)
    ]

    def log_likelihood(weights):
        return np.mean(
            [
                math.log10(probability(trigram, weights))
                for trigram in validation_trigrams
            ]
        )

    def log_posterior(weights):
        return log_likelihood(weights) + 0.5 * np.log10(
            weights[:, 1:] * (1 - weights[:, 1:])
        ).sum() / len(validation_trigrams)

    assert (
        model.history == sorted(model.history) and model.history[-1] > model.history[0]
    )
    assert log_likelihood(model.weights) == pytest.approx(model.history[-1], abs=1e-4)
    for order in range(3):
        for power in (0.7, 1.4):
            perturbed_weights = model.weights.copy()
            perturbed_weights[order, perturbed_weights[order] != 0.5] **= power
            assert (
                log_posterior(perturbed_weights) < log_posterior(model.weights) + 1e-4
            )


def test_model_beats_unigram_baseline_on_held_out_text(model):
    score, base_score = (
        model.scores()
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert base_score < 1.2 * score < 0


def test_query_returns_add_one_unigram_baseline_and_model_scores(spark, tmp_path):
    rows = [
        (*row[:2], row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2)
        for row in [*load_sample_rows(), *EDGE_CASE_ROWS]
    ]
    unigram_counts = Counter(
        token for _, text, held_out in rows if not held_out for token in tokenize(text)
    )
    total_tokens = unigram_counts.total()
    expected = []
    for doc_id, text, held_out in rows:
        token_counts = [unigram_counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                np.count_nonzero(token_counts),
                total_tokens,
                base_score,
            )
        )
    actual = language_model_scores(
        spark, write_documents(tmp_path, [row[:2] for row in rows])
    ).toArrow()
    assert_rows_equal(actual.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_text_longer_than_block_is_scored_without_truncation(spark):
    model = fit_interpolated_model(
        make_documents_df(spark, [(1, "a b " * 300_000)]), block_tokens=1000
    )
    (result,) = model.scores().collect()
    assert (result.n_tokens, result.n_known) == (
        600_001,
        600_001,
    ) and result.base_score < result.score < 0


def test_blocks_have_contiguous_ids_and_are_evenly_partitioned(model):
    blocks = sorted(model.corpus.blocks.select("block", "deleted").collect())
    assert [row.block for row in blocks] == list(range(model.corpus.totals.blocks))
    assert [row.block for row in blocks if row.deleted] == list(
        range(model.corpus.totals.deleted_blocks)
    )
    block_sizes_df = model.corpus.map_blocks(
        lambda block: pa.table({"size": [len(block.starts)]}), "size long"
    )
    block_counts = Counter(
        partition_id
        for (partition_id,) in block_sizes_df.select(F.spark_partition_id()).collect()
    )
    assert (
        block_counts.total() == len(blocks)
        and len(block_counts) > 1
        and max(block_counts.values()) - min(block_counts.values()) <= 1
    )
