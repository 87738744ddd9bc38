from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    write_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows_equal
from tillbook.llm.language_id import (
    ByteConvNet,
    TrainingConfig,
    identify_languages,
    train_language_network,
)
from tillbook.llm.queries import language_predictions

FAST_TRAINING_CONFIG = TrainingConfig(max_documents=60, steps=100)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["north"] * 500 + ["south"] * 50 + ["east"] * 5)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    network = ByteConvNet(
        ["a", "b"], 10, filters, rng.normal(size=(6, 2)), rng.normal(size=2)
    )
    windows = rng.integers(4, size=(5, 10), dtype=np.uint8)
    labels = rng.integers(2, size=5)

    def compute_loss():
        return -np.log(
            network.classify(network.responses(windows))[1][np.arange(5), labels]
        ).mean()

    for parameter, gradient in zip(
        [*filters, network.output, network.output_bias],
        network.gradients(windows, labels),
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = load_sample_rows("sf0.01")
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_rows = [
        (doc_id, text, "leaked" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    predictions = language_predictions(
        spark, write_documents(tmp_path, masked_rows)
    ).collect()
    assert (
        len(predictions) == len(rows)
        and {row.doc_id for row in predictions if row.held_out} == true_labels.keys()
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )


def test_handles_rare_languages_long_texts_and_edge_cases(spark, labelled):
    network = train_language_network(
        make_documents_df(spark, [*labelled, *EDGE_CASE_ROWS, (1, "123", "digits")]),
        FAST_TRAINING_CONFIG,
    )
    assert network.languages == sorted(SYLLABLES)
    rng = random.Random(1)
    input_rows = [
        (1, generate_text(rng, 8, "east")),
        (2, generate_text(rng, 2000, "north") + generate_text(rng, 100_000, "south")),
        (3, "12 + 😀"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, [*input_rows, *EDGE_CASE_ROWS]), network
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(input_rows) + len(EDGE_CASE_ROWS)
    assert (by_id[1].lang_pred, by_id[2].lang_pred) == ("east", "south") and by_id[
        9004
    ].lang_pred in SYLLABLES
    assert {by_id[doc_id][1:] for doc_id in (3, 9001, 9002, 9003)} == {("und", 0.0)}


def test_training_is_independent_of_row_order_and_partitioning(spark, labelled):
    first_network, second_network = (
        train_language_network(make_documents_df(spark, *layout), FAST_TRAINING_CONFIG)
        for layout in ((labelled, 2), (labelled[::-1], 7))
    )
    assert (first_network.output == second_network.output).all()


@pytest.mark.parametrize(
    ("lang", "wanted"), [("north", ("north", 1.0)), (None, ("und", 0.0))]
)
def test_handles_single_language_or_unlabelled_training_data(spark, lang, wanted):
    docs_df = make_documents_df(spark, [(1, "some words", lang)])
    assert_rows_equal(
        identify_languages(
            docs_df, train_language_network(docs_df, FAST_TRAINING_CONFIG)
        ),
        [(1, *wanted)],
    )


def test_training_sample_includes_heavily_duplicated_language(spark, labelled):
    duplicates_df = spark.range(300_000).selectExpr(
        "id AS doc_id", f"'{labelled[-1][1]}' AS text", "'east' AS lang"
    )
    docs_df = (
        make_documents_df(spark, labelled)
        .select(duplicates_df.columns)
        .union(duplicates_df)
    )
    assert train_language_network(docs_df, FAST_TRAINING_CONFIG).languages == sorted(
        SYLLABLES
    )


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    def reference_forward_pass(window):
        features = [
            max(
                0,
                *(
                    sum(
                        kernel[i, window[start + i], channel]
                        for i in range(len(kernel))
                    )
                    for start in range(17 - len(kernel))
                ),
            )
            for kernel in filters
            for channel in range(3)
        ]
        exp_logits = np.exp(np.array(features) @ network.output + network.output_bias)
        return exp_logits / exp_logits.sum()

    def reference_predict(text):
        data = f" {text.lower()} ".encode()
        windows = [data[start : start + 16] for start in range(0, len(data), 16)]
        probabilities = sum(
            len(window) * reference_forward_pass(window.ljust(16, b"\xff"))
            for window in windows
        ) / len(data)
        return network.languages[probabilities.argmax()], float(probabilities.max())

    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in (1, 4)]
    network = ByteConvNet(
        ["a", "b", "c"], 16, filters, rng.normal(size=(6, 3)) / 3, rng.normal(size=3)
    )
    rows = [
        (doc_id, generate_text(random.Random(doc_id), doc_id + 1, "east").title())
        for doc_id in range(20)
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal(
        identify_languages(docs_df, network),
        [(doc_id, *reference_predict(text)) for doc_id, text in rows],
    )
    uniform_network = ByteConvNet(
        ["a", "b"], 16, filters, np.zeros((6, 2)), np.zeros(2)
    )
    assert_rows_equal(
        identify_languages(docs_df, uniform_network),
        [(doc_id, "a", 0.5) for doc_id, _ in rows],
    )
