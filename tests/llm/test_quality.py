from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    make_documents_df,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows_equal, sample_data_dir
from tillbook.llm.kneser_ney import BEGIN, END, FALLBACK_DISCOUNTS, fit_kneser_ney
from tillbook.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    compute_perplexity_bands,
    compute_text_counts,
)
from tillbook.llm.word_classes import VOCABULARY, tokens


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_ngrams(text, order):
    padded = (
        BEGIN * (order - 1) + (text if isinstance(text, bytes) else text.encode()) + END
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney(texts, order):
    """Return an n-gram probability function using the textbook modified Kneser-Ney recursion over dictionaries."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if n[1] * n[2] * n[3] * n[4]
        ]
        discounts[length] = [
            0,
            *(estimates if estimates and min(estimates) > 0 else FALLBACK_DISCOUNTS),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        count = counts[len(ngram)][ngram]
        successor_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = sum(
            discount[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 120, lang), lang)
        for n, lang in enumerate(["north", "south", "east"] * 40)
    ]
    # Synthetic documents that are deliberately corrupted or mislabelled.
    boilerplate = " ".join(
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=7)) for _ in range(80)
    )
    low_quality_rows = [
        (
            500,
            " ".join(
                "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
                for _ in range(60)
            ),
            "north",
        ),
        (501, generate_text(rng, 40, "south"), "east"),
        (
            502,
            " ".join(
                word + rng.choice("#*$%&") * 3
                for word in generate_text(rng, 80).split()
            ),
            "north",
        ),
        *((n, f"{boilerplate} {n}", "south") for n in range(503, 513)),
    ]
    return [
        *clean_rows,
        (400, generate_text(rng, 180_000), "north"),
        *low_quality_rows,
        *EDGE_CASE_ROWS,
    ]


def test_text_counts_match_known_values():
    assert compute_text_counts("a b c d e f\n\n \na b c d e f\n#é|") == (
        13,
        15,
        2,
        1,
        12,
    )
    assert compute_text_counts("x x x x x x") == (6, 6, 0, 0, 6)
    assert compute_text_counts("") == (0, 0, 0, 0, 0)


def test_text_counts_match_reference():
    for _, text, *_ in [*load_sample_rows(), *EDGE_CASE_ROWS]:
        assert compute_text_counts(text or "") == plain_counts(text or "")


@pytest.mark.parametrize(("order", "entries_per_part"), [(4, 2_000_000), (3, 2500)])
def test_kneser_ney_scores_match_reference_with_one_or_more_shards(
    spark, order, entries_per_part
):
    train_rows = [
        (lang, text)
        for _, text, lang in load_sample_rows()[:40]
        if lang in ("en", "fr")
    ]
    eval_rows = [
        *train_rows[:5],
        ("en", "Unseen qzx 日本"),
        ("fr", ""),
        ("unknown", "abc"),
    ]
    model = fit_kneser_ney(
        spark.createDataFrame(train_rows, "lang string, text string"),
        order,
        entries_per_part,
    )
    assert (model.part_count > 1) == (entries_per_part < 10_000)
    reference_models = {
        lang: reference_kneser_ney(
            [text for text_lang, text in train_rows if text_lang == lang], order
        )
        for lang in ("en", "fr", "unknown")
    }
    assert sum(
        reference_models["en"](b" th"[1 - order :] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)

    eval_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(eval_rows)],
        "n long, lang string, text string",
    )
    actual = [
        row.log_probability
        for row in model.log_probabilities(eval_df).orderBy("n").collect()
    ]
    expected = [
        sum(
            math.log10(reference_models[lang](ngram))
            for ngram in extract_ngrams(text, order)
        )
        for lang, text in eval_rows
    ]
    assert actual == pytest.approx(expected, rel=1e-6)


def test_perplexity_bands_are_per_language_with_minimum_width(spark):
    perplexity_rows = [
        *(("wide", 10.0**power) for power in (1, 2, 3, 4, 5)),
        *[("alike", 10.0)] * 5,
    ]
    bands_df = compute_perplexity_bands(
        spark.createDataFrame(perplexity_rows, "lang string, perplexity double"),
        QualityRules(deviations=1.349),
    )
    assert_rows_equal(bands_df, [("wide", 10.0, 100_000.0), ("alike", 5.0, 20.0)])


def test_perplexity_bands_reject_low_quality_text_and_keep_prose(spark, rows):
    docs_df = make_documents_df(spark, rows)
    report_df = assess_quality(docs_df)
    assert_rows_equal(
        report_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *plain_counts(row[1] or "")) for row in rows],
    )

    report_rows = report_df.collect()
    by_id = {row.doc_id: row for row in report_rows}
    assert all(by_id[doc_id].kept for doc_id in [*range(120), 400])
    assert not any(
        by_id[doc_id].kept or by_id[doc_id].base_failed for doc_id in range(500, 504)
    )
    assert all(
        by_id[doc_id].perplexity > by_id[doc_id].upper_band
        for doc_id in (500, 501, 502)
    )
    assert by_id[503].perplexity < by_id[503].lower_band
    assert all(
        by_id[doc_id].base_failed and by_id[doc_id].kept is False
        for doc_id in range(9001, 9006)
    )

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert_rows_equal(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in report_rows if row.kept]
    )


def reference_word_classes(texts):
    def get_shape_class(token):
        is_punctuation = token.isascii() and not token.isalnum()
        return VOCABULARY + (
            3
            if is_punctuation
            else 2 if token[0] in "0123456789" else token[0].isupper()
        )

    pattern = (
        r"[A-Za-z\x80-\U0010ffff]+|[0-9]+|[^A-Za-z0-9\x80-\U0010ffff\x20\x09-\x0d]+"
    )
    tokenized = [re.findall(pattern, text) for text in texts]
    counts = Counter(token for doc_tokens in tokenized for token in doc_tokens)
    hashes = dict(zip(counts, tokens(list(counts))[0]))
    ranked = sorted(counts, key=lambda token: (-counts[token], hashes[token]))
    class_ids = {token: class_id for class_id, token in enumerate(ranked[:VOCABULARY])}
    return [
        bytes(class_ids.get(token, get_shape_class(token)) for token in doc_tokens)
        for doc_tokens in tokenized
    ]


def test_quality_filter_matches_reference(spark):
    def is_in_band(sequences, order, lengths, deviations, band_scales):
        models = [
            reference_kneser_ney(
                [seq for seq, fold in zip(sequences, folds) if fold != held_out], order
            )
            for held_out in (0, 1)
        ]
        log_probs = [
            np.log10([*map(models[fold], extract_ngrams(seq, order))]).sum()
            for seq, fold in zip(sequences, folds)
        ]
        log_perplexities = -np.array(log_probs) / (lengths + 1)
        q1, median, q3 = np.quantile(
            log_perplexities.round(3), [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        half_width = max(deviations * (q3 - q1) / 1.349, math.log10(2))
        return (median - half_width * band_scales[0] <= log_perplexities) & (
            log_perplexities <= median + half_width * band_scales[1]
        )

    texts = [
        text
        for _, text, lang in load_sample_rows()
        if lang == "en" and len(text) < 3000
    ]
    docs_df = make_documents_df(
        spark, [(n, text, "en") for n, text in enumerate(texts)]
    )
    folds = [
        doc_hash % 2
        for (doc_hash,) in docs_df.orderBy("doc_id")
        .select(F.xxhash64("text", "lang"))
        .collect()
    ]
    word_counts, *_, repeated_counts = np.array(list(map(plain_counts, texts))).T
    passes_base_rules = (word_counts >= 10) & (
        100 * repeated_counts <= 20 * word_counts
    )
    band_scale = np.sqrt(np.maximum(200 / (word_counts + 1), 1))
    expected = passes_base_rules & is_in_band(
        texts, 4, np.array([len(text.encode()) for text in texts]), 4, (1, 1)
    )
    expected &= is_in_band(
        reference_word_classes(texts), 3, word_counts, 3, (1.2 * band_scale, band_scale)
    )
    assert (passes_base_rules & ~expected).any()
    assert [
        row.kept for row in assess_quality(docs_df).orderBy("doc_id").collect()
    ] == expected.tolist()


def test_rejects_labelled_bad_and_shuffled_documents_and_keeps_good_ones(spark):
    labels = pq.read_table(f"{sample_data_dir('sf0.1')}/labels.parquet").to_pydict()
    label_by_id = {
        doc_id: "good" if quality else "bad"
        for doc_id, quality in zip(labels["doc_id"], labels["quality"])
    }
    rows = load_sample_rows("sf0.1")
    rng = random.Random(0)
    # Build synthetic negatives by shuffling the words of good documents.
    for doc_id, text, lang in [
        row for row in rows if label_by_id.get(row[0]) == "good"
    ][:60]:
        rows.append(
            (-1 - doc_id, " ".join(rng.sample(text.split(), len(text.split()))), lang)
        )
        label_by_id[-1 - doc_id] = "shuffled"
    kept_by_label = defaultdict(list)
    for row in (
        assess_quality(make_documents_df(spark, rows, 8))
        .filter("NOT base_failed")
        .collect()
    ):
        kept_by_label[label_by_id.get(row.doc_id)].append(row.kept)
    assert (
        np.mean(kept_by_label["good"]) > 0.99
        and np.mean(kept_by_label["bad"]) < 0.2
        and np.mean(kept_by_label["shuffled"]) < 0.3
    )
