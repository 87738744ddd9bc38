"""Quality filtering using word count and repetition heuristics, then per-language perplexity bands.

Two n-gram models score each text. A byte model captures spelling and gives high perplexity to garbled or foreign text.
A word-class model captures syntax and gives high perplexity to scrambled words and stray punctuation, and abnormally low
perplexity to lists and boilerplate. No labels or sampling are needed: models and bands are fitted on all documents.

A model would memorise even gibberish in its training data and give it low perplexity. Each language is therefore split
into two folds, with duplicates in the same fold, and each fold is scored by the model trained on the other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.llm.documents import (
    split_affected_documents,
    content_hash,
    join_decisions,
)
from tillbook.llm.kneser_ney import fit_kneser_ney
from tillbook.llm.tasks import map_texts, stored
from tillbook.llm.word_classes import encode_word_classes
from tillbook.operators.keyed import join_salted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_REPEAT_WINDOW = 5
_PERPLEXITY_BAND_COLUMNS = (
    ("perplexity", "lower_band", "upper_band"),
    ("word_perplexity", "lower_word_band", "upper_word_band"),
)
# A word can contain any number of tokens, so cap its log10 perplexity to avoid overflow.
_MAX_DECADES = 50.0
_STEPS_PER_DECADE = 1000
_NORMAL_INTERQUARTILE_RANGE = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A band is the median log perplexity plus or minus ``deviations`` robust standard deviations.

    It extends by at least a factor of ``least_ratio`` each way, so negligible differences do not cause rejections in a
    homogeneous or heavily duplicated corpus. ``order`` is the n-gram order of the byte model.

    The word model uses ``word_order`` and ``word_deviations``. Its band is widened by ``easy_stretch`` on the lower
    side, where legitimate texts with near-duplicates fall. Because the mean over few words has higher variance, the
    band also widens with the square root of the factor by which a text is shorter than ``steady_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 4
    deviations: float = 4.0
    least_ratio: float = 2.0
    word_order: int = 3
    word_deviations: float = 3.0
    easy_stretch: float = 1.2
    steady_words: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the text counts, both perplexities and the filter decision for each (``doc_id``, ``text``, ``lang``) row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words in
    any repeated five-word window. ``base_failed`` flags texts with too few words or too many repeated words.
    ``kept`` requires that those checks pass, per-byte ``perplexity`` is between ``lower_band`` and ``upper_band``, and
    per-word ``word_perplexity`` is between ``lower_word_band`` and ``upper_word_band``. Bounds are inclusive.

    Null text is treated as empty and so fails. Rows with no language form their own group. A language with only one
    text has no out-of-fold model, so only the count checks apply. Null ids and duplicate rows are scored and used for
    training like any other. Other columns are ignored, and empty input gives an empty result. Very long texts are
    scored in full, in linear time and memory.
    """
    return _evaluate_quality_rules(docs, rules).drop("content_hash")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``."""
    rejected = stored(
        _evaluate_quality_rules(docs, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "content_hash")
    )
    affected_docs, unaffected_docs = split_affected_documents(docs, rejected, "lang")
    return unaffected_docs.union(
        join_decisions(affected_docs, rejected, "left_anti", "lang")
    )


def compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``lower_band`` and ``upper_band`` per ``lang`` from a fine-grained histogram of ``perplexity``."""
    log_bin = F.round(F.log10("perplexity") * _STEPS_PER_DECADE) / _STEPS_PER_DECADE
    histogram = scored.groupBy("lang", log_bin.alias("level")).count()
    lang_window = Window.partitionBy("lang")
    cumulative_count = F.sum("count").over(lang_window.orderBy("level"))
    cdf = histogram.withColumn(
        "share", cumulative_count / F.sum("count").over(lang_window)
    )
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("level")))
        for quantile in (0.25, 0.5, 0.75)
    )
    robust_stddev = (q3 - q1) / _NORMAL_INTERQUARTILE_RANGE
    half_width = F.greatest(
        rules.deviations * robust_stddev, F.lit(math.log10(rules.least_ratio))
    )
    return cdf.groupBy("lang").agg(
        F.pow(10.0, median - half_width).alias("lower_band"),
        F.pow(10.0, median + half_width).alias("upper_band"),
    )


def compute_text_counts(text: str) -> tuple[int, ...]:
    """Compute the :data:`COUNT_COLUMNS` values for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    num_spaces, num_symbols = (
        len(data) - len(data.translate(None, characters))
        for characters in (_SPACES, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - num_spaces,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    indices = range(max(len(words) - _REPEAT_WINDOW + 1, 0))
    windows = zip(*(words[offset:] for offset in range(_REPEAT_WINDOW)))
    first_index_by_window = {}
    first_indices = list(map(first_index_by_window.setdefault, windows, indices))
    if len(first_index_by_window) == len(indices):
        return 0
    repeat_starts = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    return (
        int(np.minimum(np.diff(repeat_starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW
    )


def _compute_count_columns(texts: list[str]) -> dict:
    counts = np.array([compute_text_counts(text) for text in texts], np.int64).reshape(
        -1, len(COUNT_COLUMNS)
    )
    return {name: pa.array(column) for name, column in zip(COUNT_COLUMNS, counts.T)}


def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        "doc_id",
        content_hash(docs, "lang"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        "text",
    )
    with_sizes = texts.withColumn("n_bytes", zero_if_null(F.octet_length("text")))
    with_counts = stored(
        map_texts(
            with_sizes,
            _compute_count_columns,
            ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        )
    )

    byte_scores = _compute_out_of_fold_scores(texts, rules.order)
    word_scores = _compute_out_of_fold_scores(
        stored(encode_word_classes(texts)), rules.word_order
    )
    scores = byte_scores.toDF("content_hash", "spelling").join(
        word_scores.toDF("content_hash", "grammar"), "content_hash"
    )
    perplexities = {
        "perplexity": F.pow(10.0, -F.col("spelling") / (F.col("n_bytes") + 1)),
        "word_perplexity": F.pow(
            10.0,
            F.least(-F.col("grammar") / (F.col("n_words") + 1), F.lit(_MAX_DECADES)),
        ),
    }
    scored = stored(
        join_salted(with_counts, scores, ["content_hash"]).withColumns(perplexities)
    )

    word_perplexities = scored.select(
        "lang", F.col("word_perplexity").alias("perplexity")
    )
    word_bands = compute_perplexity_bands(
        word_perplexities, replace(rules, deviations=rules.word_deviations)
    ).selectExpr(
        "lang",
        "sqrt(upper_band * lower_band) AS usual",
        "sqrt(upper_band / lower_band) AS ratio",
    )
    band_scale = F.sqrt(
        F.greatest(rules.steady_words / (F.col("n_words") + 1), F.lit(1.0))
    )
    with_bands = join_salted(
        scored,
        stored(compute_perplexity_bands(scored, rules).join(word_bands, "lang")),
        ["lang"],
    ).select(
        "*",
        (F.col("usual") / F.pow("ratio", rules.easy_stretch * band_scale)).alias(
            "lower_word_band"
        ),
        (F.col("usual") * F.pow("ratio", band_scale)).alias("upper_word_band"),
    )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    in_byte_band, in_word_band = (
        F.col(metric).between(F.col(lower), F.col(upper))
        for metric, lower, upper in _PERPLEXITY_BAND_COLUMNS
    )
    flag_columns = [
        base_failed.alias("base_failed"),
        (~base_failed & in_byte_band & in_word_band).alias("kept"),
    ]
    return with_bands.select(
        "doc_id",
        "content_hash",
        *COUNT_COLUMNS,
        *flag_columns,
        *chain(*_PERPLEXITY_BAND_COLUMNS),
    )


def _compute_out_of_fold_scores(texts: DataFrame, order: int) -> DataFrame:
    """Return the log10 probability per ``content_hash`` under the model trained on its language's other fold."""
    fold = F.pmod("content_hash", F.lit(2))
    train_key, score_key = (
        F.concat("lang", fold_id).alias("lang") for fold_id in (fold, 1 - fold)
    )
    model = fit_kneser_ney(texts.select(train_key, "text"), order)
    scores = model.log_probabilities(texts.select("content_hash", score_key, "text"))
    return scores.groupBy("content_hash").agg(F.max("log_probability"))
