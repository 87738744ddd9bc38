"""Secret detection and redaction using only built-in DataFrame functions.

Three regexes match known secret formats. In addition, every long token is tested for randomness against the smallest
encoding alphabet that contains it: chi-squared tests check symbol and character class uniformity, runs tests check
transitions between alphabet halves and between cases, and a final test checks serial correlation. A token that passes
is flagged as a secret. Thresholds are calibrated over the whole corpus to bound both kinds of false discovery, and
separately for each length bucket, because the tests have far more power on long tokens than on short ones.
"""

from __future__ import annotations

import codecs
import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import columns_with_updated_text

# Spans with the same start offset are sorted in this order.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_RUN_PATTERN = "[0-9a-f]{16,}"
_LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Plain words and numbers contain none of these character pairs.
_MIXED_CLASSES_PATTERN = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"

# Smallest first. Each has an even number of symbols, which the runs test relies on.
_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ENCODING_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "letters": string.ascii_uppercase + string.ascii_lowercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
    "mixed": "-_+/" + _ALPHANUMERIC,
}
_EXPECTED_PER_CELL = 5
# The eight most frequent English letters and the remaining letters, in each case, then digits and punctuation.
_CHARACTER_CLASSES = (
    "aeinorst",
    "bcdfghjklmpquvwxyz",
    "AEINORST",
    "BCDFGHJKLMPQUVWXYZ",
    "0-9+/_-",
)
# Identifiers, paths and words almost never reach this p-value, so the tokens that do estimate the random token count.
_RANDOMNESS_P_THRESHOLD = 0.02
# P-values are binned on a log scale with this many steps per power of ten, down to the minimum p-value.
_GRID_STEPS, _SMALLEST_P = 50, 1e-20


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) sorted by start and kind.

    Offsets are 0-based code points, ends are exclusive, and spans of different kinds may overlap. An ``assign`` span
    covers both the name and the value. ``false_discovery_rate`` bounds the estimated fraction of ordinary tokens among
    the ``random`` spans. Null or empty text has no spans. Null ids and duplicate rows are scanned normally, other
    columns are ignored, and empty input gives an empty result. Very long texts are scanned in full, in linear time.
    """
    return docs.select(
        "doc_id", _find_secret_spans(docs, false_discovery_rate).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return all rows, with each group of overlapping spans replaced by ``marker``. Null text stays null."""

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _redact_spans(docs["text"], spans, marker))

    # Exploding a single-element array evaluates it once per row, however many columns are derived from it.
    new_text = F.explode(
        F.array(_bind_once(_find_secret_spans(docs, false_discovery_rate), redact))
    ).alias("new_text")
    nested = docs.select(F.struct("*").alias("doc"), new_text)
    flattened = nested.select("doc.*", nested["new_text"])
    return flattened.select(
        columns_with_updated_text(
            flattened.drop(nested["new_text"]), nested["new_text"]
        )
    )


def randomness_p_value(token: Column) -> Column:
    """Return the Simes-combined p-value for the token being a random string of its length and encoding."""

    def run_tests(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        deviations = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - midpoint
        )
        symbol_p_values = _bind_once(
            deviations, lambda values: _symbol_test_p_values(values, F.length(alphabet))
        )
        p_values = F.concat(
            symbol_p_values,
            F.array(
                _class_uniformity_p_value(token, alphabet),
                _case_runs_p_value(token, alphabet),
            ),
        )
        return _bind_once(F.sort_array(p_values), _simes_p_value)

    matching_alphabets = [
        F.when(token.rlike(f"^[{alphabet}]++$"), alphabet)
        for alphabet in _ENCODING_ALPHABETS.values()
    ]
    return _bind_once(F.coalesce(*matching_alphabets), run_tests)


def compute_structure_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum evidence score that marks a token as structured, for each of at most 31 length buckets.

    The threshold is the Benjamini-Hochberg cutoff or, if lower, the first score at which the estimated fraction of
    non-random tokens among those scoring up to it exceeds ``false_discovery_rate``.
    """
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(_LONG_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    token = F.col("token")
    scored = (
        tokens.filter(token.rlike(_MIXED_CLASSES_PATTERN))
        .select(_length_bucket(token), _evidence_score(token))
        .toDF("band", "evidence")
    )
    histogram = scored.groupBy("band", "evidence").count()
    window = Window.partitionBy("band")
    evidence = F.col("evidence")
    count = F.sum("count")
    p_value, next_p_value = (
        F.pow(10.0, -steps / _GRID_STEPS) for steps in (evidence, evidence + 1)
    )
    is_discovery = p_value <= false_discovery_rate * count.over(
        window.orderBy(evidence.desc())
    ) / count.over(window)

    random_cutoff = round(-_GRID_STEPS * math.log10(_RANDOMNESS_P_THRESHOLD))
    random_count = F.sum(
        F.when(evidence < random_cutoff, F.col("count")).otherwise(0)
    ).over(window) / (1 - _RANDOMNESS_P_THRESHOLD)
    estimated_fdr = 1 - random_count * (1 - next_p_value) / count.over(
        window.orderBy(evidence)
    )
    exceeds_fdr = (evidence >= random_cutoff) & (estimated_fdr > false_discovery_rate)
    structured = histogram.withColumn("found", is_discovery | exceeds_fdr).filter(
        "found"
    )
    return dict(structured.groupBy("band").agg(F.min("evidence")).collect())


def _find_secret_spans(docs: DataFrame, false_discovery_rate: float) -> Column:
    thresholds = compute_structure_thresholds(docs, false_discovery_rate)
    threshold_by_bucket = F.lit(
        [thresholds.get(bucket, 2**31 - 1) for bucket in range(32)]
    )

    def looks_random(token: Column) -> Column:
        return token.rlike(_MIXED_CLASSES_PATTERN) & (
            _evidence_score(token) < threshold_by_bucket[_length_bucket(token)]
        )

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def with_kind_name(span: Column) -> Column:
        return F.struct(
            F.lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    text = F.coalesce(docs["text"], F.lit(""))
    rules = [
        (_ASSIGNMENT_PATTERN, has_long_value),
        (_ACCESS_KEY_PATTERN, F.isnotnull),
        (_HEX_RUN_PATTERN, F.isnotnull),
        (_LONG_TOKEN_PATTERN, looks_random),
    ]
    return F.transform(
        F.sort_array(
            F.concat(
                *(
                    _find_match_spans(text, kind, *rule)
                    for kind, rule in enumerate(rules)
                )
            )
        ),
        with_kind_name,
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of leftmost matches that satisfy ``predicate``. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, end: Column) -> Column:
                fields = [
                    (end - F.length(match)).alias("start"),
                    F.lit(kind).alias("kind"),
                    end.alias("end"),
                ]
                return F.when(predicate(match), F.struct(*fields))

            return F.array_compact(F.zip_with(matches, ends, build_span))

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.when(
            F.size(matches) > 0, build_spans(_prefix_scan(lengths, lambda a, b: a + b))
        ).otherwise(F.array())

    return _bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    # UTF-32 is fixed-width, so slicing does not scan from the start. Each slice gets its own byte order mark.
    def rebuild_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(parts.wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(parts.covered, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(marker)),
            )

        suffix = slice_text(F.element_at(parts.covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    running_max_end = _prefix_scan(spans.getField("end"), F.greatest).alias("covered")
    return _bind_once(
        F.struct(
            F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"), running_max_end
        ),
        rebuild_text,
    )


def _simes_p_value(rising: Column) -> Column:
    return F.array_min(
        F.transform(rising, lambda p_value, rank: p_value * F.size(rising) / (rank + 1))
    )


def _symbol_test_p_values(values: Column, symbol_count: Column) -> Column:
    """Return uniformity, runs and serial correlation p-values for symbol deviations from the alphabet midpoint."""
    pair_count = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, pair_count),
        F.slice(values, 2, pair_count),
        lambda a, b: a * b,
    )
    runs_z = (
        2 * F.size(F.filter(products, lambda product: product < 0)) - pair_count
    ) / F.sqrt(pair_count)
    correlation_z = _array_sum(products) / (
        (symbol_count**2 - 1) / 12 * F.sqrt(pair_count)
    )
    return F.array(
        _uniformity_p_value(values, symbol_count),
        *(2 * _normal_tail(F.abs(z)) for z in (runs_z, correlation_z)),
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes. Identifiers tend to have many common letters and few capitals."""

    def chi_squared_term(char_class: str) -> Column:
        expected = (
            F.length(token)
            * _count_matching_chars(alphabet, char_class)
            / F.length(alphabet)
        )
        return _bind_once(
            expected,
            lambda expected: F.try_divide(
                (_count_matching_chars(token, char_class) - expected) ** 2, expected
            ),
        )

    terms = F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return _bind_once(
        terms, lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1)
    )


def _case_runs_p_value(token: Column, alphabet: Column) -> Column:
    """Apply a runs test to lowercase letters versus other symbols, or to uppercase if the alphabet has no lowercase."""

    def runs_p_value(letters: str) -> Column:
        def two_sided_p_value(transition_prob: Column) -> Column:
            transition_pattern = (
                f"(?<=[{letters}])[^{letters}]|(?<=[^{letters}])[{letters}]"
            )
            transitions = F.regexp_count(token, F.lit(transition_pattern))
            pair_count = F.length(token) - 1
            variance = pair_count * transition_prob * (1 - transition_prob) + (
                pair_count - 1
            ) * transition_prob * (1 - 2 * transition_prob)
            return 2 * _normal_tail(
                F.abs(transitions - pair_count * transition_prob) / F.sqrt(variance)
            )

        letter_fraction = _count_matching_chars(alphabet, letters) / F.length(alphabet)
        return _bind_once(
            2 * letter_fraction * (1 - letter_fraction), two_sided_p_value
        )

    return F.when(alphabet.contains("a"), runs_p_value("a-z")).otherwise(
        runs_p_value("A-Z")
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _uniformity_p_value(values: Column, symbol_count: Column) -> Column:
    """Run a chi-squared uniformity test, pooling adjacent symbols into as many bins as the token length supports."""
    length = F.size(values)
    bin_count = F.greatest(
        F.least(symbol_count, F.floor(length / _EXPECTED_PER_CELL)), F.lit(2)
    )
    bins = F.transform(
        values,
        lambda value: F.floor(
            (value + (symbol_count - 1) / 2) * bin_count / symbol_count
        ),
    )

    def compute_statistic(observed: Column) -> Column:
        def chi_squared_term(bin_id: Column) -> Column:
            bin_width = F.ceil((bin_id + 1) * symbol_count / bin_count) - F.ceil(
                bin_id * symbol_count / bin_count
            )
            expected = length * bin_width / symbol_count
            return (
                length - F.size(F.array_remove(observed, bin_id)) - expected
            ) ** 2 / expected

        return _array_sum(
            F.transform(F.sequence(F.lit(0), bin_count - 1), chi_squared_term)
        )

    return _chi_squared_tail(_bind_once(bins, compute_statistic), bin_count - 1)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper tail by Wilson-Hilferty: the cube root of a chi-squared variable is nearly normal."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, within 0.3% relative error (Börjesson and Sundberg)."""

    def tail_probability(z: Column) -> Column:
        upper_tail = (
            F.exp(-z * z / 2)
            / F.sqrt(2 * F.pi())
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return _bind_once(z, tail_probability)


def _evidence_score(token: Column) -> Column:
    """Return -log10 of the token's p-value in grid steps, rounded down."""
    return F.floor(
        -_GRID_STEPS
        * F.log10(F.greatest(randomness_p_value(token), F.lit(_SMALLEST_P)))
    )


def _length_bucket(token: Column) -> Column:
    return F.floor(F.log2(F.length(token) + 0.5))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so the cost is O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(x, F.get(acc, i - stride))
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 0.5))), array, scan_step
        )

    return _bind_once(values, scan)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it. Spark skips subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
