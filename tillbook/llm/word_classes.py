"""Encode texts as sequences of one-byte word classes for n-gram models of word order.

Tokens are runs of letters, digits or symbols. Each of a language's most frequent tokens (function words and
punctuation) gets its own class. All others fall back to a shape class: lowercase, capitalised, numeric or symbolic.
This captures sentence structure, which varies little by topic, and keeps the model small at any corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.parcels import pack_array, find_run_boundaries, concat_ranges
from tillbook.llm.tasks import Batches, aggregate_counts, map_batches, stored, get_texts
from tillbook.llm.words import WHITE_SPACE, hash_spans
from tillbook.operators.keyed import join_salted

# Number of tokens that get their own class. The codes after these cover out-of-vocabulary tokens.
VOCABULARY = 80
_LETTERS, _CAPITALISED, _DIGITS, _MARKS, _SPACE = range(VOCABULARY, VOCABULARY + 5)
# Each language's vocabulary takes 2 KB.
_MAX_BROADCAST_LANGUAGES = 10_000


def encode_word_classes(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its word-class bytes, using token frequencies across all rows with the same ``lang``."""
    counts = map_batches(
        texts.select("lang", "text"),
        _count_tokens,
        "lang string, token long, count long",
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "token")
    )
    ranked = (
        counts.groupBy("lang", "token")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
    )
    top_tokens = ranked.filter(F.col("rank") <= VOCABULARY).groupBy("lang")
    vocabularies = stored(
        top_tokens.agg(F.sort_array(F.collect_list("token")).alias("vocabulary"))
    )
    if vocabularies.count() <= _MAX_BROADCAST_LANGUAGES:
        joined = texts.join(F.broadcast(vocabularies), "lang", "left")
    else:
        joined = join_salted(texts, vocabularies, ["lang"], "left")
    return map_batches(
        joined,
        _classify_tokens,
        f"{joined.drop('text', 'vocabulary').schema.toDDL()}, text binary",
    )


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, each token's fallback shape class, and the offsets delimiting each text."""
    encoded = [text.encode() for text in texts]
    data = b" ".join([*encoded, b" " * 8])
    byte_classes = np.frombuffer(data.translate(_build_byte_class_table()), np.uint8)
    run_boundaries = find_run_boundaries(byte_classes)
    token_runs = np.flatnonzero(byte_classes[run_boundaries[:-1]] != _SPACE)
    starts = run_boundaries[token_runs]
    first_two_bytes = np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
    shapes = np.where(
        _build_capital_lookup()[first_two_bytes[starts]],
        _CAPITALISED,
        byte_classes[starts],
    )
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return (
        hash_spans(data, starts, run_boundaries[token_runs + 1]).view(np.int64),
        shapes,
        offsets,
    )


def _count_tokens(batches: Batches) -> Batches:
    def count_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        hashes, _, offsets = tokens(get_texts(batch))
        for lang, rows in _group_rows_by_language(batch).items():
            yield lang, *np.unique(
                hashes[concat_ranges(offsets[:-1][rows], offsets[1:][rows])],
                return_counts=True,
            )

    return aggregate_counts(
        (counts for batch in batches for counts in count_batch(batch)),
        ["lang", "token", "count"],
    )


def _classify_tokens(batches: Batches) -> Batches:
    for batch in batches:
        hashes, classes, offsets = tokens(get_texts(batch))
        for rows in _group_rows_by_language(batch).values():
            if len(
                token_indices := concat_ranges(offsets[:-1][rows], offsets[1:][rows])
            ):
                vocabulary = batch["vocabulary"][rows[0]].values.to_numpy()
                lang_hashes = hashes[token_indices]
                vocab_ids = np.searchsorted(vocabulary[:-1], lang_hashes)
                classes[token_indices] = np.where(
                    vocabulary[vocab_ids] == lang_hashes,
                    vocab_ids,
                    classes[token_indices],
                )
        yield batch.drop_columns(["text", "vocabulary"]).append_column(
            "text", pack_array(classes, offsets)
        )


def _group_rows_by_language(batch: pa.RecordBatch) -> dict[str, list[int]]:
    rows_by_lang = defaultdict(list)
    for row_index, lang in enumerate(batch["lang"].to_pylist()):
        rows_by_lang[lang].append(row_index)
    return rows_by_lang


@cache
def _build_byte_class_table() -> bytes:
    def classify_byte(byte: bytes) -> int:
        if byte.isalpha() or not byte.isascii():
            return _LETTERS
        return _SPACE if byte in WHITE_SPACE else _DIGITS if byte.isdigit() else _MARKS

    return bytes(classify_byte(bytes([code])) for code in range(256))


@cache
def _build_capital_lookup() -> np.ndarray:
    """Build an is-uppercase table indexed by a token's first two bytes, which fit one letter of a cased alphabet."""
    return np.array(
        [
            pair.to_bytes(2).decode(errors="replace")[0].isupper()
            for pair in range(1 << 16)
        ]
    )
