"""SentencePiece N-best encoding and decoding, built on :mod:`tillbook.llm.lattice`."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.lattice import PieceModel
from tillbook.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    ship_package,
    get_texts,
)
from tillbook.llm.vocabularies import TokenizerFile

_CHARS_PER_BATCH = 1 << 20


def encode_n_best(docs: DataFrame, model_path: str | Path, n: int = 3) -> DataFrame:
    """Return the ``n`` best segmentations of each text, or all of them if there are fewer.

    The columns are ``doc_id``, a 1-based ``rank``, ``score`` (a natural log probability), ``ids`` as little-endian
    32-bit integers, and ``round_trip``: whether the ids decode to the original text, which holds unless the model's
    normaliser changed it or a character is out of vocabulary. Null text is treated as empty and has a single empty
    segmentation. Ties are broken deterministically. Null ids and duplicate rows are encoded normally, other columns
    are ignored, and empty input gives an empty result. Very long texts are encoded in full, in linear time.

    Unigram model scores are used as is. BPE merge ranks are converted to probabilities using Zipf's law, so the best
    segmentation is valid but may differ from the result of greedy merging.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    model = TokenizerFile.read(model_path)

    def encode_batches(batches: Batches) -> Batches:
        piece_model = _load_piece_model(model)
        for batch in batches:
            for chunk in chunk_by_size(
                enumerate(get_texts(batch)),
                lambda indexed_text: len(indexed_text[1]),
                _CHARS_PER_BATCH,
            ):
                texts = dict(chunk)
                n_best_by_row = zip(texts, piece_model.n_best(list(texts.values()), n))
                records = (
                    (index, rank, *segmentation)
                    for index, n_best in n_best_by_row
                    for rank, segmentation in enumerate(n_best, 1)
                )
                row_indices, ranks, scores, ids = map(list, zip(*records))
                round_trip = [
                    piece_model.decode(token_ids) == texts[index]
                    for index, token_ids in zip(row_indices, ids)
                ]
                columns = [
                    batch["doc_id"].take(row_indices),
                    pa.array(ranks, pa.int32()),
                    scores,
                    ids,
                    round_trip,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "rank", "score", "ids", "round_trip"]
                )

    schema = f"{docs.select('doc_id').schema.toDDL()}, rank int, score double, ids binary, round_trip boolean"
    return map_batches(docs.select("doc_id", "text"), encode_batches, schema)


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. Null ``ids`` give null text.

    Control ids are skipped, out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes become the
    replacement character.
    """
    model = TokenizerFile.read(model_path)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                (
                    None
                    if token_ids is None
                    else _load_piece_model(model).decode(token_ids)
                )
                for token_ids in ids.to_pylist()
            ],
            pa.string(),
        )

    ship_package(encoded.sparkSession)
    return encoded.withColumn("text", decode_ids("ids"))


@lru_cache(maxsize=1)
def _load_piece_model(model: TokenizerFile) -> PieceModel:
    return PieceModel(model.content)
