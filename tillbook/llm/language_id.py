"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of bytes and max-pooled, and a softmax layer maps the features to
language probabilities. The network is trained with numpy on a bounded set of windows sampled by Spark. For inference,
the executors split each full text into windows and average their probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import map_texts, stored

UNDETERMINED_LANG = "und"

# This byte never occurs in valid UTF-8, so it can safely pad the last window of a text.
_PADDING = b"\xff"
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. At most ``max_documents`` * ``windows_per_document`` windows of ``window_bytes`` are sampled."""

    max_documents: int = 8000
    windows_per_document: int = 4
    window_bytes: int = 128
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 24
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteConvNet:
    """Byte-level CNN. ``filters[i][offset, byte]`` holds one weight for each filter of the i-th width."""

    languages: list[str]
    window_bytes: int
    filters: list[np.ndarray]
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, with shape (positions, windows, filters)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            num_positions = len(columns) - len(kernel) + 1
            feature_map = kernel[0].take(columns[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    columns[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def classify(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's features after max pooling and ReLU, and its language probabilities."""
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = features.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the filters, output weights and bias."""
        feature_maps = self.responses(windows)
        features, logit_grads = self.classify(feature_maps)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        feature_grads = np.hsplit(
            logit_grads @ self.output.T * (features > 0), len(self.filters)
        )
        gradients = []
        for kernel, feature_map, feature_grad in zip(
            self.filters, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            gradient = np.zeros(kernel.shape)
            for offset in range(len(kernel)):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    gradient[offset],
                    (input_bytes, np.arange(kernel.shape[2])),
                    feature_grad,
                )
            gradients.append(gradient)
        return [*gradients, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by unpadded length."""
        windows, text_indices = _split_into_byte_windows(texts, self.window_bytes)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            weights = (windows[batch] != _PADDING[0]).sum(axis=1, keepdims=True)
            np.add.at(
                totals,
                text_indices[batch],
                weights * self.classify(self.responses(windows[batch]))[1],
            )
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_network(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteConvNet:
    """Train on a bounded sample of ``text`` and ``lang``, balanced across languages as far as the data allow.

    Rows with a null language or no letters are dropped, and duplicates count once. Training is deterministic
    regardless of row order or partitioning.
    """
    sample = _sample_training_snippets(docs, config)
    languages = sorted({lang for lang, _ in sample})
    rng = np.random.default_rng(config.seed)
    filters = [
        rng.normal(0, 0.1, (width, 256, config.filters_per_width))
        for width in config.filter_widths
    ]
    output_weights = rng.normal(
        0, 0.1, (len(filters) * config.filters_per_width, len(languages))
    )
    filters = [kernel.astype(np.float32) for kernel in filters]
    network = ByteConvNet(
        languages,
        config.window_bytes,
        filters,
        output_weights,
        np.zeros(len(languages)),
    )
    if len(languages) > 1:
        windows, text_indices = _split_into_byte_windows(
            [snippet for _, snippet in sample], config.window_bytes
        )
        labels = np.searchsorted(
            np.array(languages, object), np.array([lang for lang, _ in sample], object)
        )
        _train_with_adam(
            network,
            windows[np.unique(text_indices, return_index=True)[1]],
            labels,
            config,
            rng,
        )
    return network


def identify_languages(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` for every row.

    Predictions depend only on the text. Texts that are null or have no letters get ``und`` with a score of 0, as do all
    texts if the network has no languages. Ties are broken alphabetically. Duplicate rows are preserved, other columns
    are ignored, and empty input produces an empty result. Very long texts are processed in windows without truncation.
    """

    def predict(texts: list[str]) -> dict:
        predictions = np.full(len(texts), UNDETERMINED_LANG, object)
        scores = np.zeros(len(texts))
        valid_rows = [row for row, text in enumerate(texts) if text]
        if valid_rows and network.languages:
            probabilities = network.probabilities([texts[row] for row in valid_rows])
            predictions[valid_rows] = np.array(network.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_rows] = probabilities.max(axis=1)
        return {"lang_pred": pa.array(predictions, pa.string()), "score": scores}

    texts = docs.select("doc_id", F.when(_has_letter(), F.col("text")).alias("text"))
    return map_texts(texts, predict, "lang_pred string, score double")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_snippets(
    docs: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Sample (language, snippet) pairs, using text hashes to select both the texts and the snippet offsets."""
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    last_start = F.greatest(F.length("text") - config.window_bytes + 1, F.lit(1))
    hashed = labelled.filter(_has_letter()).select(
        "lang", "text", text_hash.alias("lot"), last_start.alias("last_start")
    )
    starts = (
        1 + F.pmod(F.hash("lot", F.lit(i)), "last_start")
        for i in range(config.windows_per_document)
    )
    snippets = F.array(
        *(F.substring("text", start, config.window_bytes) for start in starts)
    ).alias("snippets")

    # Approximate each text's rank by hash within its language, so taking the lowest ranks balances the languages.
    approx_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    lang_counts = stored(
        hashed.select("lang", "lot").distinct().groupBy("lang").count()
    )
    candidates = hashed.select("lang", "lot", snippets).join(lang_counts, "lang")
    candidates = candidates.select(
        approx_rank.alias("turn"), "lang", "snippets"
    ).filter(F.col("turn") <= config.max_documents)
    rows = (
        candidates.distinct()
        .orderBy("turn", "lang")
        .limit(config.max_documents)
        .collect()
    )
    return [(row.lang, snippet) for row in rows for snippet in row.snippets]


def _split_into_byte_windows(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lowercased, space-wrapped texts into windows of ``size`` bytes; return the windows and text indices."""
    encoded = [f" {text.lower()} ".encode() for text in texts]
    padded = [data + _PADDING * (-len(data) % size) for data in encoded]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(data) // size for data in padded]
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, size), text_indices


def _train_with_adam(
    network: ByteConvNet,
    windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train with Adam and linear learning rate decay. Windows are randomly truncated to mimic a text's last window."""
    parameters = [*network.filters, network.output, network.output_bias]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(windows), size=config.batch_size)
        lengths = rng.integers(8, 4 * config.window_bytes, size=(config.batch_size, 1))
        batch = np.where(
            np.arange(config.window_bytes) < lengths,
            windows[batch_indices],
            _PADDING[0],
        )
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(batch, labels[batch_indices])
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
