"""Score documents with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The probability of a word is w * (its relative frequency given the context) + (1 - w) * (its probability under the next
lower order), ending in a uniform distribution over the vocabulary plus one unknown word. The weight w depends on the
n-gram order and on the context's log2 frequency bucket. To fit the weights, some training documents are deleted from
the counts, and expectation-maximisation (EM) maximises their likelihood under the remaining counts.

The counts grow with the corpus and are never pruned or collected; see :mod:`tillbook.llm.ngram_counts`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.ngram_counts import CountedBlock, CountedCorpus, count_ngrams
from tillbook.llm.tasks import Batches, map_batches, stored

# Bucket 0 holds unseen contexts, whose weight is 0; bucket b holds frequencies in [2 ** (b - 1), 2 ** b).
NUM_FREQUENCY_BUCKETS = 64


@dataclass(frozen=True)
class InterpolatedModel:
    """``weights[n - 1, bucket]`` weights the n-gram estimate; ``history`` holds the held-out score per EM iteration."""

    corpus: CountedCorpus
    weights: np.ndarray
    history: list[float]

    def scores(self) -> DataFrame:
        """Return each row's log10 probability, ``score``, using the counts from all training documents.

        The result also has ``doc_id``, ``held_out``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen
        in training), ``train_tokens`` and ``base_score``, the log10 probability under an add-one unigram baseline.
        """
        schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return self.corpus.map_blocks(
            partial(_scores, weights=self.weights), f"{self.corpus.carried}, {schema}"
        )


def fit_interpolated_model(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    order: int = 3,
    delete_one_in: int = 10,
    tolerance: float = 5e-4,
    max_passes: int = 30,
    block_tokens: int = 500_000,
) -> InterpolatedModel:
    """Fit the model on all documents except those where ``held_out`` is true, which are only scored.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null text is treated as
    empty. Null ids and duplicate rows are counted normally. The deleted split is selected by text hash, so duplicates
    cannot leak across splits. EM stops once an iteration improves the per-token log10 likelihood by less than
    ``tolerance``. A bucket with no held-out n-grams keeps a weight of 0.5. Other columns are ignored, and empty input
    produces no scores. Very long texts are not truncated; their block grows to fit.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    is_deleted = (
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(delete_one_in)) == 0
    )
    texts = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        (is_deleted & ~held_out).alias("deleted"),
        "text",
    )
    corpus = count_ngrams(texts, order, block_tokens)
    schema = "estimates binary, buckets binary, repeats binary"
    stats = stored(
        corpus.map_blocks(_extract_deleted_ngram_stats, schema, only_deleted=True)
    )

    weights = np.full((order, NUM_FREQUENCY_BUCKETS), 0.5)
    history = []
    weights[:, 0] = 0
    while len(history) < max_passes and not (
        len(history) > 1 and history[-1] - history[-2] < tolerance
    ):
        e_step = partial(
            _compute_expected_counts, weights=weights, floor=1 / (corpus.vocabulary + 1)
        )
        counts = map_batches(
            stats,
            e_step,
            "cell long, chosen double, reached double, log_sum double, tokens double",
        )
        sums = np.array(
            counts.groupBy("cell")
            .sum("chosen", "reached", "log_sum", "tokens")
            .collect()
        ).reshape(-1, 5)
        if not len(sums):
            break
        cells, chosen, reached, log_sum, tokens = sums.T
        weights = weights.copy()
        # A pseudocount of 0.5 per outcome stops a sparse bucket from giving the lower orders zero weight.
        weights.flat[cells.astype(int)] = (chosen + 0.5) / (reached + 1)
        weights[:, 0] = 0
        history.append(log_sum.sum() / tokens.sum())
    return InterpolatedModel(corpus, weights, history)


def _compute_mle_estimates(
    ngram_counts: np.ndarray, context_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood estimates and the frequency buckets of their contexts."""
    return ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]


def _extract_deleted_ngram_stats(block: CountedBlock) -> pa.Table:
    """Return counts of a deleted block's distinct n-grams, with estimates and buckets from the remaining documents."""
    ngrams = block.grams(block.order)
    indices = ngrams.first_seen
    counts = block.counts(without_deleted=True)
    estimates, buckets = zip(
        *(
            _compute_mle_estimates(grams[indices], contexts[indices])
            for grams, contexts in counts
        )
    )
    arrays = [
        np.array(estimates, np.float32),
        np.array(buckets, np.uint8),
        ngrams.repeats,
    ]
    return pa.table(
        [[array.tobytes()] for array in arrays], ["estimates", "buckets", "repeats"]
    )


def _compute_expected_counts(
    batches: Batches, weights: np.ndarray, floor: float
) -> Batches:
    """Run the E-step: per order and bucket, compute the expected token counts that reach and select that estimate."""
    sums = {
        name: np.zeros(weights.shape)
        for name in ("chosen", "reached", "log_sum", "tokens")
    }
    for row in (row for batch in batches for row in batch.to_pylist()):
        counts = np.frombuffer(row["repeats"], np.int64)
        estimates = np.frombuffer(row["estimates"], np.float32).reshape(
            len(weights), -1
        )
        buckets = (
            np.frombuffer(row["buckets"], np.uint8)
            .reshape(estimates.shape)
            .astype(np.intp)
        )
        lambdas = np.take_along_axis(weights, buckets, axis=1)
        mixtures = [floor]
        for weight, estimate in zip(lambdas, estimates):
            mixtures.append(weight * estimate + (1 - weight) * mixtures[-1])
        scale = counts / mixtures[-1]
        for level in reversed(range(len(weights))):
            sums["chosen"][level] += np.bincount(
                buckets[level],
                scale * lambdas[level] * estimates[level],
                NUM_FREQUENCY_BUCKETS,
            )
            sums["reached"][level] += np.bincount(
                buckets[level], scale * mixtures[level + 1], NUM_FREQUENCY_BUCKETS
            )
            scale *= 1 - lambdas[level]
        sums["log_sum"][0, 0] += counts @ np.log10(mixtures[-1])
        sums["tokens"][0, 0] += counts.sum()
    if sums["tokens"].any():
        yield pa.record_batch(
            {"cell": np.arange(weights.size)}
            | {name: cells.ravel() for name, cells in sums.items()}
        )


def _scores(block: CountedBlock, weights: np.ndarray) -> pa.Table:
    probabilities = 1 / (block.vocabulary + 1)
    unigram_counts = None
    for level_weights, (ngram_counts, context_counts) in zip(weights, block.counts()):
        estimates, buckets = _compute_mle_estimates(ngram_counts, context_counts)
        probabilities = (
            level_weights[buckets] * estimates
            + (1 - level_weights[buckets]) * probabilities
        )
        unigram_counts = ngram_counts if unigram_counts is None else unigram_counts
    baseline_probs = (unigram_counts + 1) / (block.train_tokens + block.vocabulary + 1)
    columns = {
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(unigram_counts > 0, block.starts, dtype=np.int64),
        "train_tokens": np.full(len(block.starts), block.train_tokens),
        "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
        "score": np.add.reduceat(np.log10(probabilities), block.starts),
    }
    return pa.table({"doc_id": block.doc_ids, "held_out": block.held_out} | columns)
