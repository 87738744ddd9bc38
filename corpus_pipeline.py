"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema. Each result is
written as Parquet to the session's shared directory and read back, so losing an executor recomputes at most part of one
stage. All stages process texts without truncation, ignore extra columns regardless of name, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.line_dedup import drop_duplicate_lines
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import build_packing_manifest, read_documents
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tasks import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or outside their language's perplexity bounds.

    Null and empty texts are dropped. Perplexity bounds are inclusive, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left empty.

    Occurrences are ordered by document ID, nulls last. Null texts are kept and empty texts are dropped. Duplicate rows
    are treated as one document.
    """
    return drop_duplicate_lines(docs).filter("text IS DISTINCT FROM ''")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID (nulls last) in each near-duplicate cluster.

    Duplicate rows collapse to a single row. Null and blank texts form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and other high-entropy tokens with a redaction marker.

    All rows are kept, including duplicates, and null and empty texts are unchanged. Overlapping spans share one marker.
    """
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 2,048-token sequences.

    A null or empty text yields only the end-of-text token, and duplicate rows are each packed. Ties between chunks of
    equal length are broken deterministically by content.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
