"""Helpers for joining per-document decisions back to their documents.

Decisions are computed on narrow tables without the text. The join key is the document id plus a content hash, so a null
or duplicate id never causes a decision to be applied to the wrong document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.sieve import split_by_hash_filter


def content_hash(docs: DataFrame, *extra_columns: str) -> Column:
    return F.xxhash64(docs["text"], *(docs[name] for name in extra_columns)).alias(
        "content_hash"
    )


def document_join_condition(
    docs: DataFrame, decisions: DataFrame, *extra_columns: str
) -> Column:
    """Return the join condition between documents and a table keyed by ``doc_id`` and ``content_hash``."""
    same_content = content_hash(docs, *extra_columns) == decisions["content_hash"]
    return docs["doc_id"].eqNullSafe(decisions["doc_id"]) & same_content


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, *extra_columns: str
) -> DataFrame:
    """Join documents to their decisions, aliased as ``decisions``. A shuffle hash join avoids sorting the texts."""
    same_content = content_hash(docs, *extra_columns) == F.col("decisions.content_hash")
    same_id = docs["doc_id"].eqNullSafe(F.col("decisions.doc_id"))
    return docs.join(
        decisions.hint("shuffle_hash").alias("decisions"), same_id & same_content, how
    )


def split_affected_documents(
    docs: DataFrame, decisions: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may match a decision and the rest, which can skip the shuffle."""
    return split_by_hash_filter(
        docs, content_hash(docs, *extra_columns), decisions.select("content_hash")
    )


def dedup_priority(*extra_columns: str) -> Column:
    """Return the sort key that decides which duplicate to keep: ascending ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "content_hash",
        *extra_columns,
    )


def columns_with_updated_text(docs: DataFrame, new_text: Column) -> list[Column]:
    """Return the columns of ``docs``, updating ``text`` and any integer ``n_chars`` where ``new_text`` is not null."""
    updates = {"text": new_text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.length(new_text)
    originals = {
        name: docs["`" + name.replace("`", "``") + "`"] for name in docs.columns
    }
    return [
        F.coalesce(updates[name], column).alias(name) if name in updates else column
        for name, column in originals.items()
    ]
