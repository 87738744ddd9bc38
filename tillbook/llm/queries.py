"""Predefined corpus queries that run each operator with standard parameters over a full table in a folder."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.folders import HadoopDirectory
from tillbook.llm import packing, segmentation
from tillbook.llm.bayes_minhash import ShingleSimilarity
from tillbook.llm.fill_in_middle import fill_in_middle, restore_original_text
from tillbook.llm.interpolation import fit_interpolated_model
from tillbook.llm.language_id import identify_languages, train_language_network
from tillbook.llm.lexical_search import Bm25, build_index
from tillbook.llm.line_dedup import build_line_dedup_report
from tillbook.llm.minhash_dedup import find_minhash_components
from tillbook.llm.quality import assess_quality
from tillbook.llm.secret_scan import scan_secrets
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.top_k import quantise, top_k_inner_products
from tillbook.session import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Spark's minimum input split size. A table with fewer bytes than this per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(asked.components, found.components)]), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_LOWER_CASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS terms FROM postings
), weighted AS (
    SELECT
        doc_id, term, tf,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        10 + 90 * (sum(tf) OVER (PARTITION BY doc_id))::BIGINT * docs // terms AS relative_length
    FROM postings, corpus
), scored AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * relative_length)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN weighted USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

MINHASH_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[n + 1 : n + 3], ' ') FOR n IN range(greatest(len(words) - 2, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reachable (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 1 + 8 * place, 8))::BIGINT FOR place IN range(4)] AS draws,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut
    FROM documents
), cut AS (
    SELECT
        doc_id, whole, n,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm'
             ELSE 'psm' END AS form,
        concat(array_to_string(units[1:first_cut], '')) AS prefix,
        concat(array_to_string(units[first_cut + 1:second_cut], '')) AS middle,
        concat(array_to_string(units[second_cut + 1:], '')) AS suffix
    FROM drawn
)
SELECT
    doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                     ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopDirectory(spark, folder).size_of("documents.parquet")
        < num_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, perplexities and quality filter decision."""
    return assess_quality(read_documents(spark, folder))


def n_best_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's three best SentencePiece segmentations and whether each decodes to the original text."""
    return segmentation.encode_n_best(
        read_documents(spark, folder),
        _resolve_tokenizer_path(tokenizers, PIECE_MODEL),
        n=3,
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten other vectors by inner product for every hundredth id, quantising to steps of 1/1024."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("embedding")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read_documents(spark, folder), tokenizers)


def build_packing_manifest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack the given documents, replacing each piece's token ids with the checksum ``ids_crc32``."""
    pieces = packing.tokenize_and_chunk(
        docs,
        _resolve_tokenizer_path(tokenizers, WORD_TOKENIZER),
        capacity=2048,
        end_id=0,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as a string, with counts and a digest of the fixed-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    scanned = scan_secrets(read_documents(spark, folder)).withColumnRenamed(
        "spans", "found"
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizers: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over 4,096 tokens. ``cache`` defaults to a new cache."""
    cache = cache or scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_documents(spark, folder),
        _resolve_tokenizer_path(tokenizers, PIECE_MODEL),
        cache,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained on four of five folds, excluding ``held_out``."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_network(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines in the corpus, and report the removed lines per document."""
    return build_line_dedup_report(read_documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return document log probabilities under a trigram model trained on six of seven folds, excluding ``held_out``."""
    return fit_interpolated_model(
        read_documents(spark, folder), _in_fold(2, of=7), order=3
    ).scores()


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in the ``benchmark`` table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return build_index(read_documents(spark, folder)).search(
        items, k=10, scoring=Bm25(k1_tenths=8, b_hundredths=90)
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's three-word shingle count and its near-duplicate group (Jaccard similarity >= 0.85)."""
    return find_minhash_components(
        read_documents(spark, folder),
        ShingleSimilarity(shingle_words=3, threshold_percent=85),
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the restored text."""
    return fill_in_middle(read_documents(spark, folder)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_tokenizer_path(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
