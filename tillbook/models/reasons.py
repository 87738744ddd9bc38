"""Reason categories for manual adjustments, learnt from their free-text descriptions.

Descriptions repeat a few reasons with typos, ticket numbers, prefixes and long notes. Fuzzy matching tolerates all of
these: a wording (a normalised description) matches a phrase if it contains most of the phrase's character trigrams.
The canonical reasons are the frequent phrases that match no more frequent phrase, and each wording is assigned to its
highest-scoring reason.

The algorithm is iterative. Each pass takes the most frequent unmatched phrases, up to what can be broadcast, until none
remain. A reason is therefore found regardless of how many other adjustments there are. Each pass first reduces its
phrases to canonical reasons, so the other wordings are compared only with that small set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY, sum_or_zero
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.session import materialise_parquet

NO_DESCRIPTION_REASON = "(no description)"
OTHER_REASON = "(other)"

# Matches a clause containing only a reference number, such as ", ticket 4711" or "(#12)".
_REFERENCE_NUMBER_PATTERN = r"[,;(\[]\s*+\p{L}*+[\s#:.-]*+[0-9]+"
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"
# A pass stops adding phrases once their total length reaches this limit.
_CHARS_PER_PASS = 1_000_000
# Number of top phrases to match against first. Most phrases match one of them and can skip the pairwise comparison.
_LEADING_PHRASES = 32


def adjustment_reason_groups(
    adjustments: DataFrame,
    *,
    min_uses: int = 2,
    min_overlap: float = 0.65,
    phrases_per_pass: int = 10_000,
) -> DataFrame:
    """Aggregate wording counts, adjustment counts and credited and debited amounts by learnt reason.

    A phrase is frequent if it occurs at least ``min_uses`` times. A wording matches it if it contains at least
    ``min_overlap`` of its trigrams. Every adjustment is counted: under :data:`OTHER_REASON` if it matches no reason, or
    under :data:`NO_DESCRIPTION_REASON` if its normalised description is empty.
    """
    amount = F.col("amount")
    unmatched = materialise_parquet(
        adjustments.groupBy(
            _normalise_description(F.col("description")).alias("wording")
        )
        .agg(
            F.count("*").alias("entry_count"),
            sum_or_zero(F.when(amount > 0, amount)).alias("credited"),
            sum_or_zero(F.when(amount < 0, -amount)).alias("debited"),
        )
        .withColumn("wording_id", F.unhex(F.md5("wording")))
    )
    matched_dfs = []
    while not (
        phrases := _get_top_phrases(unmatched, min_uses, phrases_per_pass)
    ).isEmpty():
        reasons = _select_canonical_reasons(phrases, min_overlap)
        assigned = materialise_parquet(
            unmatched.join(
                _assign_reasons(unmatched, reasons, min_overlap), "wording_id", "left"
            )
        )
        matched_dfs.append(assigned.filter(all_not_null("reason")))
        unmatched = assigned.filter(F.col("reason").isNull()).drop("reason")

    uncategorised = unmatched.withColumn(
        "reason",
        F.when(F.col("wording") != "", OTHER_REASON).otherwise(NO_DESCRIPTION_REASON),
    )
    return (
        union_by_name([*matched_dfs, uncategorised])
        .groupBy("reason")
        .agg(
            F.count("*").alias("wording_count"),
            F.sum("entry_count").alias("entry_count"),
            sum_or_zero("credited").alias("credited"),
            sum_or_zero("debited").alias("debited"),
        )
        .withColumn("total_amount", (F.col("credited") - F.col("debited")).cast(MONEY))
    )


def _normalise_description(description: Column) -> Column:
    """Lowercase a description and strip accents, reference numbers, digits and punctuation."""
    unaccented = F.translate(
        F.lower(F.coalesce(description, F.lit(""))), _ACCENTED, _PLAIN
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, _REFERENCE_NUMBER_PATTERN, " "), r"\P{L}+", " "
        )
    )


def _get_top_phrases(wordings: DataFrame, min_uses: int, max_phrases: int) -> DataFrame:
    """Return the most frequent phrases that fit within the count and character limits of one pass."""
    order_by = [F.desc("uses"), F.length("phrase"), "phrase_id"]
    phrases = wordings.selectExpr(
        "wording_id AS phrase_id", "wording AS phrase", "entry_count AS uses"
    )
    phrases = (
        phrases.filter((F.col("phrase") != "") & (F.col("uses") >= min_uses))
        .orderBy(*order_by)
        .limit(max_phrases)
    )
    preceding_chars = F.sum(F.length("phrase")).over(
        Window.orderBy(*order_by)
    ) - F.length("phrase")
    top_phrases = (
        phrases.withColumn("fits", preceding_chars < _CHARS_PER_PASS)
        .filter("fits")
        .drop("fits")
    )
    return materialise_parquet(
        top_phrases.withColumn("phrase_trigrams", _extract_trigrams("phrase"))
    )


def _select_canonical_reasons(phrases: DataFrame, min_overlap: float) -> DataFrame:
    """Return the phrases that do not match a more frequent phrase."""
    window = Window.orderBy(F.desc("uses"), F.size("phrase_trigrams"), "phrase_id")
    reasons = ranked = phrases.withColumn("place", F.row_number().over(window))
    is_leading = F.col("place") <= _LEADING_PHRASES
    for is_candidate in (
        [is_leading, ~is_leading]
        if phrases.count() > _LEADING_PHRASES
        else [is_leading]
    ):
        tokenised = reasons.selectExpr(
            "place AS wording_id", "phrase_trigrams AS trigrams"
        )
        matches = _match_phrases(
            tokenised, ranked.filter(is_candidate), min_overlap
        ).filter(F.col("place") < F.col("wording_id"))
        reasons = materialise_parquet(
            reasons.join(
                matches.selectExpr("wording_id AS place").distinct(),
                "place",
                "left_anti",
            )
        )
    return reasons


def _assign_reasons(
    wordings: DataFrame, reasons: DataFrame, min_overlap: float
) -> DataFrame:
    """Return the highest-scoring ``reason`` for each ``wording_id`` with at least one match."""
    tokenised = materialise_parquet(
        _repartition_descriptions(wordings).select(
            "wording_id", _extract_trigrams("wording").alias("trigrams")
        )
    )
    # Cube the overlap so that a long phrase with a typo outranks a short exact match, but a marginal match does not.
    score = F.col("size") * F.col("overlap") ** 3
    best_phrase_id = F.max_by("phrase_id", F.struct(score, "uses", "phrase_id")).alias(
        "phrase_id"
    )
    best_matches = (
        _match_phrases(tokenised, reasons, min_overlap)
        .groupBy("wording_id")
        .agg(best_phrase_id)
    )
    return best_matches.join(F.broadcast(reasons), "phrase_id").select(
        "wording_id", F.col("phrase").alias("reason")
    )


def _match_phrases(
    tokenised: DataFrame, phrases: DataFrame, min_overlap: float
) -> DataFrame:
    """Join each ``wording_id`` to the phrases its ``trigrams`` match, adding the phrase ``size`` and ``overlap``."""
    tokenised = _repartition_descriptions(tokenised)
    wording_trigrams = tokenised.select(
        "wording_id", F.explode("trigrams").alias("trigram")
    )
    phrase_size = F.size("phrase_trigrams")
    shared_count = F.size(F.array_intersect("trigrams", "phrase_trigrams"))

    # Prefix filtering: any match must contain one of the phrase's rarest trigrams, so skip joining on frequent ones.
    phrase_trigrams = phrases.select(
        "phrase_id",
        phrase_size.alias("size"),
        F.explode("phrase_trigrams").alias("trigram"),
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("phrase_id").orderBy(F.asc_nulls_first("count"), "trigram")
    )
    ranked = phrase_trigrams.join(
        wording_trigrams.groupBy("trigram").count(), "trigram", "left"
    ).withColumn("rarity", rarity_rank)
    max_missing = F.ceil(F.col("size") * (1 - min_overlap))
    rare_trigrams = ranked.filter(F.col("rarity") <= max_missing + 1).select(
        "trigram", "phrase_id"
    )
    # Long texts can share many rare trigrams, so deduplicate the candidates to compare each pair only once.
    candidate_pairs = (
        wording_trigrams.join(F.broadcast(rare_trigrams), "trigram")
        .select("wording_id", "phrase_id")
        .distinct()
    )
    return (
        candidate_pairs.join(tokenised, "wording_id")
        .join(F.broadcast(phrases), "phrase_id")
        .withColumns({"size": phrase_size, "overlap": shared_count / phrase_size})
        .filter(F.col("overlap") >= min_overlap)
    )


def _repartition_descriptions(wordings: DataFrame) -> DataFrame:
    """Repartition by ``wording_id``. Matching is CPU-heavy, so size-based partitioning would create too few tasks."""
    return wordings.repartition(
        int(wordings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "wording_id",
    )


def _extract_trigrams(text: str) -> Column:
    """Return the distinct character trigrams of the text after padding it with a space on each side."""
    return F.array_distinct(
        F.regexp_extract_all(F.concat(F.lit(" "), text, F.lit(" ")), F.lit("(?=(...))"))
    )
