from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_duckdb,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, sample_data_dir
from tillbook.llm import lexical_search
from tillbook.llm.best_position import ImpactLists
from tillbook.llm.lexical_search import build_index
from tillbook.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches

NO_COMPETING_SCORES = np.empty(0, np.int64)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_bm25_ranking(items, rows, k):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(extract_terms(text))

    def score_document(query_terms, counts):
        length_norm = 10 + 90 * counts.total() * len(docs) // total_terms
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + 8 * length_norm))
            for term, tf in counts.items()
            if term in query_terms
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score_document(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def make_items_df(spark, items):
    extra_columns = {
        name: F.lit(name) for name in ("block", "task", "score", "rank", "doc_id")
    }
    return spark.createDataFrame(items, "item_id long, text string").withColumns(
        extra_columns
    )


def make_impact_lists(impacts):
    terms, docs = np.nonzero(impacts)
    return ImpactLists(terms, docs, impacts[terms, docs], len(impacts))


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (5, 30), elements=st.integers(0, 4)),
    st.integers(1, 6),
    st.lists(st.integers(1, 12)),
)
def test_documents_at_or_above_kth_score_are_scored_exactly_once(
    impacts, k, competing_scores
):
    docs, scores = make_impact_lists(impacts).search(
        np.array([0, 2, 3]), k, np.array(competing_scores, np.int64)
    )
    expected_scores = impacts[[0, 2, 3]].sum(axis=0)
    kth_score = max(sorted([*expected_scores, *competing_scores])[-k], 1)
    assert len(set(docs)) == len(docs) and (scores == expected_scores[docs]).all()
    assert set(np.flatnonzero(expected_scores >= kth_score)) <= set(docs)


def test_best_position_bound_terminates_search_before_sorted_access_bound():
    impacts = np.array([[9, 8, 7, 1, 1], [7, 9, 8, 1, 1], [8, 7, 9, 1, 1]])
    docs, _ = make_impact_lists(impacts).search(np.arange(3), 1, NO_COMPETING_SCORES)
    assert sorted(docs) == [0, 1, 2]


def test_search_scans_all_threshold_ties_then_terminates_early():
    impacts = np.array([[5] * 40 + [1] * 5000])
    docs, _ = make_impact_lists(impacts).search(np.arange(1), 3, NO_COMPETING_SCORES)
    assert set(range(40)) <= set(docs) and len(docs) < 80
    assert not len(
        make_impact_lists(impacts).search(np.arange(1), 3, np.array([6, 6, 6]))[0]
    )


@pytest.mark.parametrize(
    ("partitions", "postings_per_shard", "block_bytes"),
    [(1, 50, 2**22), (7, 10**6, 300_000)],
)
def test_rankings_match_brute_force_bm25(
    spark, monkeypatch, partitions, postings_per_shard, block_bytes
):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(1, 80), rng.choice(["north", "east"]))
        for _ in range(300)
    ]
    tied_rows = [
        (doc_id, "Tied, TIED; tied_text")
        for doc_id in [None, *rng.sample(range(1000, 2000), 150)]
    ]
    rows = [
        *enumerate(texts),
        *tied_rows,
        *EDGE_CASE_ROWS,
        (500, generate_text(rng, 400_000)),
        (501, "w" * 3_000_000 + " tied"),
    ]
    items = [
        *(
            (item_id, generate_text(rng, 12, rng.choice(["north", "east"])))
            for item_id in range(20)
        ),
        *EDGE_CASE_ROWS,
        (30, "tied tied TEXT"),
        (31, "nowhere-to-find"),
        (32, generate_text(rng, 100_000)),
    ]
    monkeypatch.setattr(lexical_search, "_FAN_IN", 2)
    index = build_index(make_documents_df(spark, rows, partitions), postings_per_shard)
    assert index.shard_count > 1
    assert_rows_equal(
        index.search(make_items_df(spark, items), 7, block_bytes=block_bytes),
        reference_bm25_ranking(items, rows, 7),
    )


def test_term_present_in_every_document_scores_zero(spark):
    index = build_index(
        make_documents_df(
            spark,
            [
                (doc_id, "common rare" if doc_id == 7 else "common")
                for doc_id in range(600)
            ],
        )
    )
    matches_df = index.search(make_items_df(spark, [(1, "common"), (2, "rare common")]))
    assert_rows_equal(matches_df.drop("score"), [(2, 1, 7)])


def test_search_returns_no_rows_without_items_or_terms(spark):
    nonempty_rows = [(1, "word")]
    for rows, items in (
        (nonempty_rows, []),
        ([], nonempty_rows),
        ([(1, None), (2, "...")], nonempty_rows),
        (nonempty_rows, [(1, None)]),
    ):
        matches_df = build_index(make_documents_df(spark, rows)).search(
            make_items_df(spark, items)
        )
        assert (
            matches_df.columns == ["item_id", "rank", "doc_id", "score"]
            and matches_df.isEmpty()
        )


def test_benchmark_query_matches_duckdb(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_duckdb(
        benchmark_matches(spark, data_dir), BENCHMARK_MATCHES_SQL, data_dir
    )
